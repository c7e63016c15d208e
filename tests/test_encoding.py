import math

import pandas as pd
import pytest
from pytest import approx

from lossframe.operators import encoding, one_hot, scaling
from lossframe.operators.encoding import Encoder, fit_label_encoder
from lossframe.plans import preparation
from lossframe.schema import CLAIM_LAYOUT, FeatureSpec, infer_feature_spec
from lossframe.sources import artifacts
from lossframe.sources.tables import SCHEMAS
from tests.support import get_executed_plan, collect_sorted_rows, table

SCHEMA = "id int, c string, flag string, x double"


@pytest.fixture
def claims(spark):
    rows = [
        ("B", "N"),
        ("A", "Y"),
        ("AA", "N"),
        ("B", "N"),
        ("a", "Y"),
        (None, "N"),
        ("nan", "N"),
    ]
    return table(spark, SCHEMA, [(i, *row, i / 2) for i, row in enumerate(rows)])


@pytest.fixture
def new_claims(spark):
    rows = [(1, "Z", "Y", math.nan), (2, None, None, math.inf), (3, "B", "y", 0.5)]
    return table(spark, SCHEMA, rows)


def test_codes_follow_code_point_order_and_null_maps_to_nan(claims, any_limits):
    vocabulary = fit_label_encoder(claims, infer_feature_spec(claims)).vocabulary.where(
        "column_name = 'c'"
    )
    expected = [(0, "A", 1), (1, "AA", 1), (2, "B", 2), (3, "a", 1), (4, "nan", 2)]
    assert collect_sorted_rows(vocabulary, "code", "category", "n_claims") == expected


def test_non_bmp_characters_sort_last(spark):
    df = table(spark, "c string", ["𝐀", "Ａ", "Ä", "Ä"])
    assert fit_label_encoder(df, infer_feature_spec(df)).inline_levels["c"] == [
        "Ä",
        "Ä",
        "Ａ",
        "𝐀",
    ]


def test_reloaded_encoder_produces_same_features(
    spark, claims, new_claims, any_limits, tmp_path
):
    fitted = fit_label_encoder(claims, infer_feature_spec(claims))
    artifacts.save_models(str(tmp_path), fitted)
    for encoder in (fitted, artifacts.load_encoder(spark, str(tmp_path))):
        assert collect_sorted_rows(encoder.encode(new_claims)) == [
            (1, [0, 1], [0.0]),
            (2, [4, 0], [0.0]),
            (3, [2, 0], [0.5]),
        ]


def test_absent_column_encodes_as_zero_even_if_null_has_a_code(
    claims, new_claims, any_limits
):
    encoder = fit_label_encoder(claims, infer_feature_spec(claims))
    assert collect_sorted_rows(encoder.encode(new_claims.select("flag", "id")))[0] == (
        1,
        [0, 1],
        [0.0],
    )


def test_small_vocabularies_are_applied_without_a_join(claims):
    assert "Join" not in get_executed_plan(
        fit_label_encoder(claims, infer_feature_spec(claims)).encode(claims)
    )


@pytest.mark.parametrize("n_plain", [2, 900])
def test_lookup_returns_first_index_for_small_and_large_vocabularies(spark, n_plain):
    edge_case_levels = [
        "",
        " A",
        'a"b\\',
        "\x00",
        "𝐀",
        None,
        "nan",
        "L1",
        "${env:HOME}",
    ]
    levels = [f"L{i}" for i in range(n_plain)] + edge_case_levels
    encoder = Encoder.from_table(
        table(spark, encoding.FEATURE_SCHEMA, [("c", 1, levels)])
    )
    values = [*levels, "unseen", "l1"]
    df, code_exprs = encoder.look_up(
        table(spark, "id int, c string", list(enumerate(values)))
    )
    filled_values = ["nan" if value is None else value for value in values]
    expected = [
        levels.index(value) if value in levels else -1 for value in filled_values
    ]
    assert not encoder.joined_features
    assert collect_sorted_rows(
        df.selectExpr("id", f"{code_exprs['c']} AS code")
    ) == list(enumerate(expected))


def test_very_long_levels_are_not_inlined(spark):
    df = table(spark, "id int, c string", [(1, "A"), (2, "Z" * 50_000)])
    encoder = fit_label_encoder(df, infer_feature_spec(df))
    assert not encoder.inline_levels
    assert collect_sorted_rows(encoder.encode(df)) == [(1, [0], []), (2, [1], [])]


def test_duplicate_level_uses_first_index(spark, any_limits):
    features = table(
        spark,
        SCHEMAS["model_features"],
        [("c", 2, ["B", None, "A", "B", "A"]), ("flag", 1, None)],
    )
    df = table(
        spark, "id int, c string, flag string", [(1, "A", "Y"), (2, None, "1.5")]
    )
    assert collect_sorted_rows(Encoder.from_table(features).encode(df)) == [
        (1, [2], [0.0]),
        (2, [0], [1.5]),
    ]


def test_features_can_be_encoded_aligned_and_selected_as_columns(claims, new_claims):
    encoder = fit_label_encoder(claims, infer_feature_spec(claims))
    encoded_df = encoding.apply_label_encoder(new_claims.drop("flag"), encoder)
    assert collect_sorted_rows(encoding.align_features(encoded_df, ["flag", "c"])) == [
        (1, 0, 0),
        (2, 0, 4),
        (3, 0, 2),
    ]
    assert collect_sorted_rows(
        encoding.unpack_features(encoder.encode(new_claims), encoder)
    )[2] == (3, 2, 0, 0.5)
    assert encoding.select_features(claims, FeatureSpec(("flag", "c"), ())).columns == [
        "c",
        "flag",
    ]


def test_aligned_and_encoded_open_claims_have_same_features(spark, small_tables):
    aligned_df = preparation.align_open_claims(spark, small_tables)
    assert aligned_df.columns == ["id", *CLAIM_LAYOUT.features]
    encoded_rows = collect_sorted_rows(
        preparation.encode_open_claims(spark, small_tables), "id", "cats", "conts"
    )
    assert [
        (row[0], list(row[1:117]), list(row[117:]))
        for row in collect_sorted_rows(aligned_df)
    ] == encoded_rows


def test_fallbacks_are_counted_by_cause_and_once_per_claim(
    claims, new_claims, any_limits
):
    encoder = fit_label_encoder(
        claims.withColumn("gone", claims.x),
        infer_feature_spec(claims.withColumn("gone", claims.x)),
    )
    assert collect_sorted_rows(
        encoding.count_encoding_fallbacks(new_claims.union(new_claims), encoder).drop(
            "fallback_pct"
        )
    ) == [
        ("c", 3, 0, 1, 1, 0),
        ("flag", 3, 0, 1, 1, 1),
        ("gone", 3, 3, 0, 0, 0),
        ("x", 3, 0, 0, 0, 2),
    ]


def test_one_hot_encoding_matches_pandas_get_dummies(claims, any_limits):
    encoder = one_hot.fit_one_hot_encoding(claims, infer_feature_spec(claims))
    dummies = pd.get_dummies(
        claims.orderBy("id").toPandas()[["c", "flag"]], drop_first=True
    )
    assert [
        f"{name}_{level}" for _, name, level in collect_sorted_rows(encoder.table())
    ] == list(dummies.columns)
    expected = [
        (i, dummies.shape[1], row.nonzero()[0].tolist(), i / 2)
        for i, row in enumerate(dummies.to_numpy())
    ]
    assert collect_sorted_rows(one_hot.one_hot_encode(claims, encoder)) == expected


def test_scaling_uses_population_stddev_of_training_rows(spark):
    train_rows = [
        (i, x, 0.1, None) for i, x in enumerate([1.0, 2.0, 3.0, 4.0, 10.0, math.nan])
    ]
    df = table(
        spark,
        "id int, x double, flat double, unseen double",
        [*train_rows, (9, 1e6, 2.1, 5.0)],
    )
    scaler = scaling.fit_scaler(df.where("id < 9"), ["x", "flat", "unseen"])
    scaled = collect_sorted_rows(scaling.standardize(df, scaler))
    assert scaled[4] == approx((4, 1.897367, 0.0, None))
    assert scaled[5] == (5, None, 0.0, None)
    assert scaled[6][2:] == approx((2.0, None))
    assert scaler.where("column_name = 'x'").first()[3:] == approx(
        (1, 10, -0.948683, 1.897367)
    )
