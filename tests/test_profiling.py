import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lossframe.operators import profiling
from lossframe.operators.histograms import histogram
from lossframe.plans import exploration
from lossframe.schema import infer_feature_spec, validate_claims
from lossframe.sources.versions import VersionStore
from tests.support import collect_sorted_rows, table


@pytest.fixture
def losses(spark):
    return table(
        spark, "loss double", [1.0, 2.0, 3.0, 4.0, 10.0, None, math.nan, math.inf]
    )


def test_feature_spec_is_inferred_from_types_in_natural_sort_order(spark):
    df = table(
        spark,
        "cat10 string, cont1 double, id bigint, seen date, cat2 string, age int, loss double",
        [],
    )
    spec = infer_feature_spec(df)
    assert (spec.categorical, spec.numeric) == (("cat2", "cat10"), ("age", "cont1"))
    assert [spec.role(name) for name in ("id", "loss", "seen")] == [
        "key",
        "target",
        "unused",
    ]
    assert collect_sorted_rows(profiling.summarize_table(df, spec)) == [(0, 7, 2, 2)]


def test_validate_claims_reports_all_schema_errors(spark):
    with pytest.raises(
        ValueError,
        match="'id' is missing.*'loss' is missing or not numeric.*no text or number",
    ):
        validate_claims(table(spark, "loss string", []))


def test_describe_target_uses_only_finite_values(losses):
    log_stats, raw_stats = collect_sorted_rows(profiling.describe_target(losses))
    assert raw_stats == approx(("loss", 5, 4, 3.535534, 1, 2, 3, 4, 10))
    assert log_stats[:3] == approx(("log_loss", 5, np.log1p([1, 2, 3, 4, 10]).mean()))


def test_negative_losses_are_excluded_from_log_stats(spark):
    stats = profiling.describe_target(table(spark, "loss double", [-0.5, -7.0]))
    assert collect_sorted_rows(stats, "measure", "n", "p50") == [
        ("log_loss", 0, None),
        ("loss", 2, -3.75),
    ]


def test_skewness_is_bias_adjusted(losses):
    (row,) = collect_sorted_rows(profiling.summarize_skewness(losses, ["loss"]))
    assert row == approx(("loss", 5, 1.697056, 0.711461, "right_skewed", "symmetric"))


def test_skewness_with_constant_column_or_too_few_values(spark):
    df = table(
        spark,
        "flat double, short double",
        [(0.1, 1.0), (0.1, 2.0), (0.1, None), (0.1, None)],
    )
    report = profiling.summarize_skewness(df, ["flat", "short"])
    assert collect_sorted_rows(report, "column_name", "raw_skewness") == [
        ("flat", 0.0),
        ("short", None),
    ]


def test_box_plot_whiskers_end_at_observed_values_clamped_to_quartiles(spark, losses):
    assert collect_sorted_rows(profiling.box_stats(losses, "loss")) == [
        (5, 2, 3, 4, 1, 4, 0, 1)
    ]
    outlier_df = table(spark, "loss double", [0.0, 0.0, 0.0, 100.0])
    assert collect_sorted_rows(profiling.box_stats(outlier_df, "loss")) == [
        (4, 0, 0, 25, 0, 25, 0, 1)
    ]
    assert collect_sorted_rows(profiling.box_stats(losses.limit(0), "loss")) == [
        (0, *[None] * 5, 0, 0)
    ]


@pytest.mark.parametrize(
    "values", [[1.0, 2.0, 3.0, 4.0, 10.0], [5.0, 5.0], [-9.0, 9.0]]
)
def test_histograms_match_numpy(spark, values):
    bins = collect_sorted_rows(
        histogram(table(spark, "x double", [*values, None]), "x", 3, density=True)
    )
    counts, edges = np.histogram(values, 3)
    expected = zip(
        [1, 2, 3], edges, edges[1:], counts, np.histogram(values, 3, density=True)[0]
    )
    assert bins == [approx(row) for row in expected]


def test_missing_pct_rounds_half_to_even_and_ignores_empty_and_nan_strings(spark):
    df = spark.range(4_000).selectExpr(
        "IF(id < 1, double('NaN'), 1D) AS b",
        "IF(id < 1, NULL, '') AS a",
        "IF(id < 3, NULL, 1) AS c",
        "'nan' AS d",
    )
    assert collect_sorted_rows(profiling.summarize_missing_values(df)) == [
        ("a", 1, 0.02, 2),
        ("b", 1, 0.02, 3),
        ("c", 3, 0.08, 1),
    ]


def test_cardinality_is_exact_and_includes_all_null_columns(spark):
    df = table(
        spark,
        "c string, empty string",
        [(value, None) for value in ["B", "A", "A ", "B", "a", "", None]],
    )
    assert collect_sorted_rows(
        profiling.compute_cardinality(df, ["c", "empty"], high=4)
    ) == [("c", 5, True), ("empty", 0, False)]
    assert collect_sorted_rows(profiling.compute_cardinality(df.limit(0), ["c"])) == [
        ("c", 0, False)
    ]
    assert collect_sorted_rows(
        profiling.compute_encoding_width(df, infer_feature_spec(df))
    ) == [(2, 0, 2, 4, 2.0)]


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    claims = pd.read_parquet(f"{tables}/claims.parquet")
    rows = exploration.approx_numeric_quantiles(spark, tables).collect()
    assert len(rows) == 15 * 6
    for name, pct, n, estimate in rows:
        values = claims[name].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= n * (pct / 100 + 0.001) + 1
        assert (values <= estimate).sum() >= n * (pct / 100 - 0.001) - 1


def test_approx_cardinality_is_within_five_percent(spark, tables):
    claims = pd.read_parquet(f"{tables}/claims.parquet")
    actual = {
        name: counts
        for name, *counts in exploration.approx_column_cardinality(
            spark, tables
        ).collect()
    }
    assert actual == {
        name: [claims[name].count(), approx(claims[name].nunique(), rel=0.05)]
        for name in claims
    }


def test_sketches_merge_across_partitions_and_include_empty_columns(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "id", "double('NaN') AS empty"
    )
    assert collect_sorted_rows(profiling.approx_cardinality(df)) == [
        ("empty", 0, 0),
        ("id", 200_000, approx(200_000, rel=0.05)),
    ]
    medians = profiling.approx_quantiles(df, df.columns, [50])
    assert collect_sorted_rows(medians) == [
        ("empty", 50, 0, None),
        ("id", 50, 200_000, approx(100_000, abs=200)),
    ]
    assert collect_sorted_rows(profiling.approx_cardinality(df.limit(0))) == [
        ("empty", 0, 0),
        ("id", 0, 0),
    ]
    assert collect_sorted_rows(
        profiling.approx_quantiles(df.limit(0), ["id"], [50])
    ) == [("id", 50, 0, None)]


def test_explore_claims_writes_profile_tables(spark, small_tables, tmp_path):
    exploration.explore_claims(spark, small_tables, str(tmp_path))
    profile_path = VersionStore(spark, f"{tmp_path}/profile").latest().path
    expected_counts = {
        "preview": 5,
        "cardinality": 116,
        "histograms": 100,
        "box_stats": 1,
    }
    assert {
        name: len(pd.read_parquet(f"{profile_path}/{name}")) for name in expected_counts
    } == expected_counts
