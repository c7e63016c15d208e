import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lossframe.models import linear, trees
from lossframe.models.intervals import fit_intervals
from lossframe.models.linear import LinearModel, fit_linear
from lossframe.models.scoring import predict, score_claims
from lossframe.models.training_data import assemble_vectors
from lossframe.models.trees import NODE_SCHEMA, TreeModel
from lossframe.operators.encoding import Encoder
from lossframe.operators.one_hot import fit_one_hot_encoding
from lossframe.plans import predictions
from lossframe.schema import FeatureSpec
from lossframe.sources import artifacts
from lossframe.sources.tables import SCHEMAS, read_table
from tests.support import get_executed_plan, collect_sorted_rows, table

ENCODED_SCHEMA = "id int, cats array<int>, conts array<double>, log_loss double"


@pytest.fixture(scope="module")
def encoder(spark):
    features = [("c", 1, ["A", "B", "C"]), ("x", 2, None), ("y", 3, None)]
    return Encoder.from_table(table(spark, SCHEMAS["model_features"], features))


def make_encoded_df(spark, codes, x, y, log_loss):
    rows = zip(codes.tolist(), x.tolist(), y.tolist(), log_loss.tolist())
    return table(
        spark,
        ENCODED_SCHEMA,
        [(i, [code], [*conts], label) for i, (code, *conts, label) in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic claims whose loss is nonlinear in the category code (highest at the middle code); y is noise."""
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 3, 1_500)
    x = rng.random(1_500)
    y = rng.random(1_500)
    return make_encoded_df(
        spark, codes, x, y, 7 + (codes == 1) + 0.5 * x + rng.normal(0, 0.2, 1_500)
    )


def compute_log_residuals(claims, encoder, model):
    return (
        predict(claims, encoder, model)
        .selectExpr("log_loss - pred_log")
        .toPandas()
        .to_numpy()
        .ravel()
    )


def excess_error(design_matrix, target, coefficients):
    """Return the squared error in excess of the least-squares minimum, as a fraction of the total sum of squares."""
    ols_coefficients = np.linalg.lstsq(design_matrix, target)[0]
    sse, min_sse = (
        np.square(target - design_matrix @ weights).sum()
        for weights in (coefficients, ols_coefficients)
    )
    return (sse - min_sse) / np.square(target - target.mean()).sum()


def load_valid_claims(folder):
    claims = pd.read_parquet(f"{folder}/claims.parquet").query("loss >= 0")
    numeric_features = claims.filter(regex="^cont").fillna(0).assign(intercept=1.0)
    return claims.filter(regex="^cat"), numeric_features, np.log1p(claims.loss)


def test_fit_linear_handles_constant_and_collinear_features(spark, encoder):
    x = np.linspace(0, 1, 40)
    claims = make_encoded_df(spark, np.full(40, 2), x, 3 * x + 1, 5 + 2 * x)
    assert compute_log_residuals(
        claims, encoder, fit_linear(claims, encoder)
    ) == approx(0, abs=1e-6)


def test_high_cardinality_one_hot_fit_converges_or_raises(spark, monkeypatch):
    claims = spark.range(10_000, numPartitions=2).selectExpr(
        "id", "string(id % 4200) AS c", "7 + sin(id) AS log_loss"
    )
    one_hot_encoding = fit_one_hot_encoding(claims, FeatureSpec(("c",), ()))
    train = one_hot_encoding.encoder.encode(claims, ["log_loss"])
    weights = dict(
        linear.fit_one_hot_linear(train, one_hot_encoding)
        .select("category", "coefficient")
        .collect()
    )
    means = dict(claims.groupBy("c").avg("log_loss").collect())
    assert {level: weights[None] + weights.get(level, 0) for level in means} == approx(
        means, abs=1e-3
    )

    monkeypatch.setattr(linear, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        linear.fit_one_hot_linear(train, one_hot_encoding)


def test_missing_linear_weights_default_to_zero(spark, encoder):
    model = LinearModel({"c": 0.5, "y": 2.0, "retired": 9.0})
    assert (
        predict(
            table(spark, ENCODED_SCHEMA, [(1, [2], [7.0, 0.25], 0.0)]), encoder, model
        )
        .first()
        .pred_log
        == 1.5
    )


def test_tree_traversal_handles_ties_missing_nodes_and_unknown_features(spark, encoder):
    nodes = [
        (0, 1, None, 100.0),
        (1, 1, "c", 1.0),
        (1, 2, None, 1.0),
        (1, 4, None, 777.0),
        (1, 3, "x", 0.5),
        (1, 7, None, 2.0),
        (2, 1, "retired", 0.1),
        (2, 2, None, 10.0),
        (2, 3, None, 20.0),
        (3, 2, None, 555.0),
    ]
    model = TreeModel.from_table(
        table(spark, NODE_SCHEMA, [(*node, None) for node in nodes])
    )
    raw_df = table(
        spark,
        "x double, id int, c string",
        [(0.9, 1, "A"), (0.5, 2, "B"), (0.49, 3, "C"), (None, 4, "new")],
    )
    assert collect_sorted_rows(
        score_claims(raw_df, encoder, model), "id", "pred_log"
    ) == [(1, 111), (2, 112), (3, 110), (4, 111)]


def test_tree_supports_more_than_256_leaves(spark, encoder):
    def get_threshold(node_id):
        width = 512 >> (node_id.bit_length() - 1)
        return float(node_id * width - 512 + width // 2)

    nodes = [
        (1, n, "x", get_threshold(n), 1.0) if n < 512 else (1, n, None, n - 512.0, None)
        for n in range(1, 1024)
    ]
    values = np.arange(512.0)
    claims = make_encoded_df(spark, np.zeros(512, int), values, values, values)
    assert not compute_log_residuals(
        claims, encoder, TreeModel.from_table(table(spark, NODE_SCHEMA, nodes))
    ).any()


def test_scoring_plan_has_no_shuffle_and_one_python_udf(spark, small_tables):
    scored = score_claims(
        read_table(spark, small_tables, "open_claims"),
        *artifacts.load_scorer(spark, small_tables),
    )
    assert "Exchange" not in get_executed_plan(scored)
    assert get_executed_plan(scored).count("walk_trees") == 1


def test_feature_importance_uses_mean_gain_not_total_gain(spark, encoder):
    gains = [
        ("x", 1.0),
        ("x", 1.0),
        ("x", 1.0),
        ("x", 1.0),
        ("c", 3.0),
        ("c", -1.0),
        ("y", None),
        ("retired", 50.0),
    ]
    importance = trees.compute_feature_importance(
        table(spark, "feature string, gain double", gains), encoder.feature_table()
    )
    assert collect_sorted_rows(trees.rank_features(importance)) == [
        ("c", 1, 0.75, 1),
        ("x", 4, 0.25, 2),
        ("y", 0, 0.0, 3),
    ]


def test_prediction_intervals_widen_with_residual_variance(spark, encoder):
    rng = np.random.default_rng(6)
    codes = rng.integers(0, 3, 6_000)
    x = rng.random(6_000)
    claims = make_encoded_df(
        spark, codes, x, x, 7 + x + rng.normal(0, 0.2 + 0.3 * codes)
    )
    test_pdf = (
        fit_intervals(claims.where("id < 4000"), encoder)
        .with_intervals(claims.where("id >= 4000"))
        .toPandas()
    )
    low = np.log1p(test_pdf.ci_low)
    high = np.log1p(test_pdf.ci_high)
    test_codes = codes[test_pdf.id]
    assert test_pdf.log_loss.between(low, high).groupby(
        test_codes
    ).mean().tolist() == approx([0.9] * 3, abs=0.04)
    assert (high - low).groupby(test_codes).mean().tolist() == approx(
        [0.66, 1.64, 2.63], rel=0.12
    )


def test_spot_check_scores_a_sample_of_settled_claims(spark, small_tables):
    checks = predictions.spot_check_predictions(spark, small_tables).collect()
    all_claims = score_claims(
        read_table(spark, small_tables, "claims"),
        *artifacts.load_scorer(spark, small_tables),
    )
    assert len(checks) == 5
    assert {(row.id, row.estimate) for row in checks} < set(
        collect_sorted_rows(all_claims, "id", "pred")
    )


def test_fit_linear_scans_input_once_and_matches_mllib(spark, encoder, planted):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = fit_linear(planted.mapInArrow(count_rows, planted.schema), encoder)
    assert rows_read.value == 1_500
    assert list(model.weights.values()) == approx(
        linear._fit_mllib_regression(assemble_vectors(planted, encoder), 3), rel=1e-8
    )
