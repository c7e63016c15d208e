import math

import pytest
from pyspark.sql.functions import log1p
from pytest import approx

from lossframe.operators import comparison, evaluation, risk, simulation
from lossframe.plans import accuracy, inputs
from tests.support import get_executed_plan, collect_sorted_rows, table

SCHEMA = "id int, loss double, estimate double"


@pytest.fixture
def scored(spark):
    """Return scored claims with errors exactly on the bucket and band boundaries."""
    losses = [100, 1000, 2500, 5000, 10000, 20000, 25000, 4000]
    estimates = [100, 1200, 1500, 8000, 8000, 10000, 5000, 16000]
    return table(spark, SCHEMA, zip(range(1, 9), losses, estimates))


def test_attach_actuals_deduplicates_and_drops_invalid_pairs(spark):
    estimates = [
        (1, 5.0),
        (1, 5.0),
        (2, math.nan),
        (3, -1.0),
        (4, 0.0),
        (5, 5.0),
        (6, 5.0),
        (7, None),
    ]
    losses = [(1, 9.0), (2, 9.0), (3, 9.0), (4, 0.0), (5, math.inf), (7, 9.0)]
    paired_df = evaluation.attach_actuals(
        table(spark, "id int, estimate double", estimates),
        table(spark, "id int, loss double", losses),
    )
    assert collect_sorted_rows(paired_df) == [(1, 5.0, 9.0), (4, 0.0, 0.0)]


def test_metrics(scored):
    metrics_df = evaluation.with_relative_mae(
        evaluation.compute_regression_metrics(scored), scored
    )
    assert collect_sorted_rows(metrics_df) == [
        approx((8, 6025, 9069.454228, -0.0930168, 71.25, 71.25, 133.888889), rel=1e-5)
    ]


def test_metrics_of_constant_and_zero_losses(spark):
    rows = [(1, 0.1, 0.1), (1, 0.1, 0.1), (2, 0.1, 0.1), (2, 0.1, 0.2), (3, 0.0, 1.0)]
    scored_df = table(spark, SCHEMA, rows)
    metrics_df = evaluation.with_relative_mae(
        evaluation.compute_regression_metrics(scored_df, ["id"]), scored_df, ["id"]
    )
    assert collect_sorted_rows(metrics_df, "id", "r2") == [(1, 1.0), (2, 0.0), (3, 0.0)]
    assert collect_sorted_rows(
        metrics_df.where("id = 3"), "mape", "mape_nonzero", "relative_mae"
    ) == [(100 * 2.0**52, None, None)]


def test_residuals_and_error_quantiles(scored, any_limits):
    assert evaluation.describe_residuals(scored).first() == approx(
        (8, 2225, 9399.354081, 8792.290657, -12000, 20000, 500)
    )
    assert collect_sorted_rows(evaluation.compute_error_quantiles(scored)) == [
        approx((8, 6025, 800, 2500, 10500, 8, 45))
    ]


def test_dollar_buckets_are_right_closed_and_exclude_zero_errors(scored):
    assert collect_sorted_rows(evaluation.count_error_buckets(scored)) == [
        (1, "<$1K", 2, 25.0),
        (2, "$1-2K", 1, 12.5),
        (3, "$2-5K", 1, 12.5),
        (4, "$5-10K", 1, 12.5),
        (5, ">$10K", 2, 25.0),
    ]


def test_percentage_bands_are_left_closed(scored):
    bands_df = evaluation.count_pct_error_bands(scored)
    assert dict(collect_sorted_rows(bands_df, "grade", "n")) == {
        "excellent": 1,
        "good": 2,
        "moderate": 2,
        "high": 3,
    }


def test_zero_losses_have_no_finite_percentage_error(spark):
    scored_df = table(spark, SCHEMA, [(1, 0.0, 0.0), (2, 0.0, 3.0)])
    assert collect_sorted_rows(
        evaluation.grade_predictions(scored_df), "id", "grade"
    ) == [(1, None), (2, "high")]
    assert evaluation.with_finite_pct_errors(scored_df).isEmpty()
    share_pct_by_grade = dict(
        collect_sorted_rows(
            evaluation.count_pct_error_bands(scored_df), "grade", "share_pct"
        )
    )
    assert share_pct_by_grade == {"excellent": 0, "good": 0, "moderate": 0, "high": 50}


def test_large_error_threshold_is_exclusive(scored):
    assert collect_sorted_rows(
        evaluation.filter_large_errors(scored), "id", "residual"
    ) == [(7, 20000), (8, -12000)]
    assert collect_sorted_rows(evaluation.compute_large_error_rate(scored)) == [
        (8, 2, 25.0)
    ]


def test_residual_model_and_portfolio_totals(scored):
    residual_model_df = simulation.fit_residual_model(
        scored.withColumn("pred_log", log1p("estimate"))
    )
    assert collect_sorted_rows(residual_model_df) == [
        approx((8, 0.124733, 0.823973, -0.049072), abs=1e-6)
    ]
    assert collect_sorted_rows(risk.compute_portfolio_totals(scored)) == [
        approx((8, 49800, 67600, 67600 / 49800))
    ]


def test_overfitting_outcomes_and_grades(spark):
    holdout_metrics = {
        "fine": (199.0, 0.46),
        "higher": (200.0, 0.4375),
        "lower": (99.0, 0.25),
        "better": (100.0, 0.75),
    }
    rows = [(name, "test", mae, 1.0, r2) for name, (mae, r2) in holdout_metrics.items()]
    rows += [
        (name, "train", 100.0, 1.0, 0.5) for name in [*holdout_metrics, "untested"]
    ]
    metrics_df = table(
        spark, "model string, split string, mae double, rmse double, r2 double", rows
    )
    assert collect_sorted_rows(
        comparison.check_overfitting(metrics_df, ["model"]), "model", "outcome", "grade"
    ) == [
        ("better", "test_mae_not_higher", "minimal"),
        ("fine", "ok", "minimal"),
        ("higher", "test_mae_higher", "slight"),
        ("lower", "test_mae_not_higher", "significant"),
    ]


def test_comparison_uses_only_claims_scored_by_both_models(spark):
    estimates = [
        (1, "baseline", 0.0),
        (1, "candidate", 10000.0),
        (2, "baseline", 90.0),
        (2, "candidate", 110.0),
    ]
    estimates += [
        (2, "candidate", 110.0),
        (3, "baseline", 1.0),
        (3, "candidate", math.nan),
        (3, "pilot", 1.0),
    ]
    paired_df = comparison.pair_models(
        table(spark, "id int, model_name string, estimate double", estimates),
        table(spark, "id int, loss double", [(1, 20000.0), (2, 100.0), (3, 5.0)]),
    )
    assert collect_sorted_rows(
        comparison.compute_paired_residuals(paired_df), "id", "closer"
    ) == [(1, "candidate"), (2, "tie")]
    assert collect_sorted_rows(comparison.compute_large_error_reduction(paired_df)) == [
        (2, 1, 0, 50.0, 0.0, 1)
    ]

    gains_by_metric = {
        row.metric: row
        for row in comparison.estimate_annual_impact(
            comparison.compare_models(paired_df)
        ).collect()
    }
    assert gains_by_metric["mae"][1:] == approx(
        (10005, 5005, 5000, 100 * 5000 / 10005, 5e8)
    )
    assert gains_by_metric["r2"].gain == approx(
        gains_by_metric["r2"].candidate - gains_by_metric["r2"].baseline
    )
    assert gains_by_metric["mape"][3:] == approx((25.0, None, None))


def test_approx_error_quartiles_are_within_rank_tolerance(spark, tables):
    scored_pdf = (
        inputs.read_scored_test_estimates(spark, tables, "portfolio_id")
        .fillna(-1)
        .toPandas()
    )
    errors_by_group = dict(
        iter(
            (scored_pdf.loss - scored_pdf.estimate)
            .abs()
            .groupby([scored_pdf.model_name, scored_pdf.portfolio_id])
        )
    )
    rows = accuracy.approx_portfolio_error_quantiles(spark, tables).fillna(-1).collect()
    assert len(rows) == len(errors_by_group)
    for model, portfolio, n, *quartiles in rows:
        group_errors = errors_by_group[model, portfolio]
        assert n == len(group_errors)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (group_errors < quartile).sum() <= n * (probability + 0.005) + 1
            assert (group_errors <= quartile).sum() >= n * (probability - 0.005) - 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_executed_plan(accuracy.large_errors(spark, small_tables))
    assert "EqualTo(split,test)" in plan
    assert "ReadSchema: struct<id:bigint,loss:double>" in plan
