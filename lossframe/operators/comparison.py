"""Compare train and test metrics, and baseline and candidate models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lossframe.functions.amounts import is_valid_amount, percent
from lossframe.functions.bands import bucketize
from lossframe.functions.metrics import METRICS
from lossframe.operators.evaluation import LARGE_ERROR

CLAIMS_PER_YEAR = 100_000

# Overfitting grades, and the train-test R2 gap at which each subsequent grade starts.
OVERFIT_GRADES = ("minimal", "slight", "significant")
OVERFIT_EDGES = (0.05, 0.1)

_MODELS = ("baseline", "candidate")


def check_overfitting(
    metrics: DataFrame,
    by: Sequence[str] = (),
    mae_tolerance: float = 100,
    r2_tolerance: float = 0.05,
    grade_edges: Sequence[float] = OVERFIT_EDGES,
) -> DataFrame:
    """Return how much each metric degrades from train to test, with an outcome and an overfitting grade.

    ``metrics`` must have one row per group and split. Groups missing either split are dropped.
    """

    def metrics_for_split(split: str) -> Column:
        return F.max(when(col("split") == split, struct("mae", "rmse", "r2"))).alias(
            split
        )

    gaps = (
        metrics.groupBy(*by)
        .agg(metrics_for_split("train"), metrics_for_split("test"))
        .filter("train IS NOT NULL AND test IS NOT NULL")
        .selectExpr(
            *by,
            "test.mae - train.mae AS mae_diff",
            "test.rmse - train.rmse AS rmse_diff",
            "train.r2 - test.r2 AS r2_diff",
        )
    )
    outcome = (
        when(
            (F.abs("mae_diff") < mae_tolerance) & (F.abs("r2_diff") < r2_tolerance),
            "ok",
        )
        .when(col("mae_diff") > 0, "test_mae_higher")
        .otherwise("test_mae_not_higher")
    )
    return gaps.withColumns(
        {
            "outcome": outcome,
            "grade": bucketize(col("r2_diff"), grade_edges, OVERFIT_GRADES),
        }
    )


def pair_models(
    estimates: DataFrame,
    claims: DataFrame,
    baseline: str = "baseline",
    candidate: str = "candidate",
    keep: Sequence[str] = (),
    key: str = "id",
) -> DataFrame:
    """Return one row per claim scored by both models, with its loss and the baseline and candidate estimates.

    The ``keep`` columns come from the candidate's row. A single aggregation deduplicates the estimates and pivots
    them by model, and the join to the claims reuses its shuffle.
    """

    def value_for_model(model: str, column: str) -> Column:
        return F.max(when(col("model_name") == model, col(column)))

    return (
        estimates.filter(
            col("model_name").isin(baseline, candidate) & is_valid_amount("estimate")
        )
        .groupBy(key)
        .agg(
            value_for_model(baseline, "estimate").alias("baseline"),
            value_for_model(candidate, "estimate").alias("candidate"),
            *[value_for_model(candidate, column).alias(column) for column in keep],
        )
        .filter("baseline IS NOT NULL AND candidate IS NOT NULL")
        .join(claims.select(key, "loss").filter(is_valid_amount("loss")), key)
    )


def compute_paired_residuals(paired_df: DataFrame) -> DataFrame:
    """Replace both estimates with their residuals, and label the model with the smaller absolute error."""
    baseline_residual = _residual("baseline")
    candidate_residual = _residual("candidate")
    closer_model = (
        when(F.abs(baseline_residual) < F.abs(candidate_residual), "baseline")
        .when(F.abs(candidate_residual) < F.abs(baseline_residual), "candidate")
        .otherwise("tie")
    )
    columns = {
        "baseline_residual": baseline_residual,
        "candidate_residual": candidate_residual,
        "closer": closer_model,
    }
    return paired_df.withColumns(columns).drop(*_MODELS)


def compare_models(paired_df: DataFrame) -> DataFrame:
    """Return one row per metric with both models' values and the candidate's gain (positive means better).

    For MAPE metrics, the gain is in percentage points and gain_pct is null.
    """
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            *[metric(col("loss"), col(m)).alias(m) for m in _MODELS],
        )
        for name, metric in METRICS.items()
    ]
    gain = expr("IF(metric = 'r2', candidate - baseline, baseline - candidate)")
    gain_pct = when(~col("metric").startswith("mape"), percent(gain, "baseline"))
    metrics_df = paired_df.agg(array(*metric_structs).alias("metrics")).select(
        inline("metrics")
    )
    return metrics_df.withColumns({"gain": gain, "gain_pct": gain_pct})


def estimate_annual_impact(
    comparison: DataFrame, claims_per_year: int = CLAIMS_PER_YEAR
) -> DataFrame:
    """Add annual_impact, the candidate's yearly error reduction in dollars. It is null except on the mae row."""
    return comparison.withColumn(
        "annual_impact", when(col("metric") == "mae", col("gain") * claims_per_year)
    )


def compute_large_error_reduction(
    paired_df: DataFrame, by: Sequence[str] = (), threshold: float = LARGE_ERROR
) -> DataFrame:
    large_error_counts = [
        count_if(F.abs(_residual(model)) > threshold).alias(f"{model}_large")
        for model in _MODELS
    ]
    return (
        paired_df.groupBy(*by)
        .agg(count("*").alias("n"), *large_error_counts)
        .withColumns(
            {f"{model}_pct": percent(f"{model}_large", "n") for model in _MODELS}
        )
        .withColumn("reduction", col("baseline_large") - col("candidate_large"))
    )


def _residual(model: str) -> Column:
    return col("loss") - col(model)
