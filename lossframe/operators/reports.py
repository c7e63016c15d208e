"""Single-row, nested summary reports for each pipeline stage, ready to be written as JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lit,
    map_from_arrays,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from lossframe.functions.metrics import METRICS
from lossframe.functions.statistics import adjusted_skewness
from lossframe.operators.comparison import check_overfitting
from lossframe.operators.joins import as_scalar_subquery
from lossframe.operators.simulation import ErrorModel
from lossframe.schema import FeatureSpec


def build_preprocessing_report(prepared_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Summarize claim preprocessing. ``prepared_df`` only needs the target, log_loss and split columns."""
    is_train = col("split") == "train"
    feature_groups = {
        "original_features": spec.features,
        "encoded_features": spec.features,
        "categorical_features": spec.categorical,
        "numerical_features": spec.numeric,
    }
    return prepared_df.agg(
        *[
            lit(len(features)).cast("long").alias(name)
            for name, features in feature_groups.items()
        ],
        lit("label_encoding").alias("encoding_method"),
        lit("log1p").alias("target_transformation"),
        count_if(is_train).alias("train_samples"),
        count_if(~is_train).alias("test_samples"),
        avg(when(is_train, col("log_loss"))).alias("train_target_mean"),
        stddev_samp(when(is_train, col("log_loss"))).alias("train_target_std"),
        adjusted_skewness(spec.target).alias("original_target_skewness"),
        adjusted_skewness("log_loss").alias("transformed_target_skewness"),
    )


def build_baseline_report(
    metrics: DataFrame, residuals: DataFrame, large_errors: DataFrame
) -> DataFrame:
    """Combine the baseline's per-split metrics with single-row summaries of its test residuals and large errors."""
    return metrics.agg(
        lit("Linear Regression").alias("model_name"),
        _metrics_for_split("train"),
        _metrics_for_split("test"),
    ).withColumns(
        {
            "overfitting_check": as_scalar_subquery(check_overfitting(metrics)),
            "test_residuals": as_scalar_subquery(residuals),
            "test_large_errors": as_scalar_subquery(large_errors),
        }
    )


def build_candidate_report(
    hyperparameters: Mapping[str, float],
    metrics: DataFrame,
    baseline_report: DataFrame,
    comparison: DataFrame,
    large_errors: DataFrame,
    top_features: DataFrame,
) -> DataFrame:
    """Combine the candidate's per-split metrics, the baseline report, the model comparisons and the top features."""

    def metric_value(metric: str, col_name: str) -> Column:
        return F.max(when(col("metric") == metric, col(col_name)))

    improvements = comparison.agg(
        metric_value("mae", "gain_pct").alias("mae_improvement_pct"),
        metric_value("rmse", "gain_pct").alias("rmse_improvement_pct"),
        metric_value("r2", "gain_pct").alias("r2_improvement_pct"),
        metric_value("mae", "gain").alias("mae_reduction_dollars"),
        metric_value("mae", "annual_impact").alias("annual_impact_dollars"),
    ).withColumn("large_errors_reduction", large_errors.select("reduction").scalar())
    ranked_features = top_features.agg(
        sort_array(collect_list(struct("place", "feature")))["feature"]
    )
    return metrics.agg(
        lit("Gradient-Boosted Trees").alias("model_name"),
        _struct(**hyperparameters).alias("hyperparameters"),
        _metrics_for_split("train"),
        _metrics_for_split("test"),
    ).withColumns(
        {
            "overfitting_check": as_scalar_subquery(check_overfitting(metrics)),
            "baseline_test_metrics": baseline_report.select("test_metrics").scalar(),
            "comparison_with_baseline": as_scalar_subquery(improvements),
            "top_10_features": ranked_features.scalar(),
        }
    )


def build_promotion_report(
    settings: Mapping[str, float], test_df: DataFrame
) -> DataFrame:
    """Report both models' metrics and the promotion decision.

    ``test_df`` contains held-out claims with loss, deployed_pred and challenger_pred columns.
    """

    def model_metrics(model: str) -> Column:
        metric_cols = {
            name: metric(col("loss"), col(f"{model}_pred"))
            for name, metric in METRICS.items()
        }
        return _struct(**metric_cols).alias(model)

    report = test_df.agg(
        _struct(**settings).alias("settings"),
        count("*").alias("n_test"),
        model_metrics("deployed"),
        model_metrics("challenger"),
    )
    return report.withColumn(
        "promoted", expr("coalesce(challenger.mae < deployed.mae, false)")
    )


def build_cross_validation_report(
    seed: int, metrics: DataFrame, summary: DataFrame
) -> DataFrame:
    """Combine the metrics for each fold and split with their summary statistics across folds."""
    folds = metrics.agg(
        count_distinct("fold").alias("n_folds"), sort_array(collect_list(struct("*")))
    )
    metric_stats = summary.select(
        concat_ws("_", "split", "metric").alias("name"),
        struct("mean", "std", "min", "max").alias("figures"),
    )
    stats_map = metric_stats.agg(_ordered_map("name", col("name"), "figures")).scalar()
    return folds.select(lit(seed), "*", stats_map).toDF(
        "seed", "n_folds", "folds", "over_folds"
    )


def build_risk_report(
    errors: ErrorModel,
    summary: DataFrame,
    measures: DataFrame,
    scenarios: DataFrame,
    reserves: DataFrame,
) -> DataFrame:
    """Combine one portfolio's summary row, risk measures per confidence level, scenarios and reserve plan."""

    def map_by_level(key_format: str, value_col: str) -> Column:
        return _ordered_map(
            "confidence", format_string(key_format, "confidence"), value_col
        )

    level_maps = measures.agg(
        map_by_level("VaR_%s", "value_at_risk").alias("risk_metrics"),
        map_by_level("TVaR_%s", "tail_var").alias("tail_risk_metrics"),
        map_by_level("buffer_%s_pct", "buffer_pct").alias("capital_buffers"),
    )
    scenario_name = format_string("%s (%sth %%ile)", "scenario", "pct")
    scenario_totals = scenarios.agg(_ordered_map("pct", scenario_name, "total_loss"))
    residual_model = _struct(
        distribution="Normal", mean=errors.mu, std=errors.sigma, space="log"
    )
    simulated_stats = {
        f"simulated_{name}": col(f"{name}_total")
        for name in ("mean", "median", "std", "min", "max")
    }
    return summary.withColumn("levels", as_scalar_subquery(level_maps)).select(
        _struct(
            n_simulations=errors.trials,
            seed=errors.seed,
            portfolio_size=col("n_claims"),
            residual_model=residual_model,
        ).alias("configuration"),
        _struct(
            point_estimate=col("point_estimate"),
            actual_total=col("actual_total"),
            **simulated_stats,
        ).alias("portfolio_summary"),
        "levels.*",
        _struct(
            ci_90_coverage_pct=col("coverage_pct"), calibrated=col("calibrated")
        ).alias("calibration"),
        scenario_totals.scalar().alias("scenarios"),
        as_scalar_subquery(reserves).alias("reserve_plan"),
    )


def _struct(**fields: Column | str | float) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _metrics_for_split(split: str) -> Column:
    metrics_struct = struct("mae", "rmse", "r2", "mape", "mape_nonzero")
    return F.max(when(col("split") == split, metrics_struct)).alias(f"{split}_metrics")


def _ordered_map(order_col: str, key: Column, value_col: str) -> Column:
    entries = sort_array(
        collect_list(struct(order_col, key.alias("key"), col(value_col).alias("value")))
    )
    return map_from_arrays(entries["key"], entries["value"])
