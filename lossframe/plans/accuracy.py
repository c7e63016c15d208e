"""Jobs that evaluate the estimates recorded by earlier models against settled losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount
from lossframe.operators import comparison, evaluation, risk, simulation
from lossframe.operators.joins import lookup_join
from lossframe.plans import inputs
from lossframe.schema import infer_feature_spec
from lossframe.sources.tables import read_losses, read_table

_MODEL_KEYS = ["model_name"]
_MODEL_SPLIT_KEYS = ["model_name", "split"]
_MODEL_PORTFOLIO_KEYS = ["model_name", "portfolio_id"]


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded estimate with its settled loss, errors and grade."""
    scored = inputs.read_scored_estimates(spark, data_dir).select(
        "id", *_MODEL_SPLIT_KEYS, "loss", "estimate"
    )
    return evaluation.grade_predictions(evaluation.with_prediction_errors(scored))


def large_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set estimates with an absolute error above $10,000."""
    scored = inputs.read_scored_test_estimates(spark, data_dir, "portfolio_id")
    return evaluation.filter_large_errors(
        scored.select("id", *_MODEL_PORTFOLIO_KEYS, "loss", "estimate")
    )


def large_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's rate of absolute errors above $10,000 on the test set."""
    return evaluation.compute_large_error_rate(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R2, MAPE and relative MAE for each model and split."""
    scored = runtime.checkpoint(
        inputs.read_scored_estimates(spark, data_dir).drop("id")
    )
    metrics = evaluation.compute_regression_metrics(scored, _MODEL_SPLIT_KEYS)
    return evaluation.with_relative_mae(metrics, scored, _MODEL_SPLIT_KEYS)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize log-transformed loss per model and split, to check that the train and test sets are similar."""
    split_assignments = read_table(spark, data_dir, "claim_estimates").select(
        "id", *_MODEL_SPLIT_KEYS
    )
    settled = evaluation.join_valid_losses(
        split_assignments, read_losses(spark, data_dir)
    )
    return evaluation.summarize_splits(settled, log1p("loss"), _MODEL_KEYS)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each model's test-set residuals, in dollars."""
    return evaluation.describe_residuals(
        inputs.read_scored_test_estimates(spark, data_dir).drop("id"), _MODEL_KEYS
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact absolute error quartiles and median percentage error."""
    return evaluation.compute_error_quantiles(
        inputs.read_scored_test_estimates(spark, data_dir).drop("id"), _MODEL_KEYS
    )


def approx_portfolio_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate absolute error quartiles for each model and portfolio."""
    scored = inputs.read_scored_test_estimates(spark, data_dir, "portfolio_id")
    return evaluation.approx_error_quantiles(scored, _MODEL_PORTFOLIO_KEYS)


def error_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test claims by absolute error bucket."""
    return evaluation.count_error_buckets(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def pct_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's test claims by percentage error band."""
    return evaluation.count_pct_error_bands(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of each model's residuals, absolute errors and percentage errors."""
    return evaluation.compute_error_histograms(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each model's test claims into a 50x50 grid of actual vs. predicted loss, small enough to plot."""
    return evaluation.bin_actual_vs_predicted(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def residuals_by_predicted_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals by prediction decile, to reveal bias or higher error on large claims."""
    return evaluation.summarize_residuals_by_decile(
        inputs.read_scored_test_estimates(spark, data_dir), _MODEL_KEYS
    )


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the candidate model's bias and error for each category level."""
    claims = read_table(spark, data_dir, "claims").filter(is_valid_amount("loss"))
    estimates = inputs.get_candidate_estimates(
        inputs.read_test_estimates(spark, data_dir)
    )
    scored = runtime.spread(lookup_join(claims, estimates, ["id"]), "id")
    return evaluation.summarize_errors_by_category(
        scored, infer_feature_spec(claims).categorical
    )


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model for overfitting by comparing its train and test metrics."""
    metrics = evaluation.compute_regression_metrics(
        inputs.read_scored_estimates(spark, data_dir), _MODEL_SPLIT_KEYS
    )
    return comparison.check_overfitting(metrics, _MODEL_KEYS)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate with the baseline on the same test claims and estimate the annual dollar impact."""
    return comparison.estimate_annual_impact(
        comparison.compare_models(_load_paired_estimates(spark, data_dir))
    )


def pair_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline and candidate residuals for each test claim."""
    return comparison.compute_paired_residuals(_load_paired_estimates(spark, data_dir))


def large_error_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reduction in errors above $10,000 from baseline to candidate, per portfolio."""
    return comparison.compute_large_error_reduction(
        _load_paired_estimates(spark, data_dir, "portfolio_id"), ["portfolio_id"]
    )


def residual_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal distribution to each model's log-scale residuals on the test set."""
    scored = inputs.read_scored_test_estimates(spark, data_dir).withColumn(
        "pred_log", log1p("estimate")
    )
    return simulation.fit_residual_model(scored, _MODEL_KEYS)


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual total loss on the test set for each model and portfolio."""
    return risk.compute_portfolio_totals(
        inputs.read_scored_test_estimates(spark, data_dir, "portfolio_id"),
        _MODEL_PORTFOLIO_KEYS,
    )


def _load_paired_estimates(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return comparison.pair_models(
        inputs.read_test_estimates(spark, data_dir),
        read_losses(spark, data_dir),
        keep=keep,
    )
