"""Portfolio risk jobs based on simulated claim outcomes from an external actuarial model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount
from lossframe.operators import risk
from lossframe.plans import inputs
from lossframe.sources.tables import read_losses, read_table

_PORTFOLIO_KEY = ["portfolio_id"]


def trial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total loss per portfolio and trial."""
    return risk.compute_trial_totals(
        risk.clean_scenarios(_read_draws(spark, data_dir)), _PORTFOLIO_KEY
    )


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation and range of each portfolio's loss across trials."""
    return risk.loss_summary(_checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY)


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's Value at Risk and tail Value at Risk at four confidence levels."""
    return risk.tail_value_at_risk(
        _checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY
    )


def tail_risk_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each portfolio's tail Value at Risk to its claims, to show which ones drive the capital requirement."""
    scenarios = runtime.checkpoint(
        risk.clean_scenarios_with_totals(_read_draws(spark, data_dir), _PORTFOLIO_KEY)
    )
    return risk.allocate_tail_risk(scenarios, _PORTFOLIO_KEY)


def capital_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capital each portfolio needs above its point estimate at four confidence levels."""
    var_df = risk.value_at_risk(
        _checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY
    )
    buffers = risk.capital_buffers(
        var_df, _compute_point_estimates(spark, data_dir), _PORTFOLIO_KEY
    )
    return buffers.select(
        *_PORTFOLIO_KEY,
        "confidence",
        "point_estimate",
        "n_unpriced",
        "value_at_risk",
        "buffer",
        "buffer_pct",
    )


def reserve_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's reserve, risk margin, regulatory capital and reinsurance trigger."""
    return risk.reserve_plan(
        _checkpoint_trial_totals(spark, data_dir),
        _compute_point_estimates(spark, data_dir),
        _PORTFOLIO_KEY,
    )


def reinsurance_layer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected cost of a reinsurance layer from each portfolio's reserve up to its regulatory capital."""
    return risk.price_reinsurance_layer(
        _checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY
    )


def scenario_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build seven planning scenarios per portfolio, from best case to catastrophic."""
    claim_counts = (
        _read_draws(spark, data_dir)
        .groupBy(*_PORTFOLIO_KEY)
        .agg(count_distinct("id").alias("n_claims"))
    )
    return risk.scenario_table(
        _checkpoint_trial_totals(spark, data_dir), claim_counts, _PORTFOLIO_KEY
    )


def exceedance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's loss exceedance probability curve."""
    return risk.compute_exceedance_curve(
        _checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY
    )


def trial_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute convergence diagnostics per portfolio: running mean, its 95% band and running standard deviation."""
    return risk.convergence(_checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY)


def total_loss_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80-bin density histogram of each portfolio's total loss."""
    return risk.compute_loss_density(
        _checkpoint_trial_totals(spark, data_dir), _PORTFOLIO_KEY
    )


def claim_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each simulated claim's 90% interval, its width and whether it covers the settled loss."""
    estimates = inputs.get_candidate_estimates(
        read_table(spark, data_dir, "claim_estimates")
    )
    intervals = risk.assess_intervals(
        _compute_claim_intervals(spark, data_dir).join(estimates, "id", "left")
    )
    interval_cols = ["n_trials", "ci_low", "ci_high", "ci_width"]
    return intervals.select(
        *_PORTFOLIO_KEY,
        "id",
        *interval_cols,
        "estimate",
        "relative_width",
        "loss",
        "covered",
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each portfolio's 90% intervals cover about 90% of the settled losses."""
    return risk.compute_interval_coverage(
        _compute_claim_intervals(spark, data_dir), _PORTFOLIO_KEY
    )


def _read_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenario_draws")


def _checkpoint_trial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runtime.checkpoint(trial_totals(spark, data_dir).drop("n_claims"))


def _compute_point_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = inputs.get_candidate_estimates(
        read_table(spark, data_dir, "claim_estimates")
    )
    return risk.compute_point_estimates(
        _read_draws(spark, data_dir), estimates, _PORTFOLIO_KEY
    )


def _compute_claim_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    losses = read_losses(spark, data_dir).filter(is_valid_amount("loss"))
    return risk.claim_intervals(
        _read_draws(spark, data_dir), [*_PORTFOLIO_KEY, "id"]
    ).join(losses, "id", "left")
