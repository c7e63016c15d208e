"""Backtest reserves: check whether reserves based only on prior-period errors would have covered actual losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
)

from lossframe import runtime
from lossframe.functions.amounts import percent
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.functions.statistics import percentile_name
from lossframe.operators import risk, simulation
from lossframe.operators.joins import lookup_join, null_safe_join
from lossframe.operators.simulation import TRIALS, ErrorModel


def fit_prior_period_errors(scored_df: DataFrame, period: str) -> DataFrame:
    """For each period after the first, return mu and sigma of the log residuals pooled over all prior periods."""
    period_window = Window.orderBy(period)

    def prior_weighted_mean(value: Column) -> Column:
        prior_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.sum(col("n") * value).over(prior_window) / F.sum("n").over(
            prior_window
        )

    # One row per period. Center on the first period's mean so a small variance is not lost to cancellation.
    period_stats = simulation.fit_residual_model(scored_df, [period]).withColumn(
        "anchor", first("mu").over(period_window)
    )
    centered_mu = col("mu") - col("anchor")
    variance = (
        prior_weighted_mean(col("sigma") ** 2 + centered_mu**2)
        - prior_weighted_mean(centered_mu) ** 2
    )
    mu = col("anchor") + prior_weighted_mean(centered_mu)
    sigma = sqrt(greatest(variance, lit(0.0)))
    return period_stats.select(period, mu.alias("mu"), sigma.alias("sigma")).filter(
        "mu IS NOT NULL"
    )


def backtest_reserves(
    scored_df: DataFrame,
    by: Sequence[str],
    period: str,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the reserve and capital per portfolio and period, and flag whether actual losses breached them.

    Both are simulated using :func:`fit_prior_period_errors`. ``scored_df`` must have one row per id, with its
    estimate and loss.
    """
    keys = [*by, period]
    scored_df = runtime.checkpoint(scored_df.withColumn("pred_log", log1p("estimate")))
    claims = runtime.checkpoint(
        lookup_join(scored_df, fit_prior_period_errors(scored_df, period), [period])
    )
    simulated_df = simulation.simulate_totals(
        claims, ErrorModel(col("mu"), col("sigma"), trials, seed), keys
    )
    levels = {"reserve": risk.RESERVE_LEVEL, "regulatory_capital": risk.CAPITAL_LEVEL}
    reserves_df = simulation.summarize_totals(
        simulated_df, list(levels.values())
    ).select(
        *keys,
        *[col(percentile_name(level)).alias(name) for name, level in levels.items()],
    )
    actuals_df = risk.compute_portfolio_totals(claims, [*keys, "mu", "sigma"]).drop(
        "actual_to_estimate"
    )
    breach_flags = {
        "reserve_breached": _exceeds("reserve"),
        "capital_breached": _exceeds("regulatory_capital"),
    }
    return null_safe_join(actuals_df, reserves_df, keys).withColumns(breach_flags)


def summarize_breaches(backtest_df: DataFrame) -> DataFrame:
    """Return one row counting how many of the n results exceeded the point estimate, the reserve and the capital."""

    def breach_stats(threshold_col: str) -> Column:
        n_exceeded = count_if(_exceeds(threshold_col))
        return struct(
            n_exceeded.alias("n_exceeded"),
            percent(n_exceeded, count("*")).alias("exceeded_pct"),
        ).alias(threshold_col)

    return backtest_df.agg(
        count("*").alias("n"),
        *map(breach_stats, ("point_estimate", "reserve", "regulatory_capital")),
    )


def _exceeds(threshold_col: str) -> Column:
    return col("actual_total") > col(threshold_col)
