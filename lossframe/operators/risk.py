"""Portfolio risk measures computed from claim loss scenarios.

*Scenarios* have one row per claim and trial, with the claim's loss as ``amount``. *Totals* have one row per
portfolio and ``trial``, with its ``total``. Both can be supplied externally or generated by :mod:`.simulation`.
``by`` lists the columns that identify a portfolio. Totals are scanned more than once, so checkpoint them first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    rank,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lossframe import runtime
from lossframe.functions.amounts import percent
from lossframe.functions.statistics import percentile_name
from lossframe.operators.groups import apply_by_group_size
from lossframe.operators.histograms import histogram
from lossframe.operators.joins import lookup_join, null_safe_join, with_group_stats
from lossframe.operators.quantiles import (
    describe,
    describe_large_groups,
    describe_small_groups,
    with_percentiles,
)
from lossframe.operators.ranking import with_row_numbers

CONFIDENCE_LEVELS = (75, 90, 95, 99)
RESERVE_LEVEL = 95
CAPITAL_LEVEL = 99

_MIN_SCENARIOS_PER_TASK = 50_000
_MAX_SCENARIOS_PER_TASK = 500_000

# Maps each planning scenario to a percentile of the total loss.
SCENARIOS = {
    "Best Case": 10,
    "Optimistic": 25,
    "Expected": 50,
    "Conservative": 75,
    "Stressed": 90,
    "Severe": 95,
    "Catastrophic": 99,
}
PROFILE_LEVELS = tuple(sorted({*CONFIDENCE_LEVELS, *SCENARIOS.values()}))

# Percentile bounds of a claim's prediction interval, and the coverage range (in percent) considered calibrated.
INTERVAL_PERCENTILES = (5, 95)
CALIBRATED_COVERAGE_RANGE = (85, 95)


def clean_scenarios(
    raw_scenarios: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace null and negative amounts with 0, then deduplicate the scenarios.

    Each ``partition_cols`` group must fit in a single task. When these columns are given, duplicates are found by
    sorting each group, so a later window with the same partitioning needs no additional shuffle or sort.
    """
    clipped = raw_scenarios.withColumn("amount", greatest("amount", lit(0)))
    if not partition_cols:
        return clipped.distinct()
    window = Window.partitionBy(*partition_cols).orderBy(
        *[name for name in raw_scenarios.columns if name not in partition_cols]
    )
    is_first_occurrence = row_number().over(window) == rank().over(window)
    return (
        clipped.withColumn("_first_copy", is_first_occurrence)
        .filter("_first_copy")
        .drop("_first_copy")
    )


def clean_scenarios_with_totals(
    raw_scenarios: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`clean_scenarios` and add trial_total, the portfolio's loss in that trial. Expects integer amounts.

    Deduplication and the per-trial sum share one shuffle. Only trials too large for a single task fall back to a
    join with their totals.
    """
    # Put trial first because Spark sorts fastest when the leading column has high cardinality.
    trial_keys = ["trial", *by]
    total = F.sum("amount")
    return apply_by_group_size(
        raw_scenarios,
        trial_keys,
        lambda small: clean_scenarios(small, trial_keys).withColumn(
            "trial_total", total.over(Window.partitionBy(*trial_keys))
        ),
        lambda large: with_group_stats(
            runtime.checkpoint(clean_scenarios(large)), trial_keys, trial_total=total
        ),
    )


def compute_trial_totals(scenarios: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return scenarios.groupBy(*by, "trial").agg(
        count("*").alias("n_claims"), F.sum("amount").alias("total")
    )


def compute_portfolio_totals(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the predicted and actual losses for each portfolio.

    A prediction made on the log scale is a median, not a mean, so the point estimate is biased low by a factor
    of about exp(mu + sigma ** 2 / 2). Part of every buffer above the estimate compensates for this bias.
    """
    totals = scored_df.groupBy(*by).agg(
        count("*").alias("n_claims"),
        F.sum("estimate").alias("point_estimate"),
        F.sum("loss").alias("actual_total"),
    )
    return totals.withColumn(
        "actual_to_estimate", try_divide("actual_total", "point_estimate")
    )


def compute_point_estimates(
    portfolio_claims: DataFrame,
    estimates: DataFrame,
    by: Sequence[str],
    key: str = "id",
) -> DataFrame:
    """Sum the estimates (one per claim) over each portfolio's distinct claims, and count the claims without one."""
    return (
        portfolio_claims.select(*by, key)
        .distinct()
        .join(estimates.select(key, "estimate"), key, "left")
        .groupBy(*by)
        .agg(
            coalesce(F.sum("estimate"), lit(0.0)).alias("point_estimate"),
            count_if(isnull("estimate")).alias("n_unpriced"),
        )
    )


@dataclass(frozen=True)
class RiskProfile:
    """Per-portfolio statistics used to derive the loss summary, tail risk, reserve plan and scenario table.

    ``figures`` has one row per portfolio. The module-level functions with the same names as these methods rank the
    totals on every call; a checkpointed profile (see :meth:`stored`) ranks them only once.
    """

    figures: DataFrame
    by: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        totals: DataFrame,
        by: Sequence[str] = (),
        levels: Sequence[float] = PROFILE_LEVELS,
    ) -> RiskProfile:
        """Compute summary statistics of the totals, plus the percentile, tail count and tail mean at each level."""
        total = col("total")
        aggregations = {
            "n": count("*"),
            "mean": avg(total),
            "std_population": stddev_pop(total),
            "minimum": F.min(total),
            "maximum": F.max(total),
        }
        for level in levels:
            aggregations[percentile_name(level)] = F.max(_at(level))
            aggregations[_tail_column_name("n", level)] = count_if(total >= _at(level))
            aggregations[_tail_column_name("mean", level)] = _tail_mean(level)
        grouped = with_percentiles(totals, "total", by, levels).groupBy(*by)
        return cls(
            grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()]), by
        )

    def stored(self) -> RiskProfile:
        return RiskProfile(runtime.checkpoint(self.figures), self.by)

    def loss_summary(self) -> DataFrame:
        return self.figures.selectExpr(
            *self.by,
            "n AS n_trials",
            "mean AS mean_total",
            "p50 AS median_total",
            "std_population AS std_total",
            "minimum AS min_total",
            "maximum AS max_total",
            "maximum - minimum AS total_range",
        )

    def tail_value_at_risk(
        self, levels: Sequence[float] = CONFIDENCE_LEVELS
    ) -> DataFrame:
        rows = [
            struct(
                lit(level).alias("confidence"),
                _at(level).alias("value_at_risk"),
                col(_tail_column_name("n", level)).alias("n_tail"),
                col(_tail_column_name("mean", level)).alias("tail_var"),
            )
            for level in levels
        ]
        return self.figures.select(*self.by, inline(array(*rows))).filter("n_tail > 0")

    def reserve_plan(self, estimates: DataFrame) -> DataFrame:
        reserve = _at(RESERVE_LEVEL)
        capital = _at(CAPITAL_LEVEL)
        return null_safe_join(
            self.figures, estimates.select(*self.by, "point_estimate"), self.by
        ).select(
            *self.by,
            "point_estimate",
            reserve.alias("reserve"),
            (reserve - col("point_estimate")).alias("risk_margin"),
            capital.alias("regulatory_capital"),
            col(_tail_column_name("mean", CAPITAL_LEVEL)).alias("stress_loss"),
            (capital - reserve).alias("extra_capital"),
            reserve.alias("reinsurance_trigger"),
            col(_tail_column_name("mean", RESERVE_LEVEL)).alias("loss_if_triggered"),
        )

    def scenario_table(
        self, claim_counts: DataFrame, scenarios: Mapping[str, int] = SCENARIOS
    ) -> DataFrame:
        rows = [
            struct(
                lit(name).alias("scenario"),
                lit(pct).alias("pct"),
                _at(pct).alias("total_loss"),
            )
            for name, pct in scenarios.items()
        ]
        return (
            null_safe_join(
                self.figures, claim_counts.select(*self.by, "n_claims"), self.by
            )
            .select(*self.by, "p50", "n_claims", inline(array(*rows)))
            .withColumn("vs_expected", col("total_loss") - _at(50))
            .withColumn("per_claim", try_divide("total_loss", "n_claims"))
            .drop("p50", "n_claims")
        )


def loss_summary(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return RiskProfile(describe(totals, "total", by, [50]), by).loss_summary()


def value_at_risk(
    totals: DataFrame,
    by: Sequence[str] = (),
    levels: Sequence[float] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Return the Value at Risk per confidence level (in percent): the total loss not exceeded at that confidence."""
    rows = [
        struct(lit(level).alias("confidence"), _at(level).alias("value_at_risk"))
        for level in levels
    ]
    return (
        describe(totals, "total", by, levels)
        .filter("n > 0")
        .select(*by, inline(array(*rows)))
    )


def tail_value_at_risk(
    totals: DataFrame,
    by: Sequence[str] = (),
    levels: Sequence[float] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Return :func:`value_at_risk` with the count (n_tail) and mean (tail_var) of the totals at or above it."""
    return RiskProfile.of(totals, by, levels).tail_value_at_risk(levels)


def allocate_tail_risk(
    scenarios: DataFrame,
    by: Sequence[str],
    key: str = "id",
    levels: Sequence[float] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Allocate each portfolio's tail_var to its claims, per confidence level. ``scenarios`` is scanned twice.

    A claim's tail_contribution is its mean loss over the n_tail trials at or above the Value at Risk. Its capital is
    that contribution minus its mean_amount over all trials. Trials with no row for the claim count as 0.

    The join with the trial totals is skipped if ``scenarios`` comes from :func:`clean_scenarios_with_totals`.
    """
    totals = runtime.checkpoint(
        compute_trial_totals(scenarios, by)
        .drop("n_claims")
        .withColumnRenamed("total", "trial_total")
    )
    if "trial_total" not in scenarios.columns:
        scenarios = lookup_join(scenarios, totals, [*by, "trial"], "left")

    def tail_sums(value: Column) -> Column:
        return array(
            *[
                F.sum(when(col("trial_total") >= _at(level), value).otherwise(0))
                for level in levels
            ]
        )

    portfolio_stats = runtime.checkpoint(
        with_percentiles(totals, "trial_total", by, levels)
        .groupBy(*by)
        .agg(
            *[F.max(_at(level)).alias(percentile_name(level)) for level in levels],
            count("*").alias("n_trials"),
            tail_sums(lit(1)).alias("n_tail"),
            tail_sums(col("trial_total")).alias("tail_total"),
        )
    )
    claim_totals = (
        lookup_join(scenarios, portfolio_stats, by, "left")
        .groupBy(*by, key)
        .agg(
            F.sum("amount").alias("amount"),
            tail_sums(col("amount")).alias("tail_amount"),
        )
    )
    per_level = arrays_zip("confidence", "n_tail", "tail_total", "tail_amount")
    joined = lookup_join(claim_totals, portfolio_stats, by, "left").withColumn(
        "confidence", lit(list(levels))
    )
    mean = col("amount") / col("n_trials")
    contribution = col("tail_amount") / col("n_tail")
    return joined.select(*by, key, "amount", "n_trials", inline(per_level)).select(
        *by,
        key,
        "confidence",
        "n_tail",
        mean.alias("mean_amount"),
        contribution.alias("tail_contribution"),
        (contribution - mean).alias("capital"),
        percent("tail_amount", "tail_total").alias("share_pct"),
    )


def capital_buffers(
    var_df: DataFrame, estimates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each portfolio's point_estimate and add the buffer: the Value at Risk minus that estimate."""
    buffer = col("value_at_risk") - col("point_estimate")
    columns = {"buffer": buffer, "buffer_pct": percent(buffer, "point_estimate")}
    return null_safe_join(var_df, estimates, by).withColumns(columns)


def reserve_plan(
    totals: DataFrame, estimates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the reserve and reinsurance trigger at 95% confidence, and regulatory capital at 99%."""
    return RiskProfile.of(totals, by, [RESERVE_LEVEL, CAPITAL_LEVEL]).reserve_plan(
        estimates
    )


def price_reinsurance_layer(
    totals: DataFrame,
    by: Sequence[str] = (),
    attach_at: float = RESERVE_LEVEL,
    exhaust_at: float = CAPITAL_LEVEL,
) -> DataFrame:
    """Compute the expected payout above the ``attach_at`` percentile, both unlimited and capped at ``exhaust_at``.

    No premium loading is applied.
    """
    excess = greatest(col("total") - _at(attach_at), lit(0.0))
    return (
        with_percentiles(totals, "total", by, [attach_at, exhaust_at])
        .groupBy(*by)
        .agg(
            F.max(_at(attach_at)).alias("attachment"),
            F.max(_at(exhaust_at)).alias("exhaustion"),
            count_if(excess > 0).alias("n_triggered"),
            avg(excess).alias("expected_excess"),
            avg(least(excess, _at(exhaust_at) - _at(attach_at))).alias(
                "expected_ceded"
            ),
        )
    )


def scenario_table(
    totals: DataFrame,
    claim_counts: DataFrame,
    by: Sequence[str] = (),
    scenarios: Mapping[str, int] = SCENARIOS,
) -> DataFrame:
    """Return each scenario's total, difference from the median and loss per claim. ``claim_counts`` gives n_claims."""
    stats = describe(totals, "total", by, sorted({50, *scenarios.values()}))
    return RiskProfile(stats, by).scenario_table(claim_counts, scenarios)


def compute_exceedance_curve(
    totals: DataFrame, by: Sequence[str] = (), tail_pct: float = 5
) -> DataFrame:
    """Compute each trial's exceedance probability (the share of trials ranked above it) and flag the tail trials."""
    n_ranked_above = col("group_size") - col("place")
    return with_row_numbers(totals, by, ["total", "trial"]).select(
        *by,
        "trial",
        "total",
        "place",
        (n_ranked_above / col("group_size")).alias("exceedance_probability"),
        (100 * n_ranked_above <= tail_pct * col("group_size")).alias("in_tail"),
    )


def convergence(
    totals: DataFrame, by: Sequence[str] = (), z: float = 1.96, std_every: int = 50
) -> DataFrame:
    """Compute the running mean of the totals with a confidence band of ``z`` standard errors.

    The running standard deviation is reported every ``std_every`` trials.
    """
    # Subtract the first total to avoid catastrophic cancellation in the variance when totals are large.
    delta = (col("total") - col("_first")).cast("double")
    with_stats = with_group_stats(
        totals, by, _first=min_by("total", "trial"), _std=stddev_pop("total")
    )
    running_sums = with_row_numbers(
        with_stats, by, ["trial"], running={"_sum": delta, "_squares": delta * delta}
    )

    n = col("place")
    mean_delta = col("_sum") / n
    mean = col("_first") + mean_delta
    margin = z * col("_std") / sqrt(n)
    running_std = sqrt(
        greatest(col("_squares") / n - mean_delta * mean_delta, lit(0.0))
    )
    return running_sums.select(
        *by,
        "trial",
        n.alias("n_so_far"),
        mean.alias("running_mean"),
        (mean - margin).alias("band_low"),
        (mean + margin).alias("band_high"),
        when((n - 1) % std_every == 0, running_std).alias("running_std"),
    )


def compute_loss_density(
    totals: DataFrame, by: Sequence[str] = (), bins: int = 80
) -> DataFrame:
    return histogram(totals, "total", bins, by, density=True)


def claim_intervals(
    raw_scenarios: DataFrame,
    claim: Sequence[str] = ("id",),
    bounds: Sequence[float] = INTERVAL_PERCENTILES,
) -> DataFrame:
    """Clean the scenarios and return each claim's n_trials and two percentiles of its amounts, ci_low and ci_high."""
    # Partition by row count: scenarios compress so well in a shuffle that Spark's size-based partitioning would
    # leave a single task sorting millions of rows.
    n_rows = raw_scenarios.count()
    parallelism = runtime.choose_task_count(
        raw_scenarios.sparkSession, useful=n_rows / _MIN_SCENARIOS_PER_TASK
    )
    num_partitions = max(parallelism, math.ceil(n_rows / _MAX_SCENARIOS_PER_TASK))
    stats = apply_by_group_size(
        raw_scenarios,
        claim,
        # For claims with few rows, deduplication and sorting share one shuffle.
        lambda small: describe_small_groups(
            clean_scenarios(small.repartition(num_partitions, *claim)),
            "amount",
            claim,
            bounds,
        ),
        lambda large: describe_large_groups(
            runtime.checkpoint(clean_scenarios(large)), "amount", claim, bounds
        ),
    )
    low, high = bounds
    return stats.select(
        *claim,
        col("n").alias("n_trials"),
        _at(low).alias("ci_low"),
        _at(high).alias("ci_high"),
    )


def assess_intervals(intervals: DataFrame) -> DataFrame:
    """Add ci_width, relative_width (ci_width / estimate) and covered (whether the loss is within the interval)."""
    width = col("ci_high") - col("ci_low")
    return intervals.withColumns(
        {
            "ci_width": width,
            "relative_width": try_divide(width, "estimate"),
            "covered": _is_covered(),
        }
    )


def compute_interval_coverage(
    intervals: DataFrame,
    by: Sequence[str] = (),
    calibrated: Sequence[int] = CALIBRATED_COVERAGE_RANGE,
) -> DataFrame:
    """Compute the share of non-null losses within their interval, and whether it is in the ``calibrated`` range."""
    counts = (
        intervals.filter("loss IS NOT NULL")
        .groupBy(*by)
        .agg(count("*").alias("n_claims"), count_if(_is_covered()).alias("n_covered"))
    )
    coverage = percent("n_covered", "n_claims")
    return counts.withColumns(
        {"coverage_pct": coverage, "calibrated": coverage.between(*calibrated)}
    )


def _at(level: float) -> Column:
    return col(percentile_name(level))


def _tail_column_name(statistic: str, level: float) -> str:
    return f"tail_{statistic}_{percentile_name(level)}"


def _tail_mean(level: float) -> Column:
    """Compute the tail mean as Value at Risk plus mean excess, so rounding errors cannot put it below that value."""
    return F.max(_at(level)) + avg(
        when(col("total") >= _at(level), col("total") - _at(level))
    )


def _is_covered() -> Column:
    return col("loss").between(col("ci_low"), col("ci_high"))
