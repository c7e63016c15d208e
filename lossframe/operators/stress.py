"""Stress tests of reserve requirements under changes in the portfolio's claim severity mix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from lossframe import runtime
from lossframe.functions.amounts import percent, to_dollars
from lossframe.functions.bands import SEVERITIES, severity
from lossframe.functions.keyed import keyed_uniform
from lossframe.operators import risk
from lossframe.operators.simulation import (
    ErrorModel,
    simulate_totals,
    explode_trial_totals,
)

CURRENT_MIX = "current"

# Frequency multipliers by severity class for each mix, relative to the classes that are not listed.
MIXES = {
    CURRENT_MIX: {},
    "more_low": {"low": 2.0},
    "more_medium": {"medium": 2.0},
    "high_doubled": {"high": 2.0},
    "high_fivefold": {"high": 5.0},
    "storm": {"medium": 2.0, "high": 5.0},
}


def resample_to_mixes(
    claims: DataFrame,
    mixes: Mapping[str, Mapping[str, float]],
    seed: int,
    key: str = "id",
) -> DataFrame:
    """Resample the portfolio to each mix, preserving its expected size.

    Returns one row per copy of a claim, with the ``mixes`` it belongs to. Weights are stochastically rounded: a claim
    with weight 2.3 appears twice, plus a third time with 30% probability. All mixes use common random numbers, so
    they share as many claims as possible and differ by composition rather than by sampling noise.
    """
    classified = runtime.checkpoint(claims).withColumn(
        "severity", severity(to_dollars("pred_log"))
    )
    counts = dict(
        runtime.collect_bounded(
            classified.groupBy("severity").count(), len(SEVERITIES), "severity classes"
        )
    )
    uniform = keyed_uniform("mix", seed, key)

    copy_counts = {}
    for name, factors in mixes.items():
        mean_weight = sum(
            n * factors.get(label, 1.0) for label, n in counts.items()
        ) / max(sum(counts.values()), 1)
        weight = lit(1.0)
        for label, factor in factors.items():
            weight = when(col("severity") == label, factor).otherwise(weight)
        copy_counts[name] = floor(try_divide(weight, lit(mean_weight)) + uniform)

    max_copies = greatest(lit(0), *copy_counts.values())
    mix_names = array_compact(
        array(*[when(col("copy") <= n, name) for name, n in copy_counts.items()])
    )
    replicated = classified.filter(max_copies > 0).withColumn(
        "copy", explode(sequence(lit(1), max_copies))
    )
    return replicated.withColumn("mixes", mix_names)


def run_mix_stress_test(
    claims: DataFrame,
    errors: ErrorModel,
    mixes: Mapping[str, Mapping[str, float]] = MIXES,
    key: str = "id",
) -> DataFrame:
    """Return one row per mix with its composition, reserve metrics and percentage changes from the current mix.

    Copies that belong to the same set of mixes are simulated once as a group, and their totals are added to each mix.
    """
    resampled = runtime.checkpoint(
        resample_to_mixes(claims, {**mixes, CURRENT_MIX: {}}, errors.seed, key)
    )
    mix = explode("mixes").alias("mix")
    composition = (
        resampled.select(mix, "severity", "pred_log")
        .groupBy("mix")
        .agg(
            count("*").alias("n_claims"),
            *[
                percent(count_if(col("severity") == label), count("*")).alias(
                    f"{label}_pct"
                )
                for label in SEVERITIES
            ],
            F.sum(to_dollars("pred_log")).alias("point_estimate"),
        )
    )
    subtotals = simulate_totals(resampled, errors, ["mixes"], [key, "copy"]).select(
        mix, "totals"
    )
    totals = runtime.checkpoint(
        explode_trial_totals(subtotals)
        .groupBy("mix", "trial")
        .agg(F.sum("total").alias("total"))
    )
    plans = risk.reserve_plan(totals, composition, ["mix"])

    def pct_change(col_name: str) -> Column:
        current = F.max(when(col("mix") == CURRENT_MIX, col(col_name))).over(
            Window.partitionBy()
        )
        return percent(col(col_name) - current, current)

    changes = {
        "reserve_change_pct": pct_change("reserve"),
        "capital_change_pct": pct_change("regulatory_capital"),
    }
    reserve_metrics = plans.select(
        "mix", "reserve", "regulatory_capital", "stress_loss"
    )
    return composition.join(reserve_metrics, "mix").withColumns(changes)
