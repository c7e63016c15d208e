"""Poisson bootstrap confidence intervals for one model's gain over another.

Each resample gives every claim a Poisson(1) weight, which closely approximates sampling with replacement beyond a few
dozen claims. Weights are derived from the seed and the claim's key, so all resamples are aggregated in one pass, the
weights do not depend on partitioning or task retries, and only one row of partial sums per task and resample is
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, percentile, sqrt, when
from pyspark.sql.types import LongType, StructField, StructType

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED, keyed_hash
from lossframe.kernels import resampling
from lossframe.operators.comparison import compare_models

RESAMPLES = 4_000
CONFIDENCE = 95

_MAX_RESAMPLES = 100_000
_MIN_WEIGHTS_PER_TASK = 20_000_000

# A variance below this fraction of the mean square is treated as floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def compute_bootstrap_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    resamples: int = RESAMPLES,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the row count ``n`` and the sum of each of ``values`` per ``resample``.

    The key must be unique and ``values`` must be non-null. Empty resamples are omitted.
    """
    if not 1 <= resamples <= _MAX_RESAMPLES:
        raise ValueError(
            f"resamples must lie between 1 and {_MAX_RESAMPLES}, not at {resamples}."
        )
    value_cols = [
        value.cast("double").alias(name)
        for name, value in {"n": lit(1), **values}.items()
    ]
    keyed_df = df.select(keyed_hash("resample", seed, key).alias("stream"), *value_cols)
    if runtime.is_known_small(df):
        max_useful_tasks = (
            runtime.get_checkpoint_size(df).rows * resamples / _MIN_WEIGHTS_PER_TASK
        )
        keyed_df = keyed_df.repartition(
            runtime.choose_task_count(df.sparkSession, max_useful_tasks), "stream"
        )
    schema = StructType([StructField("resample", LongType()), *keyed_df.schema[1:]])
    partial_sums = keyed_df.mapInArrow(
        partial(resampling.partial_sums, resamples=resamples), schema.toNullable()
    )
    return (
        partial_sums.groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in keyed_df.columns[1:]])
        .filter("n > 0")
    )


def compute_bootstrap_gains(
    paired_df: DataFrame,
    resamples: int = RESAMPLES,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the candidate's gain in mae, rmse and r2 per ``resample`` of :func:`comparison.pair_models` output."""
    baseline_residual, candidate_residual = (
        col("loss") - col(model) for model in ("baseline", "candidate")
    )
    shifted_loss = col("loss") - paired_df.agg(F.min("loss")).scalar()
    values = {
        "closer_by": F.abs(baseline_residual) - F.abs(candidate_residual),
        "baseline": baseline_residual * baseline_residual,
        "candidate": candidate_residual * candidate_residual,
        "loss": shifted_loss,
        "loss_squared": shifted_loss * shifted_loss,
    }
    means = {name: col(name) / col("n") for name in values}
    variance = means["loss_squared"] - means["loss"] * means["loss"]
    is_perfect_fit = {
        model: (means[model] == 0).cast("double") for model in ("baseline", "candidate")
    }
    r2_gain = when(
        variance > _ZERO_VARIANCE_TOLERANCE * means["loss_squared"],
        (means["baseline"] - means["candidate"]) / variance,
    )
    return compute_bootstrap_sums(paired_df, values, resamples, key, seed).select(
        "resample",
        means["closer_by"].alias("mae"),
        (sqrt(means["baseline"]) - sqrt(means["candidate"])).alias("rmse"),
        r2_gain.otherwise(
            is_perfect_fit["candidate"] - is_perfect_fit["baseline"]
        ).alias("r2"),
    )


def compute_gain_intervals(
    paired_df: DataFrame,
    confidence: float = CONFIDENCE,
    resamples: int = RESAMPLES,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return n, the candidate's gain, its percentile confidence interval and a verdict for mae, rmse and r2.

    The verdict is 'better' if the whole interval is above 0, 'worse' if it is below 0, and 'undecided' otherwise.
    Empty input produces no rows.
    """
    if not 0 < confidence < 100:
        raise ValueError(f"confidence must lie between 0 and 100, not at {confidence}.")
    paired_df = runtime.checkpoint(paired_df)
    tail_prob = (100 - confidence) / 200
    gains = compute_bootstrap_gains(paired_df, resamples, key, seed).unpivot(
        "resample", None, "metric", "gain"
    )
    ci_bounds = percentile("gain", tail_prob).alias("ci_low"), percentile(
        "gain", 1 - tail_prob
    ).alias("ci_high")
    verdict = when(nanvl("ci_low", lit(0.0)) > 0, "better").when(
        col("ci_high") < 0, "worse"
    )
    n = lit(runtime.get_checkpoint_size(paired_df).rows).cast("long").alias("n")
    intervals = (
        gains.groupBy("metric")
        .agg(*ci_bounds)
        .join(compare_models(paired_df), "metric")
    )
    return intervals.select(
        "metric",
        n,
        "gain",
        "ci_low",
        "ci_high",
        verdict.otherwise("undecided").alias("verdict"),
    )
