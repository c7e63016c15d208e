"""Monte Carlo simulation of claim losses from a model's residual distribution.

A claim's simulated loss is max(exp(pred_log + mu + sigma * z) - 1, 0), where z is standard normal. The operators
expect claims with a unique key and a ``pred_log`` column. Random draws depend only on the seed and the key, and are
identical across operators.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    posexplode,
    raise_error,
    sort_array,
    spark_partition_id,
    stddev_pop,
    struct,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lossframe import runtime
from lossframe.functions.amounts import to_dollars
from lossframe.functions.keyed import DEFAULT_SEED, keyed_hash
from lossframe.functions.statistics import adjusted_skewness, sorted_percentile
from lossframe.kernels import draws
from lossframe.operators.risk import INTERVAL_PERCENTILES

TRIALS = 10_000

_MIN_DRAWS_PER_TASK = 2_000_000
_MAX_DRAWS_PER_TASK = 2_000_000_000
_MAX_MERGED_AT_ONCE = 256

# A portfolio is split across tasks only if its size exceeds this fraction of the average claims per task.
_MAX_TASK_SHARE = 1 / 16

# Spark can only sort an array without boxing if its elements are non-nullable.
_TOTALS_TYPE = ArrayType(DoubleType(), containsNull=False)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErrorModel:
    """A normal error distribution on the log scale, with the trial count and seed used to sample it.

    Pass ``mu`` and ``sigma`` as columns to use a different distribution for each claim.
    """

    mu: float | Column
    sigma: float | Column
    trials: int = TRIALS
    seed: int = DEFAULT_SEED

    @classmethod
    def fit(
        cls, scored_df: DataFrame, trials: int = TRIALS, seed: int = DEFAULT_SEED
    ) -> ErrorModel:
        stats = fit_residual_model(scored_df).first()
        if stats.n == 0:
            _log.warning(
                "There are no settled claims to measure the model's error on; it is taken to be 0."
            )
            return cls(0.0, 0.0, trials, seed)
        return cls(stats.mu, stats.sigma, trials, seed)

    def inputs(self, key: Sequence[str]) -> list[Column]:
        """Return a claim's simulation inputs: its random stream ID and its log-loss mean and standard deviation."""
        pred_log = coalesce(
            "pred_log", raise_error("A claim without pred_log cannot be simulated.")
        )
        stream = keyed_hash("noise", self.seed, *key)
        return [
            stream.alias("stream"),
            (pred_log + self.mu).alias("center"),
            lit(self.sigma).alias("sigma"),
        ]


def fit_residual_model(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count (n), mean (mu), population stddev (sigma) and skewness of ln(1 + loss) - pred_log."""
    residuals = scored_df.select(
        *by, (log1p("loss") - col("pred_log")).alias("residual")
    )
    return residuals.groupBy(*by).agg(
        count("residual").alias("n"),
        avg("residual").alias("mu"),
        stddev_pop("residual").alias("sigma"),
        adjusted_skewness("residual").alias("log_skewness"),
    )


def expand_scenarios(
    claims: DataFrame, errors: ErrorModel, key: str = "id", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per claim and trial, with the ``keep`` columns, the key, trial and amount.

    The output has ``errors.trials`` times as many rows as ``claims``. :func:`simulate_totals` and
    :func:`simulate_intervals` avoid this expansion.
    """
    claims = runtime.checkpoint(claims)
    inputs = claims.select(struct(*keep, key).alias("claim"), *errors.inputs([key]))
    schema = (
        StructType([inputs.schema["claim"]])
        .add("trial", "long")
        .add("amount", "double")
    )
    return (
        inputs.repartition(_choose_num_partitions(claims, errors), "stream")
        .mapInArrow(partial(draws.scenario_rows, trials=errors.trials), schema)
        .select("claim.*", "trial", "amount")
    )


def simulate_totals(
    claims: DataFrame,
    errors: ErrorModel,
    by: Sequence[str] = (),
    key: Sequence[str] = ("id",),
    correlations: Sequence[float] = (0.0,),
) -> DataFrame:
    """Return n_claims and totals (an array with one total per trial) for each portfolio and error correlation.

    Each task sums its claims' draws into one array per portfolio. A small portfolio is simulated by a single task,
    so its array is never shuffled. Claims in large portfolios are range-partitioned evenly, and only their partial
    sums are shuffled: a few arrays per task, regardless of the number of portfolios. With many tasks, the partial
    sums are merged by two-level tree aggregation. Independent errors (correlation 0) give the thinnest tail.
    """
    if not all(0 <= correlation <= 1 for correlation in correlations):
        raise ValueError(f"Correlations must lie between 0 and 1: {correlations}.")
    group_key = struct(*by) if by else struct(lit(0).alias("_book"))
    claims = runtime.checkpoint(claims)
    inputs = claims.select(group_key.alias("group"), *errors.inputs(key))
    schema = (
        StructType([inputs.schema["group"]])
        .add("correlation", "double")
        .add("n_claims", "long")
    )
    schema.add("totals", _TOTALS_TYPE)
    sum_partition = partial(
        draws.partial_totals,
        schema=to_arrow_schema(schema),
        trials=errors.trials,
        correlations=correlations,
        shared_stream=errors.seed,
    )
    num_partitions = _choose_num_partitions(claims, errors)

    def compute_partials(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.sortWithinPartitions("group", "stream").mapInArrow(
            sum_partition, schema
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        if num_partitions > _MAX_MERGED_AT_ONCE:
            salted = partials.withColumn(
                "lane", spark_partition_id() % math.isqrt(num_partitions)
            )
            partials = salted.groupBy("group", "correlation", "lane").applyInArrow(
                draws.merged_totals, schema
            )
        return partials.groupBy("group", "correlation").applyInArrow(
            draws.merged_totals, schema
        )

    if num_partitions == 1:
        totals = compute_partials(inputs.repartition(1))
    elif not by:
        totals = merge_partials(
            compute_partials(inputs.repartition(num_partitions, "group", "stream"))
        )
    else:
        is_large = (
            col("count")
            > _MAX_TASK_SHARE
            * runtime.get_checkpoint_size(claims).rows
            / num_partitions
        )
        large_groups = runtime.checkpoint(
            inputs.groupBy("group").count().where(is_large).select("group")
        )
        small_inputs, large_inputs = (
            inputs.join(broadcast(large_groups), "group", how)
            for how in ("anti", "semi")
        )
        totals = compute_partials(small_inputs.repartition(num_partitions, "group"))
        if runtime.get_checkpoint_size(large_groups).rows:
            totals = totals.union(
                merge_partials(
                    compute_partials(
                        large_inputs.repartitionByRange(
                            num_partitions, "group", "stream"
                        )
                    )
                )
            )
    return totals.select("group.*", "correlation", "n_claims", "totals").drop("_book")


def explode_trial_totals(simulated_df: DataFrame) -> DataFrame:
    """Explode the totals array into one row per trial, numbered from 1, as expected by the risk operators."""
    exploded = simulated_df.select(
        "*", posexplode("totals").alias("trial", "total")
    ).drop("totals")
    return exploded.withColumn("trial", col("trial") + 1)


def summarize_totals(
    simulated_df: DataFrame, percentiles: Sequence[float]
) -> DataFrame:
    """Replace the totals array with mean_total and the requested percentiles, without a shuffle."""
    mean = expr(
        "aggregate(totals, 0D, (so_far, total) -> so_far + total) / size(totals) AS mean_total"
    )
    sorted_totals = simulated_df.withColumn("totals", sort_array("totals"))
    return sorted_totals.select(
        "*", mean, *[sorted_percentile("totals", pct) for pct in percentiles]
    ).drop("totals")


def simulate_intervals(
    claims: DataFrame,
    errors: ErrorModel,
    key: str = "id",
    bounds: Sequence[float] = INTERVAL_PERCENTILES,
) -> DataFrame:
    """Add ci_low and ci_high, the ``bounds`` percentiles of each claim's simulated losses."""
    trials = errors.trials

    @arrow_udf(ArrayType(DoubleType()))
    def loss_percentiles(
        streams: pa.Array, centers: pa.Array, sigmas: pa.Array
    ) -> pa.Array:
        return draws.loss_percentiles(streams, centers, sigmas, trials, bounds)

    interval = loss_percentiles(*errors.inputs([key]))
    claims = runtime.checkpoint(claims)
    partitioned_df = claims.repartition(_choose_num_partitions(claims, errors), key)
    return partitioned_df.withColumns({"ci_low": interval[0], "ci_high": interval[1]})


def compute_normal_intervals(
    claims: DataFrame,
    errors: ErrorModel,
    bounds: Sequence[float] = INTERVAL_PERCENTILES,
) -> DataFrame:
    """Add closed-form ci_low and ci_high, which :func:`simulate_intervals` converges to as the trial count grows."""
    low, high = (
        errors.mu + NormalDist().inv_cdf(pct / 100) * errors.sigma for pct in bounds
    )
    offsets = {"ci_low": low, "ci_high": high}
    return claims.withColumns(
        {
            name: greatest(to_dollars(col("pred_log") + offset), lit(0.0))
            for name, offset in offsets.items()
        }
    )


def _choose_num_partitions(claims: DataFrame, errors: ErrorModel) -> int:
    """Choose the partition count from the number of draws; sizing by bytes, Spark would use a single task."""
    n_draws = runtime.get_checkpoint_size(claims).rows * errors.trials
    parallelism = runtime.choose_task_count(
        claims.sparkSession, useful=n_draws / _MIN_DRAWS_PER_TASK
    )
    return max(parallelism, math.ceil(n_draws / _MAX_DRAWS_PER_TASK))
