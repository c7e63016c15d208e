"""Calibrate predictions to expected losses with isotonic regression.

A model of the log-transformed loss predicts medians, which underestimate total claim cost by a factor that varies with
claim size. The calibration is the non-decreasing function of the prediction that minimizes squared error in dollars.

The fit is exact, with no binning. Tasks run the pool adjacent violators algorithm (PAVA) on sorted slices of the
predictions, leaving only the pools that cross slice boundaries to be merged. To find those, the driver collects a bounded
number of aggregates over *spans* of adjacent pools, and splits only the spans that may contain a merged pool's boundary.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from lossframe import runtime
from lossframe.functions.amounts import finite_or_null, is_finite, is_valid_amount
from lossframe.kernels import pooling
from lossframe.operators.joins import lookup_join
from lossframe.operators.ranking import with_row_numbers

STEP_SCHEMA = "step bigint, low double, high double, n bigint, amount double, next_low double, next_amount double"

_MAX_SLICE_POOLS = 1_000_000
_MAX_SPANS = 1_000_000


@dataclass(frozen=True)
class Calibration:
    """A fitted isotonic calibration.

    Each row of ``steps``, numbered from 1, maps predictions from ``low`` to ``high`` to a calibrated ``amount``.
    ``n`` is the number of settled claims in that range.
    """

    steps: DataFrame

    def apply(
        self, df: DataFrame, column: str = "pred", output_col: str = "expected_loss"
    ) -> DataFrame:
        """Add the calibrated amount, interpolating linearly between steps and clamping outside their range.

        The result is null for non-finite predictions, and for every row if there are no steps.
        """
        steps = runtime.checkpoint(self.steps)
        numbered = _with_step_numbers(
            df.withColumn("_pred", finite_or_null(column).cast("double")), steps
        )
        joined = lookup_join(
            numbered,
            steps.selectExpr("step AS _step", "struct(*) AS _at"),
            ["_step"],
            "left",
        )
        pred, step = col("_pred"), col("_at")
        increment = (step.next_amount - step.amount) * try_divide(
            pred - step.high, step.next_low - step.high
        )
        interpolated = when(
            pred > step.high, F.least(step.amount + increment, step.next_amount)
        )
        return joined.withColumn(output_col, coalesce(interpolated, step.amount)).drop(
            "_pred", "_step", "_at"
        )


def fit_calibration(
    scored: DataFrame, column: str = "pred", target: str = "loss"
) -> Calibration:
    """Fit a calibration on all rows with a finite prediction and a valid loss, preserving their total loss."""
    spark = scored.sparkSession
    by_prediction = scored.filter(is_valid_amount(target)).groupBy(
        col(column).cast("double").alias("low")
    )
    total = F.sum(col(target).cast("double")).alias("total")
    groups = runtime.checkpoint(by_prediction.agg(count("*").alias("n"), total))
    num_tasks = runtime.choose_task_count(
        spark,
        runtime.get_checkpoint_size(groups).rows / runtime.MAX_GROUP_ROWS.of(spark),
    )

    # Filter after the checkpoint; otherwise predicate pushdown re-evaluates the model for each reference to the prediction.
    groups = groups.filter(is_finite("low")).withColumn("high", col("low"))
    sorted_groups = groups.repartitionByRange(num_tasks, "low").sortWithinPartitions(
        "low"
    )
    run_pava = partial(pooling.pool_slices, max_pools=_MAX_SLICE_POOLS)
    pools = _merge_pools_across_slices(
        runtime.checkpoint(sorted_groups.mapInArrow(run_pava, pooling.POOLS_SCHEMA))
    )

    steps = with_row_numbers(pools, [], ["low"]).selectExpr(
        "place AS step", "low", "high", "n", "total / n AS amount"
    )
    next_steps = steps.selectExpr(
        "step - 1 AS step", "low AS next_low", "amount AS next_amount"
    )
    return Calibration(runtime.checkpoint(steps.join(next_steps, "step", "left")))


class _Span(NamedTuple):
    """Aggregate of pools ``first`` to ``last`` in one slice, whose means increase from ``least`` to ``most``."""

    slice: float
    first: int
    last: int
    low: float
    high: float
    n: int
    total: float
    least: float
    most: float


def _merge_pools_across_slices(pools: DataFrame) -> DataFrame:
    """Merge pools that violate monotonicity across slices, and return low, high, n and total for every final pool."""
    spans = _collect_spans(pools, "slice")
    while unresolved := set(_find_unresolved_spans(groups := _pool_spans(spans))):
        num_parts = max(
            runtime.MAX_GROUP_ROWS.of(pools.sparkSession) // len(unresolved), 2
        )
        part = expr(f"(place - first) * {num_parts} DIV (last - first + 1)")
        subspans = _collect_spans(
            _join_spans(pools, unresolved, "inner").withColumn("part", part),
            "slice",
            "first",
            "part",
        )
        spans = sorted({*spans, *subspans} - unresolved)

    merged_groups = [group for group in groups if len(group) > 1]
    unmerged_pools = _join_spans(
        pools, [span for group in merged_groups for span in group], "anti"
    ).drop("slice", "place")
    merged_rows = [
        (group[0].low, group[-1].high, *_sum_counts_and_totals(group))
        for group in merged_groups
    ]
    return unmerged_pools.union(
        runtime.create_local_df(
            pools.sparkSession, merged_rows, unmerged_pools.schema.toDDL()
        )
    )


def _pool_spans(spans: Sequence[_Span]) -> list[Sequence[_Span]]:
    """Group spans with PAVA, treating each span as a single weighted point."""
    starts = pooling.find_pool_starts(
        np.array([span.n for span in spans]), np.array([span.total for span in spans])
    )
    return [spans[start:stop] for start, stop in pairwise([*starts, len(spans)])]


def _find_unresolved_spans(groups: Sequence[Sequence[_Span]]) -> Iterator[_Span]:
    """Yield the spans that need splitting because only some of their pools may merge. If none do, the fit is optimal.

    An unmerged span keeps its pools, so their means must lie between those of its neighbours. A merged span belongs
    entirely to its group if all of its pool means lie on one side of the group mean.
    """
    mean_ranges = []
    for group in groups:
        n, total = _sum_counts_and_totals(group)
        mean_ranges.append(
            (total / n, total / n)
            if len(group) > 1
            else (group[0].least, group[0].most)
        )
        if len(group) > 1:
            yield from (span for span in group if span.least < total / n < span.most)
    for (left, right), ((_, left_max), (right_min, _)) in zip(
        pairwise(groups), pairwise(mean_ranges)
    ):
        if left_max > right_min:
            yield from (span for span in (left[-1], right[0]) if span.first < span.last)


def _sum_counts_and_totals(spans: Sequence[_Span]) -> tuple[int, float]:
    return sum(span.n for span in spans), sum(span.total for span in spans)


def _collect_spans(pools: DataFrame, *group_cols: str) -> list[_Span]:
    mean = col("total") / col("n")
    bounds = F.min("place"), F.max("place"), F.min("low"), F.max("high")
    spans = (
        pools.groupBy(*group_cols)
        .agg(*bounds, F.sum("n"), F.sum("total"), F.min(mean), F.max(mean))
        .drop(*group_cols[1:])
    )
    return sorted(
        _Span(*row)
        for row in runtime.collect_bounded(spans, _MAX_SPANS, "spans of pools")
    )


def _join_spans(pools: DataFrame, spans: Collection[_Span], how: str) -> DataFrame:
    spans_df = runtime.create_local_df(
        pools.sparkSession,
        [s[:3] for s in spans],
        "owner double, first bigint, last bigint",
    )
    return pools.join(
        broadcast(spans_df), expr("slice = owner AND place BETWEEN first AND last"), how
    )


def _with_step_numbers(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``_step``, the last step that starts at or below ``_pred``, defaulting to the first step.

    A small ``steps`` table is collected and binary-searched to avoid a shuffle.
    """
    if runtime.is_known_small(steps):
        lower_bounds = np.sort(steps.select("low").toArrow()["low"].to_numpy())

        @arrow_udf("bigint")
        def find_step_number(preds: pa.Array) -> pa.Array:
            values = preds.to_numpy(zero_copy_only=False)
            return pa.array(
                lower_bounds.searchsorted(values, "right").clip(1),
                mask=np.isnan(values),
            )

        return df.withColumn("_step", find_step_number("_pred"))
    df = runtime.checkpoint(df)
    distinct_preds = df.select("_pred", lit(0).alias("is_step")).dropna().distinct()
    preds_and_steps = distinct_preds.union(steps.select("low", lit(1)))
    ranked = with_row_numbers(
        preds_and_steps,
        [],
        ["_pred", desc("is_step")],
        {"steps_so_far": col("is_step")},
    )
    step_numbers = ranked.filter("is_step = 0").select(
        "_pred", greatest("steps_so_far", lit(1)).alias("_step")
    )
    return lookup_join(df, step_numbers, ["_pred"], "left")
