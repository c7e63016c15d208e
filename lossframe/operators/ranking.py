"""Row numbers and running sums within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from lossframe import runtime
from lossframe.operators.groups import apply_by_group_size
from lossframe.operators.joins import lookup_join


def with_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group sorted by ``order_by``, and ``group_size``.

    ``running`` maps output names to non-null expressions to sum up to and including each row. ``order_by`` must
    have no ties.

    Small groups use a plain window. Large groups are range-partitioned into slices of roughly equal size; each
    slice is numbered independently and then offset by the totals of the preceding slices.
    """
    sum_exprs = {"place": lit(1).cast("long"), **(running or {})}

    def build_running_sums(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.sum(value).over(cumulative_window)
            for name, value in sum_exprs.items()
        }

    def rank_via_window(small_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by).orderBy(*order_by)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return small_df.withColumns(
            {
                **build_running_sums(window),
                "group_size": count("*").over(unbounded_window),
            }
        )

    def rank_via_range_partitions(large_df: DataFrame) -> DataFrame:
        # Checkpoint to freeze the sampled partition boundaries, which must be identical on both sides of the join below.
        partitioned_df = large_df.repartitionByRange(
            runtime.choose_task_count(df.sparkSession), *by, *order_by
        )
        sliced_df = runtime.checkpoint(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        ranked_df = sliced_df.withColumns(
            build_running_sums(Window.partitionBy(*by, "_slice").orderBy(*order_by))
        )
        return (
            lookup_join(
                ranked_df,
                _compute_slice_offsets(sliced_df, by, sum_exprs),
                [*by, "_slice"],
            )
            .withColumns(
                {name: col(name) + col(f"_before_{name}") for name in sum_exprs}
            )
            .drop("_slice", *[f"_before_{name}" for name in sum_exprs])
        )

    return apply_by_group_size(
        runtime.checkpoint(df), by, rank_via_window, rank_via_range_partitions
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute, per group and slice, the group size and each sum over the preceding slices."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sums = sliced_df.groupBy(*by, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in sum_exprs.items()]
    )
    return slice_sums.select(
        *by,
        "_slice",
        F.sum("place").over(Window.partitionBy(*by)).alias("group_size"),
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in sum_exprs
        ],
    )
