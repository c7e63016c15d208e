"""Exact, linearly interpolated percentiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. This module sorts only groups known to be
small enough. Larger groups are counted in buckets, and the few buckets that contain a target rank are split
repeatedly until they can be sorted. This takes two scans, which shuffle little more than counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    row_number,
)

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.functions.amounts import as_column
from lossframe.functions.statistics import (
    interpolated_percentile,
    percentile_name,
    percentile_positions,
)
from lossframe.operators.groups import apply_by_group_size
from lossframe.operators.joins import lookup_join, null_safe_join

QUARTILES = (25, 50, 75)
BUCKET_COLUMN = "_cell"

# Number of initial buckets per unit of ln|value|, which lies within plus or minus _LOG_RANGE for any double.
_BUCKETS_PER_LOG_UNIT = 32
_LOG_RANGE = 750
_SPLITS_PER_BUCKET = 1024


def describe(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str] = (),
    percentiles: Sequence[float] = QUARTILES,
) -> DataFrame:
    """Compute n, mean, std_sample, std_population, minimum, maximum and p25, p50, ... of ``value`` per group.

    Nulls and NaN are ignored, and groups with no other values are omitted; without ``by`` the result always has
    one row. ``df`` is scanned more than once, so checkpoint it if it is expensive to compute.
    """
    return apply_by_group_size(
        df,
        by,
        lambda small_df: describe_small_groups(small_df, value, by, percentiles),
        lambda large_df: describe_large_groups(large_df, value, by, percentiles),
    )


def with_percentiles(
    df: DataFrame, value: str, by: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Add group-level percentiles to every row. ``value`` must not contain nulls or NaN."""

    def add_via_window(small_df: DataFrame) -> DataFrame:
        over_clause = (
            f"OVER (PARTITION BY {', '.join(map(sql.identifier, by))})"
            if by
            else "OVER ()"
        )
        percentile_cols = _interpolate_percentiles(
            percentiles, "_value", "{} = _place", over_clause
        )
        return _rank_values(_with_valid_value(small_df, value), by).select(
            *df.columns, *percentile_cols
        )

    def add_via_join(large_df: DataFrame) -> DataFrame:
        stats = describe_large_groups(large_df, value, by, percentiles)
        return lookup_join(
            large_df, stats.select(*by, *map(percentile_name, percentiles)), by
        )

    return apply_by_group_size(df, by, add_via_window, add_via_join)


def describe_small_groups(
    df: DataFrame, value: Column | str, by: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Compute :func:`describe` with a single sort, for groups known to fit in one task."""
    moments = (
        "count(*) AS n",
        "avg(_value) AS mean",
        "var_pop(_value) * count(*) AS _squares",
        "min(_value) AS minimum",
        "max(_value) AS maximum",
    )
    percentile_cols = _interpolate_percentiles(percentiles, "_value", "{} = _place")
    stats = (
        _rank_values(_with_valid_value(df, value), by)
        .groupBy(*by)
        .agg(*map(expr, moments), *percentile_cols)
    )
    return _finalize_stats(stats, by, percentiles)


def describe_large_groups(
    df: DataFrame, value: Column | str, by: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    """Compute :func:`describe` by refining buckets down to single values, which is safe for groups of any size.

    A bucket contains ``_size`` values from ``_low`` to ``_high``, preceded by ``_below`` smaller values in a
    group of ``_n``. The group's moments are derived from the initial buckets, so they need no extra scan.
    """
    rank_predicate = "{} BETWEEN _below + 1 AND _below + _size"
    is_target = " OR ".join(
        rank_predicate.format(rank)
        for pct in percentiles
        for rank in percentile_positions("_n", pct)
    )
    is_oversized = (
        f"_low < _high AND _size > {runtime.MAX_GROUP_ROWS.of(df.sparkSession)}"
    )
    sub_bucket_sql = f"IF(_low < _high, floor((_value - _low) / (_high - _low) * {_SPLITS_PER_BUCKET}), 0)"

    values = with_value_buckets(_with_valid_value(df, value), "_value")
    buckets = runtime.checkpoint(_build_initial_buckets(values, by).filter(is_target))
    moments = buckets.select(
        *by, col("_n").alias("n"), "mean", "_squares", "minimum", "maximum"
    ).distinct()
    any_oversized, target_ids = buckets.agg(
        expr(f"bool_or({is_oversized})"), collect_set(BUCKET_COLUMN)
    ).first()

    # The number of initial buckets is bounded. Spark pushes this filter down before rows are exploded into many groups.
    values = values.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, target_ids or [0]))})"
    )
    while any_oversized:
        values = runtime.checkpoint(_split_buckets(values, buckets, by, sub_bucket_sql))
        buckets = runtime.checkpoint(_build_sub_buckets(values, by).filter(is_target))
        any_oversized = not buckets.filter(is_oversized).isEmpty()

    single_value_buckets = _build_sub_buckets(
        _split_buckets(values, buckets, by, "_value"), by
    ).filter(is_target)
    percentiles_df = single_value_buckets.groupBy(*by).agg(
        *_interpolate_percentiles(percentiles, "_low", rank_predicate)
    )
    return _finalize_stats(null_safe_join(percentiles_df, moments, by), by, percentiles)


def with_value_buckets(df: DataFrame, value: str) -> DataFrame:
    """Add :data:`BUCKET_COLUMN`, a log-scale bucket ID that is non-decreasing in the value and needs no known range.

    :func:`describe_large_groups` adds it automatically. Adding it earlier is cheaper if rows are about to be
    exploded into many groups.
    """
    x = f"double({sql.identifier(value)})"
    bucket_sql = f"floor(signum({x}) * (least(ln(abs({x})), {_LOG_RANGE}) + {_LOG_RANGE}) * {_BUCKETS_PER_LOG_UNIT})"
    return (
        df
        if BUCKET_COLUMN in df.columns
        else df.withColumn(BUCKET_COLUMN, expr(f"coalesce({bucket_sql}, 0)"))
    )


def _with_valid_value(df: DataFrame, value: Column | str) -> DataFrame:
    return df.withColumn("_value", as_column(value)).filter(
        "_value IS NOT NULL AND NOT isnan(_value)"
    )


def _finalize_stats(
    stats: DataFrame, by: Sequence[str], percentiles: Sequence[float]
) -> DataFrame:
    sum_of_squares = "IF(minimum = maximum, 0D, _squares)"
    return stats.selectExpr(
        *map(sql.identifier, by),
        "coalesce(n, 0) AS n",
        "mean",
        f"sqrt(try_divide({sum_of_squares}, n - 1)) AS std_sample",
        f"sqrt(try_divide({sum_of_squares}, n)) AS std_population",
        "minimum",
        "maximum",
        *map(percentile_name, percentiles),
    )


def _rank_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_value")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return values.withColumns(
        {"_place": row_number().over(window), "_n": count("*").over(unbounded_window)}
    )


def _interpolate_percentiles(
    percentiles: Sequence[float], value: str, rank_predicate: str, over: str = ""
) -> list[Column]:
    """Build aggregates that interpolate each percentile between its two ranks, located with ``rank_predicate``."""

    def interpolate(pct: float) -> Column:
        bounds = [
            f"max(IF({rank_predicate.format(rank)}, {value}, NULL)) {over}"
            for rank in percentile_positions("_n", pct)
        ]
        return interpolated_percentile(f"max(_n) {over}", pct, *bounds)

    return [interpolate(pct) for pct in percentiles]


def _aggregate_buckets(
    values: DataFrame, by: Sequence[str], *extra_aggs: str
) -> DataFrame:
    base_aggs = ("count(*) AS _size", "min(_value) AS _low", "max(_value) AS _high")
    return values.groupBy(*by, BUCKET_COLUMN).agg(*map(expr, base_aggs + extra_aggs))


def _count_in_lower_buckets(*partition_cols: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_size").over(preceding_window), lit(0))


def _build_initial_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    def over_group(aggregate: str) -> Column:
        return expr(aggregate).over(Window.partitionBy(*by))

    return (
        _aggregate_buckets(
            values, by, "avg(_value) AS _cell_mean", "var_pop(_value) AS _cell_variance"
        )
        .withColumns(
            {
                "_below": _count_in_lower_buckets(*by),
                "_n": over_group("sum(_size)"),
                "mean": over_group("sum(_size * _cell_mean)")
                / over_group("sum(_size)"),
                "minimum": over_group("min(_low)"),
                "maximum": over_group("max(_high)"),
            }
        )
        .withColumn(
            "_squares",
            over_group("sum(_size * (_cell_variance + pow(_cell_mean - mean, 2)))"),
        )
    )


def _split_buckets(
    values: DataFrame, buckets: DataFrame, by: Sequence[str], sub_bucket_sql: str
) -> DataFrame:
    """Keep the values that fall in ``buckets`` and assign each to a sub-bucket using ``sub_bucket_sql``."""
    keys = [*by, BUCKET_COLUMN]
    matched_df = lookup_join(values.select(*keys, "_value"), buckets, keys)
    return matched_df.select(
        *by,
        "_value",
        expr(f"struct(_n, _below, {sub_bucket_sql} AS part) AS {BUCKET_COLUMN}"),
    )


def _build_sub_buckets(values: DataFrame, by: Sequence[str]) -> DataFrame:
    offset_col = f"{BUCKET_COLUMN}._below"
    rank_cols = {
        "_n": col(f"{BUCKET_COLUMN}._n"),
        "_below": col(offset_col) + _count_in_lower_buckets(*by, offset_col),
    }
    return _aggregate_buckets(values, by).withColumns(rank_cols)
