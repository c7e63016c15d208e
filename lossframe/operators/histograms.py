"""Histograms and bin counts that include empty bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from lossframe.operators.joins import with_group_stats


def count_bins(
    df: DataFrame, by: Sequence[str], bin_expr: Column, all_bins: Column
) -> DataFrame:
    """Return one row per group and element of the array ``all_bins``, with bin, its count n, and group_size.

    Rows whose bin is null or not listed are excluded from the bin counts but included in group_size.
    """
    counts = df.groupBy(*by, bin_expr.alias("bin")).agg(count("*").alias("n"))
    entries = collect_list(when(col("bin").isNotNull(), struct("bin", "n")))
    return (
        counts.groupBy(*by)
        .agg(map_from_entries(entries).alias("_counts"), F.sum("n").alias("group_size"))
        .withColumn("bin", explode(all_bins))
        .select(
            *by,
            "bin",
            coalesce(try_element_at("_counts", "bin"), lit(0)).alias("n"),
            "group_size",
        )
    )


def histogram(
    df: DataFrame,
    value: str,
    bins: int = 50,
    by: Sequence[str] = (),
    density: bool = False,
) -> DataFrame:
    """Compute an equal-width histogram over each group's min-max range: bin_no, bin_low, bin_high and n.

    Bins are left-closed, and the last is closed on both sides. A constant group gets a range of width 1
    centered on its value. Values must be finite or null; nulls are ignored. ``df`` is scanned twice.
    """
    low, high = col("_low"), col("_high")
    range_df = _with_range(df, by, F.min(value), F.max(value)).filter(isnotnull(value))
    counts = count_bins(
        range_df,
        [*by, "_low", "_high"],
        _bin_number(value, bins),
        sequence(lit(1), lit(bins)),
    )

    width = (high - low) / bins
    bin_low = low + (col("bin") - 1) * (high - low) / bins
    columns = [
        *by,
        col("bin").alias("bin_no"),
        bin_low.alias("bin_low"),
        (bin_low + width).alias("bin_high"),
        "n",
    ]
    if density:
        columns.append(try_divide("n", width * col("group_size")).alias("density"))
    return counts.select(*columns)


def count_grid_cells(
    df: DataFrame, axes: Sequence[str], bins: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per non-empty grid cell, returning <axis>_bin and <axis>_low for each axis, bin_width and n.

    All axes share the same bin edges, computed as in :func:`histogram` over their combined values, which must
    be finite. ``df`` is scanned twice.
    """
    range_df = _with_range(df, by, F.min(least(*axes)), F.max(greatest(*axes)))
    bin_cols = {f"{axis}_bin": _bin_number(axis, bins) for axis in axes}
    counts = (
        range_df.withColumns(bin_cols)
        .groupBy(*by, *bin_cols, "_low", "_high")
        .agg(count("*").alias("n"))
    )
    width = (col("_high") - col("_low")) / bins
    lower_edges = [
        (col("_low") + (col(f"{axis}_bin") - 1) * width).alias(f"{axis}_low")
        for axis in axes
    ]
    return counts.select(*by, *bin_cols, *lower_edges, width.alias("bin_width"), "n")


def _with_range(
    df: DataFrame, by: Sequence[str], min_expr: Column, max_expr: Column
) -> DataFrame:
    low, high = col("_low"), col("_high")
    padding = when(low == high, 0.5).otherwise(0.0)
    range_df = with_group_stats(df, by, _low=min_expr, _high=max_expr)
    return range_df.withColumns({"_low": low - padding, "_high": high + padding})


def _bin_number(value: str, bins: int) -> Column:
    scaled_value = try_divide(
        bins * (col(value) - col("_low")), col("_high") - col("_low")
    )
    return least(lit(bins), 1 + floor(scaled_value)).cast("int")
