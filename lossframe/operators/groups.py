"""Handle skew by using separate query plans for small and large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, count

from lossframe import runtime
from lossframe.operators.joins import lookup_join

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, by: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to the groups that one task can sort and ``large_fn`` to the rest, and union the results.

    Group sizes are computed first, unless all of ``df`` is known to be small. ``df`` is scanned several times.
    """
    if runtime.is_known_small(df):
        return small_fn(df)
    is_large = count("*") > runtime.MAX_GROUP_ROWS.of(df.sparkSession)
    groups = df.groupBy(*by).agg(is_large.alias("_large"))
    any_large, all_large = groups.agg(bool_or("_large"), bool_and("_large")).first()
    if not any_large:
        return small_fn(df)
    if all_large:
        return large_fn(df)
    flagged_df = lookup_join(df, groups.filter("_large"), by, "left")
    small_df, large_df = (
        flagged_df.filter(condition).drop("_large")
        for condition in ("_large IS NULL", "_large")
    )
    return small_fn(small_df).unionByName(large_fn(large_df))
