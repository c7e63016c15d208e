"""Unpivot and aggregation helpers that produce per-column rows from wide tables (100+ columns)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from lossframe import runtime
from lossframe.functions import sql_text as sql

# Whole-stage codegen is limited to 100 columns. Scanning columns in batches stays under that limit, allows
# parallelism even within a single row group, and still reads a columnar file only once in total.
_COLUMNS_PER_SCAN = 20
_MERGE_GROUPS = 1_024

# Maps a column name to the SQL aggregate expressions for that column, keyed by output alias.
ColumnStats = Callable[[str], Mapping[str, str]]


def melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), rescan: bool = True
) -> DataFrame:
    """Unpivot string columns into rows of ``keep``, column_no (the index in ``columns``) and category.

    Pass ``rescan=False`` if ``df`` is expensive to recompute. Group by column_no first, then call
    :func:`resolve_column_names`.
    """
    batch_dfs, offset = [], 0
    for batch in _batch_columns(columns) if rescan else [columns]:
        values = sql.array_literal(map(sql.identifier, batch), "STRING")
        melted = df.selectExpr(
            *map(sql.identifier, keep), f"posexplode({values}) AS (column_no, category)"
        )
        batch_dfs.append(melted.withColumn("column_no", col("column_no") + offset))
        offset += len(batch)
    return reduce(DataFrame.union, batch_dfs)


def resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace column_no with column_name, placed as the first column."""
    names = sql.array_literal(map(sql.text, columns), "STRING")
    return df.selectExpr(f"{names}[column_no] AS column_name", "* EXCEPT (column_no)")


def summarize_columns(
    df: DataFrame, columns: Sequence[str], stats: ColumnStats
) -> DataFrame:
    """Return one row per column, with column_name and the SQL aggregates defined by ``stats``."""
    return _aggregate_column_stats(df.groupBy(), columns, stats)


def sketch_columns(
    df: DataFrame, columns: Sequence[str], stats: ColumnStats
) -> GroupedData:
    """Like :func:`summarize_columns`, but return partial aggregates grouped by column for the caller to merge.

    Each sketch is many kilobytes, so sending the sketches of a million tasks to a single reducer would overload it.
    """
    partial_stats = _aggregate_column_stats(
        df.groupBy(spark_partition_id() % _MERGE_GROUPS), columns, stats
    )
    column_names_df = runtime.create_local_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    return partial_stats.unionByName(column_names_df, allowMissingColumns=True).groupBy(
        "column_name"
    )


def stack_measures(
    df: DataFrame, keep: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Unpivot named expressions into rows of ``keep``, measure (the expression's name) and value."""
    structs = [
        struct(lit(name).alias("measure"), value.alias("value"))
        for name, value in measures.items()
    ]
    return df.select(*keep, inline(array(*structs)))


def _aggregate_column_stats(
    grouped: GroupedData, columns: Sequence[str], stats: ColumnStats
) -> DataFrame:
    def build_struct(name: str) -> str:
        fields = [f"{aggregate} AS {stat}" for stat, aggregate in stats(name).items()]
        return f"struct({sql.text(name)} AS column_name, {', '.join(fields)})"

    batch_dfs = [
        grouped.agg(expr(f"array({', '.join(map(build_struct, batch))}) AS stats"))
        for batch in _batch_columns(columns)
    ]
    return reduce(DataFrame.union, batch_dfs).select(inline("stats"))


def _batch_columns(columns: Sequence[str]) -> list[Sequence[str]]:
    starts = range(0, max(len(columns), 1), _COLUMNS_PER_SCAN)
    return [columns[start : start + _COLUMNS_PER_SCAN] for start in starts]
