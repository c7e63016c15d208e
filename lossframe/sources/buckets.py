"""Parquet tables that are bucketed and sorted by key.

Aggregations on the key, and joins between tables with the same bucket count, need no shuffle. Spark only reads
bucketing metadata from its catalog, so the layout is stored alongside the data files and each session registers them
as an external table in its own catalog. No metastore is required.

A table can extend a base table. It then stores only the new rows, and the base table's directories are registered as
additional partitions. Spark reads a bucket's files from all partitions in one task, so there is still no shuffle.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, coalesce, collect_list, inline, struct

from lossframe import runtime
from lossframe.functions.sql_text import identifier
from lossframe.sources import files

_LAYOUT_FILE = "_buckets.json"
_FOLDER_NO = "_folder_no"

_BUCKET_BYTES = 128 << 20
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16

# Tasks stream shuffle output for up to 200 partitions but buffer it for wider shuffles. Once this bucket count is
# reached, let buckets grow to several times their target size before adding more.
_STREAMED_BUCKETS, _MAX_GROWTH = 128, 4


class BucketLayout(NamedTuple):
    """Bucketing metadata. ``earlier`` lists the directories of the base tables this table extends, oldest first."""

    key: str
    buckets: int
    columns: str
    earlier: Sequence[str] = ()

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> BucketLayout:
        return cls(**json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}")))


def bucket_count_for_bytes(n_bytes: int) -> int:
    """Return a power-of-two bucket count that makes each bucket roughly the right size for one task."""
    return min(
        max(1 << (math.ceil(n_bytes / _BUCKET_BYTES) - 1).bit_length(), _MIN_BUCKETS),
        _MAX_BUCKETS,
    )


def estimate_bucket_count(*dfs: DataFrame, stored_bytes: int = 0) -> int:
    """Estimate a bucket count from the on-disk size, ``stored_bytes``, plus the in-memory size of the rows in a sort.

    In memory, a number takes 8 bytes and a string at least 16, about 50 times the size of a category in Parquet.
    """
    n_bytes = stored_bytes + sum(map(_estimate_memory_bytes, dfs))
    return max(
        min(bucket_count_for_bytes(n_bytes), _STREAMED_BUCKETS),
        bucket_count_for_bytes(n_bytes // _MAX_GROWTH),
    )


def split_bytes(table: DataFrame, stored_bytes: int) -> int:
    """Return an input split size, in bytes, at which a task's rows fit in memory for a merge or shuffle."""
    configured_bytes = runtime.get_conf_bytes(
        table.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    max_split_bytes = (
        stored_bytes
        * _MAX_GROWTH
        * _BUCKET_BYTES
        // max(_estimate_memory_bytes(table), 1)
    )
    return min(configured_bytes, max(max_split_bytes, 1))


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/{_LAYOUT_FILE}")


def write_bucketed(df: DataFrame, path: str, buckets: int, key: str = "id") -> None:
    """Write ``df`` to a new directory, one file per bucket. All rows for a key go to one task, so deduplicate first."""
    _create_bucketed_table(
        df, path, BucketLayout(key, buckets, df.schema.toNullable().toDDL())
    )


def extend_bucketed(df: DataFrame, path: str, earlier: str) -> None:
    """Write ``df`` to a new directory as an extension of the table at ``earlier``, which is not moved or modified."""
    layout = BucketLayout.of(df.sparkSession, earlier)
    _create_bucketed_table(
        df,
        path,
        layout._replace(
            earlier=[*layout.earlier, _ensure_table_location(df.sparkSession, earlier)]
        ),
    )


def append_bucketed(df: DataFrame, path: str) -> None:
    """Append rows, matching columns by name. Only the new rows are shuffled, and each bucket gains one file."""
    layout = BucketLayout.of(df.sparkSession, path)._replace(earlier=())
    table_name = _register_table(df.sparkSession, path, layout)
    aligned_df = df.to(df.sparkSession.table(table_name).schema)
    aligned_df.repartition(layout.buckets, identifier(layout.key)).write.insertInto(
        table_name
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    layout = BucketLayout.of(spark, path)
    for folder in layout.earlier:
        if not is_bucketed(spark, folder):
            raise FileNotFoundError(
                f"The table at {path} extends the one at {folder}, which is gone."
            )
    table_name = _register_table(spark, path, layout)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name).drop(_FOLDER_NO)


def get_new_rows(df: DataFrame, path: str) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in the table at ``path``, without shuffling that table.

    Keys must not be null. A key can have any number of exact duplicates, but only a few distinct rows.
    """
    key, buckets, *_ = BucketLayout.of(df.sparkSession, path)
    existing_df = read_bucketed(df.sparkSession, path)
    # A join on all columns would not use the bucketing, so collect the rows per key and compare them as arrays.
    row_list = collect_list(
        struct(*[identifier(name) for name in existing_df.columns if name != key])
    )
    existing_by_key = existing_df.groupBy(identifier(key)).agg(row_list.alias("_known"))
    deduped_df = (
        df.to(existing_df.schema).distinct().repartition(buckets, identifier(key))
    )
    joined_df = (
        deduped_df.groupBy(identifier(key))
        .agg(row_list.alias("_arrived"))
        .join(existing_by_key.hint("merge"), key, "left")
    )
    return joined_df.select(
        identifier(key),
        inline(coalesce(array_except("_arrived", "_known"), "_arrived")),
    )


def _estimate_memory_bytes(table: DataFrame) -> int:
    return table.count() * sum(
        16 if dtype == "string" else 8 for _, dtype in table.dtypes
    )


def _create_bucketed_table(df: DataFrame, path: str, layout: BucketLayout) -> None:
    files.write_text(
        df.sparkSession, f"{path}/{_LAYOUT_FILE}", json.dumps(layout._asdict())
    )
    append_bucketed(df, path)


def _register_table(spark: SparkSession, path: str, layout: BucketLayout) -> str:
    """Register the table in the session catalog and return its name."""
    folders = [*layout.earlier, _ensure_table_location(spark, path)]
    location_clauses = [
        "LOCATION '" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for folder in folders
    ]
    table_name = f"spark_catalog.default.lossframe_{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([folders, layout])).hex}"
    key = identifier(layout.key)
    partition_clause = f"PARTITIONED BY ({_FOLDER_NO} INT)" if layout.earlier else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({layout.columns}) USING parquet {partition_clause} "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {layout.buckets} BUCKETS {location_clauses[-1]}"
    )
    if layout.earlier:
        partition_specs = [
            f"PARTITION ({_FOLDER_NO} = {i}) {location}"
            for i, location in enumerate(location_clauses)
        ]
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    return table_name


def _ensure_table_location(spark: SparkSession, path: str) -> str:
    return unquote(files.make_folder(spark, path))
