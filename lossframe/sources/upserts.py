"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from lossframe.sources import files
from lossframe.sources.versions import Version, VersionStore

# A version is a full snapshot, the delta from one upsert, or the merged deltas since the last snapshot.
_FULL = "full"
_CHANGES = "changes"
_ALL_CHANGES = "all-changes"

# Compaction rewrites the full table only once the deltas reach this fraction of the snapshot size.
_COMPACTION_RATIO = 0.25


class KeyedTable:
    """A table with one row per non-null key, stored as a full snapshot plus subsequent deltas.

    An upsert writes only the changed rows, so its cost does not grow with the table. Upserts are idempotent,
    which makes the table a safe sink for a stream that replays its last micro-batch. Deltas are compacted
    once there are more than ``max_changes`` of them, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.max_changes = max_changes
        self._versions = VersionStore(spark, root)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def replace(self, df: DataFrame) -> None:
        self._write(df, _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. Keys must be unique within ``df``."""
        self._write(df, _CHANGES if self.exists() else _FULL)
        snapshot, *deltas = self._current()
        if len(deltas) <= self.max_changes:
            return
        delta_bytes = sum(files.size(self.spark, version.path) for version in deltas)
        if delta_bytes >= _COMPACTION_RATIO * files.size(self.spark, snapshot.path):
            self.replace(self.read())
        else:
            with self._versions.publish(_ALL_CHANGES) as version_dir:
                self._newest(deltas).write.parquet(f"{version_dir}/rows")
                files.write_text(
                    self.spark, f"{version_dir}/full_version", str(snapshot.number)
                )

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        snapshot, *deltas = self._current()
        snapshot_df = self._rows(snapshot)
        if not deltas:
            return snapshot_df
        updates_df = self._newest(deltas)
        return updates_df.unionByName(
            snapshot_df.join(updates_df.select(*self.key), self.key, "left_anti")
        )

    def _current(self) -> list[Version]:
        """Return the latest full snapshot, followed by the deltas that still apply to it."""
        chain = [self._versions.latest()]
        while chain[0].label == _CHANGES:
            chain.insert(0, self._versions.get(chain[0].number - 1))
        if chain[0].label == _ALL_CHANGES:
            chain.insert(
                0,
                self._versions.get(
                    int(files.read_text(self.spark, f"{chain[0].path}/full_version"))
                ),
            )
        return chain

    def _newest(self, deltas: Sequence[Version]) -> DataFrame:
        if len(deltas) == 1:
            return self._rows(deltas[0])
        delta_dfs = [
            self._rows(version).withColumn("_version", lit(version.number))
            for version in deltas
        ]
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            reduce(DataFrame.union, delta_dfs)
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _rows(self, version: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{version.path}/rows")

    def _write(self, df: DataFrame, label: str) -> None:
        with self._versions.publish(label) as version_dir:
            df.write.parquet(f"{version_dir}/rows")
