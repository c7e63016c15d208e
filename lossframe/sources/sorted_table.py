"""A static, sorted lookup table that uses file pruning so join cost scales with batch size rather than table size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from lossframe import runtime
from lossframe.operators.joins import lookup_join

_MAX_FILES = 10_000_000


def write_sorted(
    df: DataFrame, folder: str, key: str = "id", file_rows: int = 1_000_000
) -> None:
    """Write ``df`` sorted by its unique integer key, along with an index of each file's minimum key."""
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    sorted_df.write.option("maxRecordsPerFile", file_rows).parquet(f"{folder}/rows")
    by_file = df.sparkSession.read.parquet(f"{folder}/rows").groupBy(
        col("_metadata.file_name").alias("file")
    )
    by_file.agg(F.min(key).alias("first_key")).write.parquet(f"{folder}/index")


class SortedTable:
    """Reader for a table written to ``folder`` by :func:`write_sorted`."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str = "id"):
        self._schema, self._key = schema, key
        index_df = spark.read.schema("first_key bigint, file string").parquet(
            f"{folder}/index"
        )
        entries = sorted(runtime.collect_bounded(index_df, _MAX_FILES, "files"))
        self._first_keys = np.array([entry.first_key for entry in entries], np.int64)
        self._paths = [f"{folder}/rows/{entry.file}" for entry in entries]

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join on the key, reading only files that may contain the batch's keys. Small batches are broadcast."""
        first_keys, batch_df = self._first_keys, runtime.checkpoint(
            batch_df.filter(isnotnull(self._key))
        )

        @arrow_udf("bigint")
        def find_file_index(keys: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(first_keys, keys.to_numpy(), "right") - 1)

        paths = [
            self._paths[i]
            for (i,) in batch_df.select(find_file_index(self._key)).distinct().collect()
            if i >= 0
        ]
        return lookup_join(
            batch_df.sparkSession.read.schema(self._schema).parquet(*paths),
            batch_df,
            [self._key],
        )
