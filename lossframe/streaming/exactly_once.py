"""Exactly-once results from at-least-once input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lossframe import runtime
from lossframe.kernels.repeats import first_of_each_key
from lossframe.sources.upserts import KeyedTable

# State grows with the number of messages, so keep it off-heap in RocksDB unless the session configures otherwise.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key.

    There is no watermark: a message or its duplicate can arrive arbitrarily late, so every key stays in state.
    Streaming deduplication shuffles all its input, so each batch is deduplicated map-side first to stop a hot key
    from overloading a single task.
    """
    locally_deduped_df = stream.mapInArrow(
        partial(first_of_each_key, key=list(key)), stream.schema
    )
    return locally_deduped_df.dropDuplicates(list(key))


def start_upserts(
    agg_df: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation into ``table``. Replaying a micro-batch is idempotent."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(agg_df.sparkSession, writer, checkpoint, every)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query, triggered at the interval ``every`` (e.g. '1 minute') or else with ``availableNow``."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Adaptive query execution does not coalesce streaming partitions, and each one has a state store to commit.
    partitions = (
        spark.sparkContext.defaultParallelism
        if runtime.is_local(spark)
        else runtime.choose_task_count(spark)
    )
    default_conf = {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    missing_conf = {
        name: value
        for name, value in default_conf.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for name in missing_conf:
            spark.conf.unset(name)
