"""Persistent log of every delivered line, either accepted as a claim or quarantined with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime
from lossframe.operators import deliveries
from lossframe.sources import files
from lossframe.sources.versions import VersionStore

_LINE_SCHEMA = "file_id bigint, line_no bigint, delivered_at timestamp_ntz"
_CLAIM_SCHEMA = "id bigint, cats array<string>, conts array<double>, loss double"
_REJECTION_SCHEMA = "reason string, raw_line string"
_STATUSES = ("accepted", "rejected")


class DeliveryLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._loads = VersionStore(spark, root)

    def ingest(self, lines_df: DataFrame) -> None:
        """Validate and store lines not already ingested. Accepted and rejected lines are published atomically."""
        data_df = runtime.spread(
            deliveries.filter_data_lines(lines_df), "file_id", "line_no"
        )
        if self._loads.latest():
            data_df = data_df.join(
                self._read(_LINE_SCHEMA, _STATUSES), ["file_id", "line_no"], "left_anti"
            )
        with self._loads.publish("load") as folder:
            parsed_df = deliveries.parse_claims(
                data_df, deliveries.parse_file_headers(lines_df)
            )
            parsed_df.write.partitionBy("status").parquet(f"{folder}/lines")
            for status in _STATUSES:
                files.make_folder(self.spark, f"{folder}/lines/status={status}")

    def n_loads(self) -> int:
        latest = self._loads.latest()
        return latest.number if latest else 0

    def accepted(self, after_load: int = 0) -> DataFrame:
        """Return the accepted lines, skipping the files of the first ``after_load`` loads."""
        return self._read(f"{_LINE_SCHEMA}, {_CLAIM_SCHEMA}", ["accepted"], after_load)

    def rejected(self) -> DataFrame:
        return self._read(f"{_LINE_SCHEMA}, {_REJECTION_SCHEMA}", ["rejected"])

    def _read(
        self, schema: str, statuses: Sequence[str], after_load: int = 0
    ) -> DataFrame:
        loads = self._loads.published(after_load)
        return self.spark.read.schema(schema).parquet(
            *[f"{v.path}/lines/status={s}" for v in loads for s in statuses]
        )
