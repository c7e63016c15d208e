"""Jobs that ingest delivered claim files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime
from lossframe.operators import deliveries
from lossframe.sources.csv_files import read_rejected_records
from lossframe.sources.delivery_log import DeliveryLog
from lossframe.sources.tables import parse_csv_claims, read_table
from lossframe.sources.upserts import KeyedTable
from lossframe.sources.versions import VersionStore, resolve_output_root

_MERGED_CLAIMS_SCHEMA = (
    "id bigint, cats array<string>, conts array<double>, loss double, outcome string, "
    "delivered_at timestamp_ntz, file_id bigint, line_no bigint"
)


def ingest_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV lines into a typed table and quarantine invalid lines. Reruns append only new lines."""
    return _load_deliveries(spark, data_dir, output_dir).accepted().drop("delivered_at")


def quarantined_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV lines and return the rejected ones with their reasons, so the sender can correct them."""
    return _load_deliveries(spark, data_dir, output_dir).rejected().drop("delivered_at")


def rejected_csv_records(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Parse claim CSV files on disk and return malformed records with their reasons, so the sender can correct them.

    Multiline records are supported. Valid records are saved as ``parsed_claims``, and reruns parse only new files.
    """
    parsed_dir = output_dir and f"{output_dir}/parsed_claims"
    return read_rejected_records(
        spark, parse_csv_claims(spark, csv_path, parsed_dir, set_aside=True)
    )


def merge_claim_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected claims from deliveries into a persisted copy of the settled claims table.

    The first run creates the copy, and later runs merge only the loads since the last merge. Each step is published
    atomically, so an interrupted run is completed by the next one.
    """
    target_table = KeyedTable(
        spark,
        resolve_output_root(spark, output_dir, "book"),
        _MERGED_CLAIMS_SCHEMA,
        ["id"],
    )

    def initialize_target() -> None:
        if not target_table.exists():
            target_table.replace(
                deliveries.to_merge_target(
                    runtime.spread(read_table(spark, data_dir, "claims"), "id")
                )
            )

    delivery_log, _ = runtime.run_concurrently(
        spark, lambda: _load_deliveries(spark, data_dir, output_dir), initialize_target
    )
    merge_history = VersionStore(
        spark, resolve_output_root(spark, output_dir, "merged_loads")
    )
    last_merge = merge_history.latest()
    with merge_history.publish(label=str(delivery_log.n_loads())):
        target_table.upsert(
            deliveries.book_changes(
                target_table.read(),
                delivery_log.accepted(int(last_merge.label) if last_merge else 0),
            )
        )
    return target_table.read().drop("delivered_at", "line_no")


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types and roles from all its values, to detect schema drift."""
    lines = read_table(spark, data_dir, "claim_file_lines")
    data_lines = runtime.spread(
        deliveries.filter_data_lines(lines), "file_id", "line_no"
    )
    return deliveries.infer_schemas(data_lines, deliveries.parse_file_headers(lines))


def _load_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DeliveryLog:
    delivery_log = DeliveryLog(
        spark, resolve_output_root(spark, output_dir, "deliveries")
    )
    delivery_log.ingest(read_table(spark, data_dir, "claim_file_lines"))
    return delivery_log
