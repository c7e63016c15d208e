"""Streaming jobs. Each processes all available input, stops and returns its output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files. If ``every``
is set to a trigger interval such as '1 minute', the job polls for new files until it is stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossframe.functions.amounts import is_valid_amount
from lossframe.sources import files
from lossframe.sources.artifacts import load_scorer
from lossframe.sources.sorted_table import SortedTable, write_sorted
from lossframe.sources.tables import (
    LOSSES_SCHEMA,
    resolve_claims_path,
    read_losses,
    stream_table,
)
from lossframe.sources.upserts import KeyedTable
from lossframe.sources.versions import VersionStore, resolve_output_root
from lossframe.streaming import exactly_once, monitoring, requests


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score JSON requests exactly once. Invalid payloads are quarantined in the valid=false partition."""
    scored = _append_scored_requests(
        _score_request_stream(spark, data_dir, model_dir, "id"), output_dir, every
    )
    return scored.filter("valid").select("request_id", "id", "pred_log", "pred")


def stream_invalid_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score JSON requests and return the quarantined ones so that their senders can resubmit them."""
    scored = _append_scored_requests(
        _score_request_stream(spark, data_dir, model_dir, "id"), output_dir, every=None
    )
    return scored.filter("NOT valid").select("request_id", "id", "payload")


def stream_reserve_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the current reserve per claim: the first request inserts it and later amendments update it."""
    reserves = requests.current_reserves(
        _score_request_stream(
            spark, data_dir, model_dir, "id", "portfolio_id", "submitted_at"
        )
    )
    return _upsert_aggregates(
        reserves,
        ["id"],
        resolve_output_root(spark, output_dir, "reserve_ledger"),
        every,
    )


def stream_daily_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily request counts and total predicted loss per severity class."""
    daily_totals = requests.daily_routing(
        _score_request_stream(spark, data_dir, model_dir, "submitted_at")
    )
    return _upsert_aggregates(
        daily_totals,
        ["submitted_on", "severity"],
        resolve_output_root(spark, output_dir, "daily_routing"),
        every,
    )


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each model's monthly accuracy on holdout claims as new estimates arrive.

    Losses are snapshotted once per version of the claims table and sorted by id, so each micro-batch reads only the
    part it needs.
    """
    root = resolve_output_root(spark, output_dir, "model_monitor")
    snapshots = VersionStore(spark, f"{root}/losses")
    fingerprint = files.fingerprint(spark, resolve_claims_path(spark, data_dir))
    if not (latest := snapshots.latest()) or latest.label != fingerprint:
        with snapshots.publish(fingerprint) as folder:
            write_sorted(
                read_losses(spark, data_dir).filter(is_valid_amount("loss")), folder
            )
    losses = SortedTable(spark, snapshots.latest().path, LOSSES_SCHEMA)
    error_sums = KeyedTable(
        spark, f"{root}/table", monitoring.ERROR_SUMS_SCHEMA, monitoring.KEY_COLUMNS
    )

    estimates = monitoring.deduplicate_test_estimates(
        stream_table(spark, data_dir, "claim_estimates")
    )
    writer = estimates.writeStream.foreachBatch(
        lambda batch_df, batch_id: monitoring.accumulate_batch_errors(
            error_sums, losses.join(batch_df), batch_id
        )
    )
    exactly_once.start(spark, writer, f"{root}/checkpoint", every).awaitTermination()
    return monitoring.monthly_accuracy(error_sums.read())


def _score_request_stream(
    spark: SparkSession, data_dir: str, model_dir: str | None, *keep: str
) -> DataFrame:
    request_stream = stream_table(spark, data_dir, "score_requests")
    return requests.score_requests(
        request_stream, *load_scorer(spark, model_dir or data_dir), keep
    )


def _append_scored_requests(
    scored: DataFrame, output_dir: str | None, every: str | None
) -> DataFrame:
    spark = scored.sparkSession
    root = resolve_output_root(spark, output_dir, "request_scores")
    writer = (
        scored.writeStream.format("parquet")
        .partitionBy("valid")
        .option("path", f"{root}/table")
    )
    exactly_once.start(spark, writer, f"{root}/checkpoint", every).awaitTermination()
    return spark.read.schema(scored.schema).parquet(f"{root}/table")


def _upsert_aggregates(
    aggregates: DataFrame, key: Sequence[str], root: str, every: str | None
) -> DataFrame:
    table = KeyedTable(aggregates.sparkSession, f"{root}/table", aggregates.schema, key)
    exactly_once.start_upserts(
        aggregates, table, f"{root}/checkpoint", every
    ).awaitTermination()
    return table.read()
