"""Read and write deduplicated WARC 1.1 archives, where duplicate payloads are stored as revisit records.

An archive is a folder of ``.warc.gz`` files plus a Parquet table, ``manifest``, that lists them. The manifest is written
last, so files left by failed or retried tasks are never read. Tasks access the folder through PyArrow's file systems.

Payloads are never shuffled. Each is read, hashed and compressed once, into a staging file. Only the headers are shuffled:
first by digest to find duplicates, then by staging file, so that each record can be copied or replaced with a revisit.

To deduplicate existing files, pass them through :func:`read_records`, :func:`resolve_revisits` with
``with_payload=True``, and :func:`write_archive`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timezone,
    date_format,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_utc_timestamp,
    when,
)
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.llm.kernels import archives
from lossframe.operators.joins import lookup_join
from lossframe.sources import files

MIN_REVISIT_BYTES = 100
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_RESPONSE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_archive(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 256 << 20,
) -> None:
    """Write rows of ``page_id``, ``url`` and ``payload`` to a new archive, generating record ids and digests.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest page id becomes the response
    and the others become revisits. Only headers are shuffled. Text is stored as UTF-8, and a null payload as empty.

    The optional columns ``fetched_at`` and ``http_headers`` default to the current time and to HTML response headers.
    A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Null page ids sort last, and ties
    are broken by the smaller record id. Fully identical rows produce the same record, written once per occurrence.
    """
    spark = captures.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive.")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    output_uri = files.make_folder(spark, folder)
    with files.scratch_folder(spark, folder, "_staged-") as staging_dir:
        stage_records = partial(
            archives.stage,
            folder=files.make_folder(spark, staging_dir),
            file_bytes=file_bytes,
        )
        responses = _with_header_fields(captures, now).withColumns(
            {"record": _format_record(), "size": octet_length("payload")}
        )
        schema = StructType(
            [
                *responses.drop("payload", "record").schema,
                *StructType.fromDDL(archives.LOCATION_SCHEMA),
            ]
        )
        headers = runtime.checkpoint(
            responses.drop("payload").mapInArrow(stage_records, schema)
        )

        original = col("original")
        revisit = when(
            original.record_id != col("record_id"), _format_record(original)
        ).alias("record")
        with_originals = lookup_join(
            headers,
            _find_original_records(headers, min_revisit_bytes),
            ["digest"],
            "left",
        )
        num_staged_files = max(headers.filter("offset = 0").count(), 1)
        by_file = with_originals.select("uri", "offset", "length", revisit).repartition(
            num_staged_files, "uri"
        )
        write_files = partial(
            archives.write, folder=output_uri, file_bytes=file_bytes, date=now
        )
        manifest = by_file.sortWithinPartitions("uri", "offset").mapInArrow(
            write_files, archives.FILES_SCHEMA
        )
        manifest.write.parquet(f"{folder}/manifest")


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` of each file listed in the manifest of the archive in ``folder``."""
    manifest = spark.read.schema(archives.FILES_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.select(
        concat(lit(files.make_folder(spark, folder) + "/"), "file").alias("uri")
    )


def read_records(uris: DataFrame) -> DataFrame:
    """Read the response and revisit records from the WARC file at each ``uri``. A corrupt file raises an error.

    The output columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``fetched_at``, ``stated_digest``,
    ``refers_to_record``, ``http_headers`` and ``payload``, with values as stored in the file.
    """
    num_tasks = runtime.choose_task_count(uris.sparkSession, uris.count())
    records = (
        uris.select("uri")
        .repartition(num_tasks)
        .mapInArrow(archives.read, archives.RECORDS_SCHEMA)
    )

    def get_header(name: str) -> Column:
        return col("headers")[f"warc-{name}"]

    return records.filter(get_header("type").isin("response", "revisit")).select(
        get_header("record-id").alias("record_id"),
        get_header("type").alias("record_type"),
        get_header("page-id").try_cast("long").alias("page_id"),
        get_header("target-uri").alias("url"),
        get_header("date").try_cast("timestamp").alias("fetched_at"),
        get_header("payload-digest").alias("stated_digest"),
        get_header("refers-to").alias("refers_to_record"),
        "http_headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, with_payload: bool = False) -> DataFrame:
    """Add the full payload's ``payload_bytes`` and ``payload_digest`` (SHA-256) to the output of :func:`read_records`.

    Both are computed from the stored bytes. A revisit inherits them, and the payload if ``with_payload`` is set, from
    the response with the same stated digest, whose page id becomes ``refers_to``. If several responses match, the one
    with the smallest page id is used; if none match, the values are null. Responses with no revisits are filtered out
    of the lookup.
    """
    is_response = col("record_type") == "response"
    with_digests = records.withColumns(
        {
            "payload_bytes": octet_length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    )
    checkpointed = runtime.checkpoint(
        with_digests if with_payload else with_digests.drop("payload", "http_headers")
    )
    inherited_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payload]

    revisit_digests = (
        checkpointed.filter(~is_response).select("stated_digest").dropna().distinct()
    )
    originals = (
        lookup_join(
            checkpointed.filter(is_response), revisit_digests, ["stated_digest"]
        )
        .groupBy("stated_digest")
        .agg(
            F.min(
                struct(
                    col("page_id").isNull().alias("unnumbered"),
                    "page_id",
                    *inherited_cols,
                )
            ).alias("original")
        )
    )
    resolved_cols = {
        name: when(is_response, col(name)).otherwise(col("original")[name])
        for name in inherited_cols
    }
    resolved_cols["refers_to"] = when(~is_response, col("original.page_id"))
    return (
        lookup_join(checkpointed, originals, ["stated_digest"], "left")
        .withColumns(resolved_cols)
        .drop("original")
    )


def _find_original_records(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` record for each duplicated digest whose payload is at least ``min_bytes`` long."""
    first_record = F.min(
        struct(
            col("page_id").isNull().alias("unnumbered"),
            "page_id",
            "record_id",
            "url",
            "date",
        )
    )
    by_digest = headers.filter(col("size") >= min_bytes).groupBy("digest")
    return by_digest.agg(
        first_record.alias("original"), count("*").alias("captures")
    ).filter("captures > 1")


def _with_header_fields(captures: DataFrame, now: str) -> DataFrame:
    """Derive the columns needed for WARC headers. Record ids are content hashes, so they are stable across retries."""

    def optional_column(name: str, data_type: str) -> Column:
        return (col(name) if name in captures.columns else lit(None)).cast(data_type)

    payload = coalesce(col("payload").cast("binary"), lit(b""))
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    fetched_at_utc = to_utc_timestamp(
        optional_column("fetched_at", "timestamp"), current_timezone()
    )
    html_headers = concat(
        lit(_HTML_RESPONSE), octet_length(payload).cast("string")
    ).cast("binary")
    normalized = captures.select(
        "page_id",
        coalesce(url, lit(UNKNOWN_URL)).alias("url"),
        coalesce(
            date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), lit(now)
        ).alias("date"),
        coalesce(optional_column("http_headers", "binary"), html_headers).alias(
            "http_headers"
        ),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    record_hash = md5(concat_ws(" ", "page_id", "date", "digest", "url"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return normalized.withColumn("record_id", record_id)


def _format_record(original: Column | None = None) -> Column:
    """Serialize a response record with its payload or, if ``original`` is given, a revisit record without one."""
    blank_line = lit(b"\r\n\r\n")
    revisit_fields = {}
    block = concat(
        "http_headers", blank_line, col("payload") if original is None else lit(b"")
    )
    if original is not None:
        revisit_fields = {
            "WARC-Profile": lit(_REVISIT_PROFILE),
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": original.date,
        }
    fields = {
        "WARC-Type": lit("revisit" if revisit_fields else "response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        **revisit_fields,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    return concat(_format_header(fields).cast("binary"), blank_line, block, blank_line)


def _format_header(fields: Mapping[str, Column]) -> Column:
    """Serialize a WARC header, omitting fields whose value is null."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines)
