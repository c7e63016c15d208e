"""Read claims from CSV files."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.functions import csv_text
from lossframe.functions import sql_text as sql
from lossframe.kernels import csv_types
from lossframe.operators.ranking import with_row_numbers
from lossframe.sources import arrivals, files
from lossframe.sources.csv_records import CsvFiles, read_records, read_rejections
from lossframe.sources.versions import Version, VersionStore

# Field values that are read as null, whether quoted or not.
MISSING_TOKENS = (*csv_text.NULL_TOKENS, "n/a")

_INFERENCE_SAMPLE_ROWS = 100
_MANIFEST_FILE = "_contents.json"


class _Manifest(NamedTuple):
    """Metadata for a parsed table version. ``parts`` lists the versions that hold its records, ending with this one."""

    request: str
    state: arrivals.ListingState | None
    parts: list[str]
    types: dict[str, str]
    has_rows: bool

    @classmethod
    def of(cls, spark: SparkSession, parsed: Version) -> _Manifest:
        manifest = cls(
            **json.loads(files.read_text(spark, f"{parsed.path}/{_MANIFEST_FILE}"))
        )
        return manifest._replace(state=arrivals.ListingState(*manifest.state))

    def folders(self, parsed: Version) -> list[str]:
        return [f"{parsed.path.rpartition('/')[0]}/{name}" for name in self.parts]


def read_claims(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    known_types: Mapping[str, str] | None = None,
    store: str | None = None,
    set_aside: bool = False,
) -> DataFrame:
    """Read CSV files with headers, treating tokens such as NA as null. Large files are split across tasks.

    Quoted fields can contain commas, doubled quotes and line breaks. Numbers can be padded or infinite; strings are
    left unchanged. Columns are matched by name across files. ``schema`` selects and casts columns by name. If it is
    omitted, the type of each column not in ``known_types`` is inferred from all of its values.

    The parsed data is cached as Parquet under ``store`` (by default, in the shared directory) and read from there.
    Later calls, including those from other applications, parse only new files and append any new columns to the
    schema. All files are reparsed if one was removed, rewritten or added with an older modification time.

    A record with the wrong field count, or with a value that cannot be cast to its declared type, fails the read. With
    ``set_aside``, it is quarantined instead and available from :func:`read_rejected_records`. An unterminated quote
    always fails the read, because it makes the boundaries of later records ambiguous.
    """
    return read_parsed(
        spark, parse_claims(spark, path, schema, known_types, store, set_aside)
    )


def parse_claims(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    known_types: Mapping[str, str] | None = None,
    store: str | None = None,
    set_aside: bool = False,
) -> Version:
    """Return the cached table version behind :func:`read_claims`, building a new one only if the files changed."""
    path, declared_types = str(path), dict(known_types or {})
    if schema is not None:
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        declared_types = {
            field.name: field.dataType.simpleString() for field in struct_type
        }
    request = (path, declared_types, schema is None, set_aside)
    current_state = arrivals.state(spark, path)
    version_store = VersionStore(
        spark, store or runtime.get_cache_path(spark, "parsed-csv", request)
    )

    def build_version(folder: str) -> None:
        previous = _load_reusable_manifest(
            spark, version_store.latest(), path, repr(request)
        )
        source = CsvFiles(
            spark,
            path,
            arrivals.between(previous.state, current_state),
            list(previous.types),
        )
        types = {
            name: declared_types.get(name, "string")
            for name in (source.columns if schema is None else declared_types)
        }
        new_df = source.write(folder, types, set_aside, MISSING_TOKENS)
        has_rows = not new_df.isEmpty()
        types |= _widen_types(
            previous,
            new_df if has_rows else None,
            [name for name in types if name not in declared_types],
        )
        parts = [*previous.parts, folder.rpartition("/")[2]]
        manifest = _Manifest(
            repr(request), current_state, parts, types, previous.has_rows or has_rows
        )
        files.write_text(
            spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest._asdict())
        )

    return version_store.made_from((request, current_state), build_version)


def read_parsed(spark: SparkSession, parsed: Version) -> DataFrame:
    manifest = _Manifest.of(spark, parsed)
    cast_exprs = [
        f"CAST({sql.identifier(name)} AS {dtype})"
        for name, dtype in manifest.types.items()
    ]
    return read_records(spark, *manifest.folders(parsed)).selectExpr(*cast_exprs)


def read_rejected_records(spark: SparkSession, parsed: Version) -> DataFrame:
    """Return the ``file``, ``reason``, first invalid ``column_name`` and raw ``record`` of each rejected record."""
    return read_rejections(spark, *_Manifest.of(spark, parsed).folders(parsed))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into file_id, line_no, delivered_at and raw_line columns.

    file_id is a hash of the file's path and delivered_at is its modification time. Large files are split across tasks.
    """
    lines_df = spark.read.text(path).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        expr(
            "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')"
        ).alias("delivered_at"),
        col("value").alias("raw_line"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("order_in_block"),
    )
    numbered_df = with_row_numbers(lines_df, ["file_id"], ["block", "order_in_block"])
    return numbered_df.select(
        "file_id", col("place").alias("line_no"), "delivered_at", "raw_line"
    )


def _load_reusable_manifest(
    spark: SparkSession, latest: Version | None, path: str, request: str
) -> _Manifest:
    """Return the latest manifest if it matches the request and files have only been added since, else an empty one."""
    if latest and files.exists(spark, f"{latest.path}/{_MANIFEST_FILE}"):
        manifest = _Manifest.of(spark, latest)
        if manifest.request == request and arrivals.is_append_only(
            spark, path, manifest.state
        ):
            return manifest
    return _Manifest(request, None, [], {}, False)


def _widen_types(
    earlier: _Manifest, added: DataFrame | None, columns: Sequence[str]
) -> dict[str, str]:
    """Infer types that fit both the existing and new values of ``columns``, scanning only the ``added`` rows."""
    # A new column is null in any existing rows, which rules out inferring it as an integer.
    if earlier.has_rows or added is None:
        types = {name: earlier.types.get(name, "double") for name in columns}
    else:
        types = dict.fromkeys(columns, "bigint")
    if added is not None:
        # One non-numeric value makes a column a string, so check a sample first and fully scan only the other columns.
        for df in (added.limit(_INFERENCE_SAMPLE_ROWS), added):
            inferred_types = _infer_types(
                df, [name for name, dtype in types.items() if dtype != "string"]
            )
            types |= {
                name: max(dtype, types[name], key=csv_types.TYPE_WIDENING_ORDER.index)
                for name, dtype in inferred_types.items()
            }
    return types


def _infer_types(fields: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    # Use positional aliases because mapInArrow treats a dot in a column name as struct field access.
    aliased_df = fields.selectExpr(
        *[f"{sql.identifier(name)} AS field_{i}" for i, name in enumerate(columns)]
    )
    type_ranks_df = aliased_df.mapInArrow(csv_types.widths, csv_types.TYPE_RANKS_SCHEMA)
    max_ranks = runtime.collect_bounded(
        type_ranks_df.groupBy("column_no").agg(F.max("width")), len(columns), "columns"
    )
    return dict.fromkeys(columns, "double") | {
        columns[i]: csv_types.TYPE_WIDENING_ORDER[rank] for i, rank in max_ranks
    }
