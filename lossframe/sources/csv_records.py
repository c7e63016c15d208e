"""Splittable CSV parsing with support for multiline quoted fields.

A task that starts in the middle of a file cannot tell whether its first line starts a record or continues one. The
files are therefore read in two passes over the same splits:

1. Each split is summarized as a quote state transition. A prefix scan over the summaries gives the start state of
   every split.
2. Each task parses and writes the records contained in its split. Only fragments of records that cross a split
   boundary (at most two per split) are shuffled and reassembled.

Parsing matches Python's ``csv`` module: line breaks inside quotes are preserved, and a quote that does not open a field
is a literal character. Records can end in LF, CRLF or CR, but files are split only at LF.
"""

from __future__ import annotations

import csv
import io
import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    contains,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from lossframe import runtime
from lossframe.functions.sql_text import identifier, text
from lossframe.kernels import csv_parts, csv_splits
from lossframe.sources import files

MAX_LAYOUTS = 1_000

# One row per split boundary is broadcast, so splits grow beyond the configured size to stay within this limit.
_MAX_BOUNDARIES = 500_000
_MIN_SPLIT_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20

_EDGE = "_csv_edge"
_SOURCE = "_csv_source"
_REJECTION = "_csv_rejection"
_PART = "_csv_part"
_RECORDS = f"{_PART}=records"
_EDGES = f"{_PART}=edges"
_REJECTED = f"{_PART}=rejected"
_SCHEMA_FILE = "_schema.json"
_REJECTION_TYPE = (
    "STRUCT<file: STRING, reason: STRING, column_name: STRING, record: STRING>"
)


class CsvFiles:
    """Parser for the UTF-8 CSV files with headers at ``path``. The constructor runs the first pass.

    Columns are matched by name and are null for files that lack them. Blank lines and empty files are skipped. An
    unterminated quote or a duplicate column name raises an error.

    ``chosen`` is a predicate on ``_metadata`` that filters the files. ``columns`` come first, even if no file has them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        chosen: Column | None = None,
        columns: Sequence[str] = (),
    ):
        chosen = lit(True) if chosen is None else chosen
        self._callers_session = spark
        self._spark = runtime.clone_session(
            spark, _get_fixed_split_conf(spark, path, chosen)
        )
        lines_df = self._spark.read.text(path, lineSep="\n").where(chosen)
        self._lines = lines_df.select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("offset"),
            col("value").cast("binary").alias("line"),
        )
        self.splits = runtime.checkpoint(
            _with_start_states(_summarize_splits(self._lines))
        )
        self._layouts = _layouts(self.splits)
        self.columns = list(dict.fromkeys(chain(columns, *self._layouts.values())))
        if not self.columns:
            raise ValueError(f"No file at {path} has a header.")

    def write(
        self,
        folder: str,
        types: Mapping[str, str] | None = None,
        set_aside: bool = False,
        missing: Sequence[str] = (),
    ) -> DataFrame:
        """Write the records as Parquet to ``folder``, which must not exist, and return them via :func:`read_records`.

        ``types`` maps the columns to write to their SQL types. By default, all columns are written as strings. Fields
        that match a ``missing`` token become null.

        A record with the wrong field count, or with a value that cannot be cast to its type, raises an error. With
        ``set_aside``, it is quarantined instead and available from :func:`read_rejections`.
        """
        if files.exists(self._spark, folder):
            raise FileExistsError(f"{folder} already exists.")
        types = types or dict.fromkeys(self.columns, "string")
        aliases = {name: f"field_{i}" for i, name in enumerate(self.columns)}
        layouts = {
            header: [aliases[name] for name in names]
            for header, names in self._layouts.items()
        }
        schema = StructType(
            [StructField(name, StringType()) for name in aliases.values()]
        )
        schema.add("edge", from_arrow_type(csv_splits.BOUNDARY_STRUCT))
        cast_fn = "TRY_CAST" if set_aside else "CAST"
        cast_exprs = [
            f"{cast_fn}({identifier(name)} AS {dtype}) AS {identifier(name)}"
            for name, dtype in types.items()
        ]
        column_names = [*self.columns, _EDGE]
        select_exprs = [*cast_exprs, _EDGE]
        partition_col = when(isnotnull(_EDGE), "edges")
        if set_aside:
            schema.add("source", from_arrow_type(csv_splits.SOURCE_STRUCT))
            column_names.append(_SOURCE)
            select_exprs.append(
                f"{_rejection_sql(_first_invalid_column_sql(types))} AS {_REJECTION}"
            )
            partition_col = partition_col.when(isnotnull(_REJECTION), "rejected")

        def make_parser(kernel: Callable) -> Callable:
            return partial(
                kernel, layouts=layouts, schema=to_arrow_schema(schema), missing=missing
            )

        def apply_parser(df: DataFrame, parse: Callable) -> DataFrame:
            fields_df = df.mapInArrow(parse, schema)
            return (
                fields_df.toDF(*column_names)
                .selectExpr(*select_exprs)
                .withColumn(_PART, partition_col.otherwise("records"))
            )

        records_uri = files.make_folder(self._spark, f"{folder}/{_RECORDS}")
        in_split_df = apply_parser(
            self._lines_with_states(),
            _wrap_with_writer(
                make_parser(csv_splits.parse_splits), aliases, types, records_uri
            ),
        )
        in_split_df.write.mode("append").partitionBy(_PART).parquet(folder)

        if files.exists(self._spark, f"{folder}/{_EDGES}"):
            fragments_df = self._spark.read.schema(
                in_split_df.select(_EDGE).schema
            ).parquet(f"{folder}/{_EDGES}")
            cross_split_df = apply_parser(
                _merge_boundary_records(fragments_df.select(f"{_EDGE}.*")),
                make_parser(csv_splits.parse_stitched),
            )
            cross_split_df.write.mode("append").partitionBy(_PART).parquet(folder)
        files.make_folder(self._spark, f"{folder}/{_REJECTED}")
        output_schema = in_split_df.drop(_EDGE, _REJECTION, _PART).schema
        files.write_text(
            self._spark, f"{folder}/{_RECORDS}/{_SCHEMA_FILE}", output_schema.json()
        )
        return read_records(self._callers_session, folder)

    def _lines_with_states(self) -> DataFrame:
        layout_index = (
            array_position(
                array(*map(lit, self._layouts)).cast("array<binary>"), col("header")
            )
            - 1
        )
        start_states_df = self.splits.where("offset > 0").select(
            xxhash64("file").alias("file_id"),
            "offset",
            "inside",
            "origin",
            layout_index.cast("int").alias("layout"),
        )
        lines_df = self._lines.withColumn("file_id", xxhash64("file"))
        return lines_df.join(
            broadcast(start_states_df), ["file_id", "offset"], "left"
        ).drop("file_id")


def read_records(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the union of the tables written by :meth:`CsvFiles.write`, using the schema of the last one."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folders[-1]}/{_RECORDS}/{_SCHEMA_FILE}"))
    )
    return spark.read.schema(schema).parquet(
        *[f"{folder}/{_RECORDS}" for folder in folders]
    )


def read_rejections(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the rejected records in ``folders`` as ``file``, ``reason``, ``column_name`` and the raw ``record``.

    The reason is either 'field_count', for which ``column_name`` is null, or 'bad_value'.
    """
    reader = spark.read.schema(f"{_REJECTION} {_REJECTION_TYPE}")
    return reader.parquet(*[f"{folder}/{_REJECTED}" for folder in folders]).select(
        f"{_REJECTION}.*"
    )


def _wrap_with_writer(
    parse: Callable, fields: Mapping[str, str], types: Mapping[str, str], folder: str
) -> Callable:
    """Wrap ``parse`` to write directly to ``folder`` where possible. Spark casts and writes the remaining rows."""
    supports_fast_path = all(
        name in fields and dtype in csv_parts.FAST_PATH_TYPES
        for name, dtype in types.items()
    )
    if not supports_fast_path or not csv_parts.can_reach(folder):
        return parse
    schema = pa.schema(
        {name: csv_parts.FAST_PATH_TYPES[dtype][0] for name, dtype in types.items()}
    )
    selected_fields = [fields[name] for name in types]
    return partial(
        csv_parts.store_plain,
        parse=parse,
        fields=selected_fields,
        schema=schema,
        folder=folder,
    )


def _first_invalid_column_sql(types: Mapping[str, str]) -> str:
    """Build a SQL expression for the name of the first column that fails its cast, or null if none does."""
    cast_checks = [
        f"IF({field} IS NOT NULL AND TRY_CAST({field} AS {dtype}) IS NULL, {text(name)}, NULL)"
        for field, (name, dtype) in zip(map(identifier, types), types.items())
        if dtype != "string"
    ]
    return f"coalesce({', '.join([*cast_checks, text(None)])})"


def _rejection_sql(invalid_column_sql: str) -> str:
    """SQL that is null for a sound record. One that does not fit its header has only null fields."""
    reason = f"IF({_SOURCE}.fits, 'bad_value', 'field_count')"
    details = f"CAST(struct({_SOURCE}.file, {reason}, {invalid_column_sql}, {_SOURCE}.text) AS {_REJECTION_TYPE})"
    return (
        f"IF(NOT {_SOURCE}.fits OR {invalid_column_sql} IS NOT NULL, {details}, NULL)"
    )


def _get_fixed_split_conf(
    spark: SparkSession, path: str, chosen: Column
) -> dict[str, int]:
    """Return Spark settings that give both passes identical splits, even if executors are added or removed."""
    total_bytes = (
        spark.read.format("binaryFile")
        .load(path)
        .where(chosen)
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )
    bytes_per_core = max(
        math.ceil(total_bytes / spark.sparkContext.defaultParallelism), _MIN_SPLIT_BYTES
    )
    configured_bytes = runtime.get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return {
        "spark.sql.files.maxPartitionBytes": max(
            min(configured_bytes, bytes_per_core),
            math.ceil(total_bytes / _MAX_BOUNDARIES),
        ),
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES,
        # Write records, boundary fragments and rejections concurrently to avoid sorting by the partition column.
        "spark.sql.maxConcurrentOutputFileWriters": 4,
    }


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Summarize each split's quote state transition. Only quoted lines and possible headers send text to Python."""
    needs_text = contains("line", lit(b'"')) | (col("offset") == 0)
    masked_df = lines_df.withColumn(
        "line", when(needs_text, col("line")).otherwise(lit(b""))
    )
    return masked_df.mapInArrow(csv_splits.summarise, csv_splits.SPLIT_SUMMARY_SCHEMA)


def _with_start_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each split's file header, whether it starts ``inside`` quotes, and the ``origin`` of the open record.

    A split either resets the quote state to a fixed value, toggles it or leaves it unchanged. Its end state is
    therefore the value from the most recent reset, inverted once for each toggle since then.
    """
    file_window = Window.partitionBy("file").orderBy("offset")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    flipped = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        summaries_df.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", coalesce(last_reset, lit(False)) != flipped)
        .withColumn("inside", lag("ends_inside", 1, False).over(file_window))
        .select(
            "file",
            "offset",
            "inside",
            first("header").over(running_window).alias("header"),
            F.max(when(~col("inside") | col("closes"), col("offset")))
            .over(preceding_window)
            .alias("origin"),
            (col("ends_inside") & lead("offset").over(file_window).isNull()).alias(
                "cut_off"
            ),
        )
    )


def _layouts(splits_df: DataFrame) -> dict[bytes, list[str]]:
    """Map each distinct header to its column names, ordered by file path."""
    is_malformed = col("cut_off") | (isnull("header") & (col("offset") > 0))
    headers_df = splits_df.groupBy("header").agg(
        F.min("file"), F.min(when(is_malformed, col("file")))
    )
    layouts = {}
    for header, file, malformed_file in sorted(
        runtime.collect_bounded(headers_df, MAX_LAYOUTS, "headers"),
        key=lambda row: row[1],
    ):
        if malformed_file:
            raise ValueError(
                f"{malformed_file} ends inside a quoted field, or does not start with a header."
            )
        if header is not None:
            names = next(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(header.decode(errors="replace"), newline="")
                    ),
                )
            )
            names = [name or f"_c{i}" for i, name in enumerate(names)]
            if len(set(map(str.lower, names))) < len(names):
                raise ValueError(f"The header of {file} repeats a name.")
            layouts[bytes(header)] = names
    return layouts


def _merge_boundary_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble the ``text`` of records that cross split boundaries. Each group holds the fragments of one record."""
    sorted_fragments = sort_array(
        collect_list(struct("offset", col("text").cast("string").alias("text")))
    )
    return fragments_df.groupBy("file", "origin", "layout").agg(
        array_join(sorted_fragments["text"], "\n").cast("binary").alias("text")
    )
