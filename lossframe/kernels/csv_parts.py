"""Write parsed CSV records to Parquet directly from Arrow batches.

Spark would convert each batch to rows, copy them twice and pass values to its writer one at a time. For a wide table
that costs several times as much as the parsing itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark import TaskContext

# SQL type -> (Arrow type, regex for the formats that Arrow and Spark parse identically). None accepts any value.
FAST_PATH_TYPES = {
    "string": (pa.string(), None),
    "bigint": (pa.int64(), r"\A-?[0-9]+\z"),
    "double": (pa.float64(), r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?\z"),
    "timestamp_ntz": (
        pa.timestamp("us"),
        r"\A[1-9]\d{3}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
    ),
}

_ROW_GROUP_BYTES = 64 << 20


def can_reach(folder: str) -> bool:
    """Check whether Arrow can access the directory at this URI. Arrow supports fewer file systems than Spark."""
    try:
        filesystem, path = fs.FileSystem.from_uri(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def store_plain(
    lines: Iterable[pa.RecordBatch],
    parse: Callable,
    fields: Sequence[str],
    schema: pa.Schema,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Write batches from ``parse`` that contain only complete records in fast-path formats, and yield the rest.

    ``fields`` map by position to the columns of ``schema``. Each task writes one hidden temporary file and renames it
    on completion, so a retried task overwrites its earlier output.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    buffer = []
    buffered_bytes = 0
    has_rows = False
    with parquet.ParquetWriter(
        temp_path, schema, filesystem=filesystem, store_schema=False
    ) as writer:
        for batch in parse(lines):
            typed_batch = _try_cast_batch(batch, fields, schema)
            if typed_batch is None:
                yield batch
                continue
            buffer.append(typed_batch)
            buffered_bytes, has_rows = (
                buffered_bytes + typed_batch.get_total_buffer_size(),
                True,
            )
            if buffered_bytes >= _ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            writer.write_table(pa.Table.from_batches(buffer))
    if has_rows:
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():05d}.parquet"
        )
    else:
        filesystem.delete_file(temp_path)


def _try_cast_batch(
    batch: pa.RecordBatch, fields: Sequence[str], schema: pa.Schema
) -> pa.RecordBatch | None:
    """None if any row is an edge, does not fit its header, or has a value that Spark has to judge."""
    if batch["edge"].null_count < len(batch):
        return None
    if "source" in batch.schema.names and batch["source"].field("fits").false_count:
        return None
    patterns = dict(FAST_PATH_TYPES.values())
    columns = []
    for column, arrow_type in zip(batch.select(fields).columns, schema.types):
        if patterns[arrow_type]:
            if pc.match_substring_regex(
                column.cast(pa.binary()), patterns[arrow_type]
            ).false_count:
                return None
            try:
                column = column.cast(arrow_type)
            except pa.ArrowInvalid:
                return None
        columns.append(column)
    return pa.RecordBatch.from_arrays(columns, schema=schema)
