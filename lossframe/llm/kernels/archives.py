"""Read and write ``.warc.gz`` files, in which each record is a separate gzip member."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

LOCATION_SCHEMA = "uri string, offset bigint, length bigint"
FILES_SCHEMA = "file string, n_records bigint, n_bytes bigint"
RECORDS_SCHEMA = "headers map<string, string>, http_headers binary, payload binary"

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20


def stage(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress each ``record`` into a staging file and replace it with its location.

    Files roll over at the first batch boundary after reaching ``file_bytes``.
    """
    fs, path = FileSystem.from_uri(folder)
    batches = filter(len, batches)
    for first_batch in batches:
        filename = uuid.uuid4().hex
        with fs.open_output_stream(
            f"{path}/{filename}", buffer_size=_BUFFER_BYTES
        ) as out:
            for batch in chain([first_batch], batches):
                members = (
                    gzip.compress(record.as_py(), compresslevel=4, mtime=0)
                    for record in batch["record"]
                )
                offsets = np.cumsum([out.tell(), *map(out.write, members)])
                location = {
                    "uri": pa.repeat(f"{folder}/{filename}", len(batch)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
                yield pa.record_batch(
                    {key: batch[key] for key in batch.column_names if key != "record"}
                    | location
                )
                if offsets[-1] >= file_bytes:
                    break


def write(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    """Write each ``record``, or the staged record at its location if it is null, and yield metadata for each file.

    Each task attempt uses unique file names.
    """
    fs, path = FileSystem.from_uri(folder)
    members = _read_gzip_members(batches)
    for first_member in members:
        filename = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
        ) as out:
            n_bytes = out.write(
                gzip.compress(_build_warcinfo_record(filename, date), mtime=0)
            )
            for n_records, member in enumerate(chain([first_member], members), 1):
                n_bytes += out.write(member)
                if n_bytes >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records from the compressed or uncompressed archive at each ``uri``."""
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path) as stream:
            for headers, block in _parse_warc_records(
                io.BufferedReader(stream, _BUFFER_BYTES), uri
            ):
                is_http = headers.get("content-type", "").startswith("application/http")
                http_headers, _, payload = (
                    block.partition(b"\r\n\r\n") if is_http else (None, None, block)
                )
                rows.append(
                    {
                        "headers": list(headers.items()),
                        "http_headers": http_headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _read_gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    """Yield one gzip member per row. The rows must reference every record of each staged file, in order."""
    for uri, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("uri")
    ):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path, buffer_size=_BUFFER_BYTES) as staged_file:
            for row in rows:
                member = staged_file.read(row["length"])
                yield (
                    member
                    if row["record"] is None
                    else gzip.compress(row["record"], compresslevel=4, mtime=0)
                )


def _parse_warc_records(
    stream: BinaryIO, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in filter(bytes.strip, stream):
        headers, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        length = headers.get("content-length", "")
        block = (
            stream.read(int(length))
            if version.startswith(b"WARC/") and length.isdigit()
            else None
        )
        if block is None or len(block) < int(length):
            raise ValueError(f"{uri} has a damaged or cut-off record.")
        yield headers, block


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    block = "software: lossframe\r\nformat: WARC File Format 1.1\r\n"
    return (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid.uuid4().urn}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Filename: {filename}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(block)}\r\n\r\n"
        f"{block}\r\n\r\n"
    ).encode()
