"""Read and write token files: token ids as directly addressable codes (DAC), followed by a document index."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext

from lossframe.llm.kernels.batches import rebatch_by_text_bytes
from lossframe.llm.kernels.dac import DacReader, encode
from lossframe.llm.kernels.tokenizing import Encoder

FILES_SCHEMA = "part int, number int, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
TOKENS_SCHEMA = "position bigint, token_id bigint"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_ENCODE_BATCH_SIZE = 1 << 20
_DECODE_BATCH_SIZE = 1 << 18


def write(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    file_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition in row order and yield each file's metadata. File names are unique per task attempt."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    (fs, path), encoder = FileSystem.from_uri(folder), Encoder(tokenizer.value)
    partition_id = TaskContext.get().partitionId()
    batch_bytes = min(file_text_bytes, _ENCODE_BATCH_SIZE)
    encoded = (
        _encode_batch(batch, encoder, end_id)
        for batch in rebatch_by_text_bytes(batches, batch_bytes)
    )
    for file_number, chunks in enumerate(
        iter(lambda: list(islice(encoded, file_text_bytes // batch_bytes)), [])
    ):
        ids, documents = map(np.concatenate, zip(*chunks))
        chunks.clear()
        documents["end"] = np.cumsum(documents["end"])
        name = (
            f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex[:12]}.dac"
        )
        with fs.open_output_stream(f"{path}/{name}") as out:
            n_bytes = out.write(encode(ids)) + out.write(documents.tobytes())
        key = {
            "part": pa.array([partition_id], pa.int32()),
            "number": pa.array([file_number], pa.int32()),
            "file": [name],
        }
        yield pa.record_batch(
            {
                **key,
                "n_documents": [len(documents)],
                "n_tokens": [len(ids)],
                "n_bytes": [n_bytes],
            }
        )


def read_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the documents in each ``file``. The input ``start`` is the global position of the file's first token."""
    fs, path = FileSystem.from_uri(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            reader, chunk_start = DacReader(file.read_at), 0
            doc_index = np.frombuffer(
                file.read_at(file.size() - reader.n_bytes, reader.n_bytes),
                _DOCUMENT_DTYPE,
            )
            for chunk in np.split(
                doc_index,
                np.flatnonzero(np.diff(doc_index["end"] // _DECODE_BATCH_SIZE)) + 1,
            ):
                offsets = np.append(chunk_start, chunk["end"])
                ids = reader.between(chunk_start, int(offsets[-1])).astype(
                    "<u4", copy=False
                )
                columns = {
                    "doc_id": pa.array(chunk["doc_id"].copy(), mask=~chunk["has_id"]),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": [
                        doc_tokens.tobytes()
                        for doc_tokens in np.split(ids, offsets[1:-1] - chunk_start)
                    ],
                }
                yield pa.record_batch(columns)
                chunk_start = int(offsets[-1])


def read_tokens(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the token id at each ``position``. Expects rows sorted by ``file``."""
    fs, path = FileSystem.from_uri(folder)
    for batch in batches:
        for (name, start), rows in groupby(
            batch.to_pylist(), lambda row: (row["file"], row["start"])
        ):
            positions = [row["position"] for row in rows]
            with fs.open_input_file(f"{path}/{name}") as file:
                reader = DacReader(file.read_at)
                ids = [
                    reader.between(position - start, position - start + 1).item()
                    for position in positions
                ]
            yield pa.record_batch({"position": positions, "token_id": ids})


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's token ids and document index entries, with lengths rather than offsets in ``end``."""
    ids, end_offsets = encoder.encode(batch["text"].to_pylist())
    documents = np.empty(len(end_offsets), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(False)
    documents["end"] = np.diff(end_offsets, prepend=0) + 1
    return np.insert(ids, end_offsets, end_id), documents
