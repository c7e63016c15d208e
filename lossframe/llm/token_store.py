"""Compressed storage for a tokenized corpus, with random access to any token without decoding its neighbors.

A store is a directory of ``.dac`` files (see ``kernels.dac`` for the format) and a Parquet table, ``manifest``, which
lists each file with the offset of its first token. The manifest is written last and is the source of truth, so orphan
files from failed or retried tasks are never read. Tasks access the directory through PyArrow filesystems.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
)
from tokenizers import Tokenizer

from lossframe import runtime
from lossframe.llm import corpus
from lossframe.llm.kernels import token_files
from lossframe.operators.joins import lookup_join
from lossframe.operators.ranking import with_row_numbers
from lossframe.sources import files

_TASK_TEXT_BYTES = 80 << 20
_MIN_TASK_TEXT_BYTES = 1 << 20
_CELL_BITS = 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_text_bytes: int = 8 << 20,
) -> TokenStore:
    """Tokenize each row, append ``end_id``, and write the token ids to a new store in ascending ``doc_id`` order.

    ``tokenizer_file`` is a local ``tokenizers`` JSON file. Each output file covers about ``file_text_bytes`` of text,
    and documents never span files. Null or empty text is encoded as just ``end_id``. Duplicate rows are preserved.
    Null ids sort last, and distinct texts with the same id are ordered deterministically.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a token store.")
    texts = docs.select(*corpus.key(), corpus.text_bytes()).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_TEXT_BYTES
    )
    n_tasks = max(math.ceil(n_bytes / _TASK_TEXT_BYTES), parallelism, 1)

    # Break ties on the source partition id so that identical rows do not skew a single range partition.
    sort_keys = asc_nulls_last("doc_id"), col("text_hash"), col("origin")
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        n_tasks, *sort_keys
    )

    # Broadcast the tokenizer so each worker loads it once. Loading it per task would leak a few megabytes each time.
    write = partial(
        token_files.write,
        folder=files.make_folder(spark, folder),
        tokenizer=spark.sparkContext.broadcast(Tokenizer.from_file(tokenizer_file)),
        end_id=end_id,
        file_text_bytes=file_text_bytes,
    )
    written = (
        partitioned.sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write, token_files.FILES_SCHEMA)
    )
    offsets = with_row_numbers(
        corpus.checkpoint_in_batches(written),
        [],
        ["part", "number"],
        {"stop": col("n_tokens")},
    )
    start = (col("stop") - col("n_tokens")).alias("start")
    offsets.select("file", start, "n_tokens", "n_documents", "n_bytes").write.parquet(
        f"{folder}/manifest"
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for the token store in ``folder``. Positions are zero-based token offsets across all documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._folder = files.make_folder(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (little-endian uint32) for each document."""
        n_tasks = runtime.choose_task_count(
            self.manifest.sparkSession, self.manifest.count()
        )
        read = partial(token_files.read_documents, folder=self._folder)
        return (
            self.manifest.select("file", "start")
            .repartition(n_tasks)
            .mapInArrow(read, token_files.DOCUMENTS_SCHEMA)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row, dropping positions that are out of range."""
        last_position = col("start") + col("n_tokens") - 1
        buckets = sequence(
            shiftright("start", _CELL_BITS), shiftright(last_position, _CELL_BITS)
        )
        file_ranges = self.manifest.select(
            "file", "start", "n_tokens", explode(buckets).alias("cell")
        )
        position = col("position").cast("long")
        probes = positions.select(
            position, shiftright(position, _CELL_BITS).alias("cell")
        )
        matched = lookup_join(probes, file_ranges, ["cell"]).filter(
            col("position").between(col("start"), last_position)
        )
        read = partial(token_files.read_tokens, folder=self._folder)
        sorted_positions = matched.select(
            "file", "start", "position"
        ).sortWithinPartitions("position")
        return sorted_positions.mapInArrow(read, token_files.TOKENS_SCHEMA)
