"""Shared helpers for corpus operators: word splitting, document keys, and joining results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from lossframe import runtime
from lossframe.operators.joins import sparse_lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Documents are keyed by both id and text hash, so a null or reused id never conflates different texts.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

_TEXT_BATCH_BYTES = 1 << 20


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which a task can read even if the encoding is malformed."""
    return text().cast("binary").alias("text")


def words() -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text(), lit(WORD_PATTERN), 0)


def key() -> list[Column]:
    return [col("doc_id"), xxhash64(text()).alias("text_hash")]


def is_holdout(one_in: int) -> Column:
    """Flag about one in ``one_in`` documents as holdout by hashing ``doc_id``. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % one_in == 0, lit(True)).alias(
        "held_out"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate every use in a lambda."""
    return transform(array(value), body)[0]


@contextmanager
def setting(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session config for the jobs that run within the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def checkpoint_in_batches(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, sending text to Python tasks in small Arrow batches. Large ones only buffer as many copies."""
    with setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _TEXT_BATCH_BYTES
    ):
        return runtime.checkpoint(df)


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs``, packed into the struct ``row``, to ``results``, which has at most one row per document key."""
    return sparse_lookup_join(
        docs.select(struct("*").alias("row"), *key()), results, DOC_KEY_COLUMNS
    )


def apply_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop, deduplicate or replicate documents so that each appears the requested number of times.

    ``copy_counts`` has the document key, ``n_rows`` (the current row count) and ``copies`` (the target). If a document
    has duplicate rows, an arbitrary one supplies the columns other than id and text.
    """
    changes = runtime.checkpoint(
        copy_counts.filter("n_rows != 1 OR copies != 1").select(
            *DOC_KEY_COLUMNS, "n_rows", "copies"
        )
    )
    retained_docs = (
        join_doc_results(docs, changes)
        .fillna(1, ["n_rows", "copies"])
        .filter("copies > 0")
    )
    if not changes.filter("n_rows > 1").isEmpty():
        retained_docs = retained_docs.filter("n_rows = 1").unionByName(
            retained_docs.filter("n_rows > 1").dropDuplicates(DOC_KEY_COLUMNS)
        )
    return retained_docs.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
