"""Detect and collapse repeated word sequences, which are common in spam and degenerate model output.

A *run* is a maximal span of words with smallest period q, meaning that words q positions apart are identical. A run is
reported if it spans at least ``min_repeats`` periods and ``min_words`` words. There is no limit on period length.

Text is split recursively at words that are too rare in their segment to be part of a run, until no more splits are
possible. This prunes most ordinary prose, and only the remaining segments are scanned at each lag. No shuffle is needed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get
from pyspark.sql.types import StructType

from lossframe.llm import corpus
from lossframe.llm.kernels import periods

MIN_REPEATS = 4
MIN_WORDS = 6

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row, including duplicates.

    Each run has a ``start`` (zero-based word index), a ``length`` and a ``period``. Runs may overlap or nest, and are
    sorted by start, then period. The collapsed text drops every word that falls after the first period of any run and
    joins the rest with single spaces. Words are compared exactly. A null or blank text has no runs and collapses to an
    empty string.
    """
    if min_repeats < 3:
        raise ValueError(f"A run needs at least 3 repeats, not {min_repeats}.")
    detect_runs = partial(
        periods.find_and_collapse, min_repeats=min_repeats, min_words=min_words
    )
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return docs.select("doc_id", corpus.text_bytes()).mapInArrow(detect_runs, schema)


def longest_run() -> Column:
    """Return the longest run in ``runs``, or null if empty. Ties go to the earliest start, then the shortest period."""
    return get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
