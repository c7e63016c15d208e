"""Language identification using a single bit-sliced Bloom filter for all languages.

Each filter slot has one bit per language, so a few lookups return a bitmask of all languages that contain a letter
n-gram. Hits are counted per language and corrected for expected false positives, and the highest-scoring language is
predicted. Training uses all text without sampling, and the shard count is sized for the language with the most n-grams.

Small filters are broadcast. Large filters stay distributed, and each block of texts queries the shards for its distinct
n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_first,
    bit_or,
    col,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    zip_with,
)

from lossframe import runtime
from lossframe.llm import corpus
from lossframe.llm.kernels import letters

UNDETERMINED = "und"
MAX_LANGUAGES = 1_024

_SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageBloomFilter:
    """A sharded Bloom filter of n-grams by language.

    ``shards`` has one row per ``shard``, and ``shape`` is (shard count, slots per shard, bytes per slot). Bit i of a
    slot corresponds to ``languages[i]``. Languages are sorted by amount of training text, descending.
    """

    languages: Sequence[str]
    shards: DataFrame
    shape: tuple[int, int, int]
    n_hashes: int
    gram_lengths: Sequence[int]

    def false_positive_rates(self) -> list[float]:
        """Return, for each language, the probability that an n-gram it does not contain has all its bits set."""
        rates = self.shards.select(posexplode("rates").alias("language", "rate"))
        # Sum as decimals so the result does not depend on aggregation order.
        sums = dict(
            rates.groupBy("language")
            .agg(F.sum(col("rate").cast("decimal(38, 28)")))
            .collect()
        )
        return [
            float(sums.get(i, 0)) / self.shape[0] for i in range(len(self.languages))
        ]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

        The score is the n-gram hit rate, corrected for false positives. Null texts and texts without letters get
        ``und`` and 0, as do all texts if the filter has no languages. Ties go to the language with more training text.
        Duplicate rows are preserved.
        """
        if not self.languages:
            return docs.select(
                "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
            )
        rates = self.false_positive_rates()
        if max(rates) == 1:
            raise ValueError(
                f"The filter is full for {self.languages[rates.index(1)]}; fit it without filter_bytes."
            )
        has_letter = corpus.text().rlike(r"\p{L}").alias("has_letter")
        hit_counts = self._count_hits(
            docs.select(col("doc_id").cast("long"), has_letter, corpus.text_bytes())
        )
        scores = zip_with(
            "hits",
            lit(rates),
            lambda hits, rate: greatest(
                try_divide(try_divide(hits, "n_grams") - rate, 1 - rate), lit(0.0)
            ),
        )
        top_lang = element_at(
            lit(list(self.languages)),
            array_position("shares", array_max("shares")).cast("int"),
        )
        return hit_counts.withColumn("shares", scores).select(
            "doc_id",
            when(col("has_letter"), top_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(col("has_letter"), array_max("shares")).otherwise(0.0).alias("score"),
        )

    def _count_hits(self, texts: DataFrame) -> DataFrame:
        """Replace each row's text with its ``n_grams`` count and per-language ``hits``."""
        spark, (n_shards, _, slot_bytes) = texts.sparkSession, self.shape
        schema = "doc_id bigint, has_letter boolean, n_grams bigint, hits array<bigint>"
        options = {"n_languages": len(self.languages), "lengths": self.gram_lengths}
        if math.prod(self.shape) <= runtime.MAX_BROADCAST_BYTES.of(spark):
            bits = np.zeros(self.shape, np.uint8)
            for row in self.shards.select("shard", "bits").collect():
                bits[row.shard] = np.frombuffer(row.bits, np.uint8).reshape(
                    -1, slot_bytes
                )
            bits_bc = spark.sparkContext.broadcast(bits)
            return texts.mapInArrow(
                partial(
                    letters.count_hits, bits=bits_bc, n_hashes=self.n_hashes, **options
                ),
                schema,
            )

        # Checkpoint the blocks, since a response is only valid for the exact block that made the request.
        raw_blocks = texts.mapInArrow(
            letters.make_blocks, f"rows array<{texts.schema.simpleString()}>"
        )
        blocks = corpus.checkpoint_in_batches(
            raw_blocks.withColumn("block", monotonically_increasing_id())
        )
        build_requests = partial(
            letters.ask_shards, n_shards=n_shards, lengths=self.gram_lengths
        )
        lookup_masks = partial(
            letters.answer_blocks, width=slot_bytes, n_hashes=self.n_hashes
        )
        responses = (
            blocks.mapInArrow(
                build_requests, "block bigint, shard bigint, grams binary"
            )
            .unionByName(self.shards.select("shard", "bits"), allowMissingColumns=True)
            .repartition(runtime.choose_task_count(spark, n_shards), "shard")
            .sortWithinPartitions("shard", asc_nulls_first("block"))
            .mapInArrow(lookup_masks, "block bigint, shard bigint, masks binary")
        )
        count_hits = partial(
            letters.count_answers, n_shards=n_shards, width=slot_bytes, **options
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return corpus.checkpoint_in_batches(
            cogrouped.applyInArrow(
                lambda block, masks: count_hits(block, masks), schema
            )
        )


def fit_language_filter(
    docs: DataFrame,
    gram_lengths: Sequence[int] = (3, 5),
    min_relative_frequency: float = 0.25,
    filter_bytes: int | None = None,
    n_hashes: int = 3,
    false_positive_rate: float = 0.01,
) -> LanguageBloomFilter:
    """Fit a filter on the ``text`` of all rows with a non-null ``lang``. Duplicate rows are counted each time.

    An n-gram is assigned to a language if its frequency there is at least ``min_relative_frequency`` times its highest
    frequency in any language. Presence alone is not enough: in a large corpus, quotations put every common n-gram into
    every language. Languages without text are omitted.

    Unless ``filter_bytes`` sets the size, the filter is sized to keep the language with the most n-grams at or below
    approximately ``false_positive_rate``.
    """
    if not 0 < false_positive_rate < 1:
        raise ValueError("false_positive_rate must lie between 0 and 1.")
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), corpus.text_bytes()
    )
    count_grams = partial(letters.count_grams, lengths=gram_lengths)
    partial_counts = labelled.mapInArrow(
        count_grams, "lang string, gram bigint, count bigint"
    )
    counts = runtime.checkpoint(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = runtime.collect_bounded(
        counts.groupBy("lang").sum("count"), MAX_LANGUAGES, "languages"
    )
    totals = dict(sorted(totals, key=lambda row: (-row[1], row.lang)))

    schema = "shard bigint, bits binary, rates array<double>"
    if not totals:
        return LanguageBloomFilter(
            [],
            runtime.create_local_df(docs.sparkSession, [], schema),
            (0, 0, 0),
            n_hashes,
            gram_lengths,
        )

    lang_index = array_position(lit(list(totals)), col("lang")).cast("int") - 1
    frequency = (
        col("count") / lit([float(total) for total in totals.values()])[lang_index]
    )
    is_typical = frequency >= min_relative_frequency * F.max(frequency).over(
        Window.partitionBy("gram")
    )
    flagged = counts.select(
        "gram", lang_index.alias("language"), is_typical.alias("typical")
    )
    lang_grams = runtime.checkpoint(flagged.filter("typical").drop("typical"))

    slot_bytes = math.ceil(len(totals) / 8)
    slots = 1 << max((filter_bytes or _SHARD_BYTES) // slot_bytes, 8).bit_length() - 1
    n_shards = (
        1
        if filter_bytes
        else _compute_shard_count(lang_grams, slots, n_hashes, false_positive_rate)
    )
    shape = n_shards, slots, slot_bytes
    build_shard = partial(
        letters.make_shard,
        slots=slots,
        width=slot_bytes,
        n_languages=len(totals),
        n_hashes=n_hashes,
    )
    shards = (
        _build_bloom_bitmaps(lang_grams, shape, n_hashes)
        .groupBy("shard")
        .applyInArrow(lambda words: build_shard(words), schema)
    )
    return LanguageBloomFilter(
        list(totals), runtime.checkpoint(shards), shape, n_hashes, gram_lengths
    )


def _compute_shard_count(
    lang_grams: DataFrame, slots: int, n_hashes: int, target_rate: float
) -> int:
    """Apply the Bloom filter sizing formula. The count is odd so an n-gram's shard is independent of its slots."""
    max_grams = (
        lang_grams.groupBy("language").count().agg(F.max("count")).first()[0] or 0
    )
    return (
        math.ceil(
            -n_hashes * max_grams / math.log1p(-(target_rate ** (1 / n_hashes))) / slots
        )
        | 1
    )


def _build_bloom_bitmaps(
    lang_grams: DataFrame, shape: tuple[int, int, int], n_hashes: int
) -> DataFrame:
    """Return each shard's non-zero 64-bit words.

    Uses double hashing: the two halves of an n-gram's hash give its first slot and its stride.
    """
    n_shards, slots, slot_bytes = shape
    first_slot = col("gram").bitwiseAND(slots - 1)
    stride = shiftrightunsigned("gram", 32).bitwiseOR(1)
    bit_positions = [
        (first_slot + i * stride) % slots * (8 * slot_bytes) + col("language")
        for i in range(n_hashes)
    ]
    return (
        lang_grams.select(
            pmod("gram", lit(n_shards)).alias("shard"),
            explode(array(*bit_positions)).alias("place"),
        )
        .groupBy("shard", shiftright("place", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(place % 64))")).alias("bits"))
    )
