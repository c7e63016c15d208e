"""A distributed n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

Tokens are the words of a text with A-Z lowercased, followed by an end token. Counts and backoff weights are stored in
tables sharded by a 64-bit hash of the whole n-gram. Nothing is pruned, and no table is broadcast or collected.

Documents are batched into blocks. Each block requests its distinct n-grams from the shards and receives their values
as compressed arrays. With many shards, requests go through relays, each merging the requests from a subset of blocks
to a subset of shards. This bounds fan-in and fan-out at every hop, even for the shard that holds a frequent word.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lossframe import runtime
from lossframe.functions.keyed import keyed_hash
from lossframe.llm import corpus
from lossframe.llm.kernels import ngrams
from lossframe.sources import files

ORDER = 2
MAX_DISCOUNTED_COUNT = 5

# Bytes of text that a task processes at once, and the number of corpus tokens per table shard.
BLOCK_BYTES = runtime.SizeThreshold("spark.lossframe.ngramBlockBytes", 10 << 20)
SHARD_TOKENS = runtime.SizeThreshold("spark.lossframe.ngramShardTokens", 2_000_000)

# How many chunks a block or relay splits the n-grams of one order into, and roughly how many a relay merges.
FAN_OUT = runtime.SizeThreshold("spark.lossframe.ngramFanOut", 512)

# Katz does not discount higher counts, so a context with only such counts could not back off. Discount them by this.
_RESERVED_MASS = 0.01
_FALLBACK_DISCOUNT = 0.5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows are large and already compressed.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHARD_KEY_SCHEMA = "n int, shard int"
_SHARD_CHUNKS_SCHEMA = (
    f"block bigint, {_SHARD_KEY_SCHEMA}, keys binary, counts binary, weights binary"
)
_CONTEXT_SUMS_SCHEMA = (
    f"block bigint, {_SHARD_KEY_SCHEMA}, keys binary, freed binary, covered binary"
)


class KatzStatistics(NamedTuple):
    """Corpus-level statistics of a fitted model.

    ``discounts[n - 1][c]`` is subtracted from an n-gram's count c; the last entry applies to all higher counts.
    ``total`` and ``types`` count all and distinct training tokens; ``unknown`` is the out-of-vocabulary probability.
    """

    discounts: list[list[float]]
    total: int
    types: int
    unknown: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model. ``counts`` and ``backoffs`` have one row per order and shard."""

    counts: DataFrame
    backoffs: DataFrame
    shards: int
    statistics: KatzStatistics

    def score(self, docs: DataFrame, smoothing: float = 0.1) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities for each row.

        ``score`` comes from this model, and ``base_score`` from a unigram model with additive ``smoothing``.
        A null or empty text is scored as just the end token. Duplicate rows are each scored.
        """
        spark = docs.sparkSession
        columns = {
            "n_tokens": "bigint",
            "n_known": "bigint",
            "base_score": "double",
            "score": "double",
        }
        scores_schema = ", ".join(
            f"{name} array<{dtype}>"
            for name, dtype in {"doc_id": "bigint", **columns}.items()
        )
        with _staging_dir(spark) as staging_dir:
            blocks, n_tokens = _blocks(docs, f"{staging_dir}/blocks")
            # Process one order at a time, highest first, so that only one order's requests are on disk at once.
            orders = range(len(self.statistics.discounts), 0, -1)
            router = _ShardRouter(blocks, self.shards, staging_dir)
            replies = [
                _materialize(
                    self._look_up(router, n_tokens, n), f"{staging_dir}/replies-{n}"
                )
                for n in orders
            ]
            score_block = partial(
                ngrams.score_block, **self.statistics._asdict(), smoothing=smoothing
            )
            scored = _per_group(
                _union_all(blocks, *replies), ["block"], score_block, scores_schema
            )
            return runtime.checkpoint(
                scored.select(inline(arrays_zip(*scored.columns)))
            )

    def save(self, folder: str) -> None:
        """Write the model to a new directory, with its tables partitioned by order."""
        for name, table in {"counts": self.counts, "backoffs": self.backoffs}.items():
            _materialize(table, f"{folder}/{name}", "n")
        metadata = json.dumps({"shards": self.shards, **self.statistics._asdict()})
        files.write_text(self.counts.sparkSession, f"{folder}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        counts, backoffs = (
            spark.read.schema(_SHARD_CHUNKS_SCHEMA).parquet(f"{folder}/{name}")
            for name in ("counts", "backoffs")
        )
        return cls(counts, backoffs, metadata.pop("shards"), KatzStatistics(**metadata))

    def _look_up(self, router: _ShardRouter, n_tokens: int, n: int) -> DataFrame:
        """Look up the n-grams of order ``n``. Shards are replicated if the corpus is much larger than the model."""
        requests, relay_inputs = router.requests([n], counted=False)
        n_replicas = lit(
            max(n_tokens // (self.shards * SHARD_TOKENS.of(requests.sparkSession)), 1)
        )
        tables = _union_all(self.counts, self.backoffs).where(col("n") == n)
        shard_inputs = _union_all(
            requests.withColumn(
                "copy", pmod(keyed_hash("copy", 0, "block"), n_replicas)
            ),
            tables.withColumn("copy", explode(sequence(lit(0), n_replicas - 1))),
        )
        return router.back(
            _per_group(
                shard_inputs,
                ["shard", "copy"],
                ngrams.answer_requests,
                _SHARD_CHUNKS_SCHEMA,
            ),
            relay_inputs,
        )


class _ShardRouter:
    """Routes chunks between blocks and shards. Each hop targets a narrower span of shards, ending with single ones."""

    def __init__(self, blocks: DataFrame, shards: int, staging_dir: str):
        self._blocks = blocks
        self._shards = shards
        self._scratch = staging_dir
        self.spans = compute_hop_spans(shards, FAN_OUT.of(blocks.sparkSession))

    def requests(
        self, orders: Sequence[int], counted: bool
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Build requests for each block's distinct n-grams and route them to the shards with :meth:`forth`."""
        arrow_schema = _ddl_to_arrow_schema(_SHARD_CHUNKS_SCHEMA)
        list_ngrams = partial(
            ngrams.list_ngrams,
            orders=orders,
            shards=self._shards,
            span=self.spans[0],
            counted=counted,
        )

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (row for batch in batches for row in batch.to_pylist()):
                yield pa.RecordBatch.from_pylist(list(list_ngrams(block)), arrow_schema)

        return self.forth(
            self._blocks.drop("doc_ids").mapInArrow(
                build_requests, _SHARD_CHUNKS_SCHEMA
            )
        )

    def forth(self, chunks: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Route chunks from the widest spans to the shards. Return the delivered chunks and each relay level's input."""
        schema, relay_inputs = chunks.schema.toDDL(), []
        for span in self.spans[1:]:
            n_relays = max(math.ceil(self._blocks.count() * span / self.spans[0]), 1)
            assigned = chunks.withColumn(
                "relay", pmod(keyed_hash("relay", span, "block"), n_relays)
            )
            relay_inputs.append(
                _materialize(assigned, f"{self._scratch}/relayed-{uuid.uuid4().hex}")
            )
            forward_chunks = partial(ngrams.pass_on, shards=self._shards, span=span)
            chunks = _per_group(
                relay_inputs[-1], ["relay", "n", "shard"], forward_chunks, schema
            )
        return chunks, relay_inputs

    def back(self, replies: DataFrame, relay_inputs: list[DataFrame]) -> DataFrame:
        """Route the shards' replies back through the relays to the requesting blocks."""
        for span, requests in reversed(list(zip(self.spans, relay_inputs))):
            combined = _union_all(requests, replies.withColumnRenamed("block", "relay"))
            with_span = combined.withColumn("span", floor(col("shard") / span))
            replies = _per_group(
                with_span,
                ["relay", "n", "span"],
                ngrams.hand_back,
                _SHARD_CHUNKS_SCHEMA,
            )
        return replies


def compute_hop_spans(shards: int, fan_out: int) -> list[int]:
    """Return how many shards a chunk spans at each hop, using the fewest hops ``fan_out`` allows, evenly balanced."""
    n_hops = max(math.ceil(math.log(shards, fan_out)), 1)
    return [math.ceil(shards ** (1 / n_hops)) ** hop for hop in reversed(range(n_hops))]


def fit_katz(
    docs: DataFrame, order: int = ORDER, max_discounted: int = MAX_DISCOUNTED_COUNT
) -> KatzModel:
    """Fit a model on all rows and write its tables to the shared directory.

    For any context, the probabilities of the known tokens and one unknown token sum to 1. Duplicate rows are counted
    each time they occur. With empty input, every token is unknown and every score is 0.
    """
    spark = docs.sparkSession
    model_dir = runtime.new_temp_path(spark, "katz")
    with _staging_dir(spark) as staging_dir:
        blocks, n_tokens = _blocks(docs, f"{staging_dir}/blocks")
        shards = max(math.ceil(n_tokens / SHARD_TOKENS.of(spark)), 1)

        sum_counts = partial(ngrams.add_up_counts, n_frequencies=max_discounted + 1)
        stats_schema = "types bigint, total bigint, frequencies array<bigint>"
        router = _ShardRouter(blocks, shards, staging_dir)
        requests, relay_inputs = router.requests(range(1, order + 1), counted=True)
        summed = _per_group(
            requests,
            ["n", "shard"],
            sum_counts,
            f"{_SHARD_CHUNKS_SCHEMA}, {stats_schema}",
        )
        summed = _materialize(
            summed.withColumn("is_reply", col("block").isNotNull()),
            f"{staging_dir}/sums",
            "is_reply",
        )
        counts = summed.where("NOT is_reply")
        statistics = _compute_statistics(counts, order, max_discounted)

        sum_contexts = partial(
            ngrams.sum_contexts,
            discounts=statistics.discounts,
            total=n_tokens,
            shards=shards,
        )
        blocks_with_counts = _union_all(
            blocks,
            router.back(
                summed.where("is_reply").select("block", "n", "shard", "counts"),
                relay_inputs,
            ),
        )
        context_sums, _ = router.forth(
            _per_group(
                blocks_with_counts,
                ["block"],
                partial(sum_contexts, span=router.spans[0]),
                _CONTEXT_SUMS_SCHEMA,
            )
        )
        backoffs = _per_group(
            context_sums,
            ["n", "shard"],
            ngrams.weigh_contexts,
            f"{_SHARD_KEY_SCHEMA}, keys binary, weights binary",
        )
        backoffs = _materialize(backoffs, f"{model_dir}/backoffs", "n")
        counts = _materialize(
            counts.select("n", "shard", "keys", "counts"), f"{model_dir}/counts", "n"
        )
    return KatzModel(counts, backoffs, shards, statistics)


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Return the discount for each count starting at 0, given how many n-grams occur once, twice and so on.

    Counts up to k are discounted, where k is the largest value below ``len(frequencies)`` for which Katz's formula
    gives valid discounts. If the corpus is too small or repetitive for any k, all nonzero counts are discounted by 0.5.
    """
    n = [0, *frequencies]
    for k in range(len(frequencies) - 1, 1, -1):
        if all(n[1 : k + 1]) and (correction := (k + 1) * n[k + 1] / n[1]) < 1:
            discounts = [
                (c - (c + 1) * n[c + 1] / n[c]) / (1 - correction)
                for c in range(1, k + 1)
            ]
            if all(0 < discount < c for c, discount in enumerate(discounts, 1)):
                return [0.0, *discounts, _RESERVED_MASS]
    return [0.0, _FALLBACK_DISCOUNT]


def _compute_statistics(
    counts: DataFrame, order: int, max_discounted: int
) -> KatzStatistics:
    frequencies = array(
        *[F.sum(col("frequencies")[i]) for i in range(max_discounted + 1)]
    ).alias("frequencies")
    totals = counts.groupBy("n").agg(
        F.sum("types").alias("types"), F.sum("total").alias("total"), frequencies
    )
    by_order = {row.n: row for row in totals.collect()}
    discounts = [
        good_turing_discounts(by_order[n].frequencies if n in by_order else [])
        for n in range(1, order + 1)
    ]
    if not by_order:
        return KatzStatistics(discounts, 0, 0, 1.0)
    unigrams, (*rare_discounts, default_discount) = by_order[1], discounts[0][1:]
    discounted_mass = default_discount * unigrams.types + sum(
        (discount - default_discount) * n
        for discount, n in zip(rare_discounts, unigrams.frequencies)
    )
    return KatzStatistics(
        discounts, unigrams.total, unigrams.types, discounted_mass / unigrams.total
    )


@contextmanager
def _staging_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a directory for intermediate tables. Each step's shuffle files are deleted once its table is written."""
    with corpus.setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        with files.scratch_folder(
            spark, runtime.get_shared_dir(spark), "ngrams-"
        ) as staging_dir:
            yield staging_dir


def _blocks(docs: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Batch documents into blocks and return them with the total token count.

    The blocks are materialized because a reply is only valid for the exact block that made the request.
    """
    make_blocks = partial(
        ngrams.make_blocks, block_bytes=BLOCK_BYTES.of(docs.sparkSession)
    )
    schema = "doc_ids array<bigint>, size bigint, lengths binary, words binary, tokens binary"
    batched = docs.select(col("doc_id").cast("long"), corpus.text_bytes()).mapInArrow(
        make_blocks, schema
    )
    blocks = _materialize(
        batched.withColumn("block", monotonically_increasing_id()), path
    )
    return blocks, blocks.agg(F.sum("size")).first()[0] or 0


def _per_group(
    df: DataFrame,
    by: list[str],
    step: Callable[[list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = _ddl_to_arrow_schema(schema)
    return df.groupBy(*by).applyInArrow(
        lambda rows: pa.Table.from_pylist(list(step(rows.to_pylist())), arrow_schema),
        schema,
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _materialize(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
