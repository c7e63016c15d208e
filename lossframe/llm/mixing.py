"""Mix possibly overlapping data sources according to target weights.

Documents are grouped into pools by the set of sources they belong to. A min-cost flow allocates each pool's words to
sources, and each pool's documents are then assigned in a seeded random order that repeats every epoch.
Only ids and sizes are shuffled, and only per-pool totals are collected to the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED, keyed_uniform
from lossframe.llm import corpus, flow
from lossframe.llm.flow import Pool, Source
from lossframe.operators.joins import lookup_join

MAX_EPOCHS = 2

# Exceeding this limit raises an error; pools are never silently dropped.
MAX_POOLS = 200_000

_MIN_SLICE_DOCUMENTS = 64
_ROUTES_SCHEMA = "sources array<string>, supply bigint, slices int, shares array<struct<source: string, until: bigint>>"


def build_source_memberships(docs: DataFrame, source: str = "source") -> DataFrame:
    """Return one checkpointed row per document with its source memberships.

    The columns are ``doc_id``, ``text_hash``, ``size`` (word count), ``sources`` (sorted) and ``n_rows``.

    The ``source`` column holds a name or an array of names. Rows with the same id and text are merged into one document
    with the union of their sources. Null is a valid source, and an empty array is treated as null. A null text has
    size 0.
    """
    is_array = isinstance(docs.schema[source].dataType, ArrayType)
    names = (col(source) if is_array else array(source)).cast("array<string>")
    doc_sizes = docs.select(
        *corpus.key(),
        size(corpus.words()).cast("long").alias("size"),
        names.alias("names"),
    )
    exploded = doc_sizes.select(
        *corpus.DOC_KEY_COLUMNS,
        "size",
        posexplode_outer("names").alias("place", "name"),
    )
    return runtime.checkpoint(
        exploded.groupBy(*corpus.DOC_KEY_COLUMNS, "size").agg(
            array_sort(collect_set(struct("name"))["name"]).alias("sources"),
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
        )
    )


def deduplicate_texts(memberships: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`build_source_memberships` by text, merging the sources of duplicates.

    The document with the smallest id is the canonical copy. The others get size 0 and are never selected, so the epoch
    limit applies per text. Texts are considered equal if their 64-bit hashes and sizes match.
    """
    text_key = ["text_hash", "size"]
    duplicate_groups = (
        memberships.withColumn("name", explode("sources"))
        .groupBy(*text_key)
        .agg(
            F.min("doc_id").alias("first_id"),
            (F.min(struct("doc_id")) != F.max(struct("doc_id"))).alias("is_shared"),
            array_sort(collect_set(struct("name"))["name"]).alias("all_sources"),
        )
        .filter("is_shared")
    )
    is_duplicate = col("is_shared") & ~col("doc_id").eqNullSafe(col("first_id"))
    updates = {
        "size": when(is_duplicate, 0).otherwise(col("size")),
        "sources": coalesce("all_sources", "sources"),
    }
    return runtime.checkpoint(
        lookup_join(memberships, duplicate_groups, text_key, "left")
        .withColumns(updates)
        .select(*memberships.columns)
    )


def compute_source_sizes(memberships: DataFrame) -> dict[Source, int]:
    """Return word counts by source, in code point order with null last. Shared documents count for every source."""
    sizes = Counter()
    for pool, (n_words, _) in _collect_pool_sizes(memberships).items():
        sizes.update(dict.fromkeys(pool, n_words))
    return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate ``total`` words by weight, redistributing any excess over ``max_epochs`` times a source's size."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = sorted(
        (s for s in sizes if weights.get(s, 0) > 0), key=lambda s: sizes[s] / weights[s]
    )
    remaining_weights = list(
        accumulate(weights[source] for source in reversed(weighted_sources))
    )
    for source in weighted_sources:
        targets[source] = min(
            total * weights[source] / remaining_weights.pop(),
            float(max_epochs * sizes[source]),
        )
        total -= targets[source]
    return targets


def select_documents(
    memberships: DataFrame,
    quotas: Mapping[Source, float],
    max_epochs: int = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample documents from the output of :func:`build_source_memberships` to fill each source's word quota.

    Adds ``taken_for`` (the source of each copy), ``copies`` and ``taken`` (the number of words selected).

    Documents are selected whole, at most ``max_epochs`` times; empty documents are never selected. A source with no
    shared documents deviates from its quota by at most half a document, and any other source by at most one document
    per pool. Infeasible quotas are filled as far as possible. The selection depends on the seed, but not on row order
    or partitioning.
    """
    spark = memberships.sparkSession
    pools = _collect_pool_sizes(memberships)
    supplies = {pool: n_words for pool, (n_words, _) in pools.items()}
    flows = flow.solve_min_cost_flow(
        supplies, {source: round(quota) for source, quota in quotas.items()}, max_epochs
    )
    routes = []
    for pool, (n_words, n_docs) in pools.items():
        shares = list(zip(flows[pool], accumulate(flows[pool].values())))
        routes.append(
            (
                pool,
                n_words,
                runtime.choose_task_count(spark, n_docs / _MIN_SLICE_DOCUMENTS),
                shares,
            )
        )
    routed = lookup_join(
        memberships, runtime.create_local_df(spark, routes, _ROUTES_SCHEMA), ["sources"]
    )

    def find_share(epoch: Column) -> Column:
        midpoint = epoch * col("supply") + col("words_before") + shiftright("size", 1)
        return get(
            F.filter(
                "shares", lambda share: (midpoint < share.until) & (col("size") > 0)
            ),
            0,
        )

    assigned_sources = array_compact(
        transform(sequence(lit(0), lit(max_epochs)), find_share)
    )["source"]
    selection = _with_cumulative_words(routed, seed).select(
        *memberships.columns, assigned_sources.alias("taken_for")
    )
    return selection.withColumn("copies", size("taken_for")).withColumn(
        "taken", col("copies") * col("size")
    )


def build_mixed_corpus(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` by their copy counts from :func:`select_documents`, keeping all columns."""
    return corpus.apply_copy_counts(docs, selection)


def _collect_pool_sizes(memberships: DataFrame) -> dict[Pool, tuple[int, int]]:
    """Collect the word count and document count of each pool, in deterministic order."""
    totals = memberships.groupBy("sources").agg(F.sum("size"), count("*"))
    rows = runtime.collect_bounded(totals, MAX_POOLS, "combinations of sources")
    rows.sort(key=lambda row: [_source_sort_key(source) for source in row.sources])
    return {tuple(sources): (n_words, n_docs) for sources, n_words, n_docs in rows}


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _with_cumulative_words(routed: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, an exclusive prefix sum in each pool's seeded order, using roughly equal ``slices``."""
    randomized = routed.withColumn(
        "draw", keyed_uniform("mix", seed, *corpus.DOC_KEY_COLUMNS)
    )
    sliced = randomized.withColumn("slice", floor(col("draw") * col("slices")))

    def sum_preceding_sizes(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("size").over(window), lit(0))

    slice_key = ["sources", "slice"]
    totals = sliced.groupBy(*slice_key).agg(F.sum("size").alias("size"))
    offsets = totals.select(
        *slice_key, sum_preceding_sizes(["sources"], "slice").alias("offset")
    )
    local_sums = sliced.withColumn(
        "within", sum_preceding_sizes(slice_key, "draw", *corpus.DOC_KEY_COLUMNS)
    )
    return lookup_join(local_sums, offsets, slice_key).withColumn(
        "words_before", col("offset") + col("within")
    )
