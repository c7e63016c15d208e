"""Near-duplicate clustering with 64-bit SimHash fingerprints.

Similar fingerprints are found exactly by multi-index hashing (Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing", 2012). Only distinct fingerprints are searched, so exact duplicates add no search cost, and
clustering never shuffles document text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
)

from lossframe import runtime
from lossframe.functions import sql_text
from lossframe.llm import corpus
from lossframe.llm.components import connected_components
from lossframe.llm.kernels import fingerprints as kernel
from lossframe.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


class _Segment(NamedTuple):
    bits: range
    radius: int

    @property
    def other_bits(self) -> list[int]:
        return [bit for bit in range(64) if bit not in self.bits]

    def of(self, fingerprint_col: str) -> Column:
        return col(fingerprint_col).bitwiseAND(_bit_mask(self.bits))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` (a signed integer) for each row.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. ASCII letters are
    lowercased first. Text shorter than ``shingle_words`` is a single shingle; null or blank text has fingerprint 0.
    """
    texts = docs.select(*corpus.key(), corpus.text_bytes())
    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    return texts.mapInArrow(
        partial(kernel.replace_texts, shingle_words=shingle_words, seed=HASH_SEED),
        schema,
    )


def find_similar_pairs(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all pairs ``low < high`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Each fingerprint is indexed by each of its segments and probes a small Hamming ball around them. Candidates are
    verified on all 64 bits. Hot buckets (larger than ``max_bucket_size``) are not scanned: a probe that hits one is
    expanded to every matching fingerprint within the distance, and those are looked up directly. The default threshold
    is the size at which expansion becomes cheaper, which bounds the work per fingerprint without missing any pair.
    """
    segments = _build_segments(n_segments, max_distance)
    if max_bucket_size is None:
        max_bucket_size = sum(
            math.comb(len(segments[0].other_bits), n) for n in range(max_distance + 1)
        )
    left = distinct_df.select("fingerprint")
    right = distinct_df.select(col("fingerprint").alias("other"))
    index = right.select(
        "other",
        posexplode(array(*[s.of("other") for s in segments])).alias("segment", "key"),
    )
    probes = reduce(
        DataFrame.union,
        [_generate_probes(left, segment, i) for i, segment in enumerate(segments)],
    )

    join_keys = ["segment", "key"]
    hot_buckets = runtime.checkpoint(
        index.groupBy(*join_keys).count().filter(col("count") > max_bucket_size)
    )
    hot_matches = []
    if runtime.get_checkpoint_size(hot_buckets).rows:
        index = lookup_join(index, hot_buckets, join_keys, "left").filter(
            "count IS NULL"
        )
        hot_probes = lookup_join(probes, hot_buckets, join_keys)
        expanded = [
            _expand_candidates(hot_probes.filter(f"segment = {i}"), s, max_distance)
            for i, s in enumerate(segments)
        ]
        hot_matches = [
            reduce(DataFrame.union, expanded).join(right, "other", "left_semi")
        ]
    candidates = reduce(
        DataFrame.unionByName,
        [probes.join(index, join_keys).select("fingerprint", "other"), *hot_matches],
    )
    matches = candidates.filter(
        _hamming_distance(col("fingerprint"), col("other")).between(1, max_distance)
    )
    pair_cols = least("fingerprint", "other").alias("low"), greatest(
        "fingerprint", "other"
    ).alias("high")
    return matches.select(*pair_cols).distinct()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with ``component_id``, the smallest id in each row's cluster.

    Clusters are connected components of similar fingerprints. Blank texts are clustered like any other, and duplicate
    rows are preserved. Rows with a null id still link others; ``component_id`` is null only if all cluster ids are null.
    """
    fingerprints = corpus.checkpoint_in_batches(
        compute_fingerprints(docs, shingle_words)
    )
    agg_exprs = F.min("doc_id").alias("first"), count("*").alias("n")
    distinct_df = runtime.checkpoint(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs)
    )
    roots = connected_components(
        find_similar_pairs(distinct_df, max_distance, n_segments)
    )
    duplicates = runtime.checkpoint(
        distinct_df.join(roots, col("fingerprint") == col("node"), "left")
        .filter("n > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    labeled = lookup_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("component_id")),
        ["root"],
    )
    clustered = lookup_join(
        fingerprints,
        labeled.select("fingerprint", "component_id"),
        ["fingerprint"],
        "left",
    )
    return clustered.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster, with all its columns.

    Distinct texts are all kept if they share that id, or if every id in the cluster is null.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance, n_segments)
    keep = col("doc_id").eqNullSafe(col("component_id")).cast("int")
    copy_counts = clusters.groupBy(*corpus.DOC_KEY_COLUMNS).agg(
        count("*").alias("n_rows"), F.max(keep).alias("copies")
    )
    return corpus.apply_copy_counts(docs, copy_counts)


def _build_segments(n_segments: int, max_distance: int) -> list[_Segment]:
    """Split the bits into segments with minimal search radii: exceeding all of them takes ``max_distance + 1`` bits."""
    radius, remainder = divmod(max_distance, n_segments)
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]
    segments = [
        _Segment(range(bounds[i], bounds[i + 1]), radius - (i > remainder))
        for i in range(n_segments)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _generate_probes(
    fingerprints: DataFrame, segment: _Segment, segment_index: int
) -> DataFrame:
    """Generate probe keys up to the fingerprint's own key. Pairs with a larger key are found from the other side."""
    ball = fingerprints.select(
        "fingerprint", _explode_flip_masks(segment.bits, segment.radius)
    )
    key = segment.of("fingerprint").bitwiseXOR(col("flip"))
    lower_half = ball.filter(key <= segment.of("fingerprint"))
    return lower_half.select(
        "fingerprint", lit(segment_index).alias("segment"), key.alias("key")
    )


def _expand_candidates(
    probes: DataFrame, segment: _Segment, max_distance: int
) -> DataFrame:
    """Enumerate the fingerprints within ``max_distance`` whose segment equals the probe key."""
    ball = probes.select(
        "fingerprint", "key", _explode_flip_masks(segment.other_bits, max_distance)
    )
    diff_mask = segment.of("fingerprint").bitwiseXOR(col("key")).bitwiseOR(col("flip"))
    neighbors = ball.filter(bit_count(diff_mask) <= max_distance)
    return neighbors.select(
        "fingerprint", col("fingerprint").bitwiseXOR(diff_mask).alias("other")
    )


def _explode_flip_masks(bits: Sequence[int], radius: int) -> Column:
    masks = [
        f"{_bit_mask(subset)}L"
        for n in range(radius + 1)
        for subset in combinations(bits, n)
    ]
    return explode(expr(sql_text.array_literal(masks, "BIGINT"))).alias("flip")


def _bit_mask(bits: Iterable[int]) -> int:
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))
