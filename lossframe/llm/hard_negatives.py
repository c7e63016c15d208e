"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Each positive of an anchor defines a score range. The upper bound excludes rows so similar that they are probably
mislabelled, and the lower bound excludes those too easy to learn from. An anchor's ranges overlap, but their upper
bounds split the scores into disjoint buckets (*slots*). One pass is therefore enough: each tile keeps the top-k rows
per slot, and a range is resolved by scanning the slots in descending score order, starting from its own.

The search is exact. Anchors and rows are hash-partitioned into blocks by id, regardless of label, and each pair of
blocks forms a tile of bounded size. Nothing is broadcast or collected, and each tile emits only its top-k scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from lossframe import runtime
from lossframe.llm.kernels import tiles

BLOCK_BYTES = runtime.SizeThreshold("spark.lossframe.vectorBlockBytes", 32 << 20)

_MIN_PAIRS_PER_TASK = 4_000_000


class MiningSettings(NamedTuple):
    """Settings for hard negative mining.

    Each of an anchor's ``n_positives`` gets ``n_negatives`` scoring ``min_pct`` to ``max_pct`` percent of its score.
    Each component x is quantized to floor(``scale`` * x), so scores are integers and identical on every machine.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_pct: int = 50
    max_pct: int = 95
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Build triplets from rows of ``vec_id``, ``label`` and ``embedding``, anchored on rows matching ``is_anchor``.

    The columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products with the anchor, ranked descending with ties going to the smaller
    id. Positives are the top-scoring other rows with the anchor's label. One whose score range is empty yields no row.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Rows are deduplicated
    by id, keeping the smallest label (compared as a string) and vector. Shorter vectors are zero-padded.
    Vectors large enough that a score could overflow 64 bits raise an error.
    """
    if min(settings.n_positives, settings.n_negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for.")
    vectors = runtime.checkpoint(
        _prepare_embeddings(embeddings, is_anchor, settings.scale)
    )
    anchors = runtime.checkpoint(vectors.filter("is_anchor"))

    positives = _search_top_k(
        anchors, vectors, tiles.best_positives, settings.n_positives
    )
    anchors_with_ranges = runtime.checkpoint(
        anchors.join(_compute_score_ranges(positives, settings).hint("merge"), "id")
    )

    entry = struct("slot", "place", "id", "score")
    candidates = (
        _search_top_k(
            anchors_with_ranges, vectors, tiles.best_in_slots, settings.n_negatives
        )
        .groupBy("anchor_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    start_slot = array_position("limits", col("positive.high")) - 1
    in_range = F.filter(
        "entries",
        lambda row: (row.slot >= start_slot) & (row.score >= col("positive.low")),
    )
    return (
        candidates.join(
            anchors_with_ranges.select(
                col("id").alias("anchor_id"), "positives", "limits"
            ).hint("merge"),
            "anchor_id",
        )
        .withColumn("positive", explode("positives"))
        .select(
            "anchor_id",
            "positive",
            posexplode(F.slice(in_range, 1, settings.n_negatives)).alias(
                "pos", "negative"
            ),
        )
        .selectExpr(
            "anchor_id",
            "positive.id AS positive_id",
            "pos + 1 AS rank",
            "negative.id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows and return one row per ``id`` with its ``label``, quantized ``vector`` and ``is_anchor``."""
    components = col("embedding").cast("array<double>")
    row = struct(
        col("label").cast("string").alias("label"),
        transform(components, lambda x: floor(scale * x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return (
        embeddings.filter(isnotnull("vec_id") & isnotnull("label"))
        .filter(forall(components, lambda x: F.abs(x) < math.inf))
        .select(col("vec_id").cast("long").alias("id"), row.alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
    )


def _compute_score_ranges(positives: DataFrame, settings: MiningSettings) -> DataFrame:
    """Return each anchor's ``positives`` with their ``low`` and ``high`` bounds, and the resulting slot boundaries."""
    one_percent = col("score").cast("decimal(19, 0)") / 100
    low = ceil(one_percent * settings.min_pct).cast("long")
    high = floor(one_percent * settings.max_pct).cast("long")
    return (
        positives.withColumns({"low": low, "high": high})
        .filter("low <= high")
        .groupBy("anchor_id")
        .agg(
            collect_list(struct("id", "score", "low", "high")).alias("positives"),
            sort_array(collect_set("high"), asc=False).alias("limits"),
            F.min("low").alias("floor"),
        )
        .withColumnRenamed("anchor_id", "id")
    )


def _search_top_k(
    anchors: DataFrame, vectors: DataFrame, combiner: Callable, k: int
) -> DataFrame:
    """Return the top ``k`` candidates per anchor and slot across all tiles, with their rank in ``place``.

    Both inputs must be checkpointed.
    """
    spark = vectors.sparkSession
    anchor_size = runtime.get_checkpoint_size(anchors)
    vector_size = runtime.get_checkpoint_size(vectors)
    n_anchor_blocks, n_vector_blocks = (
        size.bytes // BLOCK_BYTES.of(spark) + 1 for size in (anchor_size, vector_size)
    )
    n_tasks = runtime.choose_task_count(
        spark, useful=anchor_size.rows * vector_size.rows / _MIN_PAIRS_PER_TASK
    )
    n_vector_blocks = max(n_vector_blocks, math.ceil(n_tasks / n_anchor_blocks))

    def replicate_to_tiles(
        df: DataFrame, n_blocks: int, n_other_blocks: int, tile_id: Column
    ) -> DataFrame:
        block_columns = {
            "own": pmod(xxhash64("id"), n_blocks),
            "other": expr(f"sequence(0L, {n_other_blocks - 1}L)"),
        }
        tiled = (
            df.withColumns(block_columns)
            .withColumn("other", explode("other"))
            .withColumn("tile", tile_id)
        )
        return tiled.drop("own", "other", "is_anchor", "positives").repartition(
            n_tasks, "tile"
        )

    left = replicate_to_tiles(
        anchors,
        n_anchor_blocks,
        n_vector_blocks,
        col("own") * n_vector_blocks + col("other"),
    )
    right = replicate_to_tiles(
        vectors,
        n_vector_blocks,
        n_anchor_blocks,
        col("other") * n_vector_blocks + col("own"),
    )
    combine = partial(combiner, k=k)
    candidates = (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(combine, tiles.CANDIDATES_SCHEMA)
    )
    # Spark also applies this limit map-side, so each anchor's group receives at most k rows per task.
    rank = row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("place", rank).filter(col("place") <= k)
