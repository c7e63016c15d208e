"""Distributed connected components for graphs of any size and topology.

Large-star and small-star steps alternate until every component is a star centred on its smallest node (Kiveris et al.,
"Connected components in MapReduce and beyond", 2014). The edge count never grows, and even long chains converge in a
few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from lossframe import runtime
from lossframe.operators.joins import lookup_join

_MIN_EDGES_PER_TASK = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component. Edges are integers ``low < high``."""
    edges = runtime.checkpoint(edges.select("low", "high"))
    prev_metrics = None
    while n_edges := runtime.get_checkpoint_size(edges).rows:
        # The graph is much smaller than the tables that the session's partition count is tuned for.
        n_partitions = runtime.choose_task_count(
            edges.sparkSession, n_edges / _MIN_EDGES_PER_TASK
        )
        star_edges = (
            _small_star(
                _large_star(edges.coalesce(n_partitions), n_partitions), n_partitions
            )
            .distinct()
            .coalesce(n_partitions)
        )

        # Any change removes an edge or lowers one of its endpoints, so unchanged metrics mean convergence.
        observation = Observation()
        metrics = count("*").alias("edges"), F.sum(
            col("low").cast("decimal(20)") + col("high")
        ).alias("ends")
        edges = runtime.checkpoint(star_edges.observe(observation, *metrics))
        if observation.get == prev_metrics:
            break
        prev_metrics = observation.get
    leaves = edges.select(col("high").alias("node"), col("low").alias("root"))
    return leaves.union(edges.select("low").distinct().select("low", "low"))


def _large_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if that is smaller."""
    return _with_min_neighbor(edges, "low", n_partitions).select(
        coalesce("smallest", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _with_min_neighbor(edges, "high", n_partitions).select(
        col("smallest").alias("low"), new_high.alias("high")
    )


def _with_min_neighbor(
    edges: DataFrame, endpoint_col: str, n_partitions: int
) -> DataFrame:
    """Add ``smallest``, the minimum neighbour of the ``endpoint_col`` node, or null if it has no smaller neighbour."""
    min_neighbors = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", endpoint_col)
    )
    return lookup_join(
        edges, min_neighbors.coalesce(n_partitions), [endpoint_col], "left"
    )
