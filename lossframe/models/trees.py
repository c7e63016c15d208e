"""Tree ensembles, stored as one row per node.

The columns are tree_no, node_no, feature (null for a leaf), node_value (split threshold or leaf value)
and gain (the split's reduction in squared error). Traversal starts at node 1 and moves from split n to node 2n if
the input is below the threshold, otherwise to 2n + 1. The log prediction is the sum of the leaf values reached.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    try_divide,
)

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount
from lossframe.kernels.trees import Tree, squared_errors_by_tree, sum_leaf_values
from lossframe.operators.encoding import Layout

NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, feature string, node_value double, gain double"
)
MAX_NODES = 1_000_000
TOP_FEATURES = 10


@dataclass(frozen=True)
class TreeModel:
    trees: Sequence[Tree]

    @classmethod
    def from_table(cls, nodes: DataFrame) -> TreeModel:
        trees: dict[int, dict] = {}
        nodes_df = nodes.select("tree_no", "node_no", "feature", "node_value")
        for tree_no, node_no, feature, value in runtime.collect_bounded(
            nodes_df, MAX_NODES, "tree nodes"
        ):
            trees.setdefault(tree_no, {})[node_no] = (feature, value)
        return cls([trees[tree_no] for tree_no in sorted(trees)])

    def log_prediction(self, encoder: Layout) -> Column:
        """Return the log prediction, computed by traversing the trees in an Arrow UDF.

        A single SQL expression with thousands of splits is no faster, and takes seconds to plan and compile for
        every query and micro-batch.
        """
        trees, features = self.trees, encoder.features

        @arrow_udf("double")
        def walk_trees(cats: pa.Array, conts: pa.Array) -> pa.Array:
            return sum_leaf_values(trees, features, cats, conts)

        return walk_trees("cats", "conts")


def compute_learning_curve(
    encoded_df: DataFrame, encoder: Layout, model: TreeModel
) -> DataFrame:
    """Return the claim count n and the RMSE of log_loss after the initial tree plus n_trees additional trees."""
    sum_squared_errors = partial(squared_errors_by_tree, model.trees, encoder.features)
    return (
        encoded_df.select("log_loss", "cats", "conts")
        .mapInArrow(sum_squared_errors, "n_trees int, n bigint, squares double")
        .groupBy("n_trees")
        .agg(F.sum("n").alias("n"), sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    )


def compute_feature_importance(nodes: DataFrame, features: DataFrame) -> DataFrame:
    """Return each feature's n_splits and importance: its mean gain per split, normalized across features.

    Unlike total gain, mean gain is not biased towards high-cardinality features.
    """
    splits = nodes.filter(is_valid_amount("gain")).select("feature", "gain")
    gains = (
        features.select("feature")
        .join(splits, "feature", "left")
        .groupBy("feature")
        .agg(count("gain").alias("n_splits"), avg("gain").alias("gain"))
    )
    normalized_gain = try_divide("gain", F.sum("gain").over(Window.partitionBy()))
    return gains.select(
        "feature", "n_splits", coalesce(normalized_gain, lit(0.0)).alias("importance")
    )


def rank_features(importance: DataFrame) -> DataFrame:
    """Add the rank as ``place`` (1 = most important). With one row per feature, an unpartitioned window is safe."""
    return importance.withColumn(
        "place", row_number().over(Window.orderBy(desc("importance"), "feature"))
    )


def select_top_features(importance: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    return rank_features(importance).filter(col("place") <= k)
