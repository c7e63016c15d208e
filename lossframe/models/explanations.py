"""Explain a tree model's per-claim predictions with Shapley values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    zip_with,
)

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.kernels import shapley
from lossframe.kernels.shapley import Condition, Leaf
from lossframe.models.trees import MAX_NODES, TreeModel
from lossframe.operators.encoding import Encoder

DEFAULT_NUM_REASONS = 5
_RANKING_DECIMALS = 9


def explain(
    encoded: DataFrame,
    background: DataFrame,
    encoder: Encoder,
    model: TreeModel,
    k: int = DEFAULT_NUM_REASONS,
) -> DataFrame:
    """Replace cats and conts with base_log, pred_log and reasons, the top ``k`` features by absolute contribution.

    Each reason holds a rank (``place``), a feature and its contribution, which is its exact Shapley value. At a split on
    an excluded feature, the branches are weighted by the fraction of ``background`` claims that take them, or equally
    if none reach the split. base_log plus the contributions of all features equals pred_log. Features with zero
    contribution are omitted, and ties are broken by feature name.
    """
    leaves = list(_iter_leaves(model, _count_node_visits(background, encoder, model)))
    features = encoder.features
    split_features = sorted({feature for leaf in leaves for feature in leaf.conditions})
    base_value = math.fsum(
        value * math.prod(c.share for c in conditions.values())
        for value, conditions in leaves
    )

    @arrow_udf("array<double>")
    def shapley_values(cats: pa.Array, conts: pa.Array) -> pa.Array:
        return shapley.compute_shapley_values(
            leaves, split_features, features, cats, conts
        )

    def with_sort_key(feature: Column, contribution: Column) -> Column:
        magnitude = rint(F.abs(contribution) * 10**_RANKING_DECIMALS)
        return struct(
            (-magnitude).alias("order"),
            feature.alias("feature"),
            contribution.alias("contribution"),
        )

    def to_reason(entry: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("place"),
            *[entry[name].alias(name) for name in ("feature", "contribution")],
        )

    contributions = zip_with(
        expr(sql.array_literal(map(sql.text, split_features), "STRING")),
        "reasons",
        with_sort_key,
    )
    top_k = F.slice(
        sort_array(F.filter(contributions, lambda entry: entry.order < 0)), 1, k
    )
    output_cols = {
        "base_log": lit(base_value),
        "pred_log": model.log_prediction(encoder),
        "reasons": shapley_values("cats", "conts"),
    }
    return (
        encoded.withColumns(output_cols)
        .drop("cats", "conts")
        .withColumn("reasons", transform(top_k, to_reason))
    )


def _count_node_visits(
    background: DataFrame, encoder: Encoder, model: TreeModel
) -> Counter:
    count_visits = partial(shapley.count_visits, model.trees, encoder.features)
    partial_counts = background.select("cats", "conts").mapInArrow(
        count_visits, "tree bigint, node bigint, n bigint"
    )
    rows = runtime.collect_bounded(
        partial_counts.groupBy("tree", "node").sum("n"), 3 * MAX_NODES, "tree nodes"
    )
    return Counter({(tree, node): n for tree, node, n in rows})


def _iter_leaves(model: TreeModel, visits: Counter) -> Iterator[Leaf]:
    stack = [(tree, 1, {}) for tree in range(len(model.trees))]
    while stack:
        tree, node, conditions = stack.pop()
        feature, value = model.trees[tree].get(node, (None, 0.0))
        if feature is None:
            yield Leaf(value, conditions)
            continue
        low, high, share = conditions.get(feature, Condition())
        for child, bounds in (
            (2 * node, (low, min(high, value))),
            (2 * node + 1, (max(low, value), high)),
        ):
            branch_fraction = (
                visits[tree, child] / visits[tree, node] if visits[tree, node] else 0.5
            )
            stack.append(
                (
                    tree,
                    child,
                    {
                        **conditions,
                        feature: Condition(*bounds, share * branch_fraction),
                    },
                )
            )
