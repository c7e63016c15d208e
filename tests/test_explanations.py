import math
from itertools import combinations

import numpy as np
from pyspark.sql.functions import inline

from lossframe.models.explanations import explain
from lossframe.models.trees import TreeModel
from lossframe.operators.encoding import FEATURE_SCHEMA, Encoder
from lossframe.plans import predictions
from tests.support import assert_same_rows, table

FEATURES = ["a", "b", "c", "d", "retired"]


def expected_leaf_value(tree, claim, coalition, background, node=1):
    feature, value = tree.get(node, (None, 0.0))
    if feature is None:
        return value
    child_rows = [
        [row for row in background if (row.get(feature, 0) >= value) == is_right]
        for is_right in (0, 1)
    ]
    weights = [
        len(rows) / len(background) if background else 0.5 for rows in child_rows
    ]
    if feature in coalition:
        weights = [claim.get(feature, 0) < value, claim.get(feature, 0) >= value]
    return sum(
        weights[i]
        * expected_leaf_value(tree, claim, coalition, child_rows[i], 2 * node + i)
        for i in (0, 1)
    )


def test_contributions_match_brute_force_shapley_values(spark):
    rng = np.random.default_rng(8)

    def make_node(node_id):
        is_split = node_id < 16 and (node_id < 4 or rng.random() < 0.8)
        return (
            (str(rng.choice(FEATURES)), float(rng.integers(0, 4)))
            if is_split
            else (None, rng.normal())
        )

    trees = [
        {1: (None, 7.0)},
        *[{n: make_node(n) for n in range(1, 32) if n != 9 + i} for i in range(4)],
    ]
    claims = [
        dict(zip("abcd", row))
        for row in rng.integers(0, 4, (24, 4)).astype(float).tolist()
    ]
    encoder = Encoder.from_table(
        table(spark, FEATURE_SCHEMA, [(name, i, None) for i, name in enumerate("abcd")])
    )
    rows = [(i, [], list(claim.values())) for i, claim in enumerate(claims)]
    encoded = table(spark, "id int, cats array<int>, conts array<double>", rows)

    expected = []
    for claim_id, claim in enumerate(claims[:8]):
        subsets = [
            frozenset(subset)
            for size in range(6)
            for subset in combinations(FEATURES, size)
        ]
        payoffs = {
            subset: sum(
                expected_leaf_value(tree, claim, subset, claims[8:]) for tree in trees
            )
            for subset in subsets
        }
        shap_values = {
            name: sum(
                (payoffs[s | {name}] - payoffs[s]) / (5 * math.comb(4, len(s)))
                for s in subsets
                if name not in s
            )
            for name in FEATURES
        }
        ranked = sorted(
            (-round(abs(value), 9), name)
            for name, value in shap_values.items()
            if round(value, 9)
        )[:3]
        base_and_pred = payoffs[subsets[0]], payoffs[subsets[-1]]
        expected += [
            (claim_id, rank, name, shap_values[name], *base_and_pred)
            for rank, (_, name) in enumerate(ranked, 1)
        ]
    explained = explain(
        encoded.filter("id < 8"),
        encoded.filter("id >= 8"),
        encoder,
        TreeModel(trees),
        k=3,
    )
    assert_same_rows(
        explained.select("id", inline("reasons"), "base_log", "pred_log").collect(),
        expected,
    )


def test_explain_open_claims_returns_five_reasons_per_prediction(spark, small_tables):
    reasons = (
        predictions.explain_open_claims(spark, small_tables)
        .select("id", "place", "pred_log")
        .collect()
    )
    scored = predictions.score_open_claims(spark, small_tables).collect()
    assert_same_rows(
        reasons,
        [(row.id, rank, row.pred_log) for row in scored for rank in range(1, 6)],
    )
