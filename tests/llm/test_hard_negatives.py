import math
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from lossframe.llm import hard_negatives, queries, queries_sql
from lossframe.llm.hard_negatives import MiningSettings, mine_hard_negatives
from lossframe.llm.kernels import tiles
from tests.llm import by_hand
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows, settings, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

EDGE_CASE_ROWS = [
    (1_000, None, 1),
    (1_001, [0.5, 0.5, 0.5], None),
    (1_002, [0.5, None, 0.5], 1),
    (1_003, [0.5, math.nan, 0.5], 2),
    (1_004, [0.5, -math.inf, 0.5], 2),
    (None, [0.5, 0.5, 0.5], 1),
    (1_010, [], 1),
    (1_020, [0.75], 2),
    (1_030, [0.5, 0.25, 0.5, 0.5, 0.5], 0),
    (1_040, [0.5, 0.5, 0.5], 77),
    (-1_050, [-0.5, -0.25, -0.001], 1),
    (2**63 - 1, [0.0, 0.0, 0.0], 2),
]


def make_tie_heavy_rows(seed, n):
    """Generate embeddings with few distinct values to force score ties; about half the rows share one label."""
    rng = random.Random(seed)
    return [
        (i, [rng.randrange(-2, 5) / 4 for _ in range(3)], rng.choice([0, 0, 1, 2]))
        for i in range(n)
    ]


def test_training_triples_match_sql(spark, tables, executed_plans):
    assert_matches_sql(
        queries.training_triples(spark, tables), tables, queries_sql.TRAINING_TRIPLES
    )
    assert not [
        plan for plan in executed_plans if "Broadcast" in plan or "Cartesian" in plan
    ]
    assert "Partial" in executed_plans[-1].partition("WindowGroupLimit")[2]


@pytest.mark.parametrize(
    ("mining", "block_bytes"),
    [
        (MiningSettings(), 1 << 20),
        (MiningSettings(), 700),
        (MiningSettings(40, 7, 0, 100, 2**14), 3_000),
        (MiningSettings(2, 1, 80, 120, 2**28), 700),
    ],
)
def test_tiling_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, mining, block_bytes
):
    rows = [*make_tie_heavy_rows(1, 300), *make_tie_heavy_rows(1, 30), *EDGE_CASE_ROWS]
    conflicting_columns = dict.fromkeys(
        ["id", "vector", "tile", "is_anchor", "limits"], lit("extra")
    )
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows)
    ).withColumns(conflicting_columns)
    with settings(spark, {hard_negatives.BLOCK_BYTES.setting: block_bytes}):
        actual = collect_sorted_rows(
            mine_hard_negatives(embeddings, col("vec_id") % 10 == 0, mining)
        )
    assert len(actual) > 50 and actual == by_hand.reference_triplets(
        rows, lambda vec_id: vec_id % 10 == 0, *mining
    )


def test_score_window_spans_lower_slots_with_inclusive_bounds(spark):
    scores = {
        1: (100, 0),
        2: (90, 0),
        3: (-5, 0),
        4: (96, 1),
        5: (95, 1),
        6: (50, 1),
        7: (49, 1),
        8: (44, 1),
    }
    rows = [
        (0, [1.0], 0),
        *[(vec_id, [float(score)], label) for vec_id, (score, label) in scores.items()],
    ]
    triplets_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows),
        col("vec_id") == 0,
        MiningSettings(scale=1),
    )
    assert collect_sorted_rows(
        triplets_df, "positive_id", "rank", "negative_score"
    ) == [(1, 1, 95), (1, 2, 50), (2, 1, 50), (2, 2, 49)]


def test_tile_emits_only_top_k_per_slot():
    anchors = pa.table(
        {
            "id": [0],
            "label": ["a"],
            "vector": [[1]],
            "limits": [[90, 60, 59]],
            "floor": [10],
        }
    )
    rows = pa.table(
        {
            "id": range(1, 2_001),
            "label": ["b"] * 2_000,
            "vector": [[i % 100] for i in range(1, 2_001)],
        }
    )
    top_k = tiles.best_in_slots(anchors, rows, k=2).to_pydict()
    assert (top_k["slot"], top_k["id"]) == (
        [0, 0, 1, 1, 2, 2],
        [90, 190, 60, 160, 59, 159],
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(0, [1.0], 1)],
        [(0, [1.0], 1), (1, [1.0], 1)],
        [(1, [1.0], 1), (2, [0.7], 2)],
    ],
)
def test_returns_empty_without_anchors_positives_or_negatives(spark, rows):
    assert (
        queries.mine_default_triples(table(spark, EMBEDDINGS_SCHEMA, rows)).collect()
        == []
    )


def test_raises_on_score_overflow(spark):
    with pytest.raises(PySparkException, match="may not fit 64 bits"):
        queries.mine_default_triples(
            table(spark, EMBEDDINGS_SCHEMA, [(0, [1e9], 1), (1, [1e9], 1)])
        ).collect()
