import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossframe.llm import queries
from lossframe.llm.kernels import periods
from lossframe.llm.periodic_runs import find_runs
from tests.llm import by_hand
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan

SEQUENCES = st.recursive(
    st.lists(st.sampled_from("abcd"), max_size=5),
    lambda inner: st.builds(
        lambda prefix, unit, repeats: (prefix + unit * repeats)[:300],
        inner,
        inner,
        st.integers(1, 6),
    ),
)


def find_runs_in_batch(texts, min_repeats=4, min_words=6):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text.encode() for text in texts]}
    )
    rows = pa.Table.from_batches(
        periods.find_and_collapse([batch], min_repeats, min_words)
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"]) for row in rows
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(SEQUENCES, min_size=1, max_size=4), st.integers(3, 5), st.integers(1, 9)
)
def test_runs_and_collapsed_texts_match_brute_force(sequences, min_repeats, min_words):
    runs = [
        by_hand.find_periodic_runs(sequence, min_repeats, min_words)
        for sequence in sequences
    ]
    expected = list(zip(runs, map(by_hand.collapsed, sequences, runs)))
    assert (
        find_runs_in_batch(
            [" ".join(sequence) for sequence in sequences], min_repeats, min_words
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "runs", "collapsed"),
    [
        ("a a a a a", [], "a a a a a"),
        ("x a a\ta\na  a a y", [(1, 6, 1)], "x a y"),
        ("a b a b a b a", [], "a b a b a b a"),
        ("a b a b a b a b a", [(0, 9, 2)], "a b"),
        ("a a a A a a a", [], "a a a A a a a"),
        (
            "a a a a a a b " * 4,
            [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)],
            "a b",
        ),
        ("a b a b a b a b b b b b b", [(0, 8, 2), (7, 6, 1)], "a b"),
    ],
)
def test_finds_and_collapses_runs_in_known_examples(text, runs, collapsed):
    assert find_runs_in_batch([text, text]) == [(runs, collapsed)] * 2


def test_recursive_splitting_isolates_the_run():
    sequence = words(
        make_random_text(1, 5_000, vocabulary=300)
        + " buy now" * 4
        + " "
        + make_random_text(2, 5_000, vocabulary=3_000)
    )
    word_ids = np.unique(sequence, return_inverse=True)[1]
    ids_with_singletons = np.insert(
        word_ids, np.arange(0, 5_000, 250), word_ids.max() + 1 + np.arange(20)
    )
    assert (np.bincount(ids_with_singletons)[ids_with_singletons] >= 4).sum() > 5_000
    positions, segments = periods.find_candidate_segments(
        ids_with_singletons, np.zeros_like(ids_with_singletons), 4, 6
    )
    assert (positions.tolist(), set(segments)) == (list(range(5_020, 5_028)), {0})


def test_runs_are_exact_when_each_level_prunes_few_words():
    sliding_words = [str(start + offset) for start in range(800) for offset in range(4)]
    sequence = [*sliding_words[:1_600], *["x", "y"] * 5, *sliding_words[1_600:]]
    assert (
        find_runs_in_batch([" ".join(sequence)])[0][0]
        == by_hand.find_periodic_runs(sequence)
        == [(1_600, 10, 2)]
    )


def test_handles_multi_megabyte_texts_with_min_and_max_period(spark):
    unit = make_random_text("unit", 150_000, vocabulary=50)
    docs = documents(
        spark,
        [(1, "spam " * 1_000_000), (2, f"first {unit} {unit} {unit} {unit} last")],
    )
    actual = {
        row.doc_id: (list(map(tuple, row.runs)), row.collapsed)
        for row in find_runs(docs).collect()
    }
    assert actual == {
        1: ([(0, 1_000_000, 1)], "spam"),
        2: ([(1, 600_000, 150_000)], f"first {unit} last"),
    }


def test_digests_match_brute_force_with_edge_cases_and_ties(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(rng.choices(["a", "é", "x\x85"], [6, 2, 1], k=80)))
        for i in range(40)
    ]
    rows += [
        (50, "a b " * 4 + "c " * 8),
        *[row[:2] for row in EDGE_CASE_ROWS if row[0] != 905],
    ]
    digests = queries.run_digests(with_conflicting_columns(documents(spark, rows)))
    assert row_multiset(digests, "*") == Counter(
        by_hand.run_digest(*row) for row in rows
    )
    assert "Exchange" not in get_executed_plan(digests)


def test_invalid_utf8_is_compared_bytewise_and_preserved(spark):
    # Synthetic bytes that are not valid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(unhex(concat(repeat('ff20', 6), 'fe'))) AS text"
    )
    assert find_runs(docs).selectExpr("runs[0].length", "hex(collapsed)").first() == (
        6,
        "FF20FE",
    )


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="at least 3"):
        find_runs(documents(spark, []), min_repeats=2)
