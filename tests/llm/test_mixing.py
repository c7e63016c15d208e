from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossframe.functions.keyed import DEFAULT_SEED, keyed_uniform
from lossframe.llm import corpus, flow, mixing, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import table

POOLS = [pool for n in (1, 2, 3) for pool in combinations(["a", "b", None], n)]


def piecewise_cost(n_drawn, supply):
    """Return the total cost of the drawn words, where each word costs the 1-based index of its cost segment."""
    return sum(
        -(-word * flow.COST_SEGMENTS_PER_EPOCH // supply)
        for word in range(1, n_drawn + 1)
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from(POOLS), st.integers(0, 4), max_size=3),
    st.dictionaries(st.sampled_from(["a", "b", None]), st.integers(0, 9)),
)
def test_solver_finds_min_cost_max_flow(supplies, quotas):
    def is_feasible(draws):
        subsets = [
            subset for n in range(len(draws)) for subset in combinations(draws, n + 1)
        ]
        return all(
            sum(map(draws.get, s))
            <= sum(quotas.get(source, 0) for source in set().union(*s))
            for s in subsets
        )

    def objective(draws):
        return -sum(draws.values()), sum(
            piecewise_cost(draws[pool], supplies[pool]) for pool in draws
        )

    candidates = (
        dict(zip(supplies, draws))
        for draws in product(*[range(2 * n + 1) for n in supplies.values()])
    )
    flows = flow.solve_min_cost_flow(supplies, quotas, max_epochs=2)
    assert all(n_words >= 0 for shares in flows.values() for n_words in shares.values())
    assert sum(map(Counter, flows.values()), Counter()) <= Counter(quotas)
    assert objective(
        {pool: sum(shares.values()) for pool, shares in flows.items()}
    ) == min(map(objective, filter(is_feasible, candidates)))


def test_caps_targets_and_redistributes_excess():
    sizes = {"a": 10, "b": 30, "c": 1_000, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}
    assert mixing.compute_source_targets(sizes, weights, 160) == {
        "a": 20,
        "b": 60,
        "c": 80,
        "d": 0,
        None: 0,
    }
    assert mixing.compute_source_targets(sizes, weights, 16) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "d": 0,
        None: 0,
    }


def test_assigns_shared_documents_to_minimize_repetition(spark, any_limits):
    source_lists = [["web"]] * 300 + [["web", "science"]] * 100 + [["science"]] * 20
    rows = [
        (i, make_random_text(i, 10), sources) for i, sources in enumerate(source_lists)
    ]
    docs = table(spark, "doc_id bigint, text string, source array<string>", rows)
    selected_rows = mixing.select_documents(
        mixing.build_source_memberships(docs), {"web": 1_500, "science": 1_800}
    ).collect()
    assert Counter(source for row in selected_rows for source in row.taken_for) == {
        "web": 150,
        "science": 180,
    }
    assert {
        source
        for row in selected_rows
        if len(row.sources) == 2
        for source in row.taken_for
    } == {"science"}
    assert Counter(
        row.copies for row in selected_rows if row.sources == ["science"]
    ) == {1: 10, 2: 10}


def test_selection_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(i, make_random_text(i, 1 + i % 50)) for i in range(400)])

    def select_with_seed(df, seed):
        return row_multiset(
            mixing.select_documents(
                mixing.build_source_memberships(df), {"web": 4_000.4}, seed=seed
            ),
            "doc_id",
            "taken",
        )

    baseline = select_with_seed(docs, 1)
    assert sum(taken for _, taken in baseline) == pytest.approx(4_000, abs=25)
    assert (
        baseline
        == select_with_seed(docs.repartition(7), 1)
        != select_with_seed(docs, 2)
    )


def test_mixing_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (906, make_random_text("twice", 40), "en", None)]
        )
    )
    memberships = mixing.build_source_memberships(docs)
    assert list(mixing.compute_source_sizes(memberships).items()) == [
        ("", 3),
        ("books", 47),
        ("web", 30_040),
        (None, 40),
    ]
    mixed_df = mixing.build_mixed_corpus(
        docs,
        mixing.select_documents(memberships, {"web": 10**9, "books": 47, "absent": 5}),
    )
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id") == {
        (904,): 1,
        (None,): 1,
        (905,): 2,
        (906,): 2,
    }


def reference_targets(sizes, weights, total):
    capped = {}
    while True:
        remaining, uncapped = total - sum(capped.values()), sizes.keys() - capped.keys()
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_standard_mix_matches_reference_selection(spark):
    weights = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    sources = ["B"] * 8 + ["a"] * 60 + ["b"] * 300 + ["é"] * 400 + [None] * 150
    sizes = [1 + i * i % 23 for i in range(len(sources))]
    docs = documents(
        spark,
        [
            (i, make_random_text(i, sizes[i]), "en", source)
            for i, source in enumerate(sources)
        ],
    )
    selection, summary = queries.build_standard_mix(docs)

    totals = {
        name: sum(size for size, source in zip(sizes, sources) if source == name)
        for name in weights
    }
    targets = reference_targets(totals, weights, 1.5 * sum(sizes))
    assert dict(summary.select("source", "target").collect()) == pytest.approx(targets)

    shuffled_ids = [
        row.doc_id
        for row in docs.orderBy(
            keyed_uniform("mix", DEFAULT_SEED, *corpus.key())
        ).collect()
    ]
    copies, cumulative_words = Counter(), Counter()
    for i in shuffled_ids * 2:
        copies[i] += cumulative_words[sources[i]] + sizes[i] // 2 < round(
            targets[sources[i]]
        )
        cumulative_words[sources[i]] += sizes[i]
    assert dict(selection.select("doc_id", "copies").collect()) == dict(copies)
    assert set(copies.values()) == {0, 1, 2}


def test_deduplicated_texts_count_once_and_keep_all_sources(spark, any_limits):
    duplicate_rows = [
        (i, make_random_text("shared", 10), "en", source)
        for i, source in [(None, None), (3, "b"), (2, "a"), (4, "a")]
    ]
    unique_rows = [
        (5, make_random_text(5, 10), "en", "a"),
        (None, make_random_text(6, 7), "en", "c"),
        (7, None, "en", "c"),
        (8, "", "en", "c"),
    ]
    docs = with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    memberships = mixing.deduplicate_texts(mixing.build_source_memberships(docs))
    assert mixing.compute_source_sizes(memberships) == {
        "a": 20,
        "b": 10,
        "c": 7,
        None: 10,
    }

    # Only the shared text can fill the quota for source "b", so source "a" must use its other document.
    selection = mixing.select_documents(memberships, {"a": 20, "b": 20})
    assert dict(
        selection.filter("copies > 0").select("doc_id", "taken_for").collect()
    ) == {2: ["b"] * 2, 5: ["a"] * 2}
    assert row_multiset(mixing.build_mixed_corpus(docs, selection), "doc_id") == {
        (2,): 2,
        (5,): 2,
    }
