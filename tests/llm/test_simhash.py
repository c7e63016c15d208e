import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from lossframe.llm import simhash
from lossframe.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1)) if tokens
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return components


@pytest.mark.parametrize(
    "max_distance, n_segments, crowded_above",
    [(2, 2, None), (2, 2, 2), (0, 2, None), (3, 3, 4), (5, 4, None)],
)
def test_similar_pairs_match_brute_force(
    spark, max_distance, n_segments, crowded_above
):
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    for _ in range(250):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    fingerprints = sorted({to_signed_int64(value) for value in fingerprints})
    pairs_df = simhash.find_similar_pairs(
        table(spark, "fingerprint bigint", fingerprints),
        max_distance,
        n_segments,
        crowded_above,
    )
    assert row_multiset(pairs_df, "low", "high") == Counter(
        p for p in combinations(fingerprints, 2) if hamming_distance(*p) <= max_distance
    )


def test_connected_components_handle_chain_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 130)
    star_edges = [(2**63 - 1, leaf) for leaf in nodes[40:120]]
    edges = [*zip(nodes[:40], nodes[1:40]), *star_edges, *combinations(nodes[120:], 2)]
    components_df = connected_components(
        table(spark, "low bigint, high bigint", [tuple(sorted(edge)) for edge in edges])
    )
    expected_components = reference_connected_components([*nodes, 2**63 - 1], edges)
    assert row_multiset(components_df, "node", "root") == Counter(
        (node, min(component)) for node, component in expected_components.items()
    )


def test_clusters_match_brute_force(spark):
    original = make_random_text("original", 1_500)
    rows = [(i, f"{original} {make_random_text(i, i % 7)}") for i in range(12)]
    rows += [
        (20, original.upper().replace(" ", "\n ")),
        (21, make_random_text("other", 1_500)),
        (22, "ONE"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    indices = range(len(rows))
    clusters = reference_connected_components(
        indices,
        [
            (i, k)
            for i, k in combinations(indices, 2)
            if hamming_distance(fingerprints[i], fingerprints[k]) <= 2
        ],
    )
    assert len({fingerprints[i] for i in clusters[0]}) > 1

    def get_min_doc_id(i):
        return min(
            (rows[k][0] for k in clusters[i] if rows[k][0] is not None), default=None
        )

    clustered_df = simhash.cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = Counter(
        (rows[i][0], fingerprints[i], get_min_doc_id(i)) for i in indices
    )
    assert (
        row_multiset(clustered_df, "doc_id", "fingerprint", "component_id") == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark, any_limits):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *[(i, make_random_text("copy", 30)) for i in range(5, 40)],
                *EDGE_CASE_ROWS,
            ],
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        (i,) for i in [5, 901, 904, 905, 906, None, -(2**63), 2**63 - 1]
    )
