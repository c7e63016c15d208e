"""Tests for benchmark decontamination. All questions and contaminated documents are synthetic."""

import random
import re
from collections import Counter
from itertools import product

from lossframe.llm import decontamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import table

PEARS_QUESTION = "Mia buys 3 kg of pears and gives Leo 1,200 grams. How much of the 3 kg does Mia still have when Leo has left?"
RIVER_QUESTION = "which river flows through more countries than any other on its way from the hills down to the sea?"
BENCHMARK_ROWS = [
    (1, PEARS_QUESTION),
    (2, RIVER_QUESTION),
    (7, RIVER_QUESTION),
    (3, "name the largest even prime"),
    (4, "2 4 8 16 32 64 128 256 512"),
    (5, "why not"),
    (6, None),
    (8, ""),
]


def make_benchmark_df(spark, rows=BENCHMARK_ROWS):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", rows))


def test_template_uses_typed_placeholders(spark):
    docs = documents(spark, [(1, "Émile paid $4.50 for TWO NASA maps, 7km away.")])
    [template] = docs.select(decontamination.template(decontamination.tokens())).first()
    assert (
        " ".join(template)
        == "<name> paid <unit> <number> for <number> nasa maps <number> <unit> away"
    )


def test_flags_leaks_but_not_near_misses(spark, any_limits):
    variant = (
        PEARS_QUESTION.replace("Mia", "Noor")
        .replace("Leo", "Ida")
        .replace("3 kg", "twelve pounds")
        .replace("1,200", "5")
    )
    cases = [
        (PEARS_QUESTION, (1, False)),
        (PEARS_QUESTION.lower(), (1, False)),
        (PEARS_QUESTION.upper().replace(" ", " -\n"), (1, False)),
        (variant, (1, True)),
        (RIVER_QUESTION.replace("other", "other stream"), (2, False)),
        (f"{RIVER_QUESTION} {RIVER_QUESTION}", (2, False)),
        ("name the largest even prime", (3, False)),
        ("2, 4, 8, 16, 32, 64, 128, 256, 512", (4, False)),
        (variant.replace("Noor", "Ravi", 1), None),
        (variant.replace("Ida", "Noor"), None),
        (variant.replace("twelve", "9", 1), None),
        (" ".join(RIVER_QUESTION.split()[:8]), None),
        ("1 2 3 4 5 6 7 8 9 10", None),
        ("why not", None),
    ]
    rows = [
        (i, f"{make_random_text(i, 30)} {text} {make_random_text(-i, 30)}")
        for i, (text, _) in enumerate(cases)
    ]
    flagged = (
        decontamination.flag_contaminated(
            documents(spark, rows), make_benchmark_df(spark)
        )
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (row.item_id, row.reparameterised) if row.contaminated else None
        for row in flagged
    ]
    assert actual == [leak for _, leak in cases]
    assert [row.coverage for row in flagged] == [1.0] * 8 + [0.0] * 6


def test_capitalisation_causes_no_missed_leaks_or_false_name_matches(spark):
    items = {
        1: PEARS_QUESTION,
        2: RIVER_QUESTION,
        3: "name the largest even prime",
        4: "How many moons does the planet Jupiter have?",
        5: "What is the capital of France?",
        6: "Water is boiled in a large pot.",
        7: "why does water freeze before salt water",
    }
    cases = [
        (PEARS_QUESTION.title(), (1, False)),
        (RIVER_QUESTION.title(), (2, False)),
        (
            " ".join(
                word.title() if i % 7 == 3 else word
                for i, word in enumerate(RIVER_QUESTION.split())
            ),
            (2, False),
        ),
        ("Name the largest even prime.", (3, False)),
        ("She asked: how many moons does the planet Jupiter have?", (4, False)),
        ("She asked: how many moons does the planet Saturn have?", (4, True)),
        ("What is the capital of Peru?", (5, True)),
        ("Water Is Boiled In A Large Pot", (6, False)),
        ("Lima is the capital of Peru.", None),
        ("Rice is boiled in a large pot.", None),
    ]
    docs = documents(
        spark,
        [
            (i, f"{make_random_text(i, 30)} {text} {make_random_text(-i, 30)}")
            for i, (text, _) in enumerate(cases)
        ],
    )
    leaks = decontamination.find_leaks(docs, make_benchmark_df(spark, items.items()))
    actual = row_multiset(leaks, "doc_id", "item_id", "reparameterised")
    assert actual == Counter((i, *leak) for i, (_, leak) in enumerate(cases) if leak)


def test_breaks_coverage_ties_by_lowest_item_id(spark):
    items = make_benchmark_df(
        spark,
        [
            (9, PEARS_QUESTION),
            (4, RIVER_QUESTION),
            (1, f"{RIVER_QUESTION} and back again"),
        ],
    )
    flagged = decontamination.flag_contaminated(
        documents(spark, [(1, f"{PEARS_QUESTION} {RIVER_QUESTION}")]), items
    )
    assert flagged.collect() == [(1, True, 3, 4, 1.0, False)]


SLOT_VALUES = {
    "<name>": "Mia Leo Noor Ida Ravi Émile Chen Olu".split(),
    "<number>": "2 3 7 12 40 1,200 0.5 nine".split(),
    "<unit>": "kg km hours pounds litres $ miles %".split(),
}


def reference_leak_match(item, text, window=8):
    """Align the item with the text at every offset and return (coverage, reparameterised), or None if no leak."""

    def build_templates(tokens):
        slot_types = {
            value.lower(): kind
            for kind in ("<number>", "<unit>")
            for value in SLOT_VALUES[kind]
        }
        without_names = [
            slot_types.get(token.lower(), token.lower()) for token in tokens
        ]
        with_names = [
            "<name>" if token.istitle() and kind not in SLOT_VALUES else kind
            for kind, token in zip(without_names, tokens)
        ]
        return without_names, with_names

    item, text, matches = item.split(), text.split(), []
    template_pairs = list(product(build_templates(item), build_templates(text)))
    for offset in range(-len(item), len(text)):
        hits = [
            [
                (i, item_template[i], item[i].lower(), text[i + offset].lower())
                for i in range(start, start + window)
            ]
            for item_template, text_template in template_pairs
            for start in range(max(-offset, 0), len(item) - window + 1)
            if item_template[start : start + window]
            == text_template[start + offset : start + offset + window]
        ]
        slots = {token[1:] for hit in hits for token in hit if token[1] in SLOT_VALUES}
        names = [value for kind, _, value in slots if kind == "<name>"]
        is_consistent = len({original for _, original, _ in slots}) == len(
            slots
        ) and len(set(names)) == len(names)
        has_enough_literals = (
            len({i for hit in hits for i, kind, _, _ in hit if kind not in SLOT_VALUES})
            >= 4
        )
        matches += [
            token
            for hit in hits
            if is_consistent and has_enough_literals or all(a == b for *_, a, b in hit)
            for token in hit
        ]
    n_covered = len({i for i, *_ in matches})
    return (
        (n_covered / len(item), any(a != b for *_, a, b in matches))
        if n_covered >= min(13, len(item) / 2)
        else None
    )


def test_random_leaks_match_brute_force_and_all_reparameterised_items_are_found(spark):
    rng = random.Random(6)
    slot_values = [value for values in SLOT_VALUES.values() for value in values[:3]]

    def make_question(seed):
        return perturb(
            make_random_text(seed, 12 + seed), 0.3, lambda word: rng.choice(slot_values)
        )

    def permute_slots(item):
        mapping = {
            old: new
            for pool in SLOT_VALUES.values()
            for old, new in zip(pool, rng.sample(pool, len(pool)))
        }
        return " ".join(mapping.get(word, word) for word in item.split())

    def perturb(item, probability, transform):
        return re.sub(
            r"\S+",
            lambda match: (
                transform(match[0]) if rng.random() < probability else match[0]
            ),
            item,
        )

    items = list(map(make_question, range(25)))
    texts = [permute_slots(item) for item in items]
    for item in items:
        texts += [
            perturb(item, 0.3, str.title),
            perturb(permute_slots(item), 0.1, str.upper),
            perturb(item, 0.7, permute_slots),
        ]
        texts += [
            perturb(
                permute_slots(item),
                0.08,
                lambda word: rng.choice(["", f"{word} aside"]),
            )
        ]
    texts = [
        f"{make_random_text(f'before {i}', 9)} {text} {make_random_text(f'after {i}', 3)}"
        for i, text in enumerate(texts)
    ]

    leaks = decontamination.find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, enumerate(items)),
    )
    actual = {
        (row.doc_id, row.item_id): (row.coverage, row.reparameterised)
        for row in leaks.collect()
    }
    expected = {
        (i, j): reference_leak_match(item, text)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
    }
    assert actual == {pair: leak for pair, leak in expected.items() if leak}
    assert all(actual[i, i][0] == 1 for i in range(len(items))) and len(actual) < len(
        texts
    )


def make_number_text(start, count):
    return " ".join(map(str, range(start, start + count)))


def test_slot_heavy_items_match_with_full_coverage(spark, any_limits):
    three_name_item = (
        "Tom has 5 kg and Ann has 3 kg. Bob has 2 kg. How many kg in total?"
    )
    two_name_item = "Tom had 5 kg and Ann had 3 kg. How many kg?"
    mean_prompt = "Find the mean of the following:"
    cases = [
        (three_name_item, (1, 1.0, False)),
        (
            three_name_item.replace("Tom", "Eva")
            .replace("5", "9")
            .replace("kg", "pounds"),
            (1, 1.0, True),
        ),
        (two_name_item, (2, 1.0, False)),
        (two_name_item.replace("Ann", "Ida").replace("3", "8"), (2, 1.0, True)),
        (f"{mean_prompt} {make_number_text(10, 20)}", (3, 1.0, False)),
        (f"{mean_prompt} {make_number_text(50, 20)}", (3, 1.0, True)),
        (make_number_text(10, 13), (3, 0.5, False)),
        (two_name_item.replace("Ann", "Tom"), None),
        ("Eva had 9 kg and Ida had 8 kg", None),
        (make_number_text(50, 40), None),
        (
            f"{mean_prompt} {make_number_text(50, 3)} {make_random_text('gap', 30)} {make_number_text(60, 20)}",
            None,
        ),
    ]
    docs = documents(
        spark,
        [
            (i, f"{make_random_text(i, 30)} {text} {make_random_text(-i, 30)}")
            for i, (text, _) in enumerate(cases)
        ],
    )
    items = make_benchmark_df(
        spark,
        [
            (1, three_name_item),
            (2, two_name_item),
            (3, f"{mean_prompt} {make_number_text(10, 20)}"),
        ],
    )
    actual = row_multiset(
        decontamination.find_leaks(docs, items),
        "doc_id",
        "item_id",
        "coverage",
        "reparameterised",
    )
    assert actual == Counter((i, *leak) for i, (_, leak) in enumerate(cases) if leak)
    clean_ids = row_multiset(decontamination.drop_contaminated(docs, items), "doc_id")
    assert clean_ids == Counter((i,) for i, (_, leak) in enumerate(cases) if not leak)


def test_numeric_document_is_not_joined_to_every_numeric_item(spark, monkeypatch):
    items = [
        (i, f"{make_random_text(f'item {i}', 6)} {make_number_text(100 * i, 20)}")
        for i in range(20)
    ]
    rows = [(1, make_number_text(10_000, 2_000)), (2, items[7][1])]
    original_consistent = decontamination._consistent
    hit_counts = []

    def spy_consistent(hits, pair):
        hit_counts.append(hits.count())
        return original_consistent(hits, pair)

    monkeypatch.setattr(decontamination, "_consistent", spy_consistent)
    leaks = decontamination.find_leaks(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert row_multiset(leaks, "doc_id", "item_id", "coverage") == Counter(
        [(2, 7, 1.0)]
    )
    assert 0 < sum(hit_counts) < 100


def test_returns_one_row_per_document_and_item(spark):
    rows = [
        (1, f"{PEARS_QUESTION} {RIVER_QUESTION}"),
        (2, f"{make_random_text(2, 9)} {PEARS_QUESTION} {RIVER_QUESTION}"),
        (3, RIVER_QUESTION),
        (3, RIVER_QUESTION),
        (4, make_random_text(4, 40)),
    ]
    leaks = decontamination.find_leaks(documents(spark, rows), make_benchmark_df(spark))
    assert leaks.columns == [
        "doc_id",
        "text_hash",
        "item_id",
        "coverage",
        "reparameterised",
    ]
    assert row_multiset(leaks, "doc_id", "item_id") == Counter(
        [(1, 1), (1, 2), (2, 1), (2, 2), (3, 2)]
    )


def test_shared_passage_is_compared_with_items_once(spark, monkeypatch):
    instruction = "choose the best answer to the question that follows"
    items = [
        (i, f"{instruction} {make_random_text(f'item {i}', 30)}") for i in range(50)
    ]
    rows = [
        (i, f"{make_random_text(i, 5 + i)} {instruction} below") for i in range(200)
    ] + [(200, items[7][1])]
    original_consistent = decontamination._consistent
    hit_counts = []

    def spy_consistent(hits, pair):
        hit_counts.append(hits.count())
        return original_consistent(hits, pair)

    monkeypatch.setattr(decontamination, "_consistent", spy_consistent)
    flagged = decontamination.flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert row_multiset(
        flagged.filter("contaminated"), "doc_id", "n_items", "item_id"
    ) == Counter([(200, 1, 7)])
    assert 0 < sum(hit_counts) < 5 * len(items)


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (1, PEARS_QUESTION),
        (1, PEARS_QUESTION),
        (None, RIVER_QUESTION),
        (906, RIVER_QUESTION),
        (2, f"{make_random_text('before', 30_000)} {PEARS_QUESTION} {RIVER_QUESTION}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated_rows + EDGE_CASE_ROWS)
    )
    clean_df = decontamination.drop_contaminated(
        docs,
        make_benchmark_df(
            spark, [(None, PEARS_QUESTION), (2, RIVER_QUESTION), (2, RIVER_QUESTION)]
        ),
    )
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df, "doc_id", "text") == row_multiset(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_empty_benchmark_flags_nothing(spark):
    flagged = decontamination.flag_contaminated(
        documents(spark, [(1, PEARS_QUESTION)]), make_benchmark_df(spark, [])
    )
    assert flagged.collect() == [(1, False, 0, None, 0.0, False)]
