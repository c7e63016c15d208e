import math
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest

from lossframe.llm import katz
from lossframe.llm.kernels import ngrams
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, settings

START, END, UNKNOWN = " start", " end", " unknown"


@pytest.fixture(autouse=True)
def many_blocks_and_shards(spark):
    with settings(
        spark, {katz.BLOCK_BYTES.setting: 3_000, katz.SHARD_TOKENS.setting: 4_000}
    ):
        yield


def tokenize(text):
    return [*words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), END]


def make_skewed_texts(seed, n):
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(60)))
        for _ in range(n)
    ]


def reference_katz_model(texts, order):
    """Fit a pure-Python Katz backoff model and return its P(token | context) function and unigram counts."""
    counts_by_context = defaultdict(Counter)
    for text in texts:
        sequence = [START, *tokenize(text)]
        for i in range(1, len(sequence)):
            for n in range(min(order, i + 1)):
                counts_by_context[tuple(sequence[i - n : i])][sequence[i]] += 1
    count_of_counts = Counter(
        (len(context), count)
        for context, token_counts in counts_by_context.items()
        for count in token_counts.values()
    )
    discounts = [
        katz.good_turing_discounts([count_of_counts[n, count] for count in range(1, 7)])
        for n in range(order)
    ]

    @cache
    def discounted_probs(context):
        token_counts = counts_by_context[context]
        order_discounts = discounts[len(context)]
        total = token_counts.total()
        return {
            token: (count - order_discounts[min(count, len(order_discounts) - 1)])
            / total
            for token, count in token_counts.items()
        }

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(token, context[1:]) for token in discounted_probs(context))
            if context
            else 0
        )
        return (1 - sum(discounted_probs(context).values())) / (1 - lower_order_mass)

    def probability(token, context):
        return discounted_probs(context).get(token) or backoff_weight(context) * (
            probability(token, context[1:]) if context else 1
        )

    return probability, counts_by_context[()]


def reference_scores(train, rows, order):
    probability, counts = reference_katz_model([row[1] for row in train], order)
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        sequence = [START, *tokens]
        contexts = [
            tuple(sequence[max(i - order + 1, 0) : i]) for i in range(1, len(sequence))
        ]
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        score = sum(map(math.log10, map(probability, tokens, contexts)))
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), unigram_score, score


def test_discounts_follow_katz_formula():
    frequencies = [1_000, 300, 140, 80, 50, 35]
    discounts = katz.good_turing_discounts(frequencies)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert sum(
        discount * n for discount, n in zip(discounts[1:6], frequencies)
    ) == pytest.approx(frequencies[0])
    assert len(katz.good_turing_discounts([1_000, 300, 140, 80, 90, 35])) == 5
    assert (
        katz.good_turing_discounts([0, 9, 0, 0, 0, 0])
        == katz.good_turing_discounts([9, 0, 0, 0, 0, 0])
        == [0, 0.5]
    )


def test_reference_model_probabilities_sum_to_one():
    probability, counts = reference_katz_model(
        [*make_skewed_texts(1, 100), *["always this"] * 9], 3
    )
    for context in [
        (),
        (START,),
        ("w1",),
        ("w1", "w2"),
        ("always",),
        (START, "always"),
        ("never", "seen"),
    ]:
        assert sum(
            probability(token, context) for token in [*counts, UNKNOWN]
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    train = [
        *enumerate([*make_skewed_texts(1, 300), *["always this"] * 9]),
        *EDGE_CASE_ROWS[:4],
        *EDGE_CASE_ROWS[5:],
    ]
    rows = [
        *enumerate([*make_skewed_texts(2, 40), "ALWAYS that", train[3][1]]),
        *EDGE_CASE_ROWS,
    ]
    katz.fit_katz(with_conflicting_columns(documents(spark, train)), order).save(
        str(tmp_path)
    )
    scored_df = katz.KatzModel.load(spark, str(tmp_path)).score(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(scored_df.collect(), reference_scores(train, rows, order))


def test_multi_hop_shuffle_preserves_scores_and_bounds_group_size(spark, monkeypatch):
    train = list(enumerate(make_skewed_texts(1, 300)))
    original_per_group = katz._per_group
    max_group_sizes = []

    def per_group_spy(df, by, step, schema):
        max_group_sizes.append(df.groupBy(*by).count().agg({"count": "max"}).first()[0])
        return original_per_group(df, by, step, schema)

    monkeypatch.setattr(katz, "_per_group", per_group_spy)
    with settings(
        spark,
        {
            katz.BLOCK_BYTES.setting: 100,
            katz.SHARD_TOKENS.setting: 50,
            katz.FAN_OUT.setting: 6,
        },
    ):
        model = katz.fit_katz(documents(spark, train))
        scored_df = model.score(documents(spark, train))
    assert_same_rows(scored_df.collect(), reference_scores(train, train, 2))
    assert (
        len(katz.compute_hop_spans(model.shards, 6)) == 3 and max(max_group_sizes) < 30
    )


@pytest.mark.parametrize("shards", [1, 40, 512, 513, 40_000, 400_000, 8_000_000])
def test_block_fan_out_is_bounded_for_any_shard_count(shards):
    batch = pa.record_batch(
        {"doc_id": [1], "text": [make_random_text(1, 50_000).encode()]}
    )
    [block], spans = next(
        ngrams.make_blocks([batch], 1)
    ).to_pylist(), katz.compute_hop_spans(shards, 512)
    assert (
        len(
            list(
                ngrams.list_ngrams(
                    {**block, "block": 0}, [2], shards, spans[0], counted=True
                )
            )
        )
        <= 512
    )
    assert spans[-1] == 1 and all(
        span / next_span <= 512 for span, next_span in pairwise(spans)
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    scored_df = katz.fit_katz(documents(spark, []), order=3).score(
        documents(spark, [(1, "two words"), (2, None)])
    )
    assert sorted(scored_df.collect()) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
