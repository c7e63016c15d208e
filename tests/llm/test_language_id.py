"""Language ID tests using synthetic languages, each with its own syllables over a shared alphabet."""

import random
import re
from collections import Counter, defaultdict

import pytest

from lossframe import runtime
from lossframe.llm.language_id import fit_language_filter
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    with_conflicting_columns,
)
from tests.support import settings


def make_language_text(language, seed, n_words):
    syllable_rng = random.Random(language)
    text_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopéüж", k=3)) for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_language_samples(n_languages, seeds, n_words):
    return [
        (i, make_language_text(f"l{i}", seed, n_words), f"l{i}")
        for i in range(n_languages)
        for seed in seeds
    ]


@pytest.mark.parametrize("n_languages", [3, 70])
def test_predicts_language_of_unseen_texts(spark, n_languages):
    model = fit_language_filter(
        documents(spark, make_language_samples(n_languages, range(4), 200))
    )
    unseen_rows = [
        (i, text.upper().replace(" ", ", 7 "), "wrong")
        for i, text, _ in make_language_samples(n_languages, ["new"], 15)
    ]
    predictions = model.predict(documents(spark, unseen_rows)).collect()
    assert all(
        row.lang_pred == f"l{row.doc_id}" and 0.5 < row.score <= 1
        for row in predictions
    )


def test_quoted_text_is_not_attributed_to_quoting_language(spark):
    quoted_text = make_language_text("small", 0, 150)
    rows = [
        (1, f"{make_language_text('large', 0, 5_000)} {quoted_text}", "large"),
        (2, quoted_text, "small"),
    ]
    assert (
        fit_language_filter(documents(spark, rows))
        .predict(documents(spark, rows[1:]))
        .first()
        .lang_pred
        == "small"
    )


def test_prediction_corrects_for_false_positives_in_nearly_saturated_filter(spark):
    rng = random.Random(4)
    noise = "".join(rng.choices("qrstuvwxyzαβγδεζηθ ", k=20_000))
    rows = [(1, noise, "noisy"), (2, make_language_text("rare", 0, 40), "rare")]
    model = fit_language_filter(documents(spark, rows), filter_bytes=1 << 14)
    assert model.false_positive_rates()[0] > 0.9
    [row] = model.predict(
        documents(spark, [(1, make_language_text("rare", 1, 500))])
    ).collect()
    assert row.lang_pred == "rare" and row.score < 0.9


def make_high_entropy_text(seed, n_chars):
    """Generate a string of random CJK ideographs in which nearly all n-grams are distinct."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=n_chars))
    )


def test_filter_scales_with_ngram_cardinality_and_works_without_broadcast(
    spark, monkeypatch
):
    high_entropy_rows = [
        (-i, make_high_entropy_text(i, 50_000), "rich") for i in range(1, 9)
    ]
    model = fit_language_filter(
        documents(spark, high_entropy_rows + make_language_samples(99, [0], 100))
    )
    assert max(model.false_positive_rates()) <= 0.01

    labeled_rows = [
        (-1, high_entropy_rows[0][1][:40], "rich"),
        *make_language_samples(99, [0], 15),
    ]
    docs = documents(
        spark,
        [
            *labeled_rows,
            (500, make_high_entropy_text("unseen", 5_000)),
            *EDGE_CASE_ROWS,
        ],
    )
    predictions = model.predict(docs).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[i].lang_pred for i, _, _ in labeled_rows] == [
        lang for _, _, lang in labeled_rows
    ]
    assert by_id[-1].score > 0.9 and by_id[500].score < 0.01

    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("The filter was broadcast."),
    )
    with settings(spark, {runtime.MAX_BROADCAST_BYTES.setting: 4 << 20}):
        assert Counter(model.predict(docs).collect()) == Counter(predictions)
        assert model.predict(documents(spark, [(1, None)])).collect() == [
            (1, "und", 0.0)
        ]


def test_raises_on_saturated_filter(spark):
    docs = documents(spark, [(1, make_high_entropy_text(0, 1_000), "rich")])
    with pytest.raises(ValueError, match="full for rich"):
        fit_language_filter(docs, filter_bytes=8).predict(docs)


def test_predicts_language_or_und_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 34 = 46!", "digits"),
        (2, "a", "fr"),
        (3, None, "silent"),
        (4, "Ω", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_language_filter(docs)
    assert model.languages == ["en", "fr"]
    expected_overrides = {
        901: "und",
        902: "und",
        903: "und",
        1: "und",
        3: "und",
        2: "fr",
    }
    assert row_multiset(model.predict(docs), "doc_id", "lang_pred") == Counter(
        (r[0], expected_overrides.get(r[0], "en")) for r in rows
    )
    assert row_multiset(
        fit_language_filter(docs.limit(0)).predict(docs), "lang_pred", "score"
    ) == {("und", 0.0): len(rows)}


def reference_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n] for n in (3, 5) for i in range(len(normalized) - n + 1)
    ]


def test_predictions_match_exact_ngram_sets(spark):
    train = [
        (
            i,
            f"{make_language_text(f'l{i}', 0, 100 * (i + 1))}, {make_language_text('l0', i, 15)}",
            f"l{i}",
        )
        for i in range(10)
    ]
    frequencies = defaultdict(dict)
    for _, text, lang in train:
        counts = Counter(reference_ngrams(text))
        total = counts.total()
        for ngram, count in counts.items():
            frequencies[ngram][lang] = count / total
    langs_by_ngram = {
        ngram: [lang for lang in freqs if freqs[lang] >= max(freqs.values()) / 4]
        for ngram, freqs in frequencies.items()
    }

    texts = [
        f"{make_language_text(f'l{i % 11}', i, 1 + i % 7).title()} (42) {make_language_text(f'l{i % 3}', i, i % 5)}"
        for i in range(150)
    ]
    model = fit_language_filter(documents(spark, train))
    fp_rates = dict(zip(model.languages, model.false_positive_rates()))
    predictions = model.predict(documents(spark, enumerate(texts))).collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        ngrams = reference_ngrams(texts[row.doc_id])
        hits = Counter(
            lang for ngram in ngrams for lang in langs_by_ngram.get(ngram, [])
        )
        assert hits[row.lang_pred] == max(hits.values(), default=0)
        corrected_scores = [
            (hits[lang] / len(ngrams) - rate) / (1 - rate)
            for lang, rate in fp_rates.items()
        ]
        assert row.score == pytest.approx(max(0, *corrected_scores), abs=1e-12)


@pytest.mark.parametrize("repeats, winner", [(2, "z"), (1, "a")])
def test_breaks_ties_by_training_size_then_language_name(spark, repeats, winner):
    model = fit_language_filter(
        documents(spark, [(1, "common", "a"), *[(2, "common", "z")] * repeats])
    )
    predictions_df = model.predict(documents(spark, [(1, "common"), (2, "ωψχφ")]))
    assert sorted(predictions_df.collect()) == [(1, winner, 1.0), (2, winner, 0.0)]
