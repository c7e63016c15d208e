import random
import re
from collections import Counter

from pyspark.sql.functions import raise_error

from lossframe.llm import quality_rules
from lossframe.llm.quality_rules import Rule, CascadeStep
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    make_random_text,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan

DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in quality_rules.RULES]


def reference_signals(text):
    text = text or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(8)
            }
        ),
        "n_echo_words": sum(
            token == next_token for token, next_token in zip(tokens, tokens[1:])
        ),
    }


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "B# ", "a\n", "\n", " \n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(80)]
    rows += [
        (100, "a " * 8),
        (101, "a " * 9),
        (102, "x\r\nx\nx\r\n"),
        (103, "ab c d e f g h i a bc d e f g h i"),
    ]
    rows += EDGE_CASE_ROWS
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, rows), [], list(quality_rules.SIGNALS)
    )
    expected = Counter((row[0], *reference_signals(row[1]).values()) for row in rows)
    assert row_multiset(evaluated_df, "doc_id", *reference_signals("")) == expected


def test_each_rule_rejects_violating_text(spark):
    text = make_random_text(1, 60)
    text_by_rule = {
        None: text,
        "too_short": make_random_text(2, 19),
        "repeated_passages": f"{text} {text}",
        "repeated_lines": "".join(f"{word}\nbuy\nit\nnow\n" for word in words(text)),
        "echoed_words": " ".join(f"{word} {word}" for word in words(text)),
        "symbols": text.replace(" ", "# "),
        "shouting": text.upper(),
        "word_length": text.replace(" ", "x" * 30 + " "),
    }
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, list(enumerate(text_by_rule.values()))), DEFAULT_ORDER_STEPS
    )
    assert [
        row.rejected_by for row in evaluated_df.orderBy("doc_id").collect()
    ] == list(text_by_rule)


def test_text_exactly_at_threshold_passes(spark):
    passage = make_random_text("passage", 9)
    rows = [
        (1, make_random_text(1, 20)),
        (2, f"{passage} {make_random_text(2, 42)} {passage}"),
        (3, f"{passage} {make_random_text(2, 41)} {passage}"),
    ]
    assert row_multiset(
        quality_rules.filter_passing_docs(documents(spark, rows), DEFAULT_ORDER_STEPS),
        "doc_id",
    ) == {(1,): 1, (2,): 1}


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, None) for name in ("slow", "overlapping", "best", "idle", "other")
    ]
    rejection_counts = [
        ([1, 1, 1, 0, 0], 40),
        ([1, 0, 1, 0, 0], 10),
        ([0, 0, 0, 0, 1], 5),
        ([1, 0, 0, 0, 0], 45),
    ]
    steps = quality_rules.order_rules(rules, [100, 1, 1, 0.5, 1], rejection_counts)
    assert [step.rule.name for step in steps] == [
        "best",
        "other",
        "slow",
        "idle",
        "overlapping",
    ]
    assert [step.selectivity for step in steps] == [0.5, 0.1, 1.0, 0, 0]


def test_measured_costs_ignore_timing_outliers():
    timings = iter([1, 3, 1.5, 60, 60, 60, 1, 3, 1.5])
    assert quality_rules.measure_costs(
        quality_rules.RULES[:2], lambda rules: next(timings)
    ) == [2, 0.5]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda signal: raise_error(signal("n_words").cast("string")).isNull()
    )
    evaluated_df = quality_rules.evaluate_rules(
        documents(spark, [(1, "short")]),
        [DEFAULT_ORDER_STEPS[0], CascadeStep(raising_rule, 0, 0)],
    )
    assert evaluated_df.first().rejected_by == "too_short"


def test_planned_cascade_filters_edge_case_rows_without_shuffle_or_udfs(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    cascade = quality_rules.plan_cascade(docs, quality_rules.RULES[::-1])
    assert cascade[0].rule is quality_rules.TOO_SHORT
    filtered_df = quality_rules.filter_passing_docs(docs, cascade)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id") == {(905,): 1, (906,): 2, (None,): 1}
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(quality_rules.evaluate_rules(docs, cascade)),
    )
