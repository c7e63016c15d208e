"""Heuristic quality rules, run as a cascade that short-circuits at the first rule that rejects a document.

Each rule's cost and rejection rate are measured on a sample. The rules are then ordered greedily by how many of the
remaining documents they reject per second (Babu et al., "Adaptive ordering of pipelined stream filters", 2004).
The order affects performance and which rule is reported for a rejection, never whether a document is kept.

The cascade is a single expression of built-in functions over the text, so it needs no shuffle and no Python UDFs.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lossframe import runtime
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.llm import corpus
from lossframe.llm.corpus import let

log = logging.getLogger(__name__)

REPEAT_WINDOW = 8

# Lower bound on a rule's cost, since smaller costs are indistinguishable from timing noise.
_CLOCK_NOISE_SECONDS = 0.01
_TIMING_REPEATS = 3


def _count_duplicate_lines(text: Column, words: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_repeated_words(text: Column, words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Windows are compared by their 64-bit hashes."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_windows, i - 1).window, get(sorted_windows, i + 1).window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, n: acc + n)

    def count_repeated(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(windows)) < size(windows)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    windows = transform(
        starts,
        lambda start: xxhash64(*[words[start + i] for i in range(REPEAT_WINDOW)]),
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, count_repeated)).otherwise(0)


# Signals available to rules. Each is a count computed from the text and its words.
SIGNALS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_lines": lambda text, words: regexp_count(
        text, lit(corpus.WORD_PATTERN + r"[^\n]*")
    ),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_echo_words": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
}


class Rule(NamedTuple):
    """A named rejection predicate. ``rejects`` takes a signal lookup function and may also reference input columns."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


TOO_SHORT = Rule("too_short", lambda signal: signal("n_words") < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages",
    lambda signal: 100 * signal("n_repeat_words") > 30 * signal("n_words"),
)

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "repeated_lines",
        lambda signal: 100 * signal("n_dup_lines") > 60 * signal("n_lines"),
    ),
    Rule(
        "echoed_words",
        lambda signal: 100 * signal("n_echo_words") > 30 * signal("n_words"),
    ),
    Rule("symbols", lambda signal: 100 * signal("n_symbols") > 15 * signal("n_words")),
    Rule(
        "shouting",
        lambda signal: 100 * signal("n_capitals") > 40 * signal("word_chars"),
    ),
    Rule(
        "word_length",
        lambda signal: ~try_divide(signal("word_chars"), signal("n_words")).between(
            2, 20
        ),
    ),
)


class CascadeStep(NamedTuple):
    """A rule, its cost on the full sample, and its rejection rate among the documents that pass the earlier steps."""

    rule: Rule
    seconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_size`` random documents and return them in execution order."""
    if not rules:
        return []
    spark = docs.sparkSession
    sample = docs.sample(
        fraction=min(sample_size / max(docs.count(), 1), 1.0), seed=seed
    )
    sample = runtime.checkpoint(
        sample.repartition(runtime.choose_task_count(spark, sample_size / 200))
    )

    def build_outcomes(subset: Sequence[Rule]) -> Column:
        return let(
            corpus.words(),
            lambda words: array(
                *[rule.rejects(_make_signal_getter(words)) for rule in subset]
            ),
        )

    def time_rules(subset: Sequence[Rule]) -> float:
        writer = (
            sample.select(build_outcomes(subset).alias("outcomes"))
            .write.format("noop")
            .mode("append")
        )
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    # One row per combination of outcomes. This job also warms up the executors for the timed runs.
    outcome_counts = (
        sample.select(build_outcomes(rules).alias("outcomes"))
        .groupBy("outcomes")
        .count()
        .collect()
    )
    steps = order_rules(rules, measure_costs(rules, time_rules), outcome_counts)
    log.info(
        "Cascade: %s",
        ", ".join(
            f"{s.rule.name} ({s.selectivity:.1%}, {s.seconds:.2f} s)" for s in steps
        ),
    )
    return steps


def measure_costs(
    rules: Sequence[Rule], time_rules: Callable[[Sequence[Rule]], float]
) -> list[float]:
    """Return the time each rule adds to a baseline job with no rules, using the median of several runs.

    Runs are interleaved, so a cluster stall distorts one timing of a few rules rather than every timing of one rule.
    """
    jobs = [[], *([rule] for rule in rules)]
    overhead, *medians = map(
        median,
        zip(*[[time_rules(job) for job in jobs] for _ in range(_TIMING_REPEATS)]),
    )
    return [max(cost - overhead, _CLOCK_NOISE_SECONDS) for cost in medians]


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order the rules greedily by remaining documents rejected per unit cost, breaking ties by lower cost.

    ``outcome_counts`` pairs each combination of rule outcomes with the number of documents that produced it.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected = {
            i: sum(n for outcomes, n in outcome_counts if outcomes[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejected[best] / max(sum(n for _, n in outcome_counts), 1),
            )
        )
        outcome_counts = [
            (outcomes, n) for outcomes, n in outcome_counts if not outcomes[best]
        ]
        remaining.remove(best)
    return steps


def evaluate_rules(
    docs: DataFrame, cascade: Sequence[CascadeStep], report_signals: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``report_signals``, ``rejected_by`` (null if all rules pass) and ``kept`` for each row.

    Reported signals are computed for every document; the others only when the cascade reaches them. All signals are 0
    for null or empty text. A rule that evaluates to null does not reject. Duplicate rows are preserved.
    """

    def evaluate_doc(words: Column) -> Column:
        get_signal = _make_signal_getter(words)

        def build_result(signal_values: Column) -> Column:
            reported = {
                name: signal_values[i].alias(name)
                for i, name in enumerate(report_signals)
            }
            rule = _first_failed_rule(
                cascade,
                lambda name: reported[name] if name in reported else get_signal(name),
            )
            return struct(*reported.values(), rule.alias("rejected_by"))

        return let(array(*map(get_signal, report_signals)), build_result)

    evaluated = docs.select(
        "doc_id", inline(transform(array(corpus.words()), evaluate_doc))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_passing_docs(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Return the rows that :func:`evaluate_rules` marks as kept, with all their columns."""
    return docs.filter(
        let(
            corpus.words(),
            lambda words: _first_failed_rule(cascade, _make_signal_getter(words)),
        ).isNull()
    )


def _make_signal_getter(words: Column) -> Callable[[str], Column]:
    return lambda name: SIGNALS[name](corpus.text(), words).cast("long")


def _first_failed_rule(
    cascade: Sequence[CascadeStep], signal: Callable[[str], Column]
) -> Column:
    """Return the name of the first rejecting rule, or null. ``coalesce`` short-circuits, so later rules are skipped."""
    rejections = [when(step.rule.rejects(signal), step.rule.name) for step in cascade]
    return coalesce(*rejections, lit(None).cast("string"))
