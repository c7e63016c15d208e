"""Detect benchmark items in a corpus, including copies with altered numbers, names or units.

Both sides are tokenized and converted to templates: "Mia buys 3 kg of pears" becomes
``<name> buys <number> <unit> of pears``. Sliding windows over the templates are joined on their hashes. The windows
that align an item with one document position must then bind the slots consistently: values repeated in the item must
be repeated in the document, and distinct names must stay distinct. A window with the item's own values always counts.

Capitalisation alone never prevents a match, because both sides are also templated without name masking. Nor is it
enough to make a token a substitutable name: function words and words mostly lowercase in the benchmark are excluded.

Only built-in functions are used. The benchmark's window hashes are broadcast if their measured size is small, so that
only matching corpus windows are shuffled. A document's matching windows form its *excerpt*. Items are compared with
deduplicated excerpts, so an instruction shared by many items and documents does not produce a row for every pair.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lossframe import runtime
from lossframe.llm import corpus
from lossframe.llm.corpus import let
from lossframe.operators.joins import lookup_join

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Slot kind for a token that looks like a name but is a common word, and so cannot be substituted.
_COMMON_WORD = "<word>"

# Matches a word, a number with its separators, or a single quantity symbol. Whitespace and punctuation are ignored.
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,:/][0-9]+)*+|[\p{N}\p{Sc}%°]"
_CAPITALISED_PATTERN = r"^\p{Lu}.*\p{Ll}"

# Spelled-out English numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# English words that often begin a sentence or a task: question words, determiners, pronouns, auxiliaries,
# prepositions, conjunctions and instructions.
_FUNCTION_WORDS = """
    what which who whom whose when where why how the an this that these those each every all some any no not
    it its he his she her we our you your they their my there here is are was were do does did has have had can could
    would should of in on at to for from by with about after before during and or but if then as so because while
    find name calculate compute solve determine evaluate simplify explain describe write choose select give given
    let suppose assume consider
""".split()

# Units of length, mass, volume, time and currency, split by whether the plural is formed by appending "s".
_PLURALIZABLE_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb milliliter liter millilitre litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
_OTHER_UNITS = "mm cm km ft inch inches foot feet mg kg oz ml mph kph yen percent $ € £ ¥ ₹ % °".split()
_UNITS = [
    *_PLURALIZABLE_UNITS,
    *[unit + "s" for unit in _PLURALIZABLE_UNITS],
    *_OTHER_UNITS,
]


class MatchSettings(NamedTuple):
    """Thresholds for deciding that a document contains a benchmark item.

    ``window`` consecutive tokens must match; a shorter item must match in full. Verbatim windows always count. Windows
    with substituted values count only if their alignment (all windows matching the item at one offset) has at least
    ``min_literals`` non-slot tokens; otherwise any sequence of numbers would match any other. Items with fewer tokens
    than that are ignored. Counted windows must cover ``enough_tokens`` of the item, or the fraction ``enough_share``.
    """

    window: int = 8
    min_literals: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.5


def tokens() -> Column:
    return regexp_extract_all(corpus.text(), lit(_TOKEN_PATTERN), 0)


def template(raw_tokens: Column) -> Column:
    """Lowercase the tokens and mask numbers, units and capitalised words (except function words) with placeholders."""
    return _mask_names(_mask_numbers_and_units(raw_tokens), raw_tokens)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row for each document and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` (the fraction of the item's tokens matched) and
    ``reparameterised`` (whether any slot value differs). Null and empty texts match nothing. Duplicate rows count
    once, and items with identical text are reported under their smallest id.
    """
    doc_excerpts, leaks = _search_leaks(docs, benchmark, settings)
    return lookup_join(doc_excerpts, leaks, ["excerpt"]).drop("excerpt")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage leak for each input row.

    Ties go to the smallest ``item_id``. A clean document has a null ``item_id``, ``coverage`` 0 and
    ``reparameterised`` false.
    """
    best_leak = F.min(
        struct(-col("coverage"), "item_id", "coverage", "reparameterised")
    )
    summarised = _join_leak_summary(
        docs, benchmark, settings, count("*").alias("n_items"), best_leak.alias("best")
    )
    flagged = summarised.withColumn("contaminated", col("n_items").isNotNull())
    columns = (
        "doc_id",
        "contaminated",
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.reparameterised",
    )
    return flagged.select(*columns).fillna(
        {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` finds no leak, preserving all columns."""
    summarised = _join_leak_summary(
        docs, benchmark, settings, count("*").alias("n_items")
    )
    return summarised.filter("n_items IS NULL").select("row.*")


def _mask_numbers_and_units(raw_tokens: Column) -> Column:
    def classify(word: Column) -> Column:
        is_number = ((word < ":") & (word >= "0")) | word.isin(_NUMBER_WORDS)
        return when(is_number, NUMBER).when(word.isin(_UNITS), UNIT).otherwise(word)

    return transform(transform(raw_tokens, lambda token: lower(token)), classify)


def _mask_names(kinds: Column, raw_tokens: Column) -> Column:
    def classify(kind: Column, token: Column) -> Column:
        is_name = (
            (kind != token)
            & ~kind.isin(NUMBER, UNIT, *_FUNCTION_WORDS)
            & token.rlike(_CAPITALISED_PATTERN)
        )
        return when(is_name, NAME).otherwise(kind)

    return zip_with(kinds, raw_tokens, classify)


def _explode_template_variants() -> Column:
    """Emit one row for the template of ``tokens`` without name masking, and one with it if there are any names."""

    def build_variants(base_template: Column) -> Column:
        name_masked = array(_mask_names(base_template, col("tokens")))
        return array_append(
            F.filter(name_masked, lambda kinds: array_contains(kinds, NAME)),
            base_template,
        )

    return explode(let(_mask_numbers_and_units(col("tokens")), build_variants))


def _join_leak_summary(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings, *aggregates: Column
) -> DataFrame:
    """Join each row to the aggregates of its leaks, which are null if it has none."""
    doc_excerpts, leaks = _search_leaks(docs, benchmark, settings)
    return corpus.join_doc_results(
        docs,
        lookup_join(
            doc_excerpts, leaks.groupBy("excerpt").agg(*aggregates), ["excerpt"]
        ),
    )


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the key and ``excerpt`` of each document sharing a window with an item, and the leaks per excerpt."""
    index = runtime.checkpoint(_build_benchmark_index(benchmark, settings))
    doc_excerpts = runtime.checkpoint(_extract_excerpts(docs, index, settings.window))
    hits = _join_candidate_windows(
        doc_excerpts.dropDuplicates(["excerpt"]).select("excerpt", inline("windows")),
        index,
        settings,
    )

    group_keys = ["excerpt", "item_id", "item_hash", "item_tokens", "width"]
    spans = transform(
        collect_set("item_start"),
        lambda start: sequence(start, start + col("width") - 1),
    )
    matches = (
        _consistent(hits, group_keys)
        .filter(~col("changed") | (col("n_literals") >= settings.min_literals))
        .groupBy(*group_keys)
        .agg(
            size(array_distinct(flatten(spans))).alias("covered"),
            bool_or("changed").alias("reparameterised"),
        )
        .withColumn("coverage", col("covered") / col("item_tokens"))
    )
    meets_threshold = (col("covered") >= settings.enough_tokens) | (
        col("coverage") >= settings.enough_share
    )
    return doc_excerpts.drop("windows"), matches.filter(meets_threshold).select(
        "excerpt", "item_id", "coverage", "reparameterised"
    )


def _extract_excerpts(docs: DataFrame, index: DataFrame, max_width: int) -> DataFrame:
    """Collect each document's ``windows`` that occur in ``index``, along with their hash, ``excerpt``.

    Window offsets are relative to the first matching window.
    """
    widths = index.agg(collect_set("width")).first()[0] or [max_width]
    texts = docs.select(*corpus.key(), tokens().alias("tokens")).withColumn(
        "template", _explode_template_variants()
    )
    windows = _build_sliding_windows(
        texts.withColumn("width", explode(lit(widths))), max_width
    )
    window_columns = "start", "window", "values"
    matched = lookup_join(
        windows.select(*corpus.DOC_KEY_COLUMNS, *window_columns),
        index.select("window").distinct(),
        ["window"],
    )
    grouped = matched.groupBy(*corpus.DOC_KEY_COLUMNS).agg(
        F.min("start").alias("first"),
        sort_array(collect_set(struct(*window_columns))).alias("windows"),
    )
    relative_windows = transform(
        "windows", lambda window: window.withField("start", window.start - col("first"))
    )
    return grouped.select(
        *corpus.DOC_KEY_COLUMNS, relative_windows.alias("windows")
    ).withColumn("excerpt", xxhash64("windows"))


def _build_sliding_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Emit a row per ``width``-token window with ``start``, ``kinds``, ``values`` and ``window`` (the kinds' hash)."""

    def slice_window(column: str) -> list[Column]:
        return [
            when(col("width") > i, get(column, col("start") + i))
            for i in range(max_width)
        ]

    kinds = slice_window("template")
    last_start = size("template") - col("width")
    exploded = texts.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumns(
        {
            "window": xxhash64(*kinds),
            "kinds": array(*kinds),
            "values": array(*slice_window("tokens")),
        }
    )


def _tokenize_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items and add their ``tokens`` and ``ordinary`` (their capitalised common words, lowercased)."""
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "item_id", xxhash64("text").alias("item_hash"), tokens().alias("tokens")
        )
    )
    token = col("token")
    is_capitalised = col("token").rlike(_CAPITALISED_PATTERN)
    occurrences = items.select(
        "item_hash", explode("tokens").alias("token")
    ).withColumn("word", lower(token))
    counts = count_if(token == col("word")).alias("lower"), count_if(
        is_capitalised
    ).alias("capitalised")
    mostly_lowercase = (
        occurrences.groupBy("word")
        .agg(*counts)
        .filter("lower > capitalised AND capitalised > 0")
    )
    common_words = lookup_join(
        occurrences.filter(is_capitalised), mostly_lowercase, ["word"]
    ).groupBy("item_hash")
    return items.join(
        common_words.agg(collect_set("word").alias("ordinary")), "item_hash", "left"
    )


def _build_benchmark_index(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Index all item windows with their ``slots`` and ``literals`` (the positions of non-slot tokens in the item)."""
    items = (
        _tokenize_benchmark_items(benchmark)
        .withColumns(
            {
                "item_tokens": size("tokens"),
                "width": least(size("tokens"), lit(settings.window)),
            }
        )
        .filter(col("item_tokens") >= max(settings.min_literals, 1))
        .withColumn("template", _explode_template_variants())
    )

    def build_slot(kind: Column, position: Column) -> Column:
        value = lower(col("values")[position])
        kind = when(
            (kind == NAME) & array_contains("ordinary", value), _COMMON_WORD
        ).otherwise(kind)
        return struct(kind.alias("kind"), position.alias("place"), value.alias("value"))

    positions = sequence("start", col("start") + col("width") - 1)
    windows = _build_sliding_windows(items, settings.window)
    return windows.select(
        *["window", "width", "item_id", "item_hash", "item_tokens"],
        col("start").alias("item_start"),
        F.filter(
            transform("kinds", build_slot), lambda entry: _is_placeholder(entry.kind)
        ).alias("slots"),
        F.filter(positions, lambda i: ~_is_placeholder(col("template")[i])).alias(
            "literals"
        ),
    ).distinct()


def _join_candidate_windows(
    windows: DataFrame, index: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join the excerpts' ``windows`` to their candidate matches in ``index``.

    A slot-only window matches every position in every numeric table. It can only count if it is verbatim or aligned
    with a window that has literals, so it is joined on its values and on those offsets to avoid a join explosion.
    """
    is_slot_only = size("literals") < min(settings.min_literals, 1)
    slot_only_index = index.filter(is_slot_only)
    if slot_only_index.isEmpty():
        return lookup_join(windows, index, ["window"])
    literal_hits = lookup_join(windows, index.filter(~is_slot_only), ["window"])

    values = transform(array_compact("values"), lambda value: lower(value))
    verbatim_hits = lookup_join(
        windows.withColumn("filling", xxhash64(values)),
        slot_only_index.withColumn("filling", xxhash64("slots.value")),
        ["window", "filling"],
    )
    alignments = literal_hits.select(
        "excerpt", "item_hash", (col("start") - col("item_start")).alias("shift")
    ).distinct()
    expected = lookup_join(alignments, slot_only_index, ["item_hash"]).withColumn(
        "start", col("item_start") + col("shift")
    )
    aligned_hits = windows.join(expected, ["excerpt", "start", "window"])
    return literal_hits.unionByName(verbatim_hits.drop("filling")).unionByName(
        aligned_hits.drop("shift")
    )


def _consistent(hits: DataFrame, pair: list[str]) -> DataFrame:
    """Keep verbatim or consistently bound hits, with ``item_start``, ``changed`` and per-alignment ``n_literals``."""

    def bind_slot(slot: Column) -> Column:
        doc_value = lower(col("values")[slot.place])
        return struct(
            slot.kind.alias("kind"),
            slot.value.alias("original"),
            doc_value.alias("filled"),
        )

    def is_unique(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    def is_consistent(bindings: Column) -> Column:
        return is_unique(bindings.original) & is_unique(
            F.filter(bindings, lambda b: b.kind == NAME).filled
        )

    return (
        hits.withColumn("bindings", transform("slots", bind_slot))
        .filter(
            forall(
                "bindings",
                lambda b: (b.kind != _COMMON_WORD) | (b.original == b.filled),
            )
        )
        .withColumn("changed", exists("bindings", lambda b: b.original != b.filled))
        .groupBy(*pair, (col("start") - col("item_start")).alias("shift"))
        .agg(
            collect_set(struct("item_start", "changed", "bindings", "literals")).alias(
                "hits"
            )
        )
        .withColumn(
            "consistent", let(array_distinct(flatten("hits.bindings")), is_consistent)
        )
        .withColumn("n_literals", size(array_distinct(flatten("hits.literals"))))
        .select(*pair, "consistent", "n_literals", inline("hits"))
        .filter("consistent OR NOT changed")
    )


def _is_placeholder(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT, _COMMON_WORD)
