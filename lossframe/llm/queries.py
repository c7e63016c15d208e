"""End-to-end corpus jobs. Each takes a Spark session and a directory of input tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id`` and ``quality``;
``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id``, ``url`` and ``html``; ``embeddings`` has
``vec_id``, ``embedding`` and ``label``; ``captures`` has ``page_id``, ``url`` and ``fetched_at``; ``url_lists`` has
``list_name``, ``pattern``, ``action``, ``dated_at`` and optionally ``expires_at``.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    transform,
)

from lossframe import runtime
from lossframe.llm import (
    bpe,
    corpus,
    cotraining,
    decontamination,
    hard_negatives,
    katz,
    language_id,
    mixing,
    periodic_runs,
    quality_rules,
    simhash,
    token_store,
    url_lists,
    warc,
)
from lossframe.operators.joins import lookup_join
from lossframe.sources.tables import read_table, table_path

# Weights are assigned round-robin to sources in code point order. MIX_SIZE is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

ANCHOR_INTERVAL = 50

REPORTED_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or dominated by repeated passages, regardless of rule order.
    """
    docs = _read_documents(spark, data_dir)
    evaluated = quality_rules.evaluate_rules(
        docs, quality_rules.plan_cascade(docs), REPORTED_SIGNALS
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        col
    ) | quality_rules.REPEATED_PASSAGES.rejects(col)
    return evaluated.select(
        "doc_id", *REPORTED_SIGNALS, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with two co-trained classifiers, and mark scores of 0.5 or more as ``kept``."""
    views = cotraining.build_feature_views(_read_documents(spark, data_dir))
    scored = cotraining.cotrain(views, read_table(spark, data_dir, "labels")).score(
        views
    )
    return scored.withColumn("kept", col("score") >= 0.5)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a filter trained on an 80% split of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_holdout = corpus.is_holdout(one_in=5)
    predictions = language_id.fit_language_filter(docs.filter(~is_holdout)).predict(
        docs
    )
    return predictions.select("doc_id", is_holdout, "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on a 90% split of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_holdout = corpus.is_holdout(one_in=10)
    model = katz.fit_katz(docs.filter(~is_holdout))
    train_tokens = lit(model.statistics.total).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", is_holdout, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    selection, sources = build_standard_mix(_read_documents(spark, data_dir))
    joined = lookup_join(
        selection.withColumn("source", col("sources")[0]), sources, ["source"]
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document selection for ``SOURCE_WEIGHTS`` and each source's ``source_size`` and ``target``."""
    memberships = mixing.build_source_memberships(docs)
    sizes = mixing.compute_source_sizes(memberships)
    targets = mixing.compute_source_targets(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), MIX_SIZE * sum(sizes.values())
    )
    rows = [(source, size, targets[source]) for source, size in sizes.items()]
    sources = runtime.create_local_df(
        docs.sparkSession, rows, "source string, source_size bigint, target double"
    )
    return mixing.select_documents(memberships, targets), sources


def token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, length and token id checksum."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"), output_dir)


def write_and_index_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store and index its contents. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store_dir = output_dir or runtime.new_temp_path(docs.sparkSession, "tokens")
    stored_docs = token_store.write_tokens(
        docs, store_dir, tokenizer_file, EOS_TOKEN_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a deduplicated WARC archive, then read back payload sizes, digests and revisit targets."""
    archive_dir = output_dir or runtime.new_temp_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archive(
        pages.select("page_id", "url", col("html").alias("payload")), archive_dir
    )
    resolved = warc.resolve_revisits(
        warc.read_records(warc.list_archive_files(spark, archive_dir))
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag captures that were blocked by the URL lists as of their fetch time."""
    captures, entries = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("captures", "url_lists")
    )
    return url_lists.apply_url_lists(captures, entries)


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through word-level BPE and return its token count and digests of the ids and text.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. Token ids are hashed as space-separated decimal numbers.
    """
    tokenizer = bpe.BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    )
    digests = tokenizer.decode(
        tokenizer.encode(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )
    return corpus.checkpoint_in_batches(digests)


def repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words, and its text with each run collapsed to one period."""
    return periodic_runs.find_runs(_read_documents(spark, data_dir))


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each row's ``n_runs``, longest run, and digests of its runs and collapsed text, for comparing corpora.

    ``exponent_milli`` is the number of periods in the longest run, in thousandths.
    """
    lines = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    return (
        periodic_runs.find_runs(docs)
        .withColumn("longest", periodic_runs.longest_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length DIV longest.period AS exponent_milli"),
            sha2(array_join(lines, ""), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every 50th embedding with its nearest same-label positives, each with hard negatives from other labels."""
    return mine_default_triples(read_table(spark, data_dir, "embeddings"))


def mine_default_triples(embeddings: DataFrame) -> DataFrame:
    return hard_negatives.mine_hard_negatives(
        embeddings, col("vec_id") % ANCHOR_INTERVAL == 0
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
