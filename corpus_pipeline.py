"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but the last preserve
the schema of ``documents``. To run all stages: ``python corpus_pipeline.py run DATA_DIR --output-dir FOLDER``.

Every stage processes texts of any length without truncation, treats a null id as a regular id, passes through nulls in
other columns and extra columns of any name, and returns an empty result for empty input.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossframe import cli, runtime
from lossframe.llm import decontamination, mixing, quality_rules, queries, simhash
from lossframe.sources import files
from lossframe.sources.tables import read_table, table_path
from lossframe.sources.versions import VersionStore


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Does not deduplicate rows."""
    return quality_rules.filter_passing_docs(docs, quality_rules.plan_cascade(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Duplicate rows are collapsed, and null and empty texts form one group. Distinct texts tied on that id are all kept.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, including their duplicate rows.

    Null and empty texts are kept, and null or empty benchmark items match nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, preserving their ids, so that each source reaches its target share.

    A null source counts as its own source. Duplicate rows count as one document, and texts without words are dropped.
    """
    selection, _ = queries.build_standard_mix(docs)
    return mixing.build_mixed_corpus(docs, selection)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows to a token store and return its index: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    A null or empty text is encoded as just the end token. Duplicate rows are all written, consecutively.
    """
    return queries.write_and_index_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]

_EXTRA_INPUT_TABLES = {"decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token store index.

    Each stage publishes a Parquet table ``docs`` under its own name in ``output_dir`` or a new shared directory. The
    last stage also writes the ``tokens`` store there. A rerun with the same directory resumes at the first stage that
    is incomplete or whose input files have changed. An empty table yields an empty index, and extra columns are passed
    through regardless of their names.
    """
    root = output_dir or runtime.new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    lineage = files.fingerprint(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        extra_fingerprints = [
            files.fingerprint(spark, table_path(sf_dir, table))
            for table in _EXTRA_INPUT_TABLES.get(name, ())
        ]
        build = partial(_write_stage, stage, docs, sf_dir)
        version = VersionStore(spark, f"{root}/{name}").made_from(
            (lineage, extra_fingerprints), build
        )
        docs = spark.read.parquet(f"{version.path}/docs")
        lineage = version.token
    return docs


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, folder: str
) -> None:
    options = {"output_dir": f"{folder}/tokens"} if stage is write_token_ids else {}
    stage(docs.sparkSession, docs, sf_dir, **options).write.parquet(f"{folder}/docs")


if __name__ == "__main__":
    cli.main(areas=[sys.modules[__name__]])
