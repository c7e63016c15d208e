"""Jobs over a *claim book*: a data directory with ``claims`` and ``claim_estimates`` bucketed identically by id.

Evaluating estimates requires grouping them by claim and joining them to the losses. Bucketing avoids the shuffle in
both steps, so it pays off from the second such job onward. Every job in :mod:`lossframe.plans.accuracy` accepts a
claim book as its ``data_dir``.

If the source tables have only had files appended, the next version is built incrementally: it shuffles and writes
only the new rows, and references earlier versions for the rest.
"""

from __future__ import annotations

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lossframe import runtime
from lossframe.plans import accuracy
from lossframe.sources import arrivals, files
from lossframe.sources.buckets import (
    BucketLayout,
    estimate_bucket_count,
    extend_bucketed,
    is_bucketed,
    get_new_rows,
    split_bytes,
    write_bucketed,
)
from lossframe.sources.tables import resolve_claims_path, read_table, table_path
from lossframe.sources.versions import Version, VersionStore, resolve_output_root

# Each incremental append adds one file per bucket, so compact with a full rewrite after this many.
MAX_EXTENSIONS = 31

_TABLES = ("claims", "claim_estimates")
_SOURCE_STATE_FILE = "_made_from.json"


def bucket_claim_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket claims and deduplicated estimates for shuffle-free joins, and return row and claim counts per table.

    The result is published as ``claim_book``, and later runs append new source files incrementally. It is rebuilt
    if a source file was removed or rewritten, or if the schema or bucket count changed.
    """
    book = _get_or_build_claim_book(spark, data_dir, output_dir, buckets)

    def count_rows_and_claims(name: str) -> DataFrame:
        counts_by_claim = read_table(spark, book, name).groupBy("id").count()
        n_rows = coalesce(F.sum("count"), lit(0))
        return counts_by_claim.agg(
            lit(name).alias("table_name"),
            n_rows.alias("n_rows"),
            count("*").alias("n_claims"),
        )

    return reduce(DataFrame.union, map(count_rows_and_claims, _TABLES))


def bucketed_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return each estimate with its loss, errors and grade from the claim book, building the book if needed."""
    return accuracy.prediction_errors(
        spark, _get_or_build_claim_book(spark, data_dir, output_dir, buckets)
    )


def bucketed_model_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return both models' residuals for each test claim from the claim book, building the book if needed."""
    return accuracy.pair_model_residuals(
        spark, _get_or_build_claim_book(spark, data_dir, output_dir, buckets)
    )


def _get_or_build_claim_book(
    spark: SparkSession, data_dir: str, output_dir: str | None, buckets: int | None
) -> str:
    paths = {name: resolve_claims_path(spark, data_dir, name) for name in _TABLES}
    current_states = {name: arrivals.state(spark, path) for name, path in paths.items()}
    versions = VersionStore(spark, resolve_output_root(spark, output_dir, "claim_book"))
    buckets = buckets or _choose_num_buckets(spark, data_dir, versions.latest())

    def write_table(
        name: str,
        version_dir: str,
        book: str | None,
        previous_state: arrivals.ListingState | None,
    ) -> None:
        df = read_table(spark, data_dir, name)
        needs_dedup = name == "claim_estimates"
        if _is_plain_parquet(spark, paths[name]):
            read_conf = {
                "spark.sql.files.maxPartitionBytes": split_bytes(
                    df, files.size(spark, paths[name])
                )
            }
            df = read_table(runtime.clone_session(spark, read_conf), data_dir, name)
            df = df.filter(arrivals.between(previous_state, current_states[name]))
        elif previous_state:
            df = df.limit(0)
        if previous_state:
            previous_path = table_path(book, name)
            extend_bucketed(
                get_new_rows(df, previous_path) if needs_dedup else df,
                table_path(version_dir, name),
                previous_path,
            )
        else:
            write_bucketed(
                df.distinct() if needs_dedup else df,
                table_path(version_dir, name),
                buckets,
            )

    def build_version(version_dir: str) -> None:
        book = (latest := versions.latest()) and latest.path
        previous_states = {
            name: book
            and _get_appendable_state(
                spark, data_dir, name, book, buckets, current_states[name]
            )
            for name in _TABLES
        }
        runtime.run_concurrently(
            spark,
            *[
                partial(write_table, name, version_dir, book, previous_states[name])
                for name in _TABLES
            ],
        )
        files.write_text(
            spark,
            f"{version_dir}/{_SOURCE_STATE_FILE}",
            json.dumps({paths[name]: current_states[name] for name in _TABLES}),
        )

    return versions.made_from((buckets, paths, current_states), build_version).path


def _choose_num_buckets(
    spark: SparkSession, data_dir: str, latest: Version | None
) -> int:
    """Estimate the bucket count, keeping the current count if it is half the estimate so appends stay incremental."""
    stored_bytes = sum(
        files.size(spark, resolve_claims_path(spark, data_dir, name))
        for name in _TABLES
    )
    target_buckets = estimate_bucket_count(
        *[read_table(spark, data_dir, name) for name in _TABLES],
        stored_bytes=stored_bytes,
    )
    current_buckets = (
        latest and BucketLayout.of(spark, table_path(latest.path, "claims")).buckets
    )
    return current_buckets if current_buckets == target_buckets // 2 else target_buckets


def _get_appendable_state(
    spark: SparkSession,
    data_dir: str,
    name: str,
    book: str,
    buckets: int,
    now: arrivals.ListingState,
) -> arrivals.ListingState | None:
    """Return the source listing state saved in ``book``, or None if the table needs a full rebuild.

    Appending is allowed only when it would give the same result as rebuilding.
    """
    path = resolve_claims_path(spark, data_dir, name)
    state_path = f"{book}/{_SOURCE_STATE_FILE}"
    saved_state = files.exists(spark, state_path) and json.loads(
        files.read_text(spark, state_path)
    ).get(path)
    layout = BucketLayout.of(spark, table_path(book, name))
    schema_ddl = read_table(spark, data_dir, name).schema.toNullable().toDDL()
    if (
        not saved_state
        or (layout.buckets, layout.columns) != (buckets, schema_ddl)
        or len(layout.earlier) >= MAX_EXTENSIONS
    ):
        return None
    previous_state = arrivals.ListingState(*saved_state)
    can_append = previous_state == now or (
        _is_plain_parquet(spark, path)
        and arrivals.is_append_only(spark, path, previous_state)
    )
    return previous_state if can_append else None


def _is_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an unbucketed Parquet table.

    Only these are read directly from the files at ``path``, which filtering by file modification time requires.
    """
    return path.endswith(".parquet") and not is_bucketed(spark, path)
