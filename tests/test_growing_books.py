"""Tests for incrementally appending late-arriving rows to bucketed tables and claim books without a full rewrite."""

import json
from pathlib import Path

import pytest

from lossframe.plans import accuracy, books
from lossframe.sources import buckets
from lossframe.sources.tables import LOSSES_SCHEMA, SCHEMAS, read_table, table_path
from lossframe.sources.versions import VersionStore
from tests.support import get_executed_plan, collect_sorted_rows, settings, table
from tests.test_plans import collect_shuffle_sizes

NAN = float("nan")


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def write_estimates(spark, folder, estimates, mode="append"):
    rows = [
        (claim_id, model, "test", None, amount, None)
        for claim_id, model, amount in estimates
    ]
    table(spark, SCHEMAS["claim_estimates"], rows).write.parquet(
        table_path(folder, "claim_estimates"), mode
    )


def refresh_book(spark, folder, n_buckets=2):
    """Refresh the book; return its path and how many earlier versions its claims and estimates each reference."""
    books.bucket_claim_book(spark, str(folder), f"{folder}/Ada's books", n_buckets)
    book_path = VersionStore(spark, f"{folder}/Ada's books/claim_book").latest().path
    layouts = [
        buckets.BucketLayout.of(spark, table_path(book_path, name))
        for name in ("claims", "claim_estimates")
    ]
    return book_path, [len(layout.earlier) for layout in layouts]


def test_get_new_rows_does_not_shuffle_existing_rows(spark, tmp_path):
    buckets.write_bucketed(
        spark.range(5_000).selectExpr("id", "nullif(id, 1) AS `a value`"),
        str(tmp_path),
        3,
    )
    incoming_df = table(
        spark, "`a value` int, id int", [(None, 1), (2, 2), (9, 2), (9, 2), (None, -1)]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        new_df = buckets.get_new_rows(incoming_df, str(tmp_path))
        assert max(n_rows for _, n_rows in collect_shuffle_sizes(new_df)) <= 5
    assert collect_sorted_rows(new_df) == [(-1, None), (2, 9)]


def test_incremental_refresh_writes_only_new_rows_and_joins_without_shuffle(
    spark, tmp_path
):
    table(spark, LOSSES_SCHEMA, [(1, 10.0), (2, 20.0)]).write.parquet(
        table_path(tmp_path, "claims")
    )
    write_estimates(
        spark,
        tmp_path,
        [(1, "baseline", 9.0), (2, "baseline", NAN), (3, "baseline", 33.0)],
    )
    first_path, _ = refresh_book(spark, tmp_path)

    table(spark, LOSSES_SCHEMA, [(3, 30.0)]).write.parquet(
        table_path(tmp_path, "claims"), "append"
    )
    write_estimates(
        spark,
        tmp_path,
        [(1, "baseline", 9.0), (2, "baseline", NAN), *[(1, "candidate", 11.0)] * 2],
    )
    second_path, extension_counts = refresh_book(spark, tmp_path)

    errors = accuracy.prediction_errors(spark, second_path)
    assert collect_sorted_rows(errors) == collect_sorted_rows(
        accuracy.prediction_errors(spark, str(tmp_path))
    )
    assert extension_counts == [1, 1] and "Exchange" not in get_executed_plan(errors)
    increment_df = spark.read.parquet(table_path(second_path, "claim_estimates"))
    assert collect_sorted_rows(increment_df, "id", "model_name") == [(1, "candidate")]
    assert [
        read_table(spark, path, "claim_estimates").count()
        for path in (first_path, second_path)
    ] == [3, 4]


def test_table_is_rebuilt_on_source_overwrite_extension_limit_or_bucket_count_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(books, "MAX_EXTENSIONS", 1)
    (tmp_path / "claims.csv").write_text("id,loss\n1,10\n")
    steps = [
        ("append", 2, [0, 0], 1),
        ("overwrite", 2, [1, 0], 1),
        ("append", 2, [0, 1], 2),
        ("append", 3, [0, 0], 3),
    ]
    for step, (mode, n_buckets, expected, n_errors) in enumerate(steps):
        write_estimates(spark, tmp_path, [(1, f"model {step}", 9.0)], mode)
        book_path, extension_counts = refresh_book(spark, tmp_path, n_buckets)
        assert (
            extension_counts,
            accuracy.prediction_errors(spark, book_path).count(),
        ) == (expected, n_errors)


def test_read_bucketed_raises_if_earlier_version_is_missing(spark, tmp_path):
    layout = buckets.BucketLayout("id", 2, "id BIGINT", [f"{tmp_path}/gone"])
    Path(tmp_path, "_buckets.json").write_text(json.dumps(layout._asdict()))
    with pytest.raises(FileNotFoundError, match="which is gone"):
        buckets.read_bucketed(spark, str(tmp_path))


def write_wide_claims(spark, folder, start, end):
    """Append claims that compress to almost nothing in Parquet but take 488 bytes each in memory."""
    claims = spark.range(start, end, numPartitions=1).selectExpr(
        "id", *[f"'A' AS cat{n}" for n in range(1, 31)]
    )
    claims.write.parquet(table_path(folder, "claims"), "append")
    write_estimates(spark, folder, [(start, "baseline", 9.0)])


def test_book_is_rebucketed_only_when_required_buckets_more_than_double(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_BUCKET_BYTES", 100_000)
    monkeypatch.setattr(buckets, "_MIN_BUCKETS", 1)
    for start, end, expected in [
        (0, 300, (2, [0, 0])),
        (300, 600, (2, [1, 1])),
        (600, 1_200, (8, [0, 0])),
    ]:
        write_wide_claims(spark, tmp_path, start, end)
        book_path, extension_counts = refresh_book(spark, tmp_path, n_buckets=None)
        assert (
            buckets.BucketLayout.of(spark, table_path(book_path, "claims")).buckets,
            extension_counts,
        ) == expected
