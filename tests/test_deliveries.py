"""Tests for parsing, ingesting and merging claim deliveries. All CSV lines, including malformed ones, are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from lossframe.functions.csv_text import split_fields
from lossframe.operators import deliveries
from lossframe.plans import ingestion
from lossframe.schema import CLAIM_LAYOUT, FeatureSpec
from lossframe.sources.delivery_log import DeliveryLog
from lossframe.sources.tables import SCHEMAS
from lossframe.sources.upserts import KeyedTable
from tests.support import collect_sorted_rows, table

LAYOUT = FeatureSpec(("cat1", "cat2"), ("cont1",))


def make_file_lines(spark, file_id, *lines, day=1, first_line=1):
    rows = [
        (file_id, line_no, datetime(2024, 1, day), line)
        for line_no, line in enumerate(lines, first_line)
    ]
    return table(spark, SCHEMAS["claim_file_lines"], rows)


def parse_lines(lines):
    return deliveries.parse_claims(
        deliveries.filter_data_lines(lines),
        deliveries.parse_file_headers(lines),
        LAYOUT,
    )


def test_fields_are_unquoted_and_not_trimmed(spark):
    expected = {
        " a ,,b,": [" a ", "", "b", ""],
        '"a,b","say ""hi""","",': ["a,b", 'say "hi"', "", ""],
        '"""",x': ['"', "x"],
        '5" nail,"a"b': ['5" nail', "ab"],
        'a,"b': None,
        'a,"b""': None,
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    lines = table(spark, "line string", list(expected))
    assert dict(lines.select("line", split_fields(col("line"))).collect()) == expected


def test_columns_are_resolved_by_header_name(spark, any_limits):
    lines = make_file_lines(
        spark,
        1,
        'loss,"cat2",remark,id,cat2,Cat1',
        '-1.5e2,"A,B",x,+7,second,z',
        '"NA", a,,8,,',
    )
    assert collect_sorted_rows(parse_lines(lines), "id", "cats", "conts", "loss") == [
        (7, [None, "A,B"], [None], -150.0),
        (8, [None, " a"], [None], None),
    ]


def test_every_non_empty_line_is_accepted_or_rejected_with_reason(spark):
    expected = {
        "1,.5,1.": None,
        '2,"0.5': "open_quote",
        "3,0.5": "field_count",
        "4,0.5,1,": "field_count",
        "id,cont1,loss": "bad_id",
        ",0.5,1": "bad_id",
        "5.0,0.5,1": "bad_id",
        " 6,0.5,1": "bad_id",
        "9223372036854775808,0.5,1": "bad_id",
        "7,0.4.1,1": "bad_number",
        "8,0.5,Infinity": "bad_number",
        "9,1d,1": "bad_number",
    }
    lines = make_file_lines(spark, 1, "id,cont1,loss", "", *expected).union(
        make_file_lines(spark, 2, "10,0.5,1", first_line=2)
    )
    reasons = (
        parse_lines(lines)
        .drop("raw_line")
        .join(lines, ["file_id", "line_no"])
        .select("raw_line", "reason")
    )
    assert dict(reasons.collect()) == {**expected, "10,0.5,1": "no_header"}


def test_types_are_inferred_from_all_values_of_each_file(spark):
    lines = make_file_lines(
        spark, 1, "id,a,b,c,loss", "1,1,1,NA,1", "2,,x,,2.5", "short"
    ).union(make_file_lines(spark, 2, "a"))
    inferred = deliveries.infer_schemas(
        deliveries.filter_data_lines(lines), deliveries.parse_file_headers(lines)
    )
    assert collect_sorted_rows(inferred) == [
        (1, 1, "id", 2, 0, "bigint", "key"),
        (1, 2, "a", 1, 1, "double", "numeric"),
        (1, 3, "b", 2, 0, "string", "categorical"),
        (1, 4, "c", 0, 2, "double", "numeric"),
        (1, 5, "loss", 2, 0, "double", "target"),
        (2, 1, "a", 0, 0, "double", "numeric"),
    ]


def test_reingestion_appends_only_new_lines(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path))
    initial_lines = make_file_lines(spark, 1, "id", "1", "1", "x")
    assert log.accepted().isEmpty()
    log.ingest(initial_lines)
    log.ingest(initial_lines)
    log.ingest(initial_lines.union(make_file_lines(spark, 2, "id", "2")))
    assert collect_sorted_rows(log.accepted(), "file_id", "line_no", "id") == [
        (1, 2, 1),
        (1, 3, 1),
        (2, 2, 2),
    ]
    assert collect_sorted_rows(
        log.rejected(), "file_id", "line_no", "reason", "raw_line"
    ) == [(1, 4, "bad_id", "x")]


@pytest.fixture
def data_dir(spark, tmp_path):
    features = [f"string(NULL) AS {name}" for name in CLAIM_LAYOUT.categorical]
    features += [f"double('NaN') AS {name}" for name in CLAIM_LAYOUT.numeric]
    claims = spark.range(1, 4, numPartitions=1).selectExpr(
        "id", *features, "5D AS loss"
    )
    claims.write.parquet(f"{tmp_path}/claims.parquet")
    return str(tmp_path)


def merge_delivery(lines, data_dir):
    lines.write.mode("append").parquet(f"{data_dir}/claim_file_lines.parquet")
    return ingestion.merge_claim_deliveries(
        lines.sparkSession, data_dir, f"{data_dir}/out"
    )


@pytest.mark.parametrize("order", [("newer", "older"), ("older", "newer")])
def test_merge_keeps_latest_record_regardless_of_arrival_order(spark, data_dir, order):
    files = {
        "newer": make_file_lines(spark, 1, "id,loss", "1,10", "1,NA", "9,90", day=20),
        "older": make_file_lines(spark, 2, "id,loss", "1,11", "2,22", "9,99", day=10),
    }
    for name in order:
        merged_df = merge_delivery(files[name], data_dir)
    assert collect_sorted_rows(merged_df, "id", "loss", "outcome", "file_id") == [
        (1, None, "updated", 1),
        (2, 22.0, "updated", 2),
        (3, 5.0, "kept", None),
        (9, 90.0, "inserted", 1),
    ]
    assert merged_df.filter("id = 3").first().conts == [None] * 14


def test_restart_completes_merge_interrupted_before_upsert(
    spark, data_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        merge_delivery(make_file_lines(spark, 1, "id,loss", "1,10"), data_dir)
    merged_df = ingestion.merge_claim_deliveries(spark, data_dir, f"{data_dir}/out")
    assert collect_sorted_rows(merged_df, "id", "loss") == [
        (1, 10.0),
        (2, 5.0),
        (3, 5.0),
    ]


def test_merge_reads_only_loads_since_previous_merge(spark, data_dir, monkeypatch):
    merged_batches = []
    original_book_changes = deliveries.book_changes
    monkeypatch.setattr(
        deliveries,
        "book_changes",
        lambda target_df, updates_df: merged_batches.append(updates_df)
        or original_book_changes(target_df, updates_df),
    )
    for file_id in (1, 2):
        merge_delivery(make_file_lines(spark, file_id, "id,loss", "1,10"), data_dir)
    assert [collect_sorted_rows(lines, "file_id") for lines in merged_batches] == [
        [(1,)],
        [(2,)],
    ]
