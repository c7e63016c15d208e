"""Tests for quarantining malformed CSV records, checked against Python's csv module. Bad records are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lossframe import cli
from lossframe.kernels import csv_splits
from lossframe.plans import ingestion
from lossframe.sources import csv_files
from lossframe.sources.versions import VersionStore
from tests.support import collect_sorted_rows
from tests.test_csv_records import (
    make_edge_case_field,
    parse_with_stdlib,
    override_split_size,
)


def read_valid_and_rejected(spark, path, **options):
    parsed = csv_files.parse_claims(spark, path, set_aside=True, **options)
    return csv_files.read_parsed(spark, parsed), csv_files.read_rejected_records(
        spark, parsed
    )


@given(st.text('a,"\r\n', max_size=20))
def test_record_boundaries_and_field_counts_match_stdlib_reader(text):
    assume(parse_with_stdlib(f"{text}\nend")[-1] == ("end",))
    lines = text.encode().split(b"\n")
    split = {"file": "f", "offset": 9, "inside": False, "origin": 0, "layout": 0}
    batch = pa.RecordBatch.from_pylist([{**split, "line": line} for line in lines])
    schema = pa.schema(
        {
            "x": pa.string(),
            "y": pa.string(),
            "edge": csv_splits.BOUNDARY_STRUCT,
            "source": csv_splits.SOURCE_STRUCT,
        }
    )
    rows = [
        row
        for parsed_batch in csv_splits.parse_splits([batch], {b"": ["x", "y"]}, schema)
        for row in parsed_batch.to_pylist()
    ]
    expected = parse_with_stdlib(text)
    assert [(row["x"], row["y"]) for row in rows if row["source"]["fits"]] == [
        r for r in expected if len(r) == 2
    ]
    assert sorted(
        parse_with_stdlib(row["source"]["text"].decode()) for row in rows
    ) == sorted([r] for r in expected)


def test_every_record_is_accepted_or_rejected_regardless_of_split_boundaries(
    spark, tmp_path
):
    rng = random.Random(5)
    records_by_reason = {None: [], "field_count": [], "bad_value": []}
    text = "n,note\r\n"
    for n in range(300):
        note, reason = make_edge_case_field(rng) or "none", rng.choice(
            list(records_by_reason)
        )
        wrong_width_record = rng.choice([f"{n}", f"{n},{note},{note}"])
        records_by_reason[reason].append(
            {None: f"{n},{note}", "bad_value": f"#{n},{note}"}.get(
                reason, wrong_width_record
            )
        )
        text += records_by_reason[reason][-1] + rng.choice(
            ["\n", "\r\n", "\r", "\r\n\r\n"]
        )
    (tmp_path / "claims.csv").write_bytes(text.encode())
    with override_split_size(spark, 70):
        valid_df, rejected_df = read_valid_and_rejected(
            spark, tmp_path, schema="n int, note string"
        )
    assert collect_sorted_rows(valid_df) == [
        (int(n), note or None)
        for n, note in parse_with_stdlib("\n".join(records_by_reason.pop(None)))
    ]
    column_by_reason = {"field_count": None, "bad_value": "n"}
    expected = sorted(
        (reason, record, column_by_reason[reason])
        for reason in records_by_reason
        for record in records_by_reason[reason]
    )
    assert (
        collect_sorted_rows(rejected_df, "reason", "record", "column_name") == expected
    )


def test_infers_types_from_valid_records_and_preserves_invalid_bytes(spark, tmp_path):
    (tmp_path / "claims.csv").write_bytes(
        b"id,loss,age\n1, 2.5 ,30\n2,NA,40\nx,y,old\n3,\xff\n4,lots,old\n"
    )
    known_types = {"id": "bigint", "loss": "double"}
    valid_df, rejected_df = read_valid_and_rejected(
        spark, tmp_path, known_types=known_types
    )
    assert (valid_df.dtypes[-1], collect_sorted_rows(valid_df)) == (
        ("age", "bigint"),
        [(1, 2.5, 30), (2, None, 40)],
    )
    assert collect_sorted_rows(
        rejected_df.selectExpr(
            "binary(record)", "column_name", "endswith(file, '/claims.csv')"
        )
    ) == [
        (b"3,\xff", None, True),
        (b"4,lots,old", "loss", True),
        (b"x,y,old", "id", True),
    ]


def test_malformed_file_is_scored_only_with_quarantine_and_parsed_once_for_both_jobs(
    spark, small_tables, tmp_path
):
    csv_path = tmp_path / "open.csv"
    output_dir = f"{tmp_path}/out"
    csv_path.write_text('id,cont1,note\n1,0.5,"two\nlines"\n2,half,"also\ntwo"\n')
    command = [
        "score_from_csv",
        str(csv_path),
        "--model-dir",
        small_tables,
        "--output-dir",
        output_dir,
    ]
    with pytest.raises(PySparkException, match="half"):
        cli.main(command)
    cli.main([*command, "--set-aside", "--result", f"{tmp_path}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "id", "note"
    ) == [(1, "two\nlines")]
    rejected_df = ingestion.rejected_csv_records(spark, str(csv_path), output_dir).drop(
        "file"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("bad_value", "cont1", '2,half,"also\ntwo"')
    ]
    assert VersionStore(spark, f"{output_dir}/parsed_claims").latest().number == 1
