"""Tests for parallel CSV parsing, checked against Python's csv module. Notes and malformed files are synthetic."""

import csv
import gzip
import io
import os
import random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from lossframe.kernels import csv_splits
from lossframe.plans import predictions
from lossframe.sources import csv_files, csv_records
from lossframe.sources.csv_records import CsvFiles
from lossframe.sources.tables import read_losses, read_table
from lossframe.sources.versions import VersionStore
from tests.support import collect_sorted_rows, settings

BOM = "\N{BYTE ORDER MARK}"
CSV_FRAGMENTS = [
    "a",
    "7",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    '",',
    ',"',
    '"\n"',
    "\\",
    "é",
    "😀",
    BOM,
    "#",
]


def override_split_size(spark, n_bytes):
    return settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": n_bytes,
            "spark.sql.files.maxPartitionNum": 12,
        },
    )


def parse_with_stdlib(text):
    return [tuple(row) for row in csv.reader(io.StringIO(text, newline="")) if row]


def make_edge_case_field(rng):
    """Return a random field: quoted, quoted with trailing text, or unquoted and possibly containing literal quotes."""
    quoted = (
        '"'
        + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(12))).replace('"', '""')
        + '"'
    )
    return rng.choice([quoted, quoted, quoted + ' x"', "", '5" pipe', ' "a', "plain"])


def make_edge_case_csv(seed, line_terminators, n_records=300):
    rng = random.Random(seed)
    records = [
        f"{make_edge_case_field(rng)},{i},{make_edge_case_field(rng)}"
        for i in range(n_records)
    ]
    return "".join(
        record + rng.choice(line_terminators) for record in ['"a, b",n,note', *records]
    )


@pytest.mark.parametrize(
    ("record_ends", "split_bytes"),
    [(["\n"], 61), (["\r\n"], 16), (["\n", "\r\n", "\r", "\r\n\r\n"], 200)],
)
def test_parsed_fields_match_stdlib_reader(spark, tmp_path, record_ends, split_bytes):
    text = make_edge_case_csv(split_bytes, record_ends)
    (tmp_path / "claims.csv").write_bytes(text.encode())
    with override_split_size(spark, split_bytes), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        source = CsvFiles(spark, str(tmp_path / "claims.csv"))
    records = source.write(str(tmp_path / "parsed"))
    header, *expected = parse_with_stdlib(text)
    assert tuple(records.columns) == header
    assert sorted(map(tuple, records.collect())) == sorted(expected)
    assert source.splits.where("inside").count() > 10 and len(records.inputFiles()) > 10


@given(st.text('a,"\r\n', max_size=14))
def test_split_quote_state_matches_stdlib_reader(text):
    def ends_inside_quotes(prefix):
        return parse_with_stdlib(f"{prefix}{text}\nend")[-1] != ("end",)

    lines = text.encode().split(b"\n")
    batch = pa.record_batch(
        {"file": ["f"] * len(lines), "offset": [9] * len(lines), "line": lines}
    )
    (summary,) = next(csv_splits.summarise([batch[:1], batch[1:]])).to_pylist()
    assert (summary["from_outside"], summary["from_inside"]) == (
        ends_inside_quotes(""),
        ends_inside_quotes('"'),
    )


def test_quoted_field_with_csv_like_content_can_span_splits(spark, tmp_path):
    note = "".join(f"{i},not a claim\r\n" for i in range(150_000))
    (tmp_path / "claims.csv").write_bytes(
        f'id,note\r\n1,"{note}"\r\n2,"{note}x"\r\n3,short'.encode()
    )
    with override_split_size(spark, 300_000):
        claims = csv_files.read_claims(spark, str(tmp_path))
    assert collect_sorted_rows(claims) == [(1, note), (2, note + "x"), (3, "short")]


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved(spark, tmp_path, record_end):
    records = ["id,cat1", '1,"A\r\nB"', '2,"A\nB"', '3,"A\rB"', ""]
    (tmp_path / "claims.csv").write_bytes(record_end.join(records).encode())
    assert collect_sorted_rows(csv_files.read_claims(spark, str(tmp_path))) == [
        (1, "A\r\nB"),
        (2, "A\nB"),
        (3, "A\rB"),
    ]


def test_reads_files_with_different_columns_and_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{BOM}id,loss\n".encode() + b"1,1.5\n" * 40)
    (tmp_path / "b.csv").write_bytes(
        b'\r\n"long\nnote",loss,id\r\n' + b'"x\ny",2.5,2\r\n' * 40
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"loss,id\n3.5,3\n"))
    (tmp_path / "d.csv").write_text("")
    (tmp_path / "e.csv").write_text("id")
    with override_split_size(spark, 50):
        claims = csv_files.read_claims(spark, str(tmp_path))
    assert claims.columns == ["id", "loss", "long\nnote"]
    assert collect_sorted_rows(claims) == [(1, 1.5, None)] * 40 + [
        (2, 2.5, "x\ny")
    ] * 40 + [(3, 3.5, None)]


def test_type_inference_includes_last_row_of_large_file(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        "a,b,c,d\n" + "1,1,1,\n" * 5_000 + "1,1.5,x,y\n"
    )
    assert [dtype for _, dtype in csv_files.read_claims(spark, tmp_path).dtypes] == [
        "bigint",
        "double",
        *["string"] * 2,
    ]


def test_header_only_file_returns_empty_table(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("id,loss\r\n")
    claims = read_table(spark, str(tmp_path), "claims")
    assert (claims.dtypes, claims.collect()) == (
        [("id", "bigint"), ("loss", "double")],
        [],
    )


def test_supports_carriage_return_line_terminators(spark, tmp_path):
    (tmp_path / "claims.csv").write_bytes(b'id,note\r1,"a\rb"\r2,"c\nd"\r')
    assert collect_sorted_rows(csv_files.read_claims(spark, str(tmp_path))) == [
        (1, "a\rb"),
        (2, "c\nd"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('id,note\n1,"cut off\n2,b\n', "ends inside a quoted field"),
        ("id,ID\n1,2\n", "repeats a name"),
        ("id,note\n1,a,b\n", "does not fit its header"),
        ("\n", "has a header"),
    ],
)
def test_malformed_files_raise_errors(spark, tmp_path, text, complaint):
    (tmp_path / "claims.csv").write_text(text)
    with pytest.raises((ValueError, PySparkException), match=complaint):
        csv_files.read_claims(spark, str(tmp_path))


def test_split_size_increases_to_limit_broadcast_size(spark, tmp_path, monkeypatch):
    (tmp_path / "claims.csv").write_bytes(make_edge_case_csv(1, ["\n"]).encode())
    monkeypatch.setattr(csv_records, "_MAX_BOUNDARIES", 5)
    with override_split_size(spark, 10):
        assert (
            0 < CsvFiles(spark, str(tmp_path)).splits.where("offset > 0").count() <= 5
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "10"


def test_unchanged_file_is_parsed_once_for_all_readers(spark, tmp_path, monkeypatch):
    (tmp_path / "claims.csv").write_text("id,cat1,loss\n1,A,5\n")
    initial_df = read_table(spark, str(tmp_path), "claims")
    with monkeypatch.context() as patch:
        patch.setattr(csv_files, "CsvFiles", None)
        assert (
            read_table(spark, str(tmp_path), "claims").inputFiles()
            == initial_df.inputFiles()
        )
        assert collect_sorted_rows(read_losses(spark, str(tmp_path))) == [(1, 5.0)]
    (tmp_path / "claims.csv").write_text("id,cat1,loss\n1,A,6\n")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "claims")) == [
        (1, "A", 6.0)
    ]


def test_csv_scoring_recomputes_only_stale_outputs(spark, small_tables, tmp_path):
    claims = pd.read_parquet(
        f"{small_tables}/open_claims.parquet", dtype_backend="pyarrow"
    )
    claims = claims[
        ~claims.filter(regex="^cat").isin(csv_files.MISSING_TOKENS).any(axis=1)
    ]
    claims["note"] = 'Said "wait",\r\nthen\nleft. ' + claims.id.astype(str)
    csv_path = tmp_path / "open.csv"
    output_dir = str(tmp_path / "out")
    model_dir = tmp_path / "models"
    model_dir.mkdir()
    for name in ("model_features.parquet", "model_trees.parquet"):
        pd.read_parquet(f"{small_tables}/{name}").to_parquet(model_dir / name)

    def run_scoring():
        with override_split_size(spark, 20_000):
            rows = collect_sorted_rows(
                predictions.score_from_csv(
                    spark, str(csv_path), str(model_dir), output_dir
                ),
                "id",
                "note",
                "pred",
            )
        stores = [
            VersionStore(spark, f"{output_dir}/{name}")
            for name in ("parsed_claims", "open_predictions")
        ]
        return rows, [store.latest().number for store in stores]

    notes_by_id = dict(zip(claims.id, claims.note))
    scored = collect_sorted_rows(
        predictions.score_open_claims(spark, small_tables), "id", "pred"
    )
    expected = [
        (claim_id, notes_by_id[claim_id], pred)
        for claim_id, pred in scored
        if claim_id in notes_by_id
    ]
    claims.to_csv(csv_path, index=False, lineterminator="\r\n")
    assert run_scoring() == run_scoring() == (expected, [1, 1])

    os.utime(model_dir / "model_trees.parquet", (0, 0))
    assert run_scoring() == (expected, [1, 2])

    claims.drop(columns="note").iloc[::-1, ::-1].to_csv(csv_path, index=False)
    assert run_scoring() == (
        [(claim_id, None, pred) for claim_id, _, pred in expected],
        [2, 3],
    )
