"""Tests for columnar writes of parsed CSV from tasks, checked against Spark's casts. Edge cases are synthetic."""

import random
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lossframe.kernels import csv_parts, csv_splits
from lossframe.sources import csv_files
from lossframe.sources.csv_records import CsvFiles
from tests.support import collect_sorted_rows, settings

LITERALS_BY_TYPE = {
    "bigint": [
        "7",
        "-0",
        "007",
        "+7",
        " 7 ",
        "0x1F",
        "1.0",
        "NA",
        str(2**63 - 1),
        str(-(2**63)),
        str(2**63),
    ],
    "double": [
        "0.1",
        "-0",
        "1.0E-4",
        "1e999",
        "9" * 400,
        "9007199254740993",
        "1.5d",
        ".5",
        " 2",
        "-inf",
        "NAN",
        "x",
    ],
    "timestamp_ntz": [
        *[
            "2024-02-29 23:59:59.123456",
            "1500-03-01T00:00:00.5",
            "2024-01-01",
            "2024-01-01 00:00:00.1234567",
        ],
        *[
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01 00:00:00+02:00",
        ],
    ],
}


@pytest.mark.parametrize("set_aside", [False, True])
@pytest.mark.parametrize("known", [{}, {"id": "bigint", "loss": "double"}])
def test_simple_records_bypass_spark_writer(
    spark, tmp_path, monkeypatch, known, set_aside
):
    dataframe_cls = type(spark.range(0))
    observations = []
    get_writer = dataframe_cls.write.fget

    def counting_writer(df):
        observations.append(Observation())
        return get_writer(df.observe(observations[-1], count("*").alias("rows")))

    monkeypatch.setattr(dataframe_cls, "write", property(counting_writer))
    csv_path = tmp_path / "claims.csv"
    timestamp = datetime(2024, 8, 31, 23, 30)
    csv_path.write_text(
        "id,cat.1,loss,at\n"
        + "".join(f'{i},"A,{i}",{i}.5,{timestamp}\n' for i in range(500))
    )
    options = {
        "known_types": known | {"at": "timestamp_ntz"},
        "store": f"{tmp_path}/é 100%25",
        "set_aside": set_aside,
    }
    assert collect_sorted_rows(csv_files.read_claims(spark, csv_path, **options)) == [
        (i, f"A,{i}", i + 0.5, timestamp) for i in range(500)
    ]
    assert sum(observation.get["rows"] for observation in observations) == 0


@pytest.mark.parametrize("kind", LITERALS_BY_TYPE)
def test_arrow_writes_match_spark_fallback(spark, tmp_path, monkeypatch, kind):
    rng = random.Random(1)
    csv_path = tmp_path / "claims.csv"
    numbers = [
        f"{rng.getrandbits(40)}.{rng.getrandbits(60)}e{rng.randint(-99, 99)}"
        for _ in range(100)
    ]
    literals = [*LITERALS_BY_TYPE[kind], *numbers]
    csv_path.write_bytes(
        b"note,x,id\n"
        + b"".join(b"\xff,%s,%d\n" % (x.encode(), i) for i, x in enumerate(literals))
        + b"1\n"
    )

    def parse_and_collect(store):
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
            parsed = csv_files.parse_claims(
                spark,
                csv_path,
                f"id bigint, x {kind}, note string",
                store=store,
                set_aside=True,
            )
        valid_df = csv_files.read_parsed(spark, parsed).selectExpr(
            "id", "string(x)", "binary(note)"
        )
        return (
            len(valid_df.inputFiles()),
            collect_sorted_rows(valid_df),
            collect_sorted_rows(csv_files.read_rejected_records(spark, parsed)),
        )

    n_files, valid_rows, rejected_rows = parse_and_collect(f"{tmp_path}/both")
    monkeypatch.setattr(csv_parts, "can_reach", lambda folder: False)
    assert parse_and_collect(f"{tmp_path}/spark") == (1, valid_rows, rejected_rows)
    assert (n_files, len(valid_rows) + len(rejected_rows)) == (2, len(literals) + 1)


def test_failed_or_retried_task_writes_records_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_parts.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    monkeypatch.setattr(csv_parts, "_ROW_GROUP_BYTES", 1)
    batches = [
        pa.record_batch(
            {"field": [text], "edge": pa.nulls(1, csv_splits.BOUNDARY_STRUCT)}
        )
        for text in "abc"
    ]

    def failing_parser(input_batches):
        yield input_batches[0]
        raise OSError("lost")

    def run_task(parser):
        return list(
            csv_parts.store_plain(
                batches,
                parser,
                ["field"],
                pa.schema({"x": pa.string()}),
                tmp_path.as_uri(),
            )
        )

    assert run_task(iter) == run_task(iter) == []
    with pytest.raises(OSError, match="lost"):
        run_task(failing_parser)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert [
        parquet.read_metadata(file).num_row_groups
        for file in tmp_path.glob("*.parquet")
    ] == [3]


def test_detects_directories_inaccessible_to_arrow(tmp_path):
    assert csv_parts.can_reach(tmp_path.as_uri())
    assert not csv_parts.can_reach(
        (tmp_path / "absent").as_uri()
    ) and not csv_parts.can_reach("other://host/folder")


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    (tmp_path / "claims.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        CsvFiles(spark, str(tmp_path)).write(str(tmp_path))
