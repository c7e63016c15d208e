from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from lossframe.operators import deliveries
from lossframe.sources import artifacts, csv_files, files
from lossframe.sources.sorted_table import SortedTable, write_sorted
from lossframe.sources.tables import read_table
from lossframe.sources.upserts import KeyedTable
from lossframe.sources.versions import VersionStore
from tests.support import get_executed_plan, collect_sorted_rows, settings, table


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    with store.publish() as first_path:
        spark.range(1).write.parquet(f"{first_path}/rows")
    with pytest.raises(InterruptedError), store.publish() as aborted_path:
        spark.range(2).write.parquet(f"{aborted_path}/rows")
        raise InterruptedError
    assert store.latest().path == first_path
    with store.publish() as second_path:
        spark.range(3).write.parquet(f"{second_path}/rows")
    assert [version.path for version in store.published()] == [first_path, second_path]


def test_latest_version_lookup_does_not_list_all_versions(spark, tmp_path, monkeypatch):
    store = VersionStore(spark, str(tmp_path))
    glob_results = []
    original_glob = files.glob
    for _ in range(100):
        with store.publish() as version_dir:
            pass
    monkeypatch.setattr(
        files,
        "glob",
        lambda spark, pattern: glob_results.append(original_glob(spark, pattern))
        or glob_results[-1],
    )
    assert VersionStore(spark, str(tmp_path)).latest().path == version_dir
    assert len(glob_results) < 16 and max(map(len, glob_results)) == 1


def test_sorted_table_join_prunes_files_by_key_range(spark, tmp_path):
    write_sorted(
        spark.range(1_000).selectExpr("2 * id AS id", "id AS value"),
        str(tmp_path),
        file_rows=50,
    )
    sorted_table = SortedTable(spark, str(tmp_path), "id bigint, value bigint")
    joined = sorted_table.join(table(spark, "id bigint", [-5, 0, 0, 3, 1_998, None]))
    assert collect_sorted_rows(joined) == [(0, 0), (0, 0), (1_998, 999)]
    assert len(
        joined.inputFiles()
    ) == 2 and "Exchange hashpartitioning" not in get_executed_plan(joined)


@pytest.mark.parametrize(
    ("n_rows", "combined_as"), [(2, ["full"]), (20_000, ["all-changes", "all-changes"])]
)
def test_upserts_match_dict_updates_without_rewriting_large_table(
    spark, tmp_path, n_rows, combined_as
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "v string, k int", ["k"], max_changes=2
    )
    expected = {}
    assert keyed_table.read().isEmpty()
    for changes in [
        dict.fromkeys(range(n_rows), "a"),
        {1: "c", -3: "d"},
        {1: None},
        {1: None},
        {},
        {1: "e", -4: "f"},
    ]:
        keyed_table.upsert(table(spark, "k int, v string", list(changes.items())))
        expected |= changes
        assert sorted((k, v) for v, k in keyed_table.read().collect()) == sorted(
            expected.items()
        )
    labels = [
        version.label for version in VersionStore(spark, str(tmp_path)).published()
    ]
    assert labels == [
        "full",
        *["changes"] * 3,
        combined_as[0],
        *["changes"] * 2,
        *combined_as[1:],
    ]


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_read_splits_prunes_partitions_and_preserves_types(spark, tmp_path, format):
    df = table(
        spark,
        "id bigint, split string, code int, x double",
        [(1, "train", 2, 0.1), (2**40, "test", 0, None)],
    )
    artifacts.write_splits(df, f"{tmp_path}/splits", format)
    test_df = artifacts.read_splits(spark, f"{tmp_path}/splits", "test", format)
    assert (test_df.dtypes, collect_sorted_rows(test_df)) == (
        df.dtypes,
        [(2**40, "test", 0, None)],
    )
    assert "PartitionFilters: [isnotnull(split" in get_executed_plan(test_df)


def test_report_round_trip_preserves_values_and_types(spark, tmp_path):
    report = spark.sql(
        "SELECT 3 AS n, double(NULL) AS unknown, struct(0.1D + 0.2D AS mae, double('inf') AS rmse) AS test, "
        "map('VaR_95', 2D) AS levels, array('größer') AS top"
    )
    reloaded = artifacts.write_report(report, f"{tmp_path}/report.json")
    assert (reloaded.dtypes, reloaded.collect()) == (report.dtypes, report.collect())
    assert (
        artifacts.read_report(spark, f"{tmp_path}/report.json")
        .select("test.mae")
        .first()[0]
        == 0.1 + 0.2
    )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    spark.sql("SELECT TIMESTAMP '2024-08-31 23:30:00Z' AS reported_at").write.parquet(
        f"{tmp_path}/open_claims.parquet"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_sorted_rows(read_table(spark, str(tmp_path), "open_claims")) == [
            (datetime(2024, 8, 31, 23, 30),)
        ]


def test_csv_schema_is_inferred_or_applied_by_column_name(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text('id,cat1,count,loss\n1,"A,""B""",3,1.5\n4294967296,NA,N/A,2e1\n')
    inferred = csv_files.read_claims(spark, str(path))
    assert [dtype for _, dtype in inferred.dtypes] == [
        "bigint",
        "string",
        "double",
        "double",
    ]
    assert collect_sorted_rows(inferred) == [
        (1, 'A,"B"', 3.0, 1.5),
        (2**32, None, None, 20.0),
    ]
    assert collect_sorted_rows(
        csv_files.read_claims(spark, str(path), "count int, id bigint")
    ) == [(3, 1), (None, 2**32)]


def test_multiline_csv_fields_are_preserved_and_other_files_stay_splittable(
    spark, tmp_path
):
    (tmp_path / "with notes.csv").write_bytes(
        b'id,note,loss\n1,"A\n7,B,3",5\n2,"C\r\nD",6\n'
    )
    (tmp_path / "plain.csv").write_text(
        "id,note,loss\n" + "".join(f'{i},"x,y",1\n' for i in range(3, 1_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_024}):
        claims = csv_files.read_claims(spark, str(tmp_path))
        assert collect_sorted_rows(claims) == [
            (1, "A\n7,B,3", 5),
            (2, "C\r\nD", 6),
            *[(i, "x,y", 1) for i in range(3, 1_000)],
        ]
        assert claims.count() == len(claims.select("loss").collect()) == 999
        assert claims.rdd.getNumPartitions() > 10


def test_padded_infinite_and_missing_values_are_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        'id,x,c\n 1,inf, A\n2, 0.5 ,inf\n3,"n/a",B\n4,-Infinity,""\n'
    )
    claims = csv_files.read_claims(spark, str(tmp_path))
    assert collect_sorted_rows(claims) == [
        (1, float("inf"), " A"),
        (2, 0.5, "inf"),
        (3, None, "B"),
        (4, float("-inf"), None),
    ]


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "id\n\n" + "".join(f"{line_no}\n" for line_no in range(3, 2_000))
    )
    (tmp_path / "short.csv").write_text("loss,id\n5,2\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_024}):
        lines = csv_files.read_file_lines(spark, str(tmp_path))
    claims = deliveries.parse_claims(
        deliveries.filter_data_lines(lines), deliveries.parse_file_headers(lines)
    )
    assert collect_sorted_rows(claims, "id", "line_no") == [
        (line_no, line_no) for line_no in range(2, 2_000)
    ]


def test_write_splits_does_not_sort(spark, tmp_path, monkeypatch):
    df = spark.range(10).selectExpr("id", "IF(id % 5 = 0, 'test', 'train') AS split")
    plans = []
    original_save = DataFrameWriter.save

    def save_and_capture_plan(writer, path):
        original_save(writer, path)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        plans.append(
            status_store.executionsList(status_store.executionsCount() - 1, 1)
            .head()
            .physicalPlanDescription()
        )

    monkeypatch.setattr(DataFrameWriter, "save", save_and_capture_plan)
    artifacts.write_splits(df, f"{tmp_path}/splits")
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert collect_sorted_rows(
        artifacts.read_splits(spark, f"{tmp_path}/splits")
    ) == collect_sorted_rows(df)
