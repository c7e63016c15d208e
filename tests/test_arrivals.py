"""Tests for new-file detection and incremental CSV parsing in append-only directories."""

import os

import pytest

from lossframe.sources import arrivals, csv_files
from tests.support import collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_file_with_mtime(folder, name, text, mtime):
    (folder / name).write_text(text)
    os.utime(folder / name, (mtime, mtime))


def test_directory_is_append_only_when_existing_files_are_unchanged(spark, inbox):
    write_file_with_mtime(inbox, "a", "old", 10)
    start_state = arrivals.state(spark, inbox)
    write_file_with_mtime(inbox, "b", "new", 20)
    end_state = arrivals.state(spark, inbox)
    write_file_with_mtime(inbox, "c", "too new", 30)
    assert arrivals.is_append_only(spark, inbox, start_state)
    assert collect_sorted_rows(
        spark.read.text(str(inbox)).filter(arrivals.between(start_state, end_state))
    ) == [("new",)]

    write_file_with_mtime(inbox, "d", "as old as the newest", 20)
    assert arrivals.is_append_only(
        spark, inbox, start_state
    ) and not arrivals.is_append_only(spark, inbox, end_state)
    write_file_with_mtime(inbox, "a", "odd", 40)
    assert not arrivals.is_append_only(spark, inbox, start_state)


def test_processed_files_are_skipped_until_one_is_modified(spark, inbox):
    def read_valid_and_rejected():
        parsed = csv_files.parse_claims(
            spark, inbox, "id int, note string", set_aside=True
        )
        return collect_sorted_rows(
            csv_files.read_parsed(spark, parsed)
        ), collect_sorted_rows(csv_files.read_rejected_records(spark, parsed), "record")

    write_file_with_mtime(inbox, "a.csv", 'id,note\n1,"a\nb"\nx,c\n', 10)
    assert read_valid_and_rejected() == ([(1, "a\nb")], [("x,c",)])
    # Corrupt the file without changing its size or mtime, so any attempt to re-read it would fail.
    write_file_with_mtime(inbox, "a.csv", 'id,note\n1,"a\nb_\nx,c\n', 10)
    write_file_with_mtime(inbox, "b.csv", "id\n2\n3,d\n", 20)
    assert read_valid_and_rejected() == ([(1, "a\nb"), (2, None)], [("3,d",), ("x,c",)])
    write_file_with_mtime(inbox, "a.csv", "id,note\n4,e\n", 30)
    assert read_valid_and_rejected() == ([(2, None), (4, "e")], [("3,d",)])


def test_incremental_type_widening_matches_full_read(spark, inbox, tmp_path):
    deliveries = [
        ("id,a,b,c\n", "double double double double"),
        ("id,a,b,c\n1,1,007,1\n", "bigint bigint bigint bigint"),
        ("\n", "bigint bigint bigint bigint"),
        ("d,b,a,id\n5,x,1.5,2\n", "bigint double string double double"),
    ]
    for i, (text, expected_types) in enumerate(deliveries):
        write_file_with_mtime(inbox, f"{i}.csv", text, i)
        incremental_df = csv_files.read_claims(spark, inbox)
        assert [dtype for _, dtype in incremental_df.dtypes] == expected_types.split()
    full_df = csv_files.read_claims(spark, inbox, store=f"{tmp_path}/anew")
    assert incremental_df.dtypes == full_df.dtypes
    assert (
        collect_sorted_rows(incremental_df)
        == collect_sorted_rows(full_df)
        == [(1, 1.0, "007", 1.0, None), (2, 1.5, "x", None, 5.0)]
    )
