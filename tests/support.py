"""Helpers for building small test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from lossframe.runtime import create_local_df


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark, schema, rows):
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder):
    """Open a DuckDB connection with each Parquet table in the folder registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df, folder, sql):
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _row_sort_key(row):
    """Build a sort key with non-float scalars first, so floating-point rounding does not change the row order."""
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, (float, list, tuple, dict))
    ]
    return [
        (is_null, type(value).__name__, 0 if is_null else value)
        for is_null, value in exact_values
    ], repr(row)


def _is_close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and (
            got == wanted or all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
