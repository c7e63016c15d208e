"""Tests for the number and size of shuffles when broadcast joins are disabled."""

import re

import pytest

from lossframe import runtime
from lossframe.operators.joins import sparse_lookup_join
from lossframe.plans import accuracy, exploration, inputs
from tests.support import get_executed_plan, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        runtime.MAX_BROADCAST_BYTES.setting: 0,
    }
    with settings(spark, {**limits, "spark.sql.adaptive.enabled": False}):
        yield


def collect_shuffle_sizes(df):
    """Run the query and yield (column count, row count) for each shuffle in its executed plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            yield node.output().size(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()


def test_joining_estimates_to_losses_shuffles_each_side_once(spark, small_tables):
    assert (
        get_executed_plan(inputs.read_scored_estimates(spark, small_tables)).count(
            "Exchange"
        )
        == 2
    )


def test_errors_by_category_joins_once_and_prefilters_claims_before_shuffle(
    spark, tables
):
    result = accuracy.errors_by_category(spark, tables)
    assert (
        len(re.findall("SortMergeJoin|ShuffledHashJoin", get_executed_plan(result)))
        == 1
    )
    n_claims = spark.read.parquet(f"{tables}/claims.parquet").count()
    assert (
        max(
            n_rows
            for n_columns, n_rows in collect_shuffle_sizes(result)
            if n_columns > 100
        )
        < n_claims / 4
    )


def test_loss_by_category_shuffles_small_fraction_of_unpivoted_rows(spark, tables):
    n_claims = spark.read.parquet(f"{tables}/claims.parquet").count()
    assert (
        max(
            n_rows
            for _, n_rows in collect_shuffle_sizes(
                exploration.loss_by_category(spark, tables)
            )
        )
        < 116 * n_claims / 25
    )


def test_sparse_lookup_join_shuffles_few_unmatched_fact_rows(spark):
    facts = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS id", *[f"id AS wide_{n}" for n in range(9)]
    )
    lookup = spark.range(0, 20_000, 50).selectExpr("nullif(id, 0) AS id", "id AS found")
    joined = sparse_lookup_join(facts, lookup, ["id"])
    assert collect_sorted_rows(joined, "wide_0", "found") == [
        (i, None if i % 50 else i) for i in range(20_000)
    ]
    assert (
        400
        <= sum(
            n_rows
            for n_columns, n_rows in collect_shuffle_sizes(joined)
            if n_columns > 9
        )
        < 800
    )
