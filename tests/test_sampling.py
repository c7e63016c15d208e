import math

import pytest
from pyspark.sql.functions import desc

from lossframe import runtime
from lossframe.operators.sampling import sample_claims, train_test_split
from lossframe.plans import inputs, preparation
from tests.support import get_executed_plan, collect_sorted_rows, table


def ids(df):
    return {row.id for row in df.collect()}


def get_test_ids(df, **options):
    return ids(train_test_split(df, **options).filter("split = 'test'"))


@pytest.mark.parametrize("n", [0, 1, 5, 6, 15, 20_001])
def test_split_assigns_exactly_one_fifth_of_rows_to_test_set(spark, any_limits, n):
    assert len(get_test_ids(spark.range(n))) == -(-n // 5)


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(-500, 2**40, 2**30)
    assert get_test_ids(df) == get_test_ids(df.orderBy(desc("id")).repartition(3))
    assert get_test_ids(df) != get_test_ids(df, seed=7)


def test_split_is_uniform_across_id_ranges_and_strides(spark):
    test_ids = get_test_ids(spark.range(20_000))
    for group in (
        range(1_000),
        range(19_000, 20_000),
        range(0, 20_000, 5),
        range(3, 20_000, 64),
    ):
        assert abs(len(test_ids & set(group)) - len(group) / 5) < 1.6 * math.sqrt(
            len(group)
        )


def test_split_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(train_test_split(spark.range(100)))


def test_approximate_split_is_stable_as_table_grows(spark):
    before = get_test_ids(spark.range(5_000), exact=False)
    after = get_test_ids(spark.range(9_000), exact=False)
    assert before == {key for key in after if key < 5_000}
    assert 900 < len(before) < 1_100


def test_split_supports_string_keys(spark):
    assert (
        len(
            get_test_ids(
                table(spark, "id string", [f"claim {i}" for i in range(11)]),
                test_size=0.5,
            )
        )
        == 6
    )


def test_sample_is_identical_with_and_without_checkpoint(spark):
    df = spark.range(3_000)
    sampled_ids = ids(sample_claims(df, 100))
    assert len(sampled_ids) == 100
    assert sampled_ids == ids(sample_claims(runtime.checkpoint(df), 100))
    assert len(sampled_ids & get_test_ids(df)) < 40
    assert ids(sample_claims(spark.range(3), 100)) == {0, 1, 2}


def test_portfolio_is_sampled_from_test_claims(spark, tables):
    sampled_rows = collect_sorted_rows(preparation.sample_portfolio(spark, tables))
    assert len(set(sampled_rows)) == 1_000
    assert set(sampled_rows) < set(
        collect_sorted_rows(
            inputs.read_candidate_test_claims(spark, tables), "id", "estimate", "loss"
        )
    )


def test_every_claim_is_assigned_to_a_split(spark, small_tables):
    counts = preparation.train_test_split(spark, small_tables).groupBy("split").count()
    assert collect_sorted_rows(counts) == [("test", 200), ("train", 800)]
