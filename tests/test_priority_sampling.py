"""Tests that priority sampling matches a sort-based reference implementation and gives unbiased estimates."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from lossframe import runtime
from lossframe.functions.keyed import keyed_hash
from lossframe.operators.sampling import estimate_totals, priority_sample
from lossframe.plans import predictions
from tests.support import collect_sorted_rows, table

SIZES = np.random.default_rng(5).lognormal(7, 1.5, 2_000)


@pytest.fixture(scope="module")
def claims(spark):
    invalid_rows = enumerate([None, math.nan, math.inf, 0.0, -5.0], len(SIZES))
    return table(
        spark, "id bigint, pred double", [*enumerate(SIZES.tolist()), *invalid_rows]
    )


def test_samples_highest_priorities_regardless_of_partitioning(
    spark, claims, any_limits
):
    hashes = np.array(
        [
            row[0]
            for row in spark.range(len(SIZES))
            .select(keyed_hash("priority", 42, "id"))
            .collect()
        ]
    )
    priority = SIZES / (((hashes.view(np.uint64) >> 12) + 0.5) / 2**52)
    *sampled_ids, threshold_id = np.argsort(-priority)[:101]
    expected = [
        (i, SIZES[i], priority[threshold_id], max(1, priority[threshold_id] / SIZES[i]))
        for i in sorted(sampled_ids)
    ]
    assert (
        collect_sorted_rows(
            priority_sample(claims.orderBy("pred").repartition(5), "pred", 100)
        )
        == expected
    )
    assert (
        set(sampled_ids) > set(np.flatnonzero(SIZES >= priority[threshold_id])) != set()
    )


def test_returns_all_valid_rows_when_sample_size_covers_population(claims):
    assert collect_sorted_rows(
        priority_sample(claims, "pred", len(SIZES)), "threshold", "weight"
    ) == [(0, 1)] * len(SIZES)


def test_estimated_totals_are_unbiased_with_accurate_standard_errors(spark, claims):
    in_group = (col("id") % 3 == 0).cast("int")
    measures = {"claims": in_group, "payout": in_group * col("pred")}

    def make_estimate_task(seed):
        return lambda: estimate_totals(
            priority_sample(claims, "pred", 300, seed=seed), measures
        ).first()

    runs = runtime.run_concurrently(
        spark, *map(make_estimate_task, range(30)), at_most=6
    )
    assert {run.n_drawn for run in runs} == {300}
    for name, true_total in {
        "claims": len(SIZES[::3]),
        "payout": SIZES[::3].sum(),
    }.items():
        estimates, std_errors = np.array(
            [(run[name], run[f"{name}_error"]) for run in runs]
        ).T
        assert estimates.mean() == approx(
            true_total, abs=3 * estimates.std() / math.sqrt(len(runs))
        )
        assert np.sqrt(np.square(std_errors).mean()) == approx(estimates.std(), rel=0.4)


def test_review_sample_is_representative_of_each_severity_class(spark, tables):
    population = predictions.route_claims(spark, tables).toPandas()
    sample = predictions.review_sample(spark, tables).toPandas()
    assert (
        list(sample) == ["id", "pred", "threshold", "weight"]
        and sample.id.nunique() == len(sample) == 1_000
    )
    assert set(population.id[population.pred >= sample.threshold[0]]) <= set(sample.id)
    for row in predictions.review_estimates(spark, tables, sample_size=400).collect():
        severity_claims = population[population.severity == row.severity]
        assert row.n_claims == approx(
            len(severity_claims), abs=4 * row.n_claims_error + 1e-9
        )
        assert row.payout == approx(
            severity_claims.pred.sum(), abs=4 * row.payout_error + 1e-6
        )
