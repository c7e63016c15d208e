"""Tests for the Poisson bootstrap, using NumPy resampling with replacement as the reference."""

import numpy as np
import pytest
from pytest import approx

from lossframe.kernels import resampling
from lossframe.operators.bootstrap import compute_gain_intervals
from lossframe.operators.comparison import pair_models
from lossframe.plans import accuracy, inputs, validation
from lossframe.sources.tables import read_losses
from tests.support import assert_same_rows, collect_sorted_rows, settings, table

PAIRED_SCHEMA = "id bigint, loss double, baseline double, candidate double"


def make_paired_estimates(spark, n, candidate_spread):
    rng = np.random.default_rng(n)
    loss = rng.lognormal(7, 0.8, n)
    columns = (
        loss,
        loss * rng.lognormal(0, 0.5, n),
        loss * rng.lognormal(0, candidate_spread, n),
    )
    return table(
        spark,
        PAIRED_SCHEMA,
        list(zip(range(n), *[column.tolist() for column in columns])),
    )


def assert_near_true_percentiles(intervals, paired_df):
    claims = paired_df.select("loss", "baseline", "candidate").toPandas().to_numpy().T
    loss, *estimates = claims[
        :,
        np.random.default_rng(0).integers(0, claims.shape[1], (5_000, claims.shape[1])),
    ]
    (mae, mse), (candidate_mae, candidate_mse) = (
        (np.abs(loss - e).mean(1), np.square(loss - e).mean(1)) for e in estimates
    )
    gains = {
        "mae": mae - candidate_mae,
        "rmse": np.sqrt(mse) - np.sqrt(candidate_mse),
        "r2": (mse - candidate_mse) / loss.var(1),
    }
    quantile_levels = {
        row.metric: (gains[row.metric] < [[row.ci_low], [row.ci_high]]).mean(1)
        for row in intervals.collect()
    }
    assert quantile_levels == dict.fromkeys(gains, approx([0.025, 0.975], abs=0.012))


@pytest.mark.parametrize("n", [100, 1_000])
def test_intervals_match_resampling_with_replacement(spark, n):
    assert_near_true_percentiles(
        compute_gain_intervals(make_paired_estimates(spark, n, 0.45)),
        make_paired_estimates(spark, n, 0.45),
    )


def test_job_computes_intervals_for_model_comparison_gains(spark, tables):
    intervals = validation.model_gain_intervals(spark, tables)
    paired_df = pair_models(
        inputs.read_test_estimates(spark, tables), read_losses(spark, tables)
    )
    assert_near_true_percentiles(intervals, paired_df)
    gains = accuracy.compare_models(spark, tables).where("metric NOT LIKE 'mape%'")
    assert_same_rows(
        collect_sorted_rows(intervals, "metric", "gain"),
        collect_sorted_rows(gains, "metric", "gain"),
    )
    assert {row.n for row in intervals.collect()} == {paired_df.count()}


def test_intervals_depend_on_seed_but_not_partitioning(spark):
    paired_df = make_paired_estimates(spark, 500, 0.45)
    expected = compute_gain_intervals(paired_df).collect()
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 11,
            "spark.lossframe.maxGroupRows": 3,
        },
    ):
        assert_same_rows(
            compute_gain_intervals(paired_df.orderBy("loss").repartition(7)).collect(),
            expected,
        )
    assert not {
        row.ci_low for row in compute_gain_intervals(paired_df, seed=1).collect()
    } & {row.ci_low for row in expected}


@pytest.mark.parametrize(("spread", "verdict"), [(0.1, "better"), (1.0, "worse")])
def test_significant_difference_yields_expected_verdict(spark, spread, verdict):
    assert (
        collect_sorted_rows(
            compute_gain_intervals(make_paired_estimates(spark, 1_000, spread)),
            "verdict",
        )
        == [(verdict,)] * 3
    )


def test_r2_gain_is_zero_for_constant_losses(spark):
    paired_df = table(spark, PAIRED_SCHEMA, [(i, 0.1, 2.1, 1.1) for i in range(3)])
    expected = [
        ("mae", 3, 1, 1, 1, "better"),
        ("r2", 3, 0, 0, 0, "undecided"),
        ("rmse", 3, 1, 1, 1, "better"),
    ]
    assert collect_sorted_rows(compute_gain_intervals(paired_df)) == list(
        map(approx, expected)
    )


def test_counts_are_poisson_and_independent_for_adjacent_streams():
    counts = resampling.build_poisson_table().take(
        resampling.random_uint16(np.arange(20_000), 30)
    )
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == approx(
        (1, 1, np.exp(-1)), abs=0.01
    )
    assert np.corrcoef(counts.T) == approx(np.eye(30), abs=0.035)
