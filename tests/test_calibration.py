"""Tests for isotonic calibration, using the max-min formula for isotonic regression as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pytest import approx

from lossframe import runtime
from lossframe.kernels.pooling import find_pool_starts
from lossframe.models import calibration
from lossframe.models.calibration import fit_calibration
from lossframe.operators.evaluation import summarize_totals_by_decile
from lossframe.sources import artifacts
from tests.support import get_executed_plan, collect_sorted_rows, settings, table

RNG = np.random.default_rng(2)
INCREASING_VALUES = np.arange(300.0)
LOSS_CASES = {
    "noisy": (1 + INCREASING_VALUES) * RNG.lognormal(0, 0.5, 300),
    "falling": INCREASING_VALUES[::-1],
    "one huge loss": np.where(INCREASING_VALUES == 20, 25_000, INCREASING_VALUES),
    "sawtooth": INCREASING_VALUES % 70 + INCREASING_VALUES / 3,
}


def reference_calibration(pred, loss):
    """Return the distinct predictions and their fitted values under the max-min formula."""
    points, group_ids = np.unique(pred, return_inverse=True)
    cum_count, cum_loss = (
        np.append(0, np.bincount(group_ids, weights).cumsum())
        for weights in (None, loss)
    )
    means = (cum_loss[None] - cum_loss[:, None]) / np.maximum(
        cum_count[None] - cum_count[:, None], 1
    )
    return points, np.array(
        [means[: i + 1, i + 1 :].min(axis=1).max() for i in range(len(points))]
    )


def calibrated(model, preds):
    preds_df = table(
        model.steps.sparkSession, "id int, pred double", list(enumerate(preds))
    )
    return [
        amount
        for _, amount in collect_sorted_rows(
            model.apply(preds_df), "id", "expected_loss"
        )
    ]


def fit(spark, rows):
    return fit_calibration(table(spark, "pred double, loss double", rows))


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40))
def test_pooling_matches_max_min_formula(losses):
    starts = find_pool_starts(np.ones(len(losses)), np.array(losses, float))
    pooled = [np.mean(pool) for pool in np.split(losses, starts[1:]) for _ in pool]
    assert pooled == approx(reference_calibration(range(len(losses)), losses)[1])


@pytest.mark.parametrize("shape", LOSS_CASES)
def test_pools_spanning_multiple_slices_match_reference(spark, monkeypatch, shape):
    pred = np.sqrt(INCREASING_VALUES // 1.2)
    loss = LOSS_CASES[shape]
    monkeypatch.setattr(calibration, "_MAX_SLICE_POOLS", 25)
    with settings(
        spark,
        {
            runtime.MAX_GROUP_ROWS.setting: 8,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
        },
    ):
        model = fit(spark, list(zip(pred.tolist(), loss.tolist())))
    points, fitted_values = reference_calibration(pred, loss)
    query_preds = np.append(pred, np.linspace(-1, 17, 200))
    actual = calibrated(model, query_preds.tolist())
    assert actual == approx(np.interp(query_preds, points, fitted_values), rel=1e-12)
    assert sum(actual[:300]) == approx(loss.sum()) and actual[300:] == sorted(
        actual[300:]
    )


def test_ties_are_pooled_and_invalid_rows_are_ignored(spark, tmp_path, any_limits):
    invalid_rows = [
        (math.nan, 5.0),
        (math.inf, 5.0),
        (None, 5.0),
        (2.0, None),
        (2.0, -1.0),
        (2.0, math.nan),
        (2.0, math.inf),
    ]
    model = fit(
        spark,
        [
            (0.0, 0.0),
            (-0.0, 20.0),
            (2.0, 40.0),
            (3.0, 20.0),
            (5.0, 50.0),
            *invalid_rows,
        ],
    )
    artifacts.save_calibration(str(tmp_path), model)
    query_preds = [
        -9.0,
        0.0,
        1.0,
        1.0,
        2.0,
        2.5,
        4.5,
        5.0,
        1e300,
        None,
        math.nan,
        math.inf,
    ]
    expected = [10, 10, 20, 20, 30, 30, 45, 50, 50, None, None, None]
    assert (
        calibrated(artifacts.load_calibration(spark, str(tmp_path)), query_preds)
        == expected
    )


def test_expected_loss_is_null_without_training_data(spark, any_limits):
    assert calibrated(fit(spark, []), [1.0]) == [None]


def test_small_calibration_is_applied_without_shuffle(spark):
    calibrated_df = fit(spark, [(1.0, 1.0), (2.0, 3.0)]).apply(
        spark.range(9).selectExpr("id AS pred", "id AS amount")
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(calibrated_df)
    assert calibrated_df.columns == ["pred", "amount", "expected_loss"]


def test_holdout_totals_match_by_decile(spark):
    rng = np.random.default_rng(3)
    pred = rng.lognormal(7, 0.7, 200_000)
    loss = pred * rng.lognormal(0, np.clip(0.2 * np.log(pred) - 0.8, 0.1, None))
    rows = list(zip(range(len(pred)), pred.tolist(), loss.tolist()))
    claims = runtime.checkpoint(
        table(spark, "id int, estimate double, loss double", rows)
    )
    holdout_df = fit_calibration(claims.where("id % 2 = 0"), "estimate").apply(
        claims.where("id % 2 = 1"), "estimate"
    )
    deciles = summarize_totals_by_decile(holdout_df).orderBy("decile").toPandas()
    # The tolerance (2% to 6%) is three standard errors of the train/holdout difference in each decile.
    tolerance = [
        300 * decile_loss.std() / decile_loss.mean() * np.sqrt(4 / len(decile_loss))
        for decile_loss in np.split(loss[pred.argsort()], 10)
    ]
    assert ((deciles.expected_pct - 100).abs() < tolerance).all()
    assert deciles.estimated_pct[0] < 96 and deciles.estimated_pct[9] < 75
