"""Tests for jobs and operators on a six-claim dataset, with hand-computed expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from lossframe.operators import risk
from lossframe.plans import accuracy, exploration, predictions, preparation, reserving
from lossframe.sources import artifacts
from lossframe.sources.tables import SCHEMAS
from lossframe.sources.versions import VersionStore
from tests.support import assert_same_rows, collect_sorted_rows, table

CLAIMS = [
    (6, None, 9.0, None),
    (1, "A", 1.0, 99.0),
    (2, "A", 3.0, 399.0),
    (3, "A", 5.0, 999.0),
    (4, "B", 5.0, 199.0),
    (5, None, None, 49.0),
]
ESTIMATES = [
    (1, "candidate", "train", None, 99.0, datetime(2024, 1, 9)),
    (2, "candidate", "train", None, None, datetime(2024, 1, 9)),
    (3, "candidate", "test", None, 499.0, datetime(2024, 1, 9)),
    (4, "candidate", "test", None, 399.0, datetime(2024, 1, 9)),
    (5, "candidate", "test", None, 99.0, datetime(2024, 3, 9)),
]


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """Data directory with the input tables and a deployed model that predicts $99 for x < 4 and $249 for x >= 4."""
    data_dir = tmp_path_factory.mktemp("book")
    feature_schema = "id bigint, c string, x double"
    schemas = {
        **SCHEMAS,
        "claims": f"{feature_schema}, loss double",
        "open_claims": feature_schema,
    }
    tables = {
        "claims": CLAIMS,
        "open_claims": [
            (7, "A", 5.0),
            (7, "A", 5.0),
            (8, "a", 6.0),
            (9, None, math.inf),
        ],
        "claim_estimates": ESTIMATES * 2,
        "model_features": [("x", 1, None)],
        "model_trees": [
            (1, 1, "x", 4.0, 1.0),
            (1, 2, None, math.log(100), None),
            (1, 3, None, math.log(250), None),
        ],
    }
    for name, rows in tables.items():
        table(spark, schemas[name], rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_preview_and_features(spark, book):
    assert exploration.preview_claims(spark, book).collect() == CLAIMS[1:]
    assert_same_rows(
        preparation.claim_features(spark, book).collect(),
        [claim[:3] for claim in CLAIMS],
    )


def test_loss_by_category(spark, book):
    assert_same_rows(
        exploration.loss_by_category(spark, book).collect(),
        [("c", "A", 3, 499.0, math.sqrt(210_000), 99.0, 399.0, 999.0)]
        + [
            ("c", level, 1, loss, None, loss, loss, loss)
            for level, loss in (("B", 199.0), (None, 49.0))
        ],
    )


def test_errors_by_category(spark, book):
    log_half = math.log(0.5)
    expected = [
        ("c", "A", 1, 500.0, 500.0, -log_half),
        ("c", "B", 1, 200.0, -200.0, log_half),
    ]
    expected.append(("c", None, 1, 50.0, -50.0, log_half))
    assert_same_rows(accuracy.errors_by_category(spark, book).collect(), expected)


def test_split_summary_counts_claims_without_an_estimate(spark, book):
    test, train = collect_sorted_rows(
        accuracy.split_summary(spark, book),
        "split",
        "n",
        "share_pct",
        "log_mean",
        "log_std",
    )
    assert train == approx(("train", 2, 40, math.log(200), math.log(4) / math.sqrt(2)))
    assert test[:4] == approx(("test", 3, 60, math.log(1e7) / 3))


def test_residuals_by_predicted_size(spark, book):
    assert_same_rows(
        collect_sorted_rows(
            accuracy.residuals_by_predicted_size(spark, book),
            "decile",
            "mean_estimate",
            "mean_loss",
            "mu",
        ),
        [
            (1, 99.0, 49.0, -math.log(2)),
            (4, 399.0, 199.0, -math.log(2)),
            (7, 499.0, 999.0, math.log(2)),
        ],
    )


def test_error_histograms(spark, book):
    nonempty_bins = accuracy.error_histograms(spark, book).filter(
        "n > 0 AND measure != 'pct_error'"
    )
    assert collect_sorted_rows(nonempty_bins, "measure", "bin_no", "bin_low", "n") == [
        *[
            ("abs_error", bin_no, bin_low, 1)
            for bin_no, bin_low in ((1, 50), (17, 194), (50, 491))
        ],
        *[
            ("residual", bin_no, bin_low, 1)
            for bin_no, bin_low in ((1, -200), (11, -60), (50, 486))
        ],
    ]


def test_actual_vs_predicted(spark, book):
    grid = (
        accuracy.actual_vs_predicted(spark, book)
        .filter("measure = 'loss'")
        .drop("model_name", "measure")
    )
    assert collect_sorted_rows(grid) == [
        (1, 3, 49, 87, 19, 1),
        (8, 19, 182, 391, 19, 1),
        (50, 24, 980, 486, 19, 1),
    ]


def test_audit_deployed_model(spark, book):
    """The absolute errors are $0, $300, $750, $50 and $50."""
    audit = predictions.audit_deployed_model(spark, book).first()
    assert audit == approx(
        (5, 230, math.sqrt(131_500), 1 - 131_500 / 120_000, 50, 50, 300, 1, 1, 0, 3)
    )


def test_standardization_is_fit_on_training_claims_only(spark, book):
    scaled = collect_sorted_rows(
        preparation.standardize_features(spark, book).filter("id <= 3")
    )
    assert scaled == [(1, True, -1.0), (2, True, 1.0), (3, False, 3.0)]


def test_feature_drift(spark, book):
    assert_same_rows(
        exploration.feature_drift(spark, book).collect(),
        [("c", 4, 2, 0.5), ("x", 5, 2, 0.4)],
    )


def test_backtest_uses_only_prior_period_errors(spark, book, tmp_path):
    (row,) = reserving.reserve_backtest(
        spark, book, str(tmp_path), trials=200_000, seed=3
    ).collect()
    assert row[:2] == (None, date(2024, 3, 1)) and row[2:7] == approx(
        (0, math.log(2), 1, 99, 49)
    )
    assert row[7:] == approx(
        (100 * 2**1.6449 - 1, 100 * 2**2.3263 - 1, False, False), rel=0.02
    )
    latest_version = VersionStore(spark, f"{tmp_path}/reserve_backtest").latest()
    report = artifacts.read_report(spark, f"{latest_version.path}/report.json")
    assert report.select("n", "reserve.n_exceeded").first() == (1, 0)


def test_point_estimates_deduplicate_portfolio_members(spark):
    members = table(
        spark, "portfolio int, id int", [(1, 1), (1, 1), (1, 2), (1, 3), (2, 4)]
    )
    estimates = table(spark, "id int, estimate double", [(1, 10.0), (2, 5.0), (9, 1.0)])
    assert collect_sorted_rows(
        risk.compute_point_estimates(members, estimates, ["portfolio"])
    ) == [(1, 15.0, 1), (2, 0.0, 1)]


def test_tail_risk_is_allocated_across_claims(spark, any_limits):
    """Portfolio 1 has trial totals of 2, 4, 10 and 10, so its last two trials form the tail."""
    draws = [
        (1, 1, 1, 2),
        (1, 1, 2, 1),
        (1, 2, 2, 3),
        (1, 1, 3, 10),
        (1, 1, 4, 8),
        (1, 2, 4, 2),
        (2, 3, 1, 0),
    ]
    scenarios = table(spark, "portfolio int, id int, trial int, amount bigint", draws)
    assert collect_sorted_rows(
        risk.allocate_tail_risk(scenarios, ["portfolio"], levels=[75])
    ) == [
        (1, 1, 75, 2, 5.25, 9.0, 3.75, 90.0),
        (1, 2, 75, 2, 1.25, 1.0, -0.25, 10.0),
        (2, 3, 75, 1, 0.0, 0.0, 0.0, None),
    ]
