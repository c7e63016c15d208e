import numpy as np
import pytest
from pytest import approx

from lossframe import runtime
from lossframe.operators import risk
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

TOTALS = [120, 100, 150, 110, 300, 130, 150, 200, 140, 100]


@pytest.fixture
def totals(spark):
    return runtime.checkpoint(
        table(spark, "trial int, total bigint", list(enumerate(TOTALS, 1)))
    )


@pytest.fixture
def portfolio(spark):
    return table(spark, "n_claims int, point_estimate double", [(5, 125.0)])


def test_trial_totals_deduplicate_rows_but_keep_equal_amounts_from_different_claims(
    spark,
):
    rows = [(1, 1, 50), (1, 1, 50), (2, 1, 50), (3, 1, None), (4, 1, -20), (1, 3, 7)]
    scenarios = risk.clean_scenarios(
        table(spark, "id int, trial int, amount bigint", rows)
    )
    assert collect_sorted_rows(risk.compute_trial_totals(scenarios)) == [
        (1, 4, 100),
        (3, 1, 7),
    ]


def test_loss_summary(totals):
    assert collect_sorted_rows(risk.loss_summary(totals)) == [
        approx((10, 150, 135, 57.445626, 100, 300, 200))
    ]


def test_tail_includes_totals_equal_to_value_at_risk(totals, any_limits):
    expected = [
        (75, 150, 4, 200),
        (90, 210, 1, 300),
        (95, 255, 1, 300),
        (99, 291, 1, 300),
    ]
    assert collect_sorted_rows(risk.tail_value_at_risk(totals)) == expected


def test_capital_buffers(totals, portfolio):
    buffers = risk.capital_buffers(risk.value_at_risk(totals), portfolio)
    expected = [(75, 25, 20), (90, 85, 68), (95, 130, 104), (99, 166, 132.8)]
    assert (
        collect_sorted_rows(buffers, "confidence", "buffer", "buffer_pct") == expected
    )


def test_reserve_plan_and_reinsurance(totals, portfolio):
    assert collect_sorted_rows(risk.reserve_plan(totals, portfolio)) == [
        (125, 255, 130, 291, 300, 36, 255, 300)
    ]
    assert collect_sorted_rows(risk.price_reinsurance_layer(totals)) == [
        (255, 291, 1, 4.5, 3.6)
    ]


def test_scenario_table_uses_median_as_baseline(totals, portfolio):
    scenarios = collect_sorted_rows(
        risk.scenario_table(totals, portfolio),
        "pct",
        "total_loss",
        "vs_expected",
        "per_claim",
    )
    assert [row[1] for row in scenarios] == [100, 112.5, 135, 150, 210, 255, 291]
    assert scenarios[0] == (10, 100, -35, 20)


def test_tied_totals_get_distinct_exceedance_probabilities(totals, any_limits):
    curve = collect_sorted_rows(
        risk.compute_exceedance_curve(totals),
        "place",
        "trial",
        "exceedance_probability",
        "in_tail",
    )
    assert curve[:2] == [(1, 2, 0.9, False), (2, 10, 0.8, False)]
    assert curve[-1] == (10, 5, 0.0, True)


def test_convergence_is_numerically_stable_for_large_totals(spark, any_limits):
    offsets = np.array(TOTALS)
    totals = table(
        spark,
        "trial int, total bigint",
        [(3 * i, 10**13 + x) for i, x in enumerate(TOTALS)],
    )
    rows = risk.convergence(totals, std_every=4).orderBy("trial").collect()
    assert [row.running_mean - 1e13 for row in rows] == approx(
        offsets.cumsum() / np.arange(1, 11), abs=0.01
    )
    assert rows[-1].band_high - rows[-1].running_mean == approx(35.605168, abs=0.01)
    running_stds = {
        row.n_so_far: row.running_std for row in rows if row.running_std is not None
    }
    assert running_stds == approx({n: offsets[:n].std() for n in (1, 5, 9)})


def test_interval_bounds_are_inclusive(spark):
    scenarios = table(
        spark,
        "id int, amount bigint",
        [(claim_id, 10 * i) for claim_id in range(4) for i in range(21)],
    )
    actuals = [(0, 10.0, 90.0), (1, 190.0, 0.0), (2, 190.01, None), (3, None, 9.0)]
    intervals = risk.claim_intervals(scenarios).join(
        table(spark, "id int, loss double, estimate double", actuals), "id"
    )
    assert collect_sorted_rows(
        risk.assess_intervals(intervals), "id", "ci_width", "relative_width", "covered"
    ) == [
        (0, 180, 2, True),
        (1, 180, None, True),
        (2, 180, None, False),
        (3, 180, 20, None),
    ]
    assert collect_sorted_rows(risk.compute_interval_coverage(intervals)) == [
        (3, 2, approx(200 / 3), False)
    ]


def test_calibrated_coverage_range_is_inclusive(spark):
    rows = [
        (n_covered, 0.0, 1.0, 0.5 if i < n_covered else 2.0)
        for n_covered in (16, 17, 19, 20)
        for i in range(20)
    ]
    intervals = table(
        spark, "hits int, ci_low double, ci_high double, loss double", rows
    )
    coverage = risk.compute_interval_coverage(intervals, ["hits"])
    assert collect_sorted_rows(coverage, "hits", "calibrated") == [
        (16, False),
        (17, True),
        (19, True),
        (20, False),
    ]


def test_materialized_risk_profile_computes_measures_without_reranking(
    spark, any_limits
):
    totals_by_book = {
        1: np.array(TOTALS, float),
        None: np.arange(41.0) ** 2,
        3: np.array([7.0]),
    }
    rows = [
        (book, trial, total)
        for book, totals in totals_by_book.items()
        for trial, total in enumerate(totals)
    ]
    totals = runtime.checkpoint(table(spark, "book int, trial int, total double", rows))
    portfolios = table(
        spark,
        "book int, n_claims int, point_estimate double",
        [(book, 2, 5.0) for book in totals_by_book],
    )
    profile = risk.RiskProfile.of(totals, ["book"]).stored()

    def compute_tail_stats(values, level):
        tail_values = values[values >= np.percentile(values, level) - 1e-9]
        return np.percentile(values, level), len(tail_values), tail_values.mean()

    def assert_measure(df, expected_fn):
        assert "Window" not in get_executed_plan(
            df
        ) and "Aggregate" not in get_executed_plan(df)
        assert_same_rows(
            df.collect(),
            [
                (book, *row)
                for book, values in totals_by_book.items()
                for row in expected_fn(values)
            ],
        )

    assert_measure(
        profile.loss_summary(),
        lambda v: [
            (len(v), v.mean(), np.median(v), v.std(), v.min(), v.max(), np.ptp(v))
        ],
    )
    assert_measure(
        profile.tail_value_at_risk(),
        lambda v: [
            (level, *compute_tail_stats(v, level)) for level in risk.CONFIDENCE_LEVELS
        ],
    )
    reserves = profile.reserve_plan(portfolios).select(
        "book", "risk_margin", "stress_loss"
    )
    assert_measure(
        reserves, lambda v: [(np.percentile(v, 95) - 5, compute_tail_stats(v, 99)[2])]
    )
    scenarios = profile.scenario_table(portfolios).select("book", "pct", "per_claim")
    assert_measure(
        scenarios,
        lambda v: [(pct, np.percentile(v, pct) / 2) for pct in risk.SCENARIOS.values()],
    )


def test_claim_intervals_partition_count_scales_with_scenario_count(spark, monkeypatch):
    monkeypatch.setattr(risk, "_MAX_SCENARIOS_PER_TASK", 101)
    scenarios = spark.range(2_020).selectExpr(
        "id % 20 AS id", "id DIV 20 AS trial", "id DIV 20 AS amount"
    )
    intervals = risk.claim_intervals(scenarios)
    assert intervals.rdd.getNumPartitions() == 20
    assert collect_sorted_rows(intervals) == [
        (claim_id, 101, 5, 95) for claim_id in range(20)
    ]


def test_interval_coverage_preserves_upstream_repartition(spark, monkeypatch):
    monkeypatch.setattr(risk, "_MAX_SCENARIOS_PER_TASK", 101)
    scenarios = spark.range(2_020).selectExpr(
        "id % 20 AS id", "id DIV 20 AS trial", "id DIV 20 AS amount"
    )
    coverage = risk.compute_interval_coverage(
        risk.claim_intervals(scenarios).selectExpr("*", "double(id) AS loss")
    )
    assert (
        ", 20), REPARTITION_BY_NUM" in get_executed_plan(coverage)
        and coverage.first().coverage_pct == 75
    )
