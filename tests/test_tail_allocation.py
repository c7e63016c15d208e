"""Tests for the query plans and edge-case handling of tail risk allocation."""

import pytest

from lossframe.operators import risk
from lossframe.plans import scenarios
from lossframe.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

# Synthetic data: duplicates, null keys, null and negative amounts (treated as 0),
# and a claim with two amounts in one trial.
EDGE_CASE_DRAWS = [
    *[(1, 1, 1, 10)] * 5,
    (1, 2, 1, None),
    (1, 2, 1, -4),
    (1, 1, 2, 30),
    (1, 1, 2, 20),
    (1, None, None, 6),
    (1, None, None, 6),
    (None, 3, 1, 8),
    (None, 3, 2, 8),
]


@pytest.fixture
def draws(spark):
    return table(spark, SCHEMAS["scenario_draws"], EDGE_CASE_DRAWS)


def test_deduplication_and_trial_totals_share_one_shuffle(draws):
    plan = get_executed_plan(risk.clean_scenarios_with_totals(draws, ["portfolio_id"]))
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_allocation_does_not_join_on_trial(spark, small_tables, executed_plans):
    scenarios.tail_risk_allocation(spark, small_tables).collect()
    joins = [
        line for plan in executed_plans for line in plan.splitlines() if "Join" in line
    ]
    assert joins and not any("trial#" in join for join in joins)


def test_allocation_handles_edge_case_scenarios(spark, draws, tmp_path, any_limits):
    draws.write.parquet(f"{tmp_path}/scenario_draws.parquet")
    allocated = scenarios.tail_risk_allocation(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(allocated.filter("confidence = 75").drop("confidence")),
        [
            (1, 1, 1, 20.0, 50.0, 30.0, 100.0),
            (1, 2, 1, 0.0, 0.0, 0.0, 0.0),
            (1, None, 1, 2.0, 0.0, -2.0, 0.0),
            (None, 3, 2, 8.0, 8.0, 0.0, 100.0),
        ],
    )


def test_allocation_is_identical_with_and_without_precomputed_totals(draws):
    by = ["portfolio_id"]
    with_totals = risk.clean_scenarios_with_totals(draws, by)
    without_totals = risk.clean_scenarios(draws)
    assert collect_sorted_rows(
        risk.allocate_tail_risk(with_totals, by)
    ) == collect_sorted_rows(risk.allocate_tail_risk(without_totals, by))
