import math
from datetime import date, datetime

from lossframe.operators import triage
from tests.support import collect_sorted_rows, table


def test_medium_severity_bounds_are_inclusive(spark):
    predicted = table(
        spark,
        "id int, pred double",
        [(1, 1_999.99), (2, 2_000.0), (3, 10_000.0), (4, 10_000.01)],
    )
    assert collect_sorted_rows(triage.route_claims(predicted).drop("pred")) == [
        (1, "low", "junior", "standard"),
        (2, "medium", "mid_level", "priority"),
        (3, "medium", "mid_level", "priority"),
        (4, "high", "senior", "expedited"),
    ]


def test_fraud_referral_requires_high_severity_and_valid_probability(spark):
    rows = [
        (i, 20_000.0, probability)
        for i, probability in enumerate([0.5, 1.0, 0.49, 1.01, math.nan, None])
    ]
    predicted = table(
        spark,
        "id int, pred double, fraud_probability double",
        [*rows, (9, 10_000.0, 0.9)],
    )
    assert collect_sorted_rows(triage.filter_fraud_referrals(predicted), "id") == [
        (0,),
        (1,),
    ]


def test_weeks_start_on_monday_and_null_timestamps_are_grouped_separately(
    spark, any_limits
):
    sunday = datetime(2024, 9, 1, 23, 59)
    monday = datetime(2024, 9, 2)
    rows = [
        (1, 5.0, sunday),
        (2, 5.0, monday),
        (3, 9.0, monday),
        (4, 5.0, monday),
        (5, 1.0, monday),
        (6, 2.0, None),
    ]
    predicted = table(spark, "id int, pred double, reported_at timestamp_ntz", rows)
    first_week = date(2024, 8, 26)
    second_week = date(2024, 9, 2)
    assert collect_sorted_rows(
        triage.build_weekly_work_queue(predicted).drop("pred")
    ) == [
        (1, first_week, 1),
        (2, second_week, 2),
        (3, second_week, 1),
        (4, second_week, 3),
        (5, second_week, 4),
        (6, None, 1),
    ]
    assert collect_sorted_rows(triage.compute_monthly_cashflow(predicted)) == [
        (date(2024, 9, 1), 5, 25.0),
        (None, 1, 2.0),
    ]
