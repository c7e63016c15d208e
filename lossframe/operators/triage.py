"""Claim triage based on predicted losses. The operators expect claims with ``pred`` in dollars.

Timestamps must be timezone-naive and represent UTC, as returned by :mod:`lossframe.sources.tables`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, map_from_arrays, to_date, trunc

from lossframe.functions.bands import HIGH_SEVERITY_ABOVE, severity
from lossframe.operators.ranking import with_row_numbers

# Adjuster level and queue assigned to each severity class.
ADJUSTERS = {"low": "junior", "medium": "mid_level", "high": "senior"}
QUEUES = {"low": "standard", "medium": "priority", "high": "expedited"}

FRAUD_THRESHOLD = 0.5


def route_claims(predictions: DataFrame) -> DataFrame:
    """Add the severity, adjuster and queue columns."""
    classified = predictions.withColumn("severity", severity(col("pred")))
    return classified.withColumns(
        {
            "adjuster": _lookup_by_severity(ADJUSTERS),
            "queue": _lookup_by_severity(QUEUES),
        }
    )


def is_likely_fraud(threshold: float = FRAUD_THRESHOLD) -> Column:
    return col("fraud_probability").between(threshold, 1)


def filter_fraud_referrals(
    predictions: DataFrame, threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Return the high-severity claims that are likely to be fraudulent."""
    return predictions.filter(
        is_likely_fraud(threshold) & (col("pred") > HIGH_SEVERITY_ABOVE)
    )


def build_weekly_work_queue(predictions: DataFrame, key: str = "id") -> DataFrame:
    """Rank claims by descending predicted loss within the week they were reported. Weeks start on Monday."""
    weekly_df = predictions.select(
        key, trunc(to_date("reported_at"), "week").alias("week_start"), "pred"
    )
    return with_row_numbers(weekly_df, ["week_start"], [desc("pred"), key]).select(
        *weekly_df.columns, "place"
    )


def compute_monthly_cashflow(predictions: DataFrame) -> DataFrame:
    month = trunc(to_date("reported_at"), "month").alias("month_start")
    return predictions.groupBy(month).agg(
        count("*").alias("n_claims"), F.sum("pred").alias("expected_payout")
    )


def _lookup_by_severity(mapping: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("severity")
    ]
