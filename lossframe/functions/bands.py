"""Bucketing of prediction errors and claim sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Prediction grades and the percentage error thresholds between them.
GRADES = ("excellent", "good", "moderate", "high")
GRADE_EDGES = (20, 40, 60)

# Lower bounds of the absolute error buckets, in dollars.
ERROR_EDGES = (0, 1_000, 2_000, 5_000, 10_000)

# Severity classes and the bounds of the medium class, in predicted dollars.
SEVERITIES = ("low", "medium", "high")
LOW_SEVERITY_BELOW = 2_000
HIGH_SEVERITY_ABOVE = 10_000


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the left-closed bucket containing ``value``. Requires one more label than edges."""
    case_expr = when(value.isNull(), None)
    for edge, label in zip(edges, labels[:-1], strict=True):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def pct_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error as a percentage of ``actual``, or null if ``actual`` is 0."""
    return try_divide(F.abs(actual - predicted), actual) * 100


def grade_prediction(
    actual: Column, predicted: Column, edges: Sequence[float] = GRADE_EDGES
) -> Column:
    """Grade by percentage error. For a zero loss, a nonzero prediction gets the worst grade and zero gets null."""
    is_mispredicted_zero = (actual == 0) & (predicted != 0)
    return when(is_mispredicted_zero, GRADES[-1]).otherwise(
        bucketize(pct_error(actual, predicted), edges, GRADES)
    )


def error_bucket(abs_error: Column, edges: Sequence[float] = ERROR_EDGES) -> Column:
    """Return the 1-based index of the right-closed bucket, or 0 for errors at or below the first edge."""
    return sum((abs_error > edge).cast("int") for edge in edges)


def error_bucket_labels(edges: Sequence[float] = ERROR_EDGES) -> list[str]:
    thousands = [f"{edge / 1000:g}" for edge in edges]
    bounded_labels = [
        f"<${high}K" if low == "0" else f"${low}-{high}K"
        for low, high in pairwise(thousands)
    ]
    return [*bounded_labels, f">${thousands[-1]}K"]


def severity(predicted: Column) -> Column:
    low, medium, high = SEVERITIES
    return (
        when(predicted < LOW_SEVERITY_BELOW, low)
        .when(predicted > HIGH_SEVERITY_ABOVE, high)
        .otherwise(medium)
    )
