"""Skewness and the linear interpolation shared by all exact percentiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, sqrt, try_divide, when


def is_constant(value: Column | str) -> Column:
    """Check whether min equals max (aggregate). A variance merged across tasks may not be exactly 0."""
    return F.min(value) == F.max(value)


def adjusted_skewness(value: Column | str) -> Column:
    """Compute bias-adjusted sample skewness (aggregate): null for fewer than three values, 0 if all are equal."""
    n = count(value).cast("double")
    adjusted = try_divide(F.skewness(value) * sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(is_constant(value), 0.0).otherwise(adjusted))


def classify_skewness(skewness: Column) -> Column:
    return (
        when(skewness > 1, "right_skewed")
        .when(skewness < -1, "left_skewed")
        .otherwise("symmetric")
    )


def percentile_name(pct: float) -> str:
    """Return the column name for a percentile, e.g. p95 or p99_5."""
    return f"p{pct:g}".replace(".", "_")


def percentile_positions(n: str, pct: float) -> tuple[str, str]:
    """Return SQL for the 1-based positions of the two sorted values that bracket a percentile.

    The positions are equal if the percentile falls exactly on a value. Integer arithmetic keeps that case exact, which
    matters when testing whether a total is at or above its Value at Risk.
    """
    numerator = _percentile_index_numerator(n, pct)
    denominator = _pct_to_fraction(pct).denominator
    return (
        f"({numerator} DIV {denominator} + 1)",
        f"(({numerator} + {denominator - 1}) DIV {denominator} + 1)",
    )


def interpolated_percentile(n: str, pct: float, low: str, high: str) -> Column:
    """Interpolate a percentile of ``n`` values between ``low`` and ``high``. All three are SQL expressions."""
    denominator = _pct_to_fraction(pct).denominator
    weight = f"double({_percentile_index_numerator(n, pct)} % {denominator})"
    interpolated = (
        f"({low} * ({denominator} - {weight}) + {high} * {weight}) / {denominator}"
    )
    return expr(
        f"least(greatest({interpolated}, {low}), {high}) AS {percentile_name(pct)}"
    )


def sorted_percentile(array_col: str, pct: float) -> Column:
    """Compute a percentile of the sorted, non-empty array in ``array_col``."""
    n = f"size({array_col})"
    bounds = [
        f"element_at({array_col}, int({position}))"
        for position in percentile_positions(n, pct)
    ]
    return interpolated_percentile(n, pct, *bounds)


def _percentile_index_numerator(n: str, pct: float) -> str:
    return f"({n} - 1L) * {_pct_to_fraction(pct).numerator}"


def _pct_to_fraction(pct: float) -> Fraction:
    if not 0 <= pct <= 100:
        raise ValueError(f"A percentile lies between 0 and 100, not at {pct}.")
    return Fraction(f"{pct:g}") / 100
