"""Column expressions for dollar amounts and the log transform used to model them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, expm1, log1p, try_divide, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN is rejected too, because Spark orders it above infinity."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def is_valid_amount(amount: Column | str) -> Column:
    """Check whether a loss or estimate is valid for modelling: finite and non-negative."""
    return (as_column(amount) >= 0) & (as_column(amount) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def valid_amount_or_null(amount: Column | str) -> Column:
    return when(is_valid_amount(amount), as_column(amount))


def log_target(amount: Column | str) -> Column:
    """Return ln(1 + amount), or null if the amount is invalid."""
    return log1p(valid_amount_or_null(amount))


def to_dollars(log_amount: Column | str) -> Column:
    """Invert :func:`log_target`, without clipping or bias correction."""
    return expm1(log_amount)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(100.0 * as_column(numerator), as_column(denominator))
