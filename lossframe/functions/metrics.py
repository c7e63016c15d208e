"""Aggregate expressions for regression metrics on dollar predictions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, sqrt, try_divide, var_pop, when

from lossframe.functions.statistics import is_constant


def mae(actual: Column, predicted: Column) -> Column:
    return avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    residual = actual - predicted
    return avg(residual * residual)


def rmse(actual: Column, predicted: Column) -> Column:
    return sqrt(mse(actual, predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute R-squared, which can be negative. A constant target gives 1 for perfect predictions and 0 otherwise."""
    mean_squared_error = mse(actual, predicted)
    score = 1 - try_divide(mean_squared_error, var_pop(actual))
    return when(
        is_constant(actual), (mean_squared_error == 0).cast("double")
    ).otherwise(score)


def mape(actual: Column, predicted: Column) -> Column:
    """Compute mean absolute percentage error. Divisors are floored at machine epsilon, so zero losses inflate it."""
    return 100 * avg(
        F.abs(actual - predicted) / greatest(F.abs(actual), lit(sys.float_info.epsilon))
    )


def mape_nonzero(actual: Column, predicted: Column) -> Column:
    """Compute mean absolute percentage error over claims with a nonzero loss."""
    return 100 * avg(try_divide(F.abs(actual - predicted), F.abs(actual)))


METRICS = {
    "mae": mae,
    "rmse": rmse,
    "r2": r2,
    "mape": mape,
    "mape_nonzero": mape_nonzero,
}
