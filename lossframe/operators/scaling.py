"""Z-score standardization, fitted on one DataFrame and applied to another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.operators import wide
from lossframe.operators.encoding import MAX_FEATURES


def fit_scaler(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean, population standard deviation, and range before and after scaling.

    Only finite values are used. A constant column gets a standard deviation of 1 so that it scales to 0.
    """

    def build_stat_exprs(name: str) -> dict[str, str]:
        x = sql.finite(name)
        stddev = f"IF(min({x}) = max({x}), 1D, stddev_pop({x}))"
        mean = f"IF(min({x}) = max({x}), min({x}), avg({x}))"
        return {
            "mean": mean,
            "deviation": stddev,
            "minimum": f"min({x})",
            "maximum": f"max({x})",
        }

    scaled_bounds = {
        f"scaled_{bound}": try_divide(col(bound) - col("mean"), "deviation")
        for bound in ("minimum", "maximum")
    }
    return wide.summarize_columns(train_df, columns, build_stat_exprs).withColumns(
        scaled_bounds
    )


def standardize(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Replace the scaler's columns with (value - mean) / deviation; null if the value or mean is null or not finite."""
    z_scores = {}
    for row in runtime.collect_bounded(scaler, MAX_FEATURES, "features"):
        z_scores[row.column_name] = (expr(sql.finite(row.column_name)) - row.mean) / (
            row.deviation or 1.0
        )
    return df.withColumns(z_scores)
