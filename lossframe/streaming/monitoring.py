"""Streaming monitoring of model accuracy as estimates are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, to_date, trunc

from lossframe.functions.amounts import is_valid_amount
from lossframe.operators.evaluation import LARGE_ERROR, residual
from lossframe.sources.upserts import KeyedTable
from lossframe.streaming.exactly_once import deduplicate_stream

KEY_COLUMNS = ("model_name", "month_start")
ERROR_SUMS_SCHEMA = (
    "model_name string, month_start date, n bigint, errors double, squares double, residuals double, n_large bigint, "
    "batch bigint"
)


def deduplicate_test_estimates(estimates: DataFrame) -> DataFrame:
    """Return the first valid estimate to arrive for each test-split claim and model, with its booking month."""
    month = trunc(to_date("booked_at"), "month").alias("month_start")
    test_df = estimates.filter((col("split") == "test") & is_valid_amount("estimate"))
    return deduplicate_stream(
        test_df.select("id", "model_name", "estimate", month), ["id", "model_name"]
    )


def accumulate_batch_errors(
    table: KeyedTable, scored_df: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch's errors to the sums in ``table``. Rows record their last batch ID, so a replay is a no-op."""
    terms = {
        "n": lit(1),
        "errors": F.abs(residual()),
        "squares": residual() * residual(),
        "residuals": residual(),
        "n_large": (F.abs(residual()) > LARGE_ERROR).cast("long"),
    }
    df = (
        scored_df.withColumns(terms)
        .select(*KEY_COLUMNS, *terms)
        .unionByName(table.read(), allowMissingColumns=True)
    )
    needs_update = bool_or(isnull("batch")) & ~F.max("batch").eqNullSafe(batch_id)
    totals_df = df.groupBy(*KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in terms], needs_update.alias("due")
    )
    table.upsert(
        totals_df.filter("due")
        .drop("due")
        .withColumn("batch", lit(batch_id).cast("long"))
    )


def monthly_accuracy(sums_df: DataFrame) -> DataFrame:
    """Compute error metrics per model and month from rows with ``ERROR_SUMS_SCHEMA``."""
    return sums_df.selectExpr(
        *KEY_COLUMNS,
        "n",
        "errors / n AS mae",
        "sqrt(squares / n) AS rmse",
        "residuals / n AS mean_residual",
        "n_large",
    )
