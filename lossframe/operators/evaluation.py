"""Model evaluation metrics and error analysis.

The operators take a *scored* table: one row per claim and model, with the settled ``loss`` and the model's
``estimate`` in dollars. ``by`` lists the grouping columns, such as model and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    log1p,
    percentile_approx,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
)

from lossframe import runtime
from lossframe.functions import bands
from lossframe.functions.amounts import is_finite, is_valid_amount, percent
from lossframe.functions.metrics import METRICS
from lossframe.operators import wide
from lossframe.operators.histograms import count_bins, count_grid_cells, histogram
from lossframe.operators.joins import null_safe_join, with_scalar_columns
from lossframe.operators.quantiles import describe
from lossframe.operators.ranking import with_row_numbers

# Absolute error, in dollars, above which a prediction counts as a large error.
LARGE_ERROR = 10_000


def residual() -> Column:
    """Return loss minus estimate, which is positive when the model underpredicts."""
    return col("loss") - col("estimate")


def log_residual() -> Column:
    return log1p("loss") - log1p("estimate")


def pct_error() -> Column:
    return bands.pct_error(col("loss"), col("estimate"))


def grade(edges: Sequence[float] = bands.GRADE_EDGES) -> Column:
    return bands.grade_prediction(col("loss"), col("estimate"), edges)


def attach_actuals(
    estimates: DataFrame, claims: DataFrame, key: str = "id"
) -> DataFrame:
    """Build a scored table by joining deduplicated, valid estimates to claims with a valid loss."""
    return join_valid_losses(estimates.filter(is_valid_amount("estimate")), claims, key)


def join_valid_losses(df: DataFrame, claims: DataFrame, key: str = "id") -> DataFrame:
    """Deduplicate ``df`` and inner join it to the valid losses in ``claims``.

    Duplicates are removed map-side, before the shuffle, so heavily duplicated rows cause no skew. Rows are
    grouped by the join key (a claim has one row per model), so the join needs no second shuffle.
    """
    losses = claims.select(key, "loss").filter(is_valid_amount("loss"))
    distinct_rows = collect_set(
        struct(*[name for name in df.columns if name != key])
    ).alias("rows")
    return (
        df.groupBy(key)
        .agg(distinct_rows)
        .join(losses, key)
        .select(key, inline("rows"), "loss")
    )


def with_prediction_errors(scored: DataFrame) -> DataFrame:
    errors = {
        "abs_error": F.abs(residual()),
        "pct_error": pct_error(),
        "log_residual": log_residual(),
    }
    return scored.withColumns({"residual": residual(), **errors})


def grade_predictions(
    scored: DataFrame, edges: Sequence[float] = bands.GRADE_EDGES
) -> DataFrame:
    return scored.withColumn("grade", grade(edges))


def with_finite_pct_errors(scored: DataFrame) -> DataFrame:
    """Add pct_error and drop the rows where it is undefined because the loss is 0."""
    return scored.withColumn("pct_error", pct_error()).filter(is_finite("pct_error"))


def filter_large_errors(scored: DataFrame, threshold: float = LARGE_ERROR) -> DataFrame:
    return scored.withColumn("residual", residual()).filter(
        F.abs("residual") > threshold
    )


def compute_large_error_rate(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = LARGE_ERROR
) -> DataFrame:
    n_large = count_if(F.abs(residual()) > threshold)
    counts = scored.groupBy(*by).agg(count("*").alias("n"), n_large.alias("n_large"))
    return counts.withColumn("large_pct", percent("n_large", "n"))


def compute_regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n, mae, rmse, r2, mape and mape_nonzero in a single aggregation."""
    metrics = [
        metric(col("loss"), col("estimate")).alias(name)
        for name, metric in METRICS.items()
    ]
    return scored.groupBy(*by).agg(count("*").alias("n"), *metrics)


def with_relative_mae(
    metrics: DataFrame, scored: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the mean absolute error as a percentage of the median loss."""
    medians = describe(scored, "loss", by, [50]).select(*by, "p50")
    return (
        null_safe_join(metrics, medians, by)
        .withColumn("relative_mae", percent("mae", "p50"))
        .drop("p50")
    )


def describe_residuals(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return describe(runtime.checkpoint(scored), residual(), by, [50])


def compute_error_quantiles(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and exact quartiles of the absolute error, and the median of the n_pct percentage errors."""
    scored = runtime.checkpoint(scored)
    abs_error_stats, pct_error_stats = runtime.run_concurrently(
        scored.sparkSession,
        lambda: describe(scored, F.abs(residual()), by).selectExpr(
            *by, "n", "mean AS mean_error", "p25", "p50", "p75"
        ),
        lambda: describe(scored, pct_error(), by, [50]).selectExpr(
            *by, "n AS n_pct", "p50 AS median_pct_error"
        ),
    )
    return null_safe_join(abs_error_stats, pct_error_stats, by)


def approx_error_quantiles(
    scored: DataFrame, by: Sequence[str] = (), accuracy: int = 1_000
) -> DataFrame:
    """Estimate absolute error quartiles from mergeable sketches. Rank error is at most about n / ``accuracy``."""
    approx_stats = scored.groupBy(*by).agg(
        count("*").alias("n"),
        percentile_approx(F.abs(residual()), [0.25, 0.5, 0.75], accuracy).alias(
            "quartiles"
        ),
    )
    return approx_stats.selectExpr(
        *by, "n", "quartiles[0] AS p25", "quartiles[1] AS p50", "quartiles[2] AS p75"
    )


def count_error_buckets(
    scored: DataFrame,
    by: Sequence[str] = (),
    edges: Sequence[float] = bands.ERROR_EDGES,
) -> DataFrame:
    """Count claims per absolute error bucket. An error of exactly 0 has no bucket, so shares may not sum to 100."""
    buckets = sequence(lit(1), lit(len(edges)))
    return count_bins(
        scored, by, bands.error_bucket(F.abs(residual()), edges), buckets
    ).select(
        *by,
        col("bin").alias("bucket_no"),
        element_at(lit(bands.error_bucket_labels(edges)), col("bin")).alias(
            "bucket_label"
        ),
        "n",
        percent("n", "group_size").alias("share_pct"),
    )


def count_pct_error_bands(
    scored: DataFrame,
    by: Sequence[str] = (),
    edges: Sequence[float] = bands.GRADE_EDGES,
) -> DataFrame:
    counts = count_bins(scored, by, grade(edges), lit(list(bands.GRADES)))
    return counts.select(
        *by,
        col("bin").alias("grade"),
        "n",
        percent("n", "group_size").alias("share_pct"),
    )


def compute_error_histograms(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    measures = {
        "residual": residual(),
        "abs_error": F.abs(residual()),
        "pct_error": pct_error(),
    }
    pairs = runtime.checkpoint(scored.select(*by, "loss", "estimate"))
    return histogram(
        wide.stack_measures(pairs, by, **measures), "value", bins, [*by, "measure"]
    )


def bin_actual_vs_predicted(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of actual vs. predicted loss per measure: 'loss' in dollars and 'log_loss'."""
    pairs = runtime.checkpoint(scored.select(*by, "loss", "estimate"))
    stack_sql = "stack(2, 'loss', loss, estimate, 'log_loss', log1p(loss), log1p(estimate)) (measure, actual, predicted)"
    return count_grid_cells(
        pairs.select(*by, expr(stack_sql)),
        ["actual", "predicted"],
        bins,
        [*by, "measure"],
    )


def with_deciles(
    scored: DataFrame, by: Sequence[str] = (), key: str = "id"
) -> DataFrame:
    """Add a decile column, where decile 1 holds the claims with the lowest estimates."""
    decile = expr("int(1 + 10 * (place - 1) DIV group_size)")
    return (
        with_row_numbers(scored, by, ["estimate", key])
        .withColumn("decile", decile)
        .drop("place", "group_size")
    )


def summarize_totals_by_decile(
    calibrated: DataFrame, by: Sequence[str] = (), key: str = "id"
) -> DataFrame:
    """Sum loss, estimate and expected_loss per decile, and add the last two as percentages of the total loss."""
    totals = {
        "actual_total": "loss",
        "estimated_total": "estimate",
        "expected_total": "expected_loss",
    }
    return (
        with_deciles(calibrated, by, key)
        .groupBy(*by, "decile")
        .agg(
            count("*").alias("n"),
            *[F.sum(amount).alias(name) for name, amount in totals.items()],
        )
        .withColumns(
            {
                f"{kind}_pct": percent(f"{kind}_total", "actual_total")
                for kind in ("estimated", "expected")
            }
        )
    )


def summarize_residuals_by_decile(
    scored: DataFrame, by: Sequence[str] = (), key: str = "id"
) -> DataFrame:
    """Compute the bias (mu) and standard deviation (sigma) of the log residual per estimate decile."""
    return (
        with_deciles(scored, by, key)
        .groupBy(*by, "decile")
        .agg(
            count("*").alias("n"),
            F.min("estimate").alias("min_estimate"),
            F.max("estimate").alias("max_estimate"),
            avg("estimate").alias("mean_estimate"),
            avg("loss").alias("mean_loss"),
            avg(log_residual()).alias("mu"),
            stddev_pop(log_residual()).alias("sigma"),
        )
    )


def summarize_errors_by_category(
    scored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute MAE and bias for every category, including null, of the given columns of ``scored``."""
    errors = scored.withColumns(
        {"residual": residual(), "log_residual": log_residual()}
    )
    category_stats = (
        wide.melt_categories(
            errors, columns, ["residual", "log_residual"], rescan=False
        )
        .groupBy("column_no", "category")
        .agg(
            count("*").alias("n"),
            avg(F.abs("residual")).alias("mae"),
            avg("residual").alias("mean_residual"),
            avg("log_residual").alias("mean_log_residual"),
        )
    )
    return wide.resolve_column_names(category_stats, columns)


def summarize_splits(
    df: DataFrame, value: Column | str = "log_loss", by: Sequence[str] = ()
) -> DataFrame:
    """Compute each split's size, share, mean and sample standard deviation. The distributions should be similar."""
    splits = df.groupBy(*by, "split").agg(
        count("*").alias("n"),
        avg(value).alias("log_mean"),
        stddev_samp(value).alias("log_std"),
    )
    share = percent("n", F.sum("n").over(Window.partitionBy(*by)))
    return splits.select(
        *by, "split", "n", share.alias("share_pct"), "log_mean", "log_std"
    )


def summarize_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the accuracy metrics, absolute error quartiles and claim count per grade."""
    scored = runtime.checkpoint(scored)
    accuracy = scored.agg(
        count("*").alias("n"),
        *[
            METRICS[name](col("loss"), col("estimate")).alias(name)
            for name in ("mae", "rmse", "r2")
        ],
        *[count_if(grade() == name).alias(f"n_{name}") for name in bands.GRADES],
    )
    quartiles = describe(scored, F.abs(residual())).selectExpr(
        "p25 AS error_p25", "p50 AS error_median", "p75 AS error_p75"
    )
    grade_cols = [f"n_{name}" for name in bands.GRADES]
    return with_scalar_columns(accuracy, quartiles).select(
        "n", "mae", "rmse", "r2", *quartiles.columns, *grade_cols
    )
