"""Compute each portfolio's aggregate loss distribution deterministically, by numerical convolution.

:mod:`lossframe.operators.simulation` with independent errors converges to this result as the trial count grows. Claims
are first binned into narrow classes by predicted size, the only step that scales with the number of claims. The class
distributions are then convolved in two stages, in batches of a few dozen and then per portfolio, on a grid with a
spacing of 1/32 of a standard deviation.

For ``sigma`` up to 1.5, Value at Risk and tail Value at Risk from 75% to 99.9% are accurate to within 0.02 standard
deviations of the total loss. A 10,000-trial simulation has twice that error at 99%, and far more for small portfolios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    lit,
    log,
    raise_error,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.functions.amounts import finite_or_null
from lossframe.kernels import grids
from lossframe.operators.risk import CONFIDENCE_LEVELS
from lossframe.operators.simulation import ErrorModel

MAX_SIGMA = 2.0
_MAX_CENTER = 300

# Bin width used to group claims into classes, applied to both log size and error sigma.
_CLASS_WIDTH = 0.02
_CLASSES_PER_PART = 32
_MIN_CLASSES_PER_TASK = 50


def build_size_classes(
    claims: DataFrame, error_model: ErrorModel, by: Sequence[str] = ()
) -> DataFrame:
    """Return the claim count ``n`` per portfolio and class, with a ``center`` and ``sigma`` matching its mean loss."""
    pred_log = coalesce(
        finite_or_null("pred_log"),
        raise_error("A claim needs a finite pred_log to have a distribution."),
    )
    center, sigma = col("center"), col("sigma")
    bin_start = col("size_class") * _CLASS_WIDTH
    center_offset = (
        log(avg(exp(center - bin_start + sigma * sigma / 2)))
        - avg(sigma) * avg(sigma) / 2
    )
    return (
        claims.select(
            *by,
            (pred_log + error_model.mu).alias("center"),
            lit(error_model.sigma).cast("double").alias("sigma"),
        )
        .withColumns(
            {
                "size_class": floor(center / _CLASS_WIDTH),
                "spread_class": floor(sigma / _CLASS_WIDTH),
            }
        )
        .groupBy(*by, "size_class", "spread_class")
        .agg(
            count("*").alias("n"),
            (bin_start + center_offset).alias("center"),
            avg(sigma).alias("sigma"),
        )
    )


def compute_loss_distribution(
    claims: DataFrame, error_model: ErrorModel, by: Sequence[str] = ()
) -> DataFrame:
    """Return each portfolio's total loss distribution as contiguous cells, each uniform from ``low`` to ``high``.

    ``below`` and ``up_to`` are the cumulative probabilities at the cell's lower and upper bounds. An evenly spaced
    grid cannot represent the tail for a ``sigma`` above ``MAX_SIGMA``, or losses whose squares overflow. A portfolio
    containing such a claim gets a single cell of nulls.
    """
    classes = runtime.checkpoint(build_size_classes(claims, error_model, by))
    n_partitions = runtime.choose_task_count(
        claims.sparkSession,
        runtime.get_checkpoint_size(classes).rows / _MIN_CLASSES_PER_TASK,
    )
    portfolio_window = Window.partitionBy("group")
    row_number = F.row_number().over(
        portfolio_window.orderBy("size_class", "spread_class")
    )
    fits_grid = bool_and(
        (col("sigma") <= MAX_SIGMA) & (col("center") <= _MAX_CENTER)
    ).over(portfolio_window)
    keyed_df = classes.withColumn(
        "group", struct(*by, lit(0).alias("_book"))
    ).withColumn("fits", fits_grid)

    def schema_with_group(ddl: str) -> StructType:
        return StructType([keyed_df.schema["group"], *StructType.fromDDL(ddl)])

    # Captured in the closure, so each task populates its own copy of the cache.
    shape_cache = {}
    return (
        keyed_df.filter("fits")
        .withColumn("part", ceil(row_number / _CLASSES_PER_PART))
        .repartition(n_partitions, "group", "part")
        .groupBy("group", "part")
        .applyInArrow(
            lambda table: grids.convolve_classes(table, shape_cache),
            schema_with_group(grids.GRID_SCHEMA),
        )
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(grids.convolve_to_cells, schema_with_group(grids.CELLS_SCHEMA))
        .unionByName(
            keyed_df.filter("NOT fits").select("group").distinct(),
            allowMissingColumns=True,
        )
        .select("group.*", "low", "high", "below", "up_to")
        .drop("_book")
    )


def compute_distribution_risk(
    cells: DataFrame,
    by: Sequence[str] = (),
    levels: Sequence[float] = CONFIDENCE_LEVELS,
) -> DataFrame:
    """Return mean_total, value_at_risk and tail_var (the mean total beyond VaR) per portfolio and confidence level."""
    if not all(0 < level < 100 for level in levels):
        raise ValueError(f"Confidence levels must lie between 0 and 100: {levels}.")
    low, high, cdf_low, cdf_high = map(col, ("low", "high", "below", "up_to"))

    def risk_measures(level: float) -> Column:
        tail_start_cdf = greatest(cdf_low, lit(level / 100))
        tail_start = low + (high - low) * try_divide(
            tail_start_cdf - cdf_low, cdf_high - cdf_low
        )
        in_tail = cdf_high > tail_start_cdf
        return struct(
            lit(level).alias("confidence"),
            F.sum((cdf_high - cdf_low) * (low + high) / 2).alias("mean_total"),
            F.min(when(in_tail, tail_start)).alias("value_at_risk"),
            (
                F.sum(
                    when(in_tail, (cdf_high - tail_start_cdf) * (tail_start + high) / 2)
                )
                / (1 - level / 100)
            ).alias("tail_var"),
        )

    measures_df = cells.groupBy(*by).agg(
        array(*map(risk_measures, levels)).alias("measures"), count("*").alias("cells")
    )
    return measures_df.filter("cells > 0").select(*by, inline("measures"))
