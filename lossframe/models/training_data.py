"""Prepare encoded claims as MLlib training data."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, count, lit, transform

from lossframe.functions.amounts import finite_or_null
from lossframe.operators.encoding import Layout

# A single task is fastest up to _MIN_TASK_ROWS rows; above _MAX_TASK_ROWS a partition is too large to cache.
_MIN_TASK_ROWS = 1_250
_MAX_TASK_ROWS = 1_000_000


class LabelStats(NamedTuple):
    """Row count, mean and maximum absolute value of log_loss."""

    n: int
    mean: float | None
    largest: float | None

    @classmethod
    def of(cls, train: DataFrame) -> LabelStats:
        return cls(
            *train.agg(count("*"), avg("log_loss"), F.max(F.abs("log_loss"))).first()
        )


def fill_missing_numeric(encoded: DataFrame) -> DataFrame:
    """Replace null and non-finite numeric features with 0, consistent with scoring."""
    return encoded.withColumn(
        "conts",
        transform("conts", lambda value: coalesce(finite_or_null(value), lit(0.0))),
    )


def inputs() -> Column:
    """Return all features as one array: category codes, treated as ordinal values, followed by the numeric features."""
    return concat(col("cats").cast("array<double>"), "conts")


def assemble_vectors(encoded: DataFrame, encoder: Layout) -> DataFrame:
    """Return the ``features`` vector and ``label`` columns that MLlib expects."""
    metadata = {"ml_attr": {"num_attrs": len(encoder.features)}}
    return encoded.select(
        array_to_vector(inputs()).alias("features", metadata=metadata),
        col("log_loss").alias("label"),
    )


def choose_num_partitions(n_rows: int) -> int:
    """Return the partition count for tree training. Count and size grow together and depend only on the row count."""
    return max(
        math.ceil(math.sqrt(n_rows / _MIN_TASK_ROWS)),
        math.ceil(n_rows / _MAX_TASK_ROWS),
        1,
    )
