"""Least-squares regression on the log-transformed loss."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    expr,
    lit,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from lossframe import runtime
from lossframe.functions import sql_text as sql
from lossframe.kernels import moments
from lossframe.models.training_data import assemble_vectors
from lossframe.operators.encoding import MAX_FEATURES, Layout
from lossframe.operators.one_hot import OneHotEncoding

INTERCEPT = "intercept"

# L2 penalty too small to affect the fit; it keeps the normal equations solvable with constant or collinear features.
_RIDGE = 1e-11
_MAX_COEFFICIENTS = 10_000_000
_MAX_ITERATIONS = 5_000
_TERMS_PER_SUM = 16


@dataclass(frozen=True)
class LinearModel:
    """Linear model weights keyed by term (a feature name or 'intercept'). Missing weights default to 0."""

    weights: Mapping[str, float]

    @classmethod
    def from_table(cls, weights: DataFrame) -> LinearModel:
        return cls(
            dict(
                runtime.collect_bounded(
                    weights.select("term", "weight"), MAX_FEATURES + 1, "weights"
                )
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return runtime.create_local_df(
            spark, self.weights.items(), "term string, weight double"
        )

    def log_prediction(self, encoder: Layout) -> Column:
        # This lambda never runs. It keeps the sum out of whole-stage codegen, whose single method is too large to JIT-compile.
        terms = [
            f"aggregate(slice(conts, 1, 0), {sql.double(self.weights.get(INTERCEPT, 0.0))}, (start, x) -> start)"
        ]
        for column, names in (
            ("cats", encoder.categorical),
            ("conts", encoder.numeric),
        ):
            terms += [
                f"get({column}, {i}) * {sql.double(self.weights.get(name, 0.0))}"
                for i, name in enumerate(names)
            ]
        # An explicit sum is compiled, whereas a lambda is interpreted. The parentheses keep the expression tree shallow.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + _TERMS_PER_SUM])})"
                for i in range(0, len(terms), _TERMS_PER_SUM)
            ]
        return expr(terms[0])


def fit_linear(train: DataFrame, encoder: Layout) -> LinearModel:
    """Fit a linear model of log_loss, with an intercept, on encoded claims.

    The normal equations are built in a single pass. Falls back to MLlib only if they overflow or the input is empty.
    """
    num_buckets = math.isqrt(runtime.choose_task_count(train.sparkSession))
    aggregated = (
        train.select("cats", "conts", "log_loss")
        .mapInArrow(moments.of_claims, moments.MOMENTS_SCHEMA)
        .withColumn("lane", spark_partition_id() % num_buckets)
        .groupBy("fold", "lane")
        .applyInArrow(moments.merge_fold, moments.MOMENTS_SCHEMA)
        .groupBy("fold")
        .applyInArrow(moments.merge_fold, moments.MOMENTS_SCHEMA)
    )
    train_moments = next(moments.unpack_moments(aggregated.toArrow()), None)
    if train_moments and np.isfinite(train_moments.scatter).all():
        coefficients = _solve_normal_equations(train_moments)
    else:
        coefficients = _fit_mllib_regression(
            assemble_vectors(train, encoder), len(encoder.features)
        )
    return LinearModel(
        dict(zip((INTERCEPT, *encoder.features), coefficients, strict=True))
    )


def fit_one_hot_linear(train: DataFrame, encoding: OneHotEncoding) -> DataFrame:
    """Fit a linear model of log_loss on one-hot indicators and numeric features.

    Returns column_name, category (null except for indicators) and coefficient. ``train`` must have been encoded by
    ``encoding.encoder``.
    """
    spark = train.sparkSession
    numeric_cols = encoding.encoder.numeric
    width = encoding.count + len(numeric_cols)
    if width > _MAX_COEFFICIENTS:
        raise ValueError(
            f"{width} indicators are too many for one model; leave out the columns that identify claims."
        )
    intercept, *weights = _fit_mllib_regression(
        _build_sparse_vectors(train, encoding, width), width
    )

    indicator_rows = enumerate(weights[: encoding.count])
    numeric_rows = zip(
        (INTERCEPT, *numeric_cols), (intercept, *weights[encoding.count :])
    )
    indicator_coefs = runtime.create_local_df(
        spark, indicator_rows, "indicator_no int, coefficient double"
    )
    numeric_coefs = runtime.create_local_df(
        spark, numeric_rows, "column_name string, coefficient double"
    )
    category_coefs = (
        encoding.table().join(indicator_coefs, "indicator_no").drop("indicator_no")
    )
    return category_coefs.unionByName(numeric_coefs, allowMissingColumns=True)


def _solve_normal_equations(train_moments: moments.Moments) -> list[float]:
    """Return the intercept followed by the weights (0 for constant features). The target is the last column."""
    gram = train_moments.scatter[:-1, :-1]
    cross_products = train_moments.scatter[:-1, -1]
    active = np.flatnonzero(gram.diagonal())
    weights = np.zeros(len(gram))
    if target_std := math.sqrt(train_moments.scatter[-1, -1] / train_moments.n):
        scale = np.sqrt(gram.diagonal()[active])
        correlations = (
            gram[np.ix_(active, active)] / np.outer(scale, scale)
            + np.eye(len(active)) * _RIDGE / target_std
        )
        weights[active] = (
            np.linalg.solve(correlations, cross_products[active] / scale) / scale
        )
    return [
        float(train_moments.mean[-1] - train_moments.mean[:-1] @ weights),
        *weights.tolist(),
    ]


def _fit_mllib_regression(vectors: DataFrame, width: int) -> list[float]:
    """Fit with MLlib and return the intercept followed by the weights, or all zeros if the input is empty.

    MLlib uses a direct solver for up to 4,096 features and an iterative one above that. Raises ``RuntimeError`` if
    the fit does not converge.
    """
    if vectors.select("label").isEmpty():
        return [0.0] * (width + 1)
    model = LinearRegression(
        regParam=_RIDGE, maxIter=_MAX_ITERATIONS, tol=1e-12, aggregationDepth=4
    ).fit(vectors)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"Least squares on {width} columns has not converged in {_MAX_ITERATIONS} iterations."
        )
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _build_sparse_vectors(
    train: DataFrame, encoding: OneHotEncoding, width: int
) -> DataFrame:
    """Build sparse feature vectors and labels.

    No SQL function creates a sparse vector, so the underlying struct is written to Parquet and read back as ``VectorUDT``.
    """
    spark = train.sparkSession
    numeric_indices = expr(
        sql.array_literal(map(str, range(encoding.count, width)), "INT")
    )
    vector_struct = struct(
        lit(0).cast("byte").alias("type"),
        lit(width).alias("size"),
        concat("hot", numeric_indices).alias("indices"),
        concat(array_repeat(lit(1.0), size("hot")), "conts").alias("values"),
    )
    path = runtime.new_temp_path(spark, "sparse-vectors")
    with_indices = train.withColumn("hot", encoding.hot())
    with_indices.select(
        vector_struct.alias("features"), col("log_loss").alias("label")
    ).write.parquet(path)
    return spark.read.schema(
        StructType().add("features", VectorUDT()).add("label", "double")
    ).parquet(path)
