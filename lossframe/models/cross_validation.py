"""K-fold cross-validation of least-squares regression in two passes over the claims, for any number of folds.

The first pass aggregates one Gram matrix per fold. A training set's Gram matrix is the sum over its folds, so every model
can be fitted from those matrices alone. The second pass scores every claim with every model and computes the errors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    spark_partition_id,
    stddev_samp,
    when,
)

from lossframe import runtime
from lossframe.functions.amounts import to_dollars
from lossframe.functions.metrics import METRICS
from lossframe.kernels import moments
from lossframe.kernels.moments import Moments
from lossframe.models.linear import INTERCEPT, LinearModel
from lossframe.models.training_data import inputs
from lossframe.operators.encoding import Encoder
from lossframe.operators.evaluation import compute_regression_metrics

# Limit on the total size of the per-fold Gram matrices, which are all collected to the driver.
_MAX_ENTRIES = 50_000_000

# A linear combination of features is treated as constant if its variance is below this fraction of the largest.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FoldFits:
    """One least-squares model per fold, each trained on the claims of all other folds."""

    encoder: Encoder
    models: Mapping[int, LinearModel]

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Replace cats and conts with ``pred_logs``, a map from each fold to the prediction of the model that held it out."""
        terms = (INTERCEPT, *self.encoder.features)
        weights = np.array(
            [[model.weights[term] for model in self.models.values()] for term in terms]
        )

        @arrow_udf("array<double>")
        def predict_all_folds(features: pa.Array) -> pa.Array:
            preds = weights[0] + moments.lists_to_matrix(features) @ weights[1:]
            return pa.ListArray.from_arrays(
                np.arange(len(preds) + 1, dtype=np.int32) * preds.shape[1],
                preds.ravel(),
            )

        fold_ids = array(*map(lit, self.models)).cast("array<int>")
        return encoded.withColumn(
            "pred_logs", map_from_arrays(fold_ids, predict_all_folds(inputs()))
        ).drop("cats", "conts")


def fit_folds(encoded: DataFrame, encoder: Encoder, num_folds: int) -> FoldFits:
    """Fit one model of log_loss per fold, given encoded claims with a ``fold`` column from 1 to ``num_folds``.

    No models are fitted if fewer than two folds have claims. If a training set has constant or collinear features,
    the minimum-norm solution is used.
    """
    if num_folds * (len(encoder.features) + 1) ** 2 > _MAX_ENTRIES:
        raise ValueError(
            f"{num_folds} folds of {len(encoder.features)} features are too many to cross-validate."
        )
    num_buckets = math.isqrt(runtime.choose_task_count(encoded.sparkSession))
    aggregated = (
        encoded.select("fold", array_append(inputs(), col("log_loss")).alias("values"))
        .mapInArrow(moments.by_fold, moments.MOMENTS_SCHEMA)
        .withColumn("lane", spark_partition_id() % num_buckets)
        .groupBy("fold", "lane")
        .applyInArrow(moments.merge_fold, moments.MOMENTS_SCHEMA)
        .groupBy("fold")
        .applyInArrow(moments.merge_fold, moments.MOMENTS_SCHEMA)
        .toArrow()
        .sort_by("fold")
    )
    moments_by_fold = dict(
        zip(aggregated["fold"].to_pylist(), moments.unpack_moments(aggregated))
    )
    models = {}
    for fold in moments_by_fold:
        if train_moments := [
            fold_moments
            for other_fold, fold_moments in moments_by_fold.items()
            if other_fold != fold
        ]:
            weights = _solve_least_squares(reduce(Moments.merged, train_moments))
            models[fold] = LinearModel(
                dict(zip((INTERCEPT, *encoder.features), weights, strict=True))
            )
    return FoldFits(encoder, models)


def select_out_of_fold_predictions(predictions: DataFrame) -> DataFrame:
    """Replace ``pred_logs`` with each claim's out-of-fold pred_log and pred."""
    out_of_fold = predictions.withColumn(
        "pred_log", col("pred_logs")[col("fold")]
    ).drop("pred_logs")
    return out_of_fold.withColumn("pred", to_dollars("pred_log"))


def compute_fold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute dollar-scale metrics per fold and split: 'test' is the held-out fold and 'train' is all other folds."""
    exploded = predictions.select(
        "fold", "loss", explode("pred_logs").alias("fit", "pred_log")
    ).select(
        col("fit").alias("fold"),
        when(col("fit") == col("fold"), "test").otherwise("train").alias("split"),
        "loss",
        to_dollars("pred_log").alias("estimate"),
    )
    return compute_regression_metrics(exploded, ["fold", "split"])


def summarize_folds(metrics: DataFrame) -> DataFrame:
    """Return the mean, sample standard deviation, min and max across folds for each split and metric."""
    agg_fns = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    grouped = metrics.unpivot("split", list(METRICS), "metric", "value").groupBy(
        "split", "metric"
    )
    return grouped.agg(
        count("*").alias("n_folds"),
        *[agg_fn("value").alias(name) for name, agg_fn in agg_fns.items()],
    )


def _solve_least_squares(train_moments: Moments) -> list[float]:
    """Return the intercept followed by the weights. The target is the last column of the moments."""
    gram = train_moments.scatter[:-1, :-1]
    cross_products = train_moments.scatter[:-1, -1]
    active = np.flatnonzero((gram.diagonal() > 0) & np.isfinite(gram.diagonal()))
    scale = np.sqrt(gram.diagonal()[active])
    weights = np.zeros(len(gram))
    correlations = gram[np.ix_(active, active)] / np.outer(scale, scale)
    weights[active] = (
        np.linalg.lstsq(
            correlations, cross_products[active] / scale, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / scale
    )
    return [
        float(train_moments.mean[-1] - train_moments.mean[active] @ weights[active]),
        *weights.tolist(),
    ]
