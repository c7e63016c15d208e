"""Prediction intervals whose width adapts to each claim.

One linear model predicts the log-transformed loss and a second predicts its absolute residual. A held-out calibration
set then gives the requested percentiles of the normalized residuals (split conformal prediction; Lei et al., 2018).
Coverage holds even when the residuals are not normally distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit

from lossframe import runtime
from lossframe.functions.amounts import to_dollars
from lossframe.functions.keyed import DEFAULT_SEED, keyed_uniform
from lossframe.functions.statistics import percentile_name
from lossframe.models.linear import LinearModel, fit_linear
from lossframe.operators.encoding import Encoder
from lossframe.operators.quantiles import describe
from lossframe.operators.risk import INTERVAL_PERCENTILES

_CALIBRATION_SHARE = 0.25
# Lower bound on a claim's predicted spread, as a fraction of the mean absolute error.
_MIN_SPREAD_SHARE = 0.25
# Upper bound on the log-transformed loss, so that converting it to dollars cannot overflow.
_MAX_LOG_LOSS = 700.0


@dataclass(frozen=True)
class IntervalModel:
    encoder: Encoder
    center: LinearModel
    spread: LinearModel
    min_spread: float
    multiples: tuple[float, float] = (0.0, 0.0)

    def with_intervals(self, encoded: DataFrame) -> DataFrame:
        """Replace cats and conts with ci_low and ci_high in dollars."""

        def compute_bound(multiplier: float) -> Column:
            log_loss = col("_center") + multiplier * col("_spread")
            return to_dollars(least(greatest(log_loss, lit(0.0)), lit(_MAX_LOG_LOSS)))

        low, high = map(compute_bound, self.multiples)
        return (
            self._locate(encoded)
            .withColumns({"ci_low": low, "ci_high": high})
            .drop("_center", "_spread")
        )

    def calibrated(
        self, holdout: DataFrame, percentiles: Sequence[float]
    ) -> IntervalModel:
        residuals = runtime.checkpoint(
            self._locate(holdout).selectExpr("(log_loss - _center) / _spread AS error")
        )
        stats = describe(residuals, "error", percentiles=percentiles).first()
        return replace(
            self,
            multiples=tuple(stats[percentile_name(pct)] or 0.0 for pct in percentiles),
        )

    def _locate(self, encoded: DataFrame) -> DataFrame:
        spread = greatest(
            self.spread.log_prediction(self.encoder), lit(self.min_spread)
        )
        columns = {
            "_center": self.center.log_prediction(self.encoder),
            "_spread": spread,
        }
        return encoded.withColumns(columns).drop("cats", "conts")


def fit_intervals(
    train: DataFrame,
    encoder: Encoder,
    percentiles: Sequence[float] = INTERVAL_PERCENTILES,
    key: str = "id",
    seed: int = DEFAULT_SEED,
) -> IntervalModel:
    """Fit a model of two conditional percentiles of log_loss on encoded claims."""
    is_holdout = keyed_uniform("calibration", seed, key) < _CALIBRATION_SHARE
    train_split = train.filter(~is_holdout)
    center = fit_linear(train_split, encoder)
    abs_residuals = train_split.withColumn(
        "log_loss", F.abs(col("log_loss") - center.log_prediction(encoder))
    )
    spread, mean_abs_error = runtime.run_concurrently(
        train.sparkSession,
        lambda: fit_linear(abs_residuals, encoder),
        lambda: abs_residuals.agg(avg("log_loss")).first()[0],
    )
    model = IntervalModel(
        encoder, center, spread, min_spread=_MIN_SPREAD_SHARE * (mean_abs_error or 1.0)
    )
    return model.calibrated(train.filter(is_holdout), percentiles)
