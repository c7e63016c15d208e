"""Score claims with a fitted model. Scoring is a projection, so it needs no shuffle and supports streaming."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame

from lossframe.functions.amounts import to_dollars
from lossframe.operators.encoding import Encoder, Layout


class SeverityModel(Protocol):
    def log_prediction(self, encoder: Layout) -> Column:
        """Return the predicted ln(1 + loss) for claims encoded by ``encoder``."""


def predict(encoded: DataFrame, encoder: Layout, model: SeverityModel) -> DataFrame:
    """Replace cats and conts with pred_log and pred, the prediction in dollars."""
    scored = encoded.withColumn("pred_log", model.log_prediction(encoder)).drop(
        "cats", "conts"
    )
    return scored.withColumn("pred", to_dollars("pred_log"))


def score_claims(
    claims: DataFrame,
    encoder: Encoder,
    model: SeverityModel,
    keep_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Encode, align and score raw claims, returning ``keep_cols``, pred_log and pred."""
    return predict(encoder.encode(claims, keep_cols), encoder, model)
