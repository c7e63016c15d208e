"""Scoring of streaming requests. Every function also works on a batch DataFrame of requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_date,
    when,
)

from lossframe.functions.bands import severity
from lossframe.models.scoring import SeverityModel, score_claims
from lossframe.operators.encoding import Encoder, unpack_features
from lossframe.streaming.exactly_once import deduplicate_stream
from lossframe.streaming.payloads import with_features


def score_requests(
    requests: DataFrame,
    encoder: Encoder,
    model: SeverityModel,
    passthrough_columns: Sequence[str] = ("id",),
) -> DataFrame:
    """Deduplicate requests by request_id and score them.

    Each row has request_id, ``passthrough_columns``, valid, pred_log and pred, plus the payload if it is invalid.
    A payload is valid if it is a single well-formed JSON object. A field that is missing, null or of the wrong JSON
    type is encoded as 0.
    """
    columns = ["request_id", *passthrough_columns]
    deduped_df = deduplicate_stream(
        requests.select(*columns, "payload"), ["request_id"]
    )
    parsed_df = with_features(deduped_df, encoder.categorical, encoder.numeric)
    claims_df = parsed_df.select(
        *columns,
        isnotnull("features").alias("valid"),
        when(isnull("features"), col("payload")).alias("payload"),
        "features.*",
    )
    output_columns = [*columns, "valid", "payload"]
    scored_df = score_claims(
        unpack_features(claims_df, encoder),
        replace(encoder, missing=None),
        model,
        output_columns,
    )
    return scored_df.withColumns(
        {name: when(col("valid"), col(name)) for name in ("pred_log", "pred")}
    )


def current_reserves(scored_df: DataFrame) -> DataFrame:
    """Return the prediction from the latest valid request and the number of valid requests for each claim.

    Requests are ordered by submitted_at and then request_id, so the result does not depend on arrival order.
    """
    sort_key = struct("submitted_at", "request_id")
    latest = max_by(
        struct("request_id", "portfolio_id", col("pred").alias("reserve")), sort_key
    )
    per_claim_df = (
        scored_df.filter("valid")
        .groupBy("id")
        .agg(latest.alias("latest"), count("*").alias("n_requests"))
    )
    return per_claim_df.select("id", "latest.*", "n_requests")


def daily_routing(df: DataFrame) -> DataFrame:
    """Count valid scored requests and sum their predicted dollar amounts by submission date and severity."""
    keys = to_date("submitted_at").alias("submitted_on"), severity(col("pred")).alias(
        "severity"
    )
    return (
        df.filter("valid")
        .groupBy(*keys)
        .agg(count("*").alias("n_requests"), F.sum("pred").alias("total_pred"))
    )
