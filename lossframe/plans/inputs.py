"""Input table readers and transformations shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount, to_dollars
from lossframe.models.scoring import SeverityModel, score_claims
from lossframe.operators.encoding import Encoder
from lossframe.operators.evaluation import attach_actuals
from lossframe.sources.tables import read_losses, read_table


def read_test_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_estimates").filter("split = 'test'")


def read_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id, model_name, split, estimate and loss for all recorded estimates that can be evaluated."""
    estimates = read_table(spark, data_dir, "claim_estimates").select(
        "id", "model_name", "split", "estimate"
    )
    return attach_actuals(estimates, read_losses(spark, data_dir))


def read_scored_test_estimates(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return id, model_name, ``extra_cols``, estimate and loss for each model's test claims."""
    estimates = read_test_estimates(spark, data_dir).select(
        "id", "model_name", *extra_cols, "estimate"
    )
    return attach_actuals(estimates, read_losses(spark, data_dir))


def get_candidate_estimates(estimates: DataFrame) -> DataFrame:
    """Return the candidate model's valid estimate for each claim, already partitioned for a join on id."""
    candidate_estimates = estimates.filter(
        (col("model_name") == "candidate") & is_valid_amount("estimate")
    )
    return deduplicate_claims(candidate_estimates.select("id", "estimate"))


def read_candidate_test_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id, estimate, loss and pred_log for the candidate model's test claims."""
    losses = read_losses(spark, data_dir).filter(is_valid_amount("loss"))
    test_claims = get_candidate_estimates(read_test_estimates(spark, data_dir)).join(
        losses, "id"
    )
    return runtime.checkpoint(test_claims.withColumn("pred_log", log1p("estimate")))


def predict_settled_claims(
    claims: DataFrame, encoder: Encoder, model: SeverityModel
) -> DataFrame:
    """Score the claims that have a valid loss, returning id, loss, pred_log and estimate."""
    valid_claims = runtime.spread(claims.filter(is_valid_amount("loss")), "id")
    return score_claims(valid_claims, encoder, model, ["id", "loss"]).withColumnRenamed(
        "pred", "estimate"
    )


def open_predictions(
    claims: DataFrame, encoder: Encoder, model: SeverityModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Score open claims, returning id, ``keep``, pred_log and pred for each distinct claim.

    Deduplication runs after scoring, when rows have only a few columns instead of the full feature set.
    """
    predictions = score_claims(
        runtime.spread(claims), encoder, model, ["id", *keep]
    ).drop("pred")
    return deduplicate_claims(predictions).withColumn("pred", to_dollars("pred_log"))


def deduplicate_claims(df: DataFrame) -> DataFrame:
    """Deduplicate by id, assuming rows with the same id are identical.

    Uses map-side partial aggregation and shuffles on id alone.
    """
    return df.groupBy("id").agg(
        *[F.max(name).alias(name) for name in df.columns if name != "id"]
    )
