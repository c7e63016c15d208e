"""Batch inference jobs for the deployed models. Pass ``model_dir`` to use other saved models instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount, to_dollars
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.models import explanations, trees
from lossframe.models.scoring import score_claims
from lossframe.operators import evaluation, sampling, triage
from lossframe.plans import inputs
from lossframe.sources import artifacts, csv_files
from lossframe.sources.tables import parse_csv_claims, read_losses, read_table
from lossframe.sources.versions import VersionStore, resolve_output_root, publish

REVIEW_SIZE = 1_000

# Columns passed through from the CSV input to the predictions, with the type to use if a column is missing.
_PASSTHROUGH_COLUMNS = {"portfolio_id": "bigint", "note": "string"}


def score_open_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict and save the loss in dollars for every open claim, replacing earlier predictions."""
    with publish(spark, output_dir, "open_predictions") as version_dir:
        return artifacts.write_table(
            _load_and_predict_open_claims(spark, data_dir, model_dir),
            f"{version_dir}/predictions",
        )


def score_from_csv(
    spark: SparkSession,
    csv_path: str,
    model_dir: str,
    output_dir: str | None = None,
    set_aside: bool = False,
) -> DataFrame:
    """Score the open claims in a CSV file or directory (with headers) and save the predictions with their notes.

    The claims are persisted as the typed table ``parsed_claims``. A rerun reparses them only if a file has changed, and
    rescores them only if the claims or the model have changed. With ``set_aside``, malformed records are quarantined
    instead of failing the job; ``rejected_csv_records`` lists them.
    """
    parsed = parse_csv_claims(
        spark, csv_path, output_dir and f"{output_dir}/parsed_claims", set_aside
    )

    def write_predictions(version_dir: str) -> None:
        claims = csv_files.read_parsed(spark, parsed)
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in _PASSTHROUGH_COLUMNS.items()
            if name not in claims.columns
        }
        scorer = artifacts.load_scorer(spark, model_dir)
        inputs.open_predictions(
            claims.withColumns(missing_columns), *scorer, _PASSTHROUGH_COLUMNS
        ).write.parquet(f"{version_dir}/predictions")

    cache_key = parsed.token, artifacts.scorer_fingerprint(spark, model_dir)
    version = VersionStore(
        spark, resolve_output_root(spark, output_dir, "open_predictions")
    ).made_from(cache_key, write_predictions)
    return spark.read.parquet(f"{version.path}/predictions")


def score_with_both_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the linear and tree model predictions side by side for every open claim."""
    model_path = model_dir or data_dir
    (encoder, boosted), linear = runtime.run_concurrently(
        spark,
        lambda: artifacts.load_scorer(spark, model_path),
        lambda: artifacts.load_linear(spark, model_path),
    )
    encoded = encoder.encode(runtime.spread(read_table(spark, data_dir, "open_claims")))
    log_predictions = encoded.select(
        "id",
        linear.log_prediction(encoder).alias("linear_log"),
        boosted.log_prediction(encoder).alias("boosted_log"),
    )
    return inputs.deduplicate_claims(log_predictions).select(
        "id",
        "linear_log",
        to_dollars("linear_log").alias("linear_pred"),
        "boosted_log",
        to_dollars("boosted_log").alias("boosted_pred"),
    )


def explain_open_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the five largest feature contributions to each open claim's prediction, relative to settled claims."""
    encoder, model = artifacts.load_scorer(spark, model_dir or data_dir)
    settled_claims = encoder.encode(
        runtime.spread(read_table(spark, data_dir, "claims"), "id")
    )
    open_claims = encoder.encode(
        runtime.spread(read_table(spark, data_dir, "open_claims"))
    )
    explained = explanations.explain(
        open_claims, settled_claims, encoder, model
    ).dropDuplicates(["id"])
    return explained.select("id", inline("reasons"), "base_log", "pred_log")


def audit_deployed_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all settled claims with the tree model, and report its accuracy and error distribution."""
    scorer = artifacts.load_scorer(spark, model_dir or data_dir)
    scored = inputs.predict_settled_claims(
        read_table(spark, data_dir, "claims"), *scorer
    )
    return evaluation.summarize_accuracy(scored.select("loss", "estimate"))


def spot_check_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Score a small random sample of settled claims and grade each prediction, as a sanity check of the model."""
    # Sample the ids first so that the feature scan can skip row groups that contain none of them.
    sample = sampling.sample_claims(
        read_losses(spark, data_dir).filter(is_valid_amount("loss")), n
    )
    ids = [row.id for row in runtime.collect_bounded(sample, n, "sampled claims")]
    sampled_claims = read_table(spark, data_dir, "claims").filter(col("id").isin(ids))
    scored = score_claims(
        sampled_claims,
        *artifacts.load_scorer(spark, model_dir or data_dir),
        ["id", "loss"],
    )
    errors = evaluation.with_prediction_errors(
        scored.select("id", "loss", col("pred").alias("estimate"))
    )
    return evaluation.grade_predictions(errors)


def review_sample(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    sample_size: int = REVIEW_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample open claims for manual review, favoring large ones, with weights to extrapolate findings to the book."""
    predictions = _load_and_predict_open_claims(spark, data_dir, model_dir).drop(
        "pred_log"
    )
    return sampling.priority_sample(predictions, "pred", sample_size, seed=seed)


def review_estimates(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    sample_size: int = REVIEW_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate claim count, payout and suspect payout per severity class from the review sample, with sampling errors.

    Run this before a review to see how precise the estimates from a sample of this size will be.
    """
    predictions = _load_and_predict_open_claims(
        spark, data_dir, model_dir, "fraud_probability"
    )
    sample = triage.route_claims(
        sampling.priority_sample(predictions, "pred", sample_size, seed=seed)
    )
    suspect_payout = when(triage.is_likely_fraud(), col("pred")).otherwise(0.0)
    metrics = {
        "n_claims": lit(1),
        "payout": col("pred"),
        "suspect_payout": suspect_payout,
    }
    return sampling.estimate_totals(sample, metrics, ["severity"])


def deployed_feature_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the tree model's features by mean gain per split, and save the ranking as CSV."""
    importance = trees.compute_feature_importance(
        read_table(spark, data_dir, "model_trees"),
        read_table(spark, data_dir, "model_features"),
    )
    ranked = runtime.checkpoint(trees.rank_features(importance))
    with publish(spark, output_dir, "feature_ranking") as version_dir:
        artifacts.write_importance(ranked, f"{version_dir}/importance")
    return ranked.withColumn("top_ten", col("place") <= trees.TOP_FEATURES)


def route_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign every open claim an adjuster grade and a queue based on its predicted loss."""
    return triage.route_claims(
        _load_and_predict_open_claims(spark, data_dir, model_dir, "portfolio_id").drop(
            "pred_log"
        )
    )


def fraud_referrals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return open claims that are both high-cost and likely fraudulent. The fraud filter is applied before scoring."""
    suspect_claims = read_table(spark, data_dir, "open_claims").filter(
        triage.is_likely_fraud()
    )
    scorer = artifacts.load_scorer(spark, model_dir or data_dir)
    predictions = inputs.open_predictions(
        suspect_claims, *scorer, ["portfolio_id", "fraud_probability"]
    )
    return triage.filter_fraud_referrals(predictions).select(
        "id", "portfolio_id", "pred", "fraud_probability"
    )


def weekly_work_queue(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank each week's open claims by predicted loss so that the largest are handled first."""
    return triage.build_weekly_work_queue(
        _load_and_predict_open_claims(spark, data_dir, model_dir, "reported_at")
    )


def monthly_cashflow(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate expected payouts on open claims by the month in which they were reported."""
    return triage.compute_monthly_cashflow(
        _load_and_predict_open_claims(spark, data_dir, model_dir, "reported_at")
    )


def _load_and_predict_open_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None, *keep: str
) -> DataFrame:
    scorer, claims = runtime.run_concurrently(
        spark,
        lambda: artifacts.load_scorer(spark, model_dir or data_dir),
        lambda: read_table(spark, data_dir, "open_claims"),
    )
    return inputs.open_predictions(claims, *scorer, keep)
