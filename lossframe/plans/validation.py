"""Model validation jobs, and calibration jobs that correct prediction bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount, log_target
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.models import cross_validation
from lossframe.models.calibration import Calibration, fit_calibration
from lossframe.operators import bootstrap, comparison, evaluation, reports
from lossframe.operators.encoding import fit_label_encoder
from lossframe.operators.joins import lookup_join
from lossframe.operators.sampling import FOLDS, assign_folds
from lossframe.plans import inputs
from lossframe.schema import validate_claims
from lossframe.sources import artifacts
from lossframe.sources.tables import read_losses, read_table
from lossframe.sources.versions import publish


def model_gain_intervals(
    spark: SparkSession,
    data_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals to test whether the candidate significantly beats the baseline."""
    paired = comparison.pair_models(
        inputs.read_test_estimates(spark, data_dir), read_losses(spark, data_dir)
    )
    return bootstrap.compute_gain_intervals(paired, resamples=resamples, seed=seed)


def cross_validate_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each claim's out-of-fold least-squares prediction with its fold's train/test metric gaps.

    Saves the predictions, per-fold metrics, their summary and a report. Returns no rows if there are fewer claims
    than folds.
    """
    return _cross_validate(spark, data_dir, output_dir, folds, seed)["predictions"]


def cross_validation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean and spread across folds of the baseline's train and test MAE, RMSE, R2 and MAPE."""
    return _cross_validate(spark, data_dir, output_dir, folds, seed)["summary"]


def calibrate_open_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit a calibration curve on settled claims and save the expected loss of every open claim."""
    scorer = artifacts.load_scorer(spark, model_dir or data_dir)

    def fit_and_save_calibration(folder: str) -> Calibration:
        settled = inputs.predict_settled_claims(
            read_table(spark, data_dir, "claims"), *scorer
        )
        artifacts.save_calibration(folder, fit_calibration(settled, "estimate"))
        return artifacts.load_calibration(spark, folder)

    def score_open_claims() -> DataFrame:
        claims = read_table(spark, data_dir, "open_claims")
        return runtime.checkpoint(
            inputs.open_predictions(claims, *scorer, ["portfolio_id"]).drop("pred_log")
        )

    with publish(spark, output_dir, "calibrated_predictions") as folder:
        calibration, predictions = runtime.run_concurrently(
            spark, lambda: fit_and_save_calibration(folder), score_open_claims
        )
        return artifacts.write_table(
            calibration.apply(predictions), f"{folder}/predictions"
        )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual holdout losses with the candidate's raw and calibrated estimates, by estimate decile.

    The calibration is fitted on the train split only, so no holdout claims leak into it.
    """
    scored = runtime.checkpoint(
        inputs.read_scored_estimates(spark, data_dir).filter("model_name = 'candidate'")
    )
    calibration = fit_calibration(scored.filter("split = 'train'"), "estimate")
    return evaluation.summarize_totals_by_decile(
        calibration.apply(scored.filter("split = 'test'"), "estimate")
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None, folds: int, seed: int
) -> dict[str, DataFrame]:
    claims = read_table(spark, data_dir, "claims").filter(is_valid_amount("loss"))
    encoder, with_folds = runtime.run_concurrently(
        spark,
        lambda: fit_label_encoder(claims, validate_claims(claims)),
        lambda: assign_folds(claims, folds, seed=seed).filter("fold IS NOT NULL"),
    )
    labelled = runtime.spread(with_folds, "id").withColumn(
        "log_loss", log_target("loss")
    )
    encoded = runtime.checkpoint(
        encoder.encode(labelled, ["id", "fold", "loss", "log_loss"])
    )
    fold_models = cross_validation.fit_folds(encoded, encoder, folds)
    predictions = runtime.checkpoint(fold_models.predict(encoded.drop("log_loss")))

    with publish(spark, output_dir, "cross_validation") as folder:
        metrics = artifacts.write_table(
            cross_validation.compute_fold_metrics(predictions), f"{folder}/metrics"
        )
        metric_gaps = comparison.check_overfitting(metrics, ["fold"]).select(
            "fold", "mae_diff", "r2_diff"
        )
        outputs = artifacts.write_tables(
            folder,
            predictions=lookup_join(
                cross_validation.select_out_of_fold_predictions(predictions),
                metric_gaps,
                ["fold"],
            ),
            summary=cross_validation.summarize_folds(metrics),
        )
        report = reports.build_cross_validation_report(
            seed, metrics, outputs["summary"]
        )
        artifacts.write_report(report, f"{folder}/report.json")
    return outputs
