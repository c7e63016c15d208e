"""The four pipeline stages from raw claims to reserves. Each stage writes all its outputs to one new directory."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from lossframe import runtime
from lossframe.functions.amounts import is_valid_amount, log_target, to_dollars
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.models import trees
from lossframe.models.boosting import BoostingSettings, fit_boosted
from lossframe.models.linear import fit_linear
from lossframe.models.scoring import predict
from lossframe.models.training_data import fill_missing_numeric
from lossframe.operators import comparison, evaluation, reports, risk, simulation
from lossframe.operators.encoding import fit_label_encoder
from lossframe.operators.joins import with_scalar_columns
from lossframe.operators.sampling import (
    PORTFOLIO_SIZE,
    TEST_SIZE,
    sample_claims,
    train_test_split,
)
from lossframe.operators.simulation import TRIALS, ErrorModel
from lossframe.schema import validate_claims
from lossframe.sources import artifacts


def label_and_split(
    claims: DataFrame, test_size: float = TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Filter to claims with a valid loss and add the ``log_loss`` and ``split`` columns."""
    valid_claims = claims.filter(is_valid_amount("loss")).withColumn(
        "log_loss", log_target("loss")
    )
    return train_test_split(valid_claims, test_size=test_size, seed=seed)


def prepare(
    claims: DataFrame,
    folder: str,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write the encoded splits, the encoders, the claims with an invalid loss (``set_aside``) and report.json."""
    spark = claims.sparkSession
    spec = validate_claims(claims)
    encoder, labelled, _ = runtime.run_concurrently(
        spark,
        lambda: fit_label_encoder(claims.filter(is_valid_amount("loss")), spec),
        lambda: label_and_split(claims, test_size, seed),
        lambda: artifacts.write_table(
            _get_invalid_loss_claims(claims), f"{folder}/set_aside"
        ),
    )
    passthrough_cols = ["id", "split", "loss", "log_loss"]
    encoded = encoder.encode(
        runtime.spread(labelled, "id"), passthrough_cols, keep_missing_numbers=True
    )
    runtime.run_concurrently(
        spark,
        lambda: artifacts.write_splits(encoded, f"{folder}/splits"),
        lambda: artifacts.save_models(folder, encoder),
        lambda: artifacts.write_report(
            reports.build_preprocessing_report(labelled, spec), f"{folder}/report.json"
        ),
    )


def fit_baseline(spark: SparkSession, prepared_dir: str, folder: str) -> None:
    """Fit the linear model and write it with its encoders, predictions, metrics, large errors and report.json."""
    encoder = artifacts.load_encoder(spark, prepared_dir)
    claims = _read_model_inputs(spark, prepared_dir)
    model = fit_linear(claims.filter("split = 'train'"), encoder)
    scored, _ = runtime.run_concurrently(
        spark,
        lambda: _write_predictions(predict(claims, encoder, model), folder),
        lambda: artifacts.save_models(folder, encoder, linear=model),
    )

    test_df = scored.filter("split = 'test'")
    outputs = artifacts.write_tables(
        folder,
        metrics=evaluation.compute_regression_metrics(scored, ["split"]),
        residuals=evaluation.describe_residuals(test_df.select("loss", "estimate")),
        large_errors=evaluation.filter_large_errors(test_df),
    )
    report = reports.build_baseline_report(
        outputs["metrics"],
        outputs["residuals"],
        evaluation.compute_large_error_rate(test_df),
    )
    artifacts.write_report(report, f"{folder}/report.json")


def fit_candidate(
    spark: SparkSession,
    prepared_dir: str,
    baseline_dir: str,
    folder: str,
    settings: BoostingSettings,
) -> None:
    """Fit the boosted trees and write them with predictions, metrics, comparison, feature importance and report.json.

    The encoders and the linear model are saved alongside them, so the output directory can be deployed as is.
    """
    encoder = artifacts.load_encoder(spark, prepared_dir)
    claims = _read_model_inputs(spark, prepared_dir)
    linear = artifacts.load_linear(spark, baseline_dir)
    nodes = fit_boosted(claims.filter("split = 'train'"), encoder, settings)
    # Score the baseline in the same pass to avoid a join with its predictions.
    with_baseline = claims.withColumn(
        "baseline", to_dollars(linear.log_prediction(encoder))
    )
    importance = trees.compute_feature_importance(nodes, encoder.feature_table())
    scored, *_ = runtime.run_concurrently(
        spark,
        lambda: _write_predictions(
            predict(with_baseline, encoder, trees.TreeModel.from_table(nodes)), folder
        ),
        lambda: artifacts.save_models(folder, encoder, linear, nodes),
        lambda: artifacts.write_importance(importance, f"{folder}/importance"),
    )

    paired = scored.filter("split = 'test'").withColumnRenamed("estimate", "candidate")
    outputs = artifacts.write_tables(
        folder,
        metrics=evaluation.compute_regression_metrics(scored, ["split"]),
        comparison=comparison.estimate_annual_impact(comparison.compare_models(paired)),
    )
    report = reports.build_candidate_report(
        asdict(settings),
        outputs["metrics"],
        artifacts.read_report(spark, f"{baseline_dir}/report.json"),
        outputs["comparison"],
        comparison.compute_large_error_reduction(paired),
        trees.select_top_features(importance),
    )
    artifacts.write_report(report, f"{folder}/report.json")


def assess_portfolio(
    scored: DataFrame,
    folder: str,
    portfolio_size: int = PORTFOLIO_SIZE,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Fit the error model on all of ``scored``, then sample a portfolio of its claims and simulate its losses.

    ``scored`` must have the columns id, loss, pred_log and estimate. Writes report.json and the output tables, and
    returns the tables keyed by name.
    """
    spark, scored = scored.sparkSession, runtime.checkpoint(scored)
    error_model, portfolio = runtime.run_concurrently(
        spark,
        lambda: ErrorModel.fit(scored, trials, seed),
        lambda: runtime.checkpoint(sample_claims(scored, portfolio_size, seed=seed)),
    )
    simulated = simulation.explode_trial_totals(
        simulation.simulate_totals(portfolio, error_model)
    ).select("trial", "total")

    def checkpoint_totals_and_profile() -> tuple[DataFrame, risk.RiskProfile]:
        checkpointed = runtime.checkpoint(simulated)
        return checkpointed, risk.RiskProfile.of(checkpointed).stored()

    (trial_totals, profile), intervals, portfolio_totals = runtime.run_concurrently(
        spark,
        checkpoint_totals_and_profile,
        lambda: runtime.checkpoint(
            simulation.simulate_intervals(portfolio, error_model)
        ),
        lambda: runtime.checkpoint(risk.compute_portfolio_totals(portfolio)),
    )

    coverage = risk.compute_interval_coverage(intervals).select(
        "coverage_pct", "calibrated"
    )
    summary = with_scalar_columns(portfolio_totals, profile.loss_summary(), coverage)
    outputs = artifacts.write_tables(
        folder,
        summary=summary.withColumns(
            {"mu": lit(error_model.mu), "sigma": lit(error_model.sigma)}
        ),
        measures=risk.capital_buffers(
            profile.tail_value_at_risk(), portfolio_totals
        ).drop(*portfolio_totals.columns),
        scenarios=profile.scenario_table(portfolio_totals),
        reserves=profile.reserve_plan(portfolio_totals),
        claim_intervals=risk.assess_intervals(intervals),
        exceedance=risk.compute_exceedance_curve(trial_totals),
        convergence=risk.convergence(trial_totals),
        density=risk.compute_loss_density(trial_totals),
    )
    report = reports.build_risk_report(
        error_model,
        outputs["summary"],
        outputs["measures"],
        outputs["scenarios"],
        outputs["reserves"],
    )
    artifacts.write_report(report, f"{folder}/report.json")
    return outputs


def _get_invalid_loss_claims(claims: DataFrame) -> DataFrame:
    loss = col("loss")
    reason = (
        when(loss.isNull() | isnan(loss), "missing")
        .when(loss < 0, "negative")
        .otherwise("infinite")
    )
    return claims.filter(loss.isNull() | ~is_valid_amount(loss)).select(
        "id", "loss", reason.alias("reason")
    )


def _read_model_inputs(spark: SparkSession, prepared_dir: str) -> DataFrame:
    return fill_missing_numeric(artifacts.read_splits(spark, f"{prepared_dir}/splits"))


def _write_predictions(predictions: DataFrame, folder: str) -> DataFrame:
    scored = predictions.drop("log_loss").withColumnRenamed("pred", "estimate")
    return artifacts.write_table(scored, f"{folder}/predictions")
