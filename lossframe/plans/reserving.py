"""Jobs that derive loss distributions from a model's residuals and use them to compute reserves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    to_date,
    trunc,
)

from lossframe import runtime
from lossframe.functions.amounts import is_finite
from lossframe.functions.keyed import DEFAULT_SEED
from lossframe.functions.statistics import percentile_name
from lossframe.operators import (
    backtest,
    convolution,
    evaluation,
    risk,
    simulation,
    stress,
)
from lossframe.operators.joins import null_safe_join, with_scalar_columns
from lossframe.operators.sampling import PORTFOLIO_SIZE, sample_claims
from lossframe.operators.simulation import TRIALS, ErrorModel
from lossframe.plans import inputs
from lossframe.plans.stages import assess_portfolio
from lossframe.sources import artifacts
from lossframe.sources.tables import read_losses, read_table
from lossframe.sources.versions import publish

RETURN_PERIODS = (10, 20, 50, 100, 200, 500, 1_000, 10_000)


def portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    portfolio_size: int = PORTFOLIO_SIZE,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a random portfolio's Value at Risk under the deployed model, and save reserves, curves and a report."""
    with publish(spark, output_dir, "portfolio_risk") as version_dir:
        tables = assess_portfolio(
            _score_settled_claims(spark, data_dir, model_dir),
            version_dir,
            portfolio_size,
            trials,
            seed,
        )
    claim_ids = tables["claim_intervals"].agg(
        sort_array(collect_list("id")).alias("claim_ids")
    )
    return with_scalar_columns(tables["measures"], tables["summary"], claim_ids).select(
        "confidence",
        "mu",
        "sigma",
        "claim_ids",
        "point_estimate",
        "actual_total",
        "mean_total",
        "value_at_risk",
        "tail_var",
        "buffer_pct",
        "coverage_pct",
    )


def risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    portfolio_size: int = PORTFOLIO_SIZE,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a random portfolio's nested report of configuration, summary, risk measures, coverage and scenarios."""
    with publish(spark, output_dir, "portfolio_risk") as version_dir:
        assess_portfolio(
            _score_settled_claims(spark, data_dir, model_dir),
            version_dir,
            portfolio_size,
            trials,
            seed,
        )
    return artifacts.read_report(spark, f"{version_dir}/report.json")


def open_portfolio_reserves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute open-claim reserves and capital per portfolio from the deployed model's residuals on settled claims."""
    group_keys = ["portfolio_id"]
    levels = [risk.RESERVE_LEVEL, risk.CAPITAL_LEVEL]
    claims, error_model = _predict_and_fit_error_model(
        spark, data_dir, model_dir, trials, seed
    )
    simulated = simulation.summarize_totals(
        simulation.simulate_totals(claims, error_model, group_keys), levels
    )
    estimates = claims.groupBy(*group_keys).agg(F.sum("pred").alias("point_estimate"))
    return null_safe_join(simulated, estimates, group_keys).select(
        *group_keys,
        "n_claims",
        "point_estimate",
        lit(error_model.mu).alias("mu"),
        lit(error_model.sigma).alias("sigma"),
        "mean_total",
        col(percentile_name(risk.RESERVE_LEVEL)).alias("reserve"),
        col(percentile_name(risk.CAPITAL_LEVEL)).alias("regulatory_capital"),
    )


def convolved_portfolio_risk(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute open-claim Value at Risk, tail Value at Risk and buffer per portfolio by convolution, without simulation.

    These measures are null if the error model's ``sigma`` exceeds 2.
    """
    group_keys = ["portfolio_id"]
    claims, error_model = _predict_and_fit_error_model(
        spark, data_dir, model_dir, TRIALS, DEFAULT_SEED
    )
    claims = claims.filter(is_finite("pred") & is_finite("pred_log"))
    risk_measures = convolution.compute_distribution_risk(
        convolution.compute_loss_distribution(claims, error_model, group_keys),
        group_keys,
    )
    estimates = claims.groupBy(*group_keys).agg(
        count("*").alias("n_claims"), F.sum("pred").alias("point_estimate")
    )
    return risk.capital_buffers(risk_measures, estimates, group_keys)


def book_return_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the total loss of the candidate model's held-out claims at return periods from 10 to 10,000.

    Also saves the loss distribution. The longest return periods cannot be estimated from a 10,000-trial simulation.
    """
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    with publish(spark, output_dir, "book_distribution") as version_dir:
        distribution = artifacts.write_table(
            convolution.compute_loss_distribution(
                test_claims, ErrorModel.fit(test_claims)
            ),
            f"{version_dir}/cells",
        )
    risk_measures = convolution.compute_distribution_risk(
        distribution, levels=[100 - 100 / period for period in RETURN_PERIODS]
    )
    return risk_measures.select(
        F.round(100 / (100 - col("confidence"))).cast("int").alias("return_period"), "*"
    )


def portfolio_mix_stress(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Stress test the reserve and capital for all open claims with a higher share of light, medium or severe claims."""
    return stress.run_mix_stress_test(
        *_predict_and_fit_error_model(spark, data_dir, model_dir, trials, seed)
    )


def book_loss_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate and save the total loss per trial for all of the candidate model's held-out claims."""
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    totals = simulation.explode_trial_totals(
        simulation.simulate_totals(
            test_claims, ErrorModel.fit(test_claims, trials, seed)
        )
    )
    with publish(spark, output_dir, "book_losses") as version_dir:
        return artifacts.write_table(
            totals.select("trial", "n_claims", "total"), f"{version_dir}/totals"
        )


def sampled_portfolio_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portfolio_size: int = PORTFOLIO_SIZE,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save every simulated outcome for each claim in a random held-out portfolio, and return the totals by trial."""
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    portfolio = sample_claims(test_claims, portfolio_size, seed=seed)
    outcomes = simulation.expand_scenarios(
        portfolio, ErrorModel.fit(test_claims, trials, seed)
    )
    with publish(spark, output_dir, "portfolio_outcomes") as version_dir:
        return risk.compute_trial_totals(
            artifacts.write_table(outcomes, f"{version_dir}/outcomes")
        )


def book_claim_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a closed-form 90% prediction interval per held-out claim from the candidate's normal error model."""
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    return risk.assess_intervals(
        simulation.compute_normal_intervals(test_claims, ErrorModel.fit(test_claims))
    ).drop("pred_log")


def simulated_claim_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 90% prediction interval from 10,000 draws per held-out claim, and flag whether it covers the loss."""
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    return risk.assess_intervals(
        simulation.simulate_intervals(test_claims, ErrorModel.fit(test_claims))
    ).drop("pred_log")


def correlated_book_risk(
    spark: SparkSession,
    data_dir: str,
    correlation_pcts: Sequence[int] = (5, 20),
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the Value at Risk of the held-out claims at each level of correlation between their errors."""
    test_claims = inputs.read_candidate_test_claims(spark, data_dir)
    correlations = [pct / 100 for pct in correlation_pcts]
    simulated = simulation.simulate_totals(
        test_claims,
        ErrorModel.fit(test_claims, trials, seed),
        correlations=correlations,
    )
    totals = runtime.checkpoint(simulation.explode_trial_totals(simulated))
    return risk.tail_value_at_risk(totals, ["correlation", "n_claims"]).selectExpr(
        "int(rint(100 * correlation)) AS correlation_pct",
        "confidence",
        "n_claims",
        "value_at_risk",
        "tail_var",
    )


def reserve_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest whether reserves based on earlier months' residuals would have covered each portfolio's monthly losses.

    Saves the results and a report of how often the point estimate, reserve and capital were exceeded.
    """
    month = trunc(to_date("booked_at"), "month").alias("month_start")
    candidate_estimates = inputs.read_test_estimates(spark, data_dir).filter(
        "model_name = 'candidate'"
    )
    estimates = candidate_estimates.select("id", "portfolio_id", month, "estimate")
    scored = evaluation.attach_actuals(estimates, read_losses(spark, data_dir))
    results = backtest.backtest_reserves(
        scored, ["portfolio_id"], "month_start", trials, seed
    )
    with publish(spark, output_dir, "reserve_backtest") as version_dir:
        saved_results = artifacts.write_table(results, f"{version_dir}/months")
        artifacts.write_report(
            backtest.summarize_breaches(saved_results), f"{version_dir}/report.json"
        )
    return saved_results


def _score_settled_claims(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    scorer = artifacts.load_scorer(spark, model_dir or data_dir)
    return inputs.predict_settled_claims(read_table(spark, data_dir, "claims"), *scorer)


def _predict_and_fit_error_model(
    spark: SparkSession, data_dir: str, model_dir: str | None, trials: int, seed: int
) -> tuple[DataFrame, ErrorModel]:
    """Return open-claim predictions and an error model fitted to the same model's residuals on settled claims."""
    scorer = artifacts.load_scorer(spark, model_dir or data_dir)

    def predict() -> DataFrame:
        claims = read_table(spark, data_dir, "open_claims")
        return runtime.checkpoint(
            inputs.open_predictions(claims, *scorer, ["portfolio_id"])
        )

    def fit_error_model() -> ErrorModel:
        return ErrorModel.fit(
            inputs.predict_settled_claims(
                read_table(spark, data_dir, "claims"), *scorer
            ),
            trials,
            seed,
        )

    return tuple(runtime.run_concurrently(spark, predict, fit_error_model))
