import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import desc, explode, expr
from pytest import approx

from lossframe.operators import risk, simulation, stress
from lossframe.operators.simulation import ErrorModel
from lossframe.plans import inputs, predictions, reserving
from lossframe.sources.versions import VersionStore
from tests.support import assert_same_rows, collect_sorted_rows, settings, table
from tests.test_plans import collect_shuffle_sizes

ERROR_MODEL = ErrorModel(mu=0.1, sigma=0.6)
FEW_TRIALS_MODEL = ErrorModel(mu=0.1, sigma=0.6, trials=51)


def exact_moments(pred_log, mu, sigma, correlation=0.0):
    """Return the mean and standard deviation of a sum of lognormal losses.

    Assumes the losses are large enough that clipping at 0 is negligible.
    """
    means = np.exp(np.asarray(pred_log) + mu + sigma**2 / 2)
    sum_of_squares = (means**2).sum()
    squared_sum = means.sum() ** 2
    variance = sum_of_squares * np.expm1(sigma**2) + (
        squared_sum - sum_of_squares
    ) * np.expm1(correlation * sigma**2)
    return means.sum() - len(means), np.sqrt(variance)


@pytest.fixture
def claims(spark):
    """Skewed claims: most belong to one portfolio and some have a null portfolio_id."""
    rows = [
        (i * 2**33 - 5, None if i % 10 == 0 else max(i % 10 - 7, 0), 6 + i % 30 / 10)
        for i in range(900)
    ]
    return table(spark, "id bigint, portfolio_id int, pred_log double", rows)


def test_totals_match_sum_of_expanded_scenarios(claims):
    by = ["portfolio_id"]
    direct = simulation.explode_trial_totals(
        simulation.simulate_totals(claims, FEW_TRIALS_MODEL, by)
    )
    expanded = risk.compute_trial_totals(
        simulation.expand_scenarios(claims, FEW_TRIALS_MODEL, keep=by), by
    )
    assert_same_rows(direct.select(*expanded.columns).collect(), expanded.collect())


def test_intervals_match_expanded_scenarios(claims):
    columns = "id", "ci_low", "ci_high"
    expanded = risk.claim_intervals(
        simulation.expand_scenarios(claims, FEW_TRIALS_MODEL)
    )
    assert_same_rows(
        collect_sorted_rows(
            simulation.simulate_intervals(claims, FEW_TRIALS_MODEL), *columns
        ),
        collect_sorted_rows(expanded, *columns),
    )


def test_totals_match_exact_mean_and_std_at_each_correlation(claims):
    pred_log = claims.toPandas().pred_log
    for row in simulation.simulate_totals(
        claims, ERROR_MODEL, correlations=[0, 0.2]
    ).collect():
        mean, std = exact_moments(
            pred_log, ERROR_MODEL.mu, ERROR_MODEL.sigma, row.correlation
        )
        assert row.n_claims == 900
        assert np.mean(row.totals) == approx(mean, abs=0.04 * std)
        assert np.std(row.totals) == approx(std, rel=0.04)
        assert abs(np.corrcoef(row.totals[1:], row.totals[:-1])[0, 1]) < 0.04


def test_draws_depend_on_seed_not_partitioning(claims):
    def collect_totals(df, error_model, by=()):
        return np.sum(
            [
                row.totals
                for row in simulation.simulate_totals(df, error_model, by).collect()
            ],
            axis=0,
        )

    expected = collect_totals(claims, ERROR_MODEL)
    assert collect_totals(
        claims.orderBy(desc("id")).repartition(5), ERROR_MODEL, ["portfolio_id"]
    ) == approx(expected, rel=1e-12)
    assert (
        abs(
            np.corrcoef(expected, collect_totals(claims, ErrorModel(0.1, 0.6, seed=1)))[
                0, 1
            ]
        )
        < 0.04
    )


def test_zero_sigma_returns_clipped_prediction_in_every_trial(spark):
    claims = table(spark, "id int, pred_log double", [(1, np.log1p(100)), (2, -3.0)])
    assert simulation.simulate_totals(
        claims, ErrorModel(0, 0, trials=3)
    ).first().totals == approx([100] * 3)


def test_empty_input_returns_no_totals(claims):
    assert simulation.simulate_totals(claims.limit(0), ERROR_MODEL).isEmpty()


def test_null_prediction_raises_instead_of_counting_as_zero(spark):
    with pytest.raises(Exception, match="without pred_log"):
        simulation.simulate_totals(
            table(spark, "id int, pred_log double", [(1, None)]), ERROR_MODEL
        ).collect()


def test_summarize_totals_matches_numpy(spark):
    totals = [5.0, 1.0, 9.0, 3.0]
    summary = simulation.summarize_totals(
        table(spark, "totals array<double>", [(totals,)]), [50, 95]
    )
    assert collect_sorted_rows(summary) == [
        approx((4.5, *np.percentile(totals, [50, 95])))
    ]


def test_resampling_changes_severity_mix_and_preserves_size(spark):
    book = spark.range(6_000).withColumn("pred_log", expr("IF(id < 600, 10D, 6D)"))
    resampled = stress.resample_to_mixes(
        book, {"current": {}, "severe": {"high": 3.0}, "mild": {"high": 0.0}}, seed=1
    )
    assert Counter(collect_sorted_rows(resampled, explode("mixes"), "severity")) == {
        ("current", "high"): 600,
        ("current", "low"): 5_400,
        ("severe", "high"): approx(1_500, rel=0.03),
        ("severe", "low"): approx(4_500, rel=0.03),
        ("mild", "low"): approx(6_000, rel=0.03),
    }


def test_stressed_mix_matches_standalone_simulation(claims):
    mixes = {"heavier": {"medium": 3.0}}
    stressed = {
        row.mix: row
        for row in stress.run_mix_stress_test(claims, FEW_TRIALS_MODEL, mixes).collect()
    }
    resampled = stress.resample_to_mixes(claims, mixes, FEW_TRIALS_MODEL.seed)
    standalone = simulation.simulate_totals(
        resampled, FEW_TRIALS_MODEL, key=["id", "copy"]
    ).first()
    assert stressed["heavier"].n_claims == standalone.n_claims
    assert stressed["heavier"].reserve == approx(np.percentile(standalone.totals, 95))
    assert (
        stressed["heavier"].reserve_change_pct
        > stressed["current"].reserve_change_pct
        == 0
    )


def test_reserve_increases_with_open_claim_severity(spark, tables):
    reserves = dict(
        collect_sorted_rows(
            reserving.portfolio_mix_stress(spark, tables), "mix", "reserve"
        )
    )
    assert reserves.keys() == stress.MIXES.keys()
    assert (
        reserves["more_low"]
        < reserves["current"]
        < reserves["high_doubled"]
        < reserves["high_fivefold"]
    )
    assert reserves["current"] < reserves["more_medium"] < reserves["storm"]


def test_open_reserves_match_numpy_simulation(spark, small_tables):
    predicted = predictions.route_claims(spark, small_tables).fillna(-1).toPandas()
    reserves = (
        reserving.open_portfolio_reserves(spark, small_tables).fillna(-1).collect()
    )
    assert len(reserves) == predicted.portfolio_id.nunique()
    for row in reserves:
        pred = predicted.pred[predicted.portfolio_id == row.portfolio_id].to_numpy()
        errors = np.random.default_rng(3).normal(row.mu, row.sigma, (50_000, len(pred)))
        totals = np.expm1(np.log1p(pred) + errors).clip(0).sum(axis=1)
        assert (row.n_claims, row.point_estimate) == approx((len(pred), pred.sum()))
        assert row.mean_total == approx(totals.mean(), abs=0.06 * totals.std())
        assert (totals > row.reserve).mean() == approx(0.05, abs=0.012)
        assert (totals > row.regulatory_capital).mean() == approx(0.01, abs=0.005)


def test_book_jobs_match_lognormal_moments_and_numpy_simulation(spark, small_tables):
    book = inputs.read_candidate_test_claims(spark, small_tables)
    error_model = ErrorModel.fit(book)
    pred_log = book.toPandas().pred_log.to_numpy()
    mean, std = exact_moments(pred_log, error_model.mu, error_model.sigma)

    totals = collect_sorted_rows(reserving.book_loss_distribution(spark, small_tables))
    assert [row[:2] for row in totals] == [
        (trial, len(pred_log)) for trial in range(1, 10_001)
    ]
    assert np.mean([row[2] for row in totals]) == approx(mean, abs=0.04 * std)
    # The book has fewer claims than the portfolio sample size, so every claim is sampled.
    assert_same_rows(
        reserving.sampled_portfolio_totals(spark, small_tables).collect(), totals
    )

    rng = np.random.default_rng(4)
    systematic = rng.normal(size=(40_000, 1))
    idiosyncratic = rng.normal(size=(40_000, len(pred_log)))
    risk_rows = reserving.correlated_book_risk(spark, small_tables).collect()
    assert len(risk_rows) == 8
    for row in risk_rows:
        z = (
            np.sqrt(row.correlation_pct / 100) * systematic
            + np.sqrt(1 - row.correlation_pct / 100) * idiosyncratic
        )
        reference_totals = (
            np.expm1(pred_log + error_model.mu + error_model.sigma * z)
            .clip(0)
            .sum(axis=1)
        )
        value_at_risk = np.percentile(reference_totals, row.confidence)
        assert row[3:] == approx(
            (value_at_risk, reference_totals[reference_totals >= value_at_risk].mean()),
            abs=0.25 * reference_totals.std(),
        )


def test_simulated_intervals_approximate_analytic_intervals(spark, small_tables):
    jobs = reserving.simulated_claim_intervals, reserving.book_claim_intervals
    simulated, analytic = (
        np.array(
            collect_sorted_rows(job(spark, small_tables), "id", "ci_low", "ci_high")
        )
        for job in jobs
    )
    assert 1 + simulated == approx(1 + analytic, rel=0.08)


def test_portfolio_risk_metrics_and_report(spark, tables, tmp_path):
    rows = (
        reserving.portfolio_risk(spark, tables, str(tmp_path))
        .orderBy("confidence")
        .collect()
    )
    version_dir = VersionStore(spark, f"{tmp_path}/portfolio_risk").latest().path
    claims = (
        spark.read.parquet(f"{version_dir}/claim_intervals").orderBy("id").toPandas()
    )
    first = rows[0]
    mean, std = exact_moments(claims.pred_log, first.mu, first.sigma)

    assert first.claim_ids == claims.id.tolist() and len(set(first.claim_ids)) == 1_000
    assert (first.point_estimate, first.actual_total) == approx(
        (claims.estimate.sum(), claims.loss.sum())
    )
    assert first.mean_total == approx(mean, abs=0.04 * std)
    assert 85 <= first.coverage_pct <= 95
    for row, z in zip(rows, (0.674, 1.282, 1.645, 2.326), strict=True):
        assert row.value_at_risk == approx(mean + z * std, abs=0.2 * std)
        assert row.tail_var > row.value_at_risk

    report = json.loads(Path(version_dir, "report.json").read_text())
    assert report["configuration"]["portfolio_size"] == 1_000
    assert report["risk_metrics"] == {
        f"VaR_{row.confidence}": row.value_at_risk for row in rows
    }
    assert (
        report["scenarios"]["Severe (95th %ile)"]
        == report["reserve_plan"]["reserve"]
        == rows[2].value_at_risk
    )
    for curve in ("exceedance", "convergence"):
        assert spark.read.parquet(f"{version_dir}/{curve}").count() == 10_000


def test_risk_report_supports_nested_field_queries(spark, small_tables):
    report = reserving.risk_report(spark, small_tables)
    assert report.selectExpr("tail_risk_metrics.TVaR_99 > risk_metrics.VaR_99").first()[
        0
    ]


def test_two_level_aggregation_preserves_totals(spark, monkeypatch):
    claims = spark.range(200).selectExpr("id", "7D AS pred_log")
    expected = simulation.simulate_totals(claims, FEW_TRIALS_MODEL).first()
    monkeypatch.setattr(simulation, "_MAX_DRAWS_PER_TASK", 500)
    monkeypatch.setattr(simulation, "_MAX_MERGED_AT_ONCE", 4)
    (merged,) = simulation.simulate_totals(claims, FEW_TRIALS_MODEL).collect()
    assert merged.n_claims == 200 and merged.totals == approx(expected.totals)


def test_small_portfolio_totals_are_not_shuffled(spark, monkeypatch):
    claims = spark.range(600).selectExpr(
        "id", "IF(id < 200, NULL, id DIV 2) AS portfolio", "7D AS pred_log"
    )
    expected = simulation.simulate_totals(
        claims, FEW_TRIALS_MODEL, ["portfolio"]
    ).collect()
    monkeypatch.setattr(simulation, "_MAX_DRAWS_PER_TASK", 10_200)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        totals = simulation.simulate_totals(claims, FEW_TRIALS_MODEL, ["portfolio"])
        assert sum(n_rows for _, n_rows in collect_shuffle_sizes(totals)) == 600 + 3
    assert_same_rows(totals.collect(), expected)
