"""Compare every job that can be expressed in SQL against its reference query, run in DuckDB."""

import pytest

from lossframe import runtime
from lossframe.plans import (
    accuracy,
    accuracy_sql,
    books,
    books_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    pipelines,
    predictions,
    predictions_sql,
    preparation,
    preparation_sql,
    reserving,
    reserving_sql,
    scenarios,
    scenarios_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.support import assert_matches_sql, settings

SQL_BY_JOB = {
    ingestion.ingest_claim_files: ingestion_sql.ACCEPTED_LINES,
    ingestion.quarantined_lines: ingestion_sql.QUARANTINED_LINES,
    ingestion.merge_claim_deliveries: ingestion_sql.MERGED_CLAIMS,
    ingestion.infer_file_schemas: ingestion_sql.FILE_SCHEMAS,
    exploration.explore_claims: exploration_sql.EXPLORE_CLAIMS,
    exploration.preview_claims: exploration_sql.PREVIEW_CLAIMS,
    exploration.feature_roles: exploration_sql.FEATURE_ROLES,
    exploration.describe_target: exploration_sql.DESCRIBE_TARGET,
    exploration.loss_by_category: exploration_sql.LOSS_BY_CATEGORY,
    exploration.skewness_report: exploration_sql.SKEWNESS_REPORT,
    exploration.missing_report: exploration_sql.MISSING_REPORT,
    exploration.category_cardinality: exploration_sql.CATEGORY_CARDINALITY,
    exploration.encoding_width: exploration_sql.ENCODING_WIDTH,
    exploration.loss_histogram: exploration_sql.LOSS_HISTOGRAM,
    exploration.loss_box_stats: exploration_sql.LOSS_BOX_STATS,
    exploration.feature_drift: exploration_sql.FEATURE_DRIFT,
    preparation.claim_features: preparation_sql.CLAIM_FEATURES,
    preparation.label_vocabulary: preparation_sql.LABEL_VOCABULARY,
    preparation.encode_open_claims: preparation_sql.ENCODED_OPEN_CLAIMS,
    preparation.encoding_fallback_report: preparation_sql.ENCODING_FALLBACKS,
    preparation.one_hot_claims: preparation_sql.ONE_HOT_CLAIMS,
    preparation.standardize_features: preparation_sql.STANDARDIZED_FEATURES,
    accuracy.prediction_errors: accuracy_sql.PREDICTION_ERRORS,
    accuracy.large_errors: accuracy_sql.LARGE_ERRORS,
    accuracy.large_error_rate: accuracy_sql.LARGE_ERROR_RATE,
    accuracy.regression_metrics: accuracy_sql.REGRESSION_METRICS,
    accuracy.split_summary: accuracy_sql.SPLIT_SUMMARY,
    accuracy.residual_stats: accuracy_sql.RESIDUAL_STATS,
    accuracy.error_quantiles: accuracy_sql.ERROR_QUANTILES,
    accuracy.error_buckets: accuracy_sql.ERROR_BUCKETS,
    accuracy.pct_error_bands: accuracy_sql.PCT_ERROR_BANDS,
    accuracy.error_histograms: accuracy_sql.ERROR_HISTOGRAMS,
    accuracy.actual_vs_predicted: accuracy_sql.ACTUAL_VS_PREDICTED,
    accuracy.residuals_by_predicted_size: accuracy_sql.RESIDUALS_BY_PREDICTED_SIZE,
    accuracy.errors_by_category: accuracy_sql.ERRORS_BY_CATEGORY,
    accuracy.overfit_check: accuracy_sql.OVERFIT_CHECK,
    accuracy.compare_models: accuracy_sql.MODEL_COMPARISON,
    accuracy.pair_model_residuals: accuracy_sql.PAIRED_RESIDUALS,
    accuracy.large_error_reduction: accuracy_sql.LARGE_ERROR_REDUCTION,
    accuracy.residual_model: accuracy_sql.RESIDUAL_MODEL,
    accuracy.portfolio_totals: accuracy_sql.PORTFOLIO_TOTALS,
    predictions.score_open_claims: predictions_sql.OPEN_PREDICTIONS,
    predictions.score_with_both_models: predictions_sql.TREE_AND_LINEAR_PREDICTIONS,
    predictions.audit_deployed_model: predictions_sql.MODEL_AUDIT,
    predictions.deployed_feature_ranking: predictions_sql.FEATURE_RANKING,
    predictions.route_claims: predictions_sql.CLAIM_ROUTES,
    predictions.fraud_referrals: predictions_sql.FRAUD_REFERRALS,
    predictions.weekly_work_queue: predictions_sql.WEEKLY_WORK_QUEUE,
    predictions.monthly_cashflow: predictions_sql.MONTHLY_CASHFLOW,
    scenarios.trial_totals: scenarios_sql.TRIAL_TOTALS,
    scenarios.loss_summary: scenarios_sql.LOSS_SUMMARY,
    scenarios.value_at_risk: scenarios_sql.VALUE_AT_RISK,
    scenarios.tail_risk_allocation: scenarios_sql.TAIL_ALLOCATION,
    scenarios.capital_buffers: scenarios_sql.CAPITAL_BUFFERS,
    scenarios.reserve_plan: scenarios_sql.RESERVE_PLAN,
    scenarios.reinsurance_layer_cost: scenarios_sql.REINSURANCE_LAYER_COST,
    scenarios.scenario_table: scenarios_sql.SCENARIO_TABLE,
    scenarios.exceedance_curve: scenarios_sql.EXCEEDANCE_CURVE,
    scenarios.trial_convergence: scenarios_sql.TRIAL_CONVERGENCE,
    scenarios.total_loss_density: scenarios_sql.TOTAL_LOSS_DENSITY,
    scenarios.claim_intervals: scenarios_sql.CLAIM_INTERVALS,
    scenarios.interval_coverage: scenarios_sql.INTERVAL_COVERAGE,
    reserving.book_claim_intervals: reserving_sql.BOOK_CLAIM_INTERVALS,
    books.bucket_claim_book: books_sql.BOOK_CONTENTS,
    books.bucketed_prediction_errors: accuracy_sql.PREDICTION_ERRORS,
    books.bucketed_model_residuals: accuracy_sql.PAIRED_RESIDUALS,
    validation.calibrate_open_claims: validation_sql.CALIBRATED_OPEN_CLAIMS,
    validation.calibration_by_decile: validation_sql.CALIBRATION_BY_DECILE,
    pipelines.export_scoring_pipeline: predictions_sql.OPEN_PREDICTIONS,
    streams.stream_score_requests: streams_sql.REQUEST_SCORES,
    streams.stream_invalid_requests: streams_sql.INVALID_REQUESTS,
    streams.stream_reserve_ledger: streams_sql.RESERVE_LEDGER,
    streams.stream_daily_routing: streams_sql.DAILY_ROUTING,
    streams.stream_model_monitor: streams_sql.MONTHLY_ACCURACY,
}

# Jobs whose query plan depends on the size of a group, lookup table or vocabulary.
SIZE_DEPENDENT_JOBS = [
    ingestion.ingest_claim_files,
    ingestion.infer_file_schemas,
    exploration.describe_target,
    exploration.loss_by_category,
    exploration.loss_histogram,
    exploration.loss_box_stats,
    preparation.label_vocabulary,
    preparation.one_hot_claims,
    preparation.encoding_fallback_report,
    accuracy.regression_metrics,
    accuracy.error_quantiles,
    accuracy.residuals_by_predicted_size,
    predictions.audit_deployed_model,
    predictions.weekly_work_queue,
    scenarios.loss_summary,
    scenarios.value_at_risk,
    scenarios.reinsurance_layer_cost,
    scenarios.exceedance_curve,
    scenarios.trial_convergence,
    scenarios.total_loss_density,
    scenarios.claim_intervals,
    streams.stream_score_requests,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, tables, executed_plans, job):
    assert_matches_sql(job(spark, tables), tables, SQL_BY_JOB[job])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not [plan for plan in executed_plans if operator in plan]


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_plan_for_large_tables_matches_sql(spark, small_tables, job):
    limits = {
        runtime.MAX_GROUP_ROWS.setting: 10,
        runtime.MAX_BROADCAST_BYTES.setting: 0,
        runtime.MAX_INLINE_LEVELS.setting: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        assert_matches_sql(job(spark, small_tables), small_tables, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    "job",
    [
        predictions.weekly_work_queue,
        predictions.monthly_cashflow,
        streams.stream_daily_routing,
    ],
)
def test_dates_are_utc_regardless_of_session_time_zone(spark, small_tables, job):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(job(spark, small_tables), small_tables, SQL_BY_JOB[job])
