"""DuckDB reference queries for the accuracy jobs."""

from lossframe.plans.inputs_sql import (
    SCORED_CTE,
    unpivot_categories,
    histogram,
    r2,
    skewness,
    is_valid_amount,
)

_PAIRED_CTE = f"""{SCORED_CTE},
    paired AS (
        SELECT id, c.portfolio_id, c.loss, b.estimate AS baseline, c.estimate AS candidate
        FROM held_out b JOIN held_out c USING (id) WHERE b.model_name = 'baseline' AND c.model_name = 'candidate'
    )"""


def _metric_expressions(estimate_col: str) -> dict[str, str]:
    abs_error = f"abs(loss - {estimate_col})"
    return {
        "mae": f"avg({abs_error})",
        "rmse": f"sqrt(avg({abs_error} * {abs_error}))",
        "r2": r2(estimate_col),
        "mape": f"100 * avg({abs_error} / greatest(loss, pow(2, -52)))",
        "mape_nonzero": f"100 * avg({abs_error} / nullif(loss, 0))",
    }


PREDICTION_ERRORS = f"""
WITH {SCORED_CTE}
SELECT id, model_name, split, loss, estimate, residual, abs_error, pct_error, log_residual, grade FROM scored"""

LARGE_ERRORS = f"""
WITH {SCORED_CTE} SELECT id, model_name, portfolio_id, loss, estimate, residual FROM held_out WHERE abs_error > 10000"""

LARGE_ERROR_RATE = f"""
WITH {SCORED_CTE}
SELECT model_name, count(*) AS n, count(*) FILTER (abs_error > 10000) AS n_large, 100 * n_large / n AS large_pct
FROM held_out GROUP BY model_name"""

REGRESSION_METRICS = f"""
WITH {SCORED_CTE}
SELECT model_name, split, count(*) AS n, {", ".join(f"{sql} AS {name}" for name, sql in _metric_expressions("estimate").items())},
       100 * mae / nullif(median(loss), 0) AS relative_mae
FROM scored GROUP BY model_name, split"""

SPLIT_SUMMARY = f"""
SELECT model_name, split, count(*) AS n, 100 * count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share_pct,
       avg(ln(1 + loss)) AS log_mean, stddev_samp(ln(1 + loss)) AS log_std
FROM (SELECT DISTINCT * FROM claim_estimates) JOIN claims USING (id) WHERE {is_valid_amount("loss")}
GROUP BY model_name, split"""

RESIDUAL_STATS = f"""
WITH {SCORED_CTE}
SELECT model_name, count(*) AS n, avg(residual) AS mean, stddev_samp(residual) AS std_sample,
       stddev_pop(residual) AS std_population, min(residual) AS minimum, max(residual) AS maximum,
       median(residual) AS p50
FROM held_out GROUP BY model_name"""

ERROR_QUANTILES = f"""
WITH {SCORED_CTE}
SELECT model_name, count(*) AS n, avg(abs_error) AS mean_error, quantile_cont(abs_error, 0.25) AS p25,
       median(abs_error) AS p50, quantile_cont(abs_error, 0.75) AS p75, count(pct_error) AS n_pct,
       median(pct_error) AS median_pct_error
FROM held_out GROUP BY model_name"""

ERROR_BUCKETS = f"""
WITH {SCORED_CTE}
SELECT model_name, bucket_no, ['<$1K', '$1-2K', '$2-5K', '$5-10K', '>$10K'][bucket_no] AS bucket_label,
       count(*) FILTER (abs_error > edges[bucket_no] AND abs_error <= edges[bucket_no + 1]) AS n,
       100 * n / count(*) AS share_pct
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS bucket_no, [0, 1000, 2000, 5000, 10000, 'inf'::DOUBLE] AS edges FROM held_out
)
GROUP BY model_name, bucket_no"""

PCT_ERROR_BANDS = f"""
WITH {SCORED_CTE}
SELECT model_name, band AS grade, count(*) FILTER (earned = band) AS n, 100 * n / count(*) AS share_pct
FROM (SELECT model_name, grade AS earned, unnest(['excellent', 'good', 'moderate', 'high']) AS band FROM held_out)
GROUP BY model_name, band"""

ERROR_HISTOGRAMS = f"""
WITH {SCORED_CTE}, measures AS (FROM held_out UNPIVOT (x FOR measure IN (residual, abs_error, pct_error)))
SELECT * EXCLUDE density FROM ({histogram("measures", "model_name, measure", 50)})"""

RESIDUALS_BY_PREDICTED_SIZE = f"""
WITH {SCORED_CTE},
tenths AS (
    SELECT *, (1 + 10 * (row_number() OVER (PARTITION BY model_name ORDER BY estimate, id) - 1)
               // count(*) OVER (PARTITION BY model_name))::INT AS decile
    FROM held_out
)
SELECT model_name, decile, count(*) AS n, min(estimate) AS min_estimate, max(estimate) AS max_estimate,
       avg(estimate) AS mean_estimate, avg(loss) AS mean_loss, avg(log_residual) AS mu,
       stddev_pop(log_residual) AS sigma
FROM tenths GROUP BY ALL"""

ERRORS_BY_CATEGORY = f"""
WITH {SCORED_CTE}
SELECT column_name, category, count(*) AS n, avg(abs_error) AS mae, avg(residual) AS mean_residual,
       avg(log_residual) AS mean_log_residual
FROM {unpivot_categories("claims")} JOIN held_out USING (id) WHERE model_name = 'candidate' GROUP BY ALL"""

ACTUAL_VS_PREDICTED = f"""
WITH {SCORED_CTE},
pairs AS (
    SELECT model_name, 'loss' AS measure, loss AS x, estimate AS y FROM held_out
    UNION ALL SELECT model_name, 'log_loss', ln(1 + loss), ln(1 + estimate) FROM held_out
), ranges AS (
    SELECT model_name, measure, if(min(least(x, y)) = max(greatest(x, y)), 5e-1, 0) AS padding,
           min(least(x, y)) - padding AS lo, max(greatest(x, y)) + padding AS hi
    FROM pairs GROUP BY model_name, measure
), cells AS (
    SELECT model_name, measure, lo, (hi - lo) / 50 AS bin_width,
           least(50, 1 + floor(50 * (x - lo) / (hi - lo)))::INT AS actual_bin,
           least(50, 1 + floor(50 * (y - lo) / (hi - lo)))::INT AS predicted_bin
    FROM pairs JOIN ranges USING (model_name, measure)
)
SELECT model_name, measure, actual_bin, predicted_bin, lo + (actual_bin - 1) * bin_width AS actual_low,
       lo + (predicted_bin - 1) * bin_width AS predicted_low, bin_width, count(*) AS n
FROM cells GROUP BY ALL"""

OVERFIT_CHECK = f"""
WITH metrics AS ({REGRESSION_METRICS})
SELECT model_name, test.mae - train.mae AS mae_diff, test.rmse - train.rmse AS rmse_diff, train.r2 - test.r2 AS r2_diff,
       CASE WHEN abs(mae_diff) < 100 AND abs(r2_diff) < 0.05 THEN 'ok'
            WHEN mae_diff > 0 THEN 'test_mae_higher' ELSE 'test_mae_not_higher' END AS outcome,
       CASE WHEN r2_diff < 0.05 THEN 'minimal' WHEN r2_diff < 0.1 THEN 'slight' ELSE 'significant' END AS grade
FROM metrics train JOIN metrics test USING (model_name) WHERE train.split = 'train' AND test.split = 'test'"""

MODEL_COMPARISON = f"""
WITH {_PAIRED_CTE},
metrics AS (
    SELECT unnest({list(_metric_expressions("baseline"))}) AS metric,
           unnest([{", ".join(_metric_expressions("p.baseline").values())}]) AS baseline,
           unnest([{", ".join(_metric_expressions("p.candidate").values())}]) AS candidate
    FROM paired p
)
SELECT *, if(metric = 'r2', candidate - baseline, baseline - candidate) AS gain,
       if(metric LIKE 'mape%', NULL, 100 * gain / nullif(baseline, 0)) AS gain_pct,
       if(metric = 'mae', gain * 100000, NULL) AS annual_impact
FROM metrics"""

PAIRED_RESIDUALS = f"""
WITH {_PAIRED_CTE}
SELECT id, loss, loss - baseline AS baseline_residual, loss - candidate AS candidate_residual,
       CASE sign(abs(baseline_residual) - abs(candidate_residual))
            WHEN -1 THEN 'baseline' WHEN 1 THEN 'candidate' ELSE 'tie' END AS closer
FROM paired"""

LARGE_ERROR_REDUCTION = f"""
WITH {_PAIRED_CTE}
SELECT portfolio_id, count(*) AS n, count(*) FILTER (abs(loss - baseline) > 10000) AS baseline_large,
       count(*) FILTER (abs(loss - candidate) > 10000) AS candidate_large, 100 * baseline_large / n AS baseline_pct,
       100 * candidate_large / n AS candidate_pct, baseline_large - candidate_large AS reduction
FROM paired GROUP BY portfolio_id"""

RESIDUAL_MODEL = f"""
WITH {SCORED_CTE}
SELECT model_name, count(*) AS n, avg(log_residual) AS mu, stddev_pop(log_residual) AS sigma,
       {skewness("log_residual")} AS log_skewness
FROM held_out GROUP BY model_name"""

PORTFOLIO_TOTALS = f"""
WITH {SCORED_CTE}
SELECT model_name, portfolio_id, count(*) AS n_claims, sum(estimate) AS point_estimate, sum(loss) AS actual_total,
       actual_total / nullif(point_estimate, 0) AS actual_to_estimate
FROM held_out GROUP BY model_name, portfolio_id"""
