"""DuckDB SQL equivalents of the batch inference jobs."""

from lossframe.plans.inputs_sql import (
    ERROR_GRADE,
    SEVERITY,
    TREE_PREDICTIONS_CTE,
    model_inputs_cte,
    r2,
    is_valid_amount,
)

_PREDICTED_CTE = f"""
WITH RECURSIVE {model_inputs_cte("open_claims")}, {TREE_PREDICTIONS_CTE},
predicted AS (
    FROM (SELECT DISTINCT id, portfolio_id, reported_at, fraud_probability FROM open_claims) JOIN predictions USING (id)
)"""

OPEN_PREDICTIONS = f"{_PREDICTED_CTE} SELECT id, pred_log, pred FROM predicted"

TREE_AND_LINEAR_PREDICTIONS = f"""{_PREDICTED_CTE},
linear AS (
    SELECT id, coalesce((SELECT weight FROM model_weights WHERE term = 'intercept'), 0) + sum(x * coalesce(weight, 0))
               AS linear_log
    FROM inputs LEFT JOIN model_weights ON term = feature GROUP BY id
)
SELECT id, linear_log, exp(linear_log) - 1 AS linear_pred, pred_log AS boosted_log, pred AS boosted_pred
FROM predicted JOIN linear USING (id)"""

CLAIM_ROUTES = f"""{_PREDICTED_CTE}
SELECT id, portfolio_id, pred, severity, adjuster, queue
FROM predicted
JOIN (
    VALUES ('low', 'junior', 'standard'), ('medium', 'mid_level', 'priority'), ('high', 'senior', 'expedited')
) routes(severity, adjuster, queue) ON severity = {SEVERITY}"""

FRAUD_REFERRALS = f"""{_PREDICTED_CTE}
SELECT id, portfolio_id, pred, fraud_probability
FROM predicted WHERE pred > 10000 AND isfinite(fraud_probability) AND fraud_probability BETWEEN 0.5 AND 1"""

WEEKLY_WORK_QUEUE = f"""{_PREDICTED_CTE}
SELECT id, date_trunc('week', reported_at)::DATE AS week_start, pred,
       row_number() OVER (PARTITION BY week_start ORDER BY pred DESC, id) AS place
FROM predicted"""

MONTHLY_CASHFLOW = f"""{_PREDICTED_CTE}
SELECT date_trunc('month', reported_at)::DATE AS month_start, count(*) AS n_claims, sum(pred) AS expected_payout
FROM predicted GROUP BY ALL"""

MODEL_AUDIT = f"""
WITH RECURSIVE {model_inputs_cte("claims")}, {TREE_PREDICTIONS_CTE},
errors AS (
    SELECT loss, pred AS estimate, abs(loss - pred) AS miss, {ERROR_GRADE} AS grade
    FROM claims JOIN predictions USING (id) WHERE {is_valid_amount("loss")}
)
SELECT count(*) AS n, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, {r2("estimate")} AS r2,
       quantile_cont(miss, 0.25) AS error_p25, median(miss) AS error_median, quantile_cont(miss, 0.75) AS error_p75,
       count(*) FILTER (grade = 'excellent') AS n_excellent, count(*) FILTER (grade = 'good') AS n_good,
       count(*) FILTER (grade = 'moderate') AS n_moderate, count(*) FILTER (grade = 'high') AS n_high
FROM errors"""

FEATURE_RANKING = f"""
WITH gains AS (
    SELECT feature, count(gain) AS n_splits, coalesce(avg(gain) / nullif(sum(avg(gain)) OVER (), 0), 0) AS importance
    FROM model_features LEFT JOIN (FROM model_trees WHERE {is_valid_amount("gain")}) USING (feature) GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY importance DESC, feature)::INT AS place, place <= 10 AS top_ten FROM gains"""
