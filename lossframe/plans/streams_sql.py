"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from lossframe.plans.inputs_sql import SCORED_CTE, SEVERITY, TREE_PREDICTIONS_CTE

_REQUESTS_CTE = """
    requests AS (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS valid
        FROM score_requests
    )"""

_SCORED_REQUESTS_CTE = f"""
WITH RECURSIVE {_REQUESTS_CTE},
scored_ids AS (SELECT request_id AS id FROM requests WHERE valid),
members AS (
    SELECT request_id AS id, member.key AS feature, member.type AS kind, member.value ->> '$' AS raw
    FROM requests, json_each(if(valid, payload, '{{}}')) member
    QUALIFY row_number() OVER (PARTITION BY request_id, member.key ORDER BY member.id DESC) = 1
),
inputs AS (
    SELECT id, feature,
           CASE WHEN levels IS NOT NULL THEN if(kind = 'VARCHAR', list_position(levels, raw) - 1, 0)
                WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(raw AS DOUBLE) END AS x
    FROM members JOIN model_features USING (feature)
),
{TREE_PREDICTIONS_CTE},
answered AS (SELECT r.*, pred_log, pred FROM requests r JOIN predictions p ON p.id = r.request_id)"""

REQUEST_SCORES = (
    f"{_SCORED_REQUESTS_CTE} SELECT request_id, id, pred_log, pred FROM answered"
)

INVALID_REQUESTS = (
    f"WITH {_REQUESTS_CTE} SELECT request_id, id, payload FROM requests WHERE NOT valid"
)

RESERVE_LEDGER = f"""{_SCORED_REQUESTS_CTE}
SELECT id, request_id, portfolio_id, pred AS reserve, count(*) OVER (PARTITION BY id) AS n_requests
FROM answered QUALIFY row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC, request_id DESC) = 1"""

DAILY_ROUTING = f"""{_SCORED_REQUESTS_CTE}
SELECT submitted_at::DATE AS submitted_on, {SEVERITY} AS severity, count(*) AS n_requests, sum(pred) AS total_pred
FROM answered GROUP BY ALL"""

MONTHLY_ACCURACY = f"""
WITH {SCORED_CTE}
SELECT model_name, date_trunc('month', booked_at)::DATE AS month_start, count(*) AS n, avg(abs_error) AS mae,
       sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual,
       count(*) FILTER (abs_error > 10000) AS n_large
FROM held_out GROUP BY ALL"""
