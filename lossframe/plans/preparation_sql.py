"""DuckDB SQL equivalents of the preprocessing jobs."""

from lossframe.plans.inputs_sql import (
    unpivot_categories,
    model_inputs_cte,
    unpivot_raw_features,
    nan_to_null,
)
from lossframe.schema import CLAIM_LAYOUT

LABEL_VOCABULARY = f"""
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       n_claims
FROM (
    SELECT column_name, coalesce(category, 'nan') AS category, count(*) AS n_claims
    FROM {unpivot_categories("claims")} GROUP BY ALL
)"""

ENCODED_OPEN_CLAIMS = f"""
WITH {model_inputs_cte("open_claims")}
SELECT id, [coalesce(x['cat' || i], 0)::INT FOR i IN generate_series(1, 116)] AS cats,
       [coalesce(x['cont' || i], 0) FOR i IN generate_series(1, 14)] AS conts
FROM (SELECT id, map(list(feature), list(x)) AS x FROM inputs GROUP BY id)"""

ENCODING_FALLBACKS = f"""
WITH counts AS (
    SELECT feature, (SELECT count(DISTINCT id) FROM open_claims) AS n_claims, count(id) AS n_present,
           count(raw) FILTER (NOT list_contains(levels, raw)) AS n_unseen,
           count(DISTINCT raw) FILTER (NOT list_contains(levels, raw)) AS unseen_levels,
           count(id) FILTER (
               if(levels IS NULL, isfinite(TRY_CAST(raw AS DOUBLE)) IS NOT TRUE,
                  raw IS NULL AND NOT list_contains(levels, 'nan'))
           ) AS n_missing
    FROM model_features LEFT JOIN {unpivot_raw_features("open_claims")} USING (feature) GROUP BY feature
)
SELECT feature, n_claims, n_claims - n_present AS n_absent, n_unseen, unseen_levels, n_missing,
       100 * (n_absent + n_unseen + n_missing) / nullif(n_claims, 0) AS fallback_pct
FROM counts"""

ONE_HOT_CLAIMS = f"""
WITH melted AS (SELECT id, column_name, category FROM {unpivot_categories("claims")} WHERE category IS NOT NULL),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY column_name[4:]::INT, category) - 1)::INT AS indicator_no
    FROM (
        FROM (SELECT DISTINCT column_name, category FROM melted)
        QUALIFY category > min(category) OVER (PARTITION BY column_name)
    )
),
lists AS (
    SELECT id, list(indicator_no ORDER BY indicator_no) AS hot
    FROM melted JOIN indicators USING (column_name, category) GROUP BY id
)
SELECT id, (SELECT count(*) FROM indicators)::INT AS n_indicators, coalesce(hot, []) AS hot,
       {nan_to_null("COLUMNS('^cont')")}
FROM claims LEFT JOIN lists USING (id)"""


def _z_score_sql(column: str) -> str:
    train_window = f"FILTER (is_train AND isfinite({column})) OVER ()"
    is_constant = f"min({column}) {train_window} = max({column}) {train_window}"
    stddev = f"if({is_constant}, 1, stddev_pop({column}) {train_window})"
    return f"if(isfinite({column}), ({column} - avg({column}) {train_window}) / {stddev}, NULL) AS {column}"


STANDARDIZED_FEATURES = f"""
SELECT id, is_train, {", ".join(map(_z_score_sql, CLAIM_LAYOUT.numeric))}
FROM (SELECT *, id IN (SELECT id FROM claim_estimates WHERE split = 'train') AS is_train FROM claims)"""

CLAIM_FEATURES = "SELECT * EXCLUDE (loss) FROM claims"
