"""DuckDB SQL equivalent of the closed-form claim interval job, which needs no random sampling."""

from lossframe.plans.inputs_sql import SCORED_CTE

BOOK_CLAIM_INTERVALS = f"""
WITH {SCORED_CTE},
book AS (
    SELECT *, ln(1 + estimate) + avg(log_residual) OVER () AS center,
           1.644853626951 * stddev_pop(log_residual) OVER () AS reach
    FROM held_out WHERE model_name = 'candidate'
)
SELECT id, estimate, loss, greatest(exp(center - reach) - 1, 0) AS ci_low,
       greatest(exp(center + reach) - 1, 0) AS ci_high, ci_high - ci_low AS ci_width,
       ci_width / nullif(estimate, 0) AS relative_width, loss BETWEEN ci_low AND ci_high AS covered
FROM book"""
