"""DuckDB reference queries for the calibration jobs."""

from lossframe.plans.inputs_sql import (
    SCORED_CTE,
    TREE_PREDICTIONS_CTE,
    model_inputs_cte,
    is_valid_amount,
)

# Must follow known(pred, loss) in a WITH RECURSIVE clause; defines curve(pred, amount, next_pred, next_amount).
# The isotonic fit is the slope of the lower convex hull of cumulative losses. Each recursive step finds the next
# hull vertex by taking the minimum slope.
_CALIBRATION_CURVE_CTE = """
    cumulative AS MATERIALIZED (
        SELECT pred, sum(count(*)) OVER (ORDER BY pred)::BIGINT AS n, sum(sum(loss)) OVER (ORDER BY pred) AS total
        FROM known GROUP BY pred
    ), corners(pred, n, total, amount) AS (
        SELECT '-inf'::DOUBLE, 0::BIGINT, 0::DOUBLE, NULL::DOUBLE
        UNION ALL
        SELECT p.pred, p.n, p.total, (p.total - c.total) / (p.n - c.n) AS slope
        FROM corners c JOIN cumulative p ON p.n > c.n QUALIFY row_number() OVER (ORDER BY slope, p.n DESC) = 1
    ), fitted AS (
        SELECT p.pred, c.amount FROM cumulative p ASOF JOIN corners c ON p.pred <= c.pred
    ), curve AS (
        SELECT *, lead(pred) OVER (ORDER BY pred) AS next_pred, lead(amount) OVER (ORDER BY pred) AS next_amount
        FROM fitted
    )"""

_CALIBRATED_QUERY = """
    SELECT asked.*,
           if(isfinite(asked.pred),
              coalesce(amount + (next_amount - amount) * (asked.pred - curve.pred) / (next_pred - curve.pred),
                       amount, (SELECT min(amount) FROM fitted)),
              NULL) AS expected_loss
    FROM asked ASOF LEFT JOIN curve ON asked.pred >= curve.pred"""


def _predictions_subquery(table: str) -> str:
    return f"(WITH RECURSIVE {model_inputs_cte(table)}, {TREE_PREDICTIONS_CTE} FROM predictions)"


CALIBRATED_OPEN_CLAIMS = f"""
WITH RECURSIVE known AS (
    SELECT pred, loss FROM claims JOIN {_predictions_subquery("claims")} USING (id) WHERE {is_valid_amount("loss")} AND isfinite(pred)
), asked AS (
    SELECT DISTINCT id, portfolio_id, pred FROM open_claims JOIN {_predictions_subquery("open_claims")} USING (id)
), {_CALIBRATION_CURVE_CTE}
{_CALIBRATED_QUERY}"""

CALIBRATION_BY_DECILE = f"""
WITH RECURSIVE {SCORED_CTE},
known AS (SELECT estimate AS pred, loss FROM scored WHERE model_name = 'candidate' AND split = 'train'),
asked AS (
    SELECT estimate AS pred, loss,
           (1 + 10 * (row_number() OVER (ORDER BY estimate, id) - 1) // count(*) OVER ())::INT AS decile
    FROM held_out WHERE model_name = 'candidate'
), {_CALIBRATION_CURVE_CTE}
SELECT decile, count(*) AS n, sum(loss) AS actual_total, sum(pred) AS estimated_total,
       sum(expected_loss) AS expected_total, 100 * estimated_total / nullif(actual_total, 0) AS estimated_pct,
       100 * expected_total / nullif(actual_total, 0) AS expected_pct
FROM ({_CALIBRATED_QUERY}) GROUP BY decile"""
