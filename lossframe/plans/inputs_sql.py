"""DuckDB SQL for the views and formulas that several jobs share."""


def is_valid_amount(amount: str) -> str:
    return f"(isfinite({amount}) AND {amount} >= 0)"


def nan_to_null(column: str) -> str:
    """Detect NaN by string match: Parquet statistics omit NaN, so DuckDB assumes isnan is always false."""
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def percentile(column: str, pct: int) -> str:
    """Return an aggregate like quantile_cont that computes the position with integer arithmetic."""
    sorted_values = f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)"
    scaled_index = f"((count({column}) - 1) * {pct})"
    low = f"({sorted_values})[{scaled_index} // 100 + 1]"
    high = f"({sorted_values})[({scaled_index} + 99) // 100 + 1]"
    return f"(({low} * (100 - {scaled_index} % 100) + {high} * ({scaled_index} % 100)) / 100)"


def skewness(column: str) -> str:
    return f"CASE WHEN count({column}) < 3 THEN NULL WHEN min({column}) = max({column}) THEN 0 ELSE skewness({column}) END"


def shape(skew: str) -> str:
    return f"CASE WHEN {skew} > 1 THEN 'right_skewed' WHEN {skew} < -1 THEN 'left_skewed' ELSE 'symmetric' END"


def r2(estimate: str) -> str:
    mse = f"avg((loss - {estimate}) * (loss - {estimate}))"
    return f"CASE WHEN min(loss) = max(loss) THEN ({mse} = 0)::DOUBLE ELSE 1 - {mse} / var_pop(loss) END"


def histogram(table: str, by: str, bins: int) -> str:
    """Return a query for an equal-width histogram of column x in ``table``, grouped by ``by``."""
    return f"""
    WITH ranges AS (
        SELECT {by}, count(*) AS size,
               min(x) - if(min(x) = max(x), 5e-1, 0) AS lo, max(x) + if(min(x) = max(x), 5e-1, 0) AS hi
        FROM {table} GROUP BY ALL
    ), counts AS (
        SELECT {by}, least({bins}, 1 + floor({bins} * (x - lo) / (hi - lo)))::INT AS bin_no, count(*) AS n
        FROM {table} JOIN ranges USING ({by}) GROUP BY ALL
    )
    SELECT {by}, bin_no, lo + (bin_no - 1) * (hi - lo) / {bins} AS bin_low, bin_low + (hi - lo) / {bins} AS bin_high,
           coalesce(n, 0) AS n, coalesce(n, 0) / ((hi - lo) / {bins} * size) AS density
    FROM (SELECT *, unnest(generate_series(1, {bins}))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING ({by}, bin_no)"""


def unpivot_categories(table: str) -> str:
    """Return a subquery that unpivots the categorical columns of ``table`` into column_name and category."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (category FOR column_name IN (COLUMNS('^cat[0-9]+$'))))"


def unpivot_raw_features(table: str) -> str:
    """Return a subquery that deduplicates ``table`` and unpivots it into id, feature and the raw string value."""
    return f"""(
    FROM (SELECT DISTINCT id, COLUMNS('^(cat|cont)[0-9]+$')::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE id))))"""


def model_inputs_cte(table: str) -> str:
    """Return the CTEs scored_ids(id) and inputs(id, feature, x)."""
    return f"""
    scored_ids AS (SELECT DISTINCT id FROM {table}),
    inputs AS (
        SELECT id, feature,
               CASE WHEN levels IS NOT NULL THEN coalesce(list_position(levels, coalesce(raw, 'nan')) - 1, 0)
                    WHEN isfinite(TRY_CAST(raw AS DOUBLE)) THEN TRY_CAST(raw AS DOUBLE) ELSE 0 END AS x
        FROM {unpivot_raw_features(table)} JOIN model_features USING (feature)
    )"""


# Defines predictions(id, pred_log, pred). Must follow scored_ids and inputs in a WITH RECURSIVE clause.
TREE_PREDICTIONS_CTE = """
    walks AS (
        SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM model_trees)) AS tree_no, 1::BIGINT AS node_no
        FROM scored_ids
        UNION ALL
        SELECT w.id, w.tree_no, 2 * w.node_no + (coalesce(i.x, 0) >= t.node_value)::INT
        FROM walks w
        JOIN model_trees t ON t.tree_no = w.tree_no AND t.node_no = w.node_no AND t.feature IS NOT NULL
        LEFT JOIN inputs i ON i.id = w.id AND i.feature = t.feature
    ),
    predictions AS (
        SELECT id, coalesce(sum(node_value ORDER BY tree_no) FILTER (feature IS NULL), 0) AS pred_log,
               exp(pred_log) - 1 AS pred
        FROM walks LEFT JOIN model_trees USING (tree_no, node_no) GROUP BY id
    )"""

SEVERITY = (
    "CASE WHEN pred < 2000 THEN 'low' WHEN pred > 10000 THEN 'high' ELSE 'medium' END"
)

ERROR_GRADE = """
    CASE WHEN loss = 0 THEN if(estimate = 0, NULL, 'high')
         WHEN abs(loss - estimate) / loss * 100 < 20 THEN 'excellent'
         WHEN abs(loss - estimate) / loss * 100 < 40 THEN 'good'
         WHEN abs(loss - estimate) / loss * 100 < 60 THEN 'moderate' ELSE 'high' END"""

# Defines scored (booked estimates with a valid loss and estimate, plus error metrics) and held_out (its test split).
SCORED_CTE = f"""
    scored AS (
        SELECT e.*, loss, loss - estimate AS residual, abs(residual) AS abs_error,
               abs_error / nullif(loss, 0) * 100 AS pct_error, ln(1 + loss) - ln(1 + estimate) AS log_residual,
               {ERROR_GRADE} AS grade
        FROM (SELECT DISTINCT * FROM claim_estimates) e JOIN claims USING (id)
        WHERE {is_valid_amount("loss")} AND {is_valid_amount("estimate")}
    ),
    held_out AS (FROM scored WHERE split = 'test')"""
