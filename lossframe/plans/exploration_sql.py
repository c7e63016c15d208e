"""DuckDB reference queries for the profiling jobs."""

from lossframe.plans.inputs_sql import (
    unpivot_categories,
    histogram,
    unpivot_raw_features,
    shape,
    skewness,
    is_valid_amount,
    nan_to_null,
)

_COLUMN_PROFILE_CTES = f"""
    roles AS (
        SELECT row_number() OVER ()::INT AS column_no, column_name,
               if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type,
               CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loss' THEN 'target'
                    WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS column_role
        FROM (DESCRIBE claims)
    ),
    presence AS (
        UNPIVOT (SELECT count(COLUMNS('^cat')), count({nan_to_null("COLUMNS('^(id|cont|loss)')")}) FROM claims)
        ON COLUMNS(*) INTO NAME column_name VALUE n_present
    )"""

_TARGET_SCALES_CTE = f"""
    scales AS (
        SELECT 'loss' AS measure, loss AS x FROM claims WHERE isfinite(loss)
        UNION ALL SELECT 'log_loss', ln(1 + loss) FROM claims WHERE {is_valid_amount("loss")}
    )"""

PREVIEW_CLAIMS = "SELECT * FROM claims ORDER BY id LIMIT 5"

FEATURE_ROLES = (
    f"WITH {_COLUMN_PROFILE_CTES} SELECT * FROM roles JOIN presence USING (column_name)"
)

CATEGORY_CARDINALITY = f"""
SELECT column_name, count(DISTINCT category) AS n_levels, n_levels > 100 AS high_cardinality
FROM {unpivot_categories("claims")} GROUP BY column_name"""

MISSING_REPORT = f"""
WITH {_COLUMN_PROFILE_CTES},
gaps AS (
    SELECT column_name, n, n - n_present AS n_missing,
           10000 * n_missing // n AS hundredths, 2 * (10000 * n_missing % n) AS twice_the_rest
    FROM (SELECT *, (SELECT count(*) FROM claims) AS n FROM presence)
)
SELECT column_name, n_missing,
       (hundredths + (twice_the_rest > n OR (twice_the_rest = n AND hundredths % 2 = 1))::INT) / 100 AS missing_pct,
       row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS place
FROM gaps WHERE n_missing > 0"""

ENCODING_WIDTH = f"""
WITH {_COLUMN_PROFILE_CTES},
counts AS (
    SELECT count_if(column_role = 'categorical')::INT AS n_categorical,
           count_if(column_role = 'numeric')::INT AS n_numeric,
           (SELECT sum(greatest(n_levels - 1, 0)) FROM ({CATEGORY_CARDINALITY})) AS n_indicators
    FROM roles
)
SELECT n_categorical, n_numeric, (n_categorical + n_numeric)::BIGINT AS label_width,
       (n_numeric + n_indicators)::BIGINT AS one_hot_width, one_hot_width / label_width AS width_ratio
FROM counts"""

EXPLORE_CLAIMS = f"""
WITH {_COLUMN_PROFILE_CTES}
SELECT (SELECT count(*) FROM claims) AS n_rows,
       (SELECT count(*) FROM roles)::INT AS n_columns,
       (SELECT count_if(column_role = 'categorical') FROM roles)::INT AS n_categorical,
       (SELECT count_if(column_role = 'numeric') FROM roles)::INT AS n_numeric,
       (SELECT count(*) FROM ({MISSING_REPORT}))::INT AS columns_with_missing,
       (SELECT count(*) FROM ({CATEGORY_CARDINALITY}) WHERE high_cardinality)::INT AS high_cardinality_columns,
       min(loss) AS loss_min, max(loss) AS loss_max, avg(loss) AS loss_mean, median(loss) AS loss_median,
       stddev_samp(loss) AS loss_std, {skewness("loss")} AS loss_skewness, {shape("loss_skewness")} AS shape
FROM claims WHERE isfinite(loss)"""

DESCRIBE_TARGET = f"""
WITH {_TARGET_SCALES_CTE}
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (VALUES ('loss'), ('log_loss')) measures(measure) LEFT JOIN scales USING (measure) GROUP BY measure"""

LOSS_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS n, avg(loss) AS mean, stddev_samp(loss) AS std, min(loss) AS minimum,
       median(loss) AS p50, max(loss) AS maximum
FROM {unpivot_categories("claims")} WHERE isfinite(loss) GROUP BY ALL"""

SKEWNESS_REPORT = f"""
WITH numbers AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS x, CASE WHEN x >= 0 THEN ln(1 + x) END AS log_x
    FROM claims UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(cont|loss)')))
)
SELECT column_name, count(x) AS n, {skewness("x")} AS raw_skewness, {skewness("log_x")} AS log_skewness,
       {shape("raw_skewness")} AS raw_shape, {shape("log_skewness")} AS log_shape
FROM numbers GROUP BY column_name"""

LOSS_HISTOGRAM = f"WITH {_TARGET_SCALES_CTE} SELECT * EXCLUDE density FROM ({histogram('scales', 'measure', 50)})"

LOSS_BOX_STATS = """
WITH boxed AS (
    SELECT loss, quantile_cont(loss, [0.25, 0.5, 0.75]) OVER () AS q,
           q[1] - 15e-1 * (q[3] - q[1]) AS low_fence, q[3] + 15e-1 * (q[3] - q[1]) AS high_fence
    FROM claims WHERE isfinite(loss)
)
SELECT count(*) AS n, max(q[1]) AS p25, max(q[2]) AS p50, max(q[3]) AS p75,
       least(p25, min(loss) FILTER (loss >= low_fence)) AS whisker_low,
       greatest(p75, max(loss) FILTER (loss <= high_fence)) AS whisker_high,
       count(*) FILTER (loss < low_fence) AS n_low_outliers, count(*) FILTER (loss > high_fence) AS n_high_outliers
FROM boxed"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT *, false AS is_open FROM {unpivot_raw_features("claims")} UNION ALL SELECT *, true FROM {unpivot_raw_features("open_claims")}
), counts AS (
    SELECT feature, if(feature LIKE 'cat%', raw, NULL) AS category,
           if(feature LIKE 'cont%', TRY_CAST(raw AS DOUBLE), NULL) AS x,
           count_if(NOT is_open) AS in_settled, count_if(is_open) AS in_open
    FROM sides WHERE category IS NOT NULL OR isfinite(x) GROUP BY ALL
), gaps AS (
    SELECT *, in_settled / nullif(sum(in_settled) OVER whole, 0) - in_open / nullif(sum(in_open) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY feature)
)
SELECT feature, sum(in_settled)::BIGINT AS n_settled, sum(in_open)::BIGINT AS n_open,
       if(feature LIKE 'cat%', sum(abs(gap)) / 2, max(abs(so_far))) AS distance
FROM (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY x) AS so_far FROM gaps) GROUP BY feature"""
