"""DuckDB reference queries for the ingestion jobs."""

from lossframe.plans.inputs_sql import nan_to_null

_IS_INTEGER = "(regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)"
_IS_DECIMAL = (
    r"regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|),'

_CELLS_CTE = f"""
    lines AS (
        SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_CSV_FIELD_PATTERN})+') THEN [
                      if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                      FOR f IN regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN}', 1)
                  ] END AS fields
        FROM claim_file_lines WHERE raw_line != ''
    ),
    headers AS (SELECT file_id, fields AS names FROM lines WHERE line_no = 1 AND fields IS NOT NULL),
    header_fields AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers
    ),
    cells AS (
        SELECT file_id, line_no, column_no,
               if(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, field) AS value
        FROM (
            SELECT file_id, line_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
            FROM lines JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(names)
        )
    )"""

_VALIDATED_LINES_CTE = f"""{_CELLS_CTE},
    records AS (
        SELECT file_id, line_no, map(list(column_name), list(value)) AS record,
               count(*) FILTER (column_name = 'id' AND {_IS_INTEGER}) = 0 AS bad_id,
               count(*) FILTER (regexp_full_match(column_name, 'loss|cont([1-9]|1[0-4])') AND NOT {_IS_DECIMAL}) > 0
                   AS bad_number
        FROM cells
        JOIN (SELECT file_id, column_name, min(column_no) AS column_no FROM header_fields GROUP BY ALL)
        USING (file_id, column_no)
        GROUP BY file_id, line_no
    ),
    checked AS (
        SELECT *, CASE WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'open_quote'
                       WHEN record IS NULL THEN 'field_count' WHEN bad_id THEN 'bad_id'
                       WHEN bad_number THEN 'bad_number' END AS reason
        FROM lines LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id, line_no) WHERE line_no > 1
    ),
    accepted AS (
        SELECT file_id, line_no, TRY_CAST(record['id'] AS BIGINT) AS id,
               [record['cat' || i] FOR i IN generate_series(1, 116)] AS cats,
               [TRY_CAST(record['cont' || i] AS DOUBLE) FOR i IN generate_series(1, 14)] AS conts,
               TRY_CAST(record['loss'] AS DOUBLE) AS loss, delivered_at
        FROM checked WHERE reason IS NULL
    )"""

ACCEPTED_LINES = (
    f"WITH {_VALIDATED_LINES_CTE} SELECT * EXCLUDE delivered_at FROM accepted"
)

QUARANTINED_LINES = f"WITH {_VALIDATED_LINES_CTE} SELECT file_id, line_no, reason, raw_line FROM checked WHERE reason IS NOT NULL"

MERGED_CLAIMS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT id, cats, conts, loss, if(id IN (SELECT id FROM claims), 'updated', 'inserted') AS outcome, file_id
FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
UNION ALL
SELECT id, cats, [{nan_to_null("x")} FOR x IN conts], {nan_to_null("loss")}, 'kept', NULL
FROM (SELECT id, loss, [*COLUMNS('^cat')] AS cats, [*COLUMNS('^cont')] AS conts FROM claims)
ANTI JOIN accepted USING (id)"""

FILE_SCHEMAS = f"""
WITH {_CELLS_CTE}
SELECT file_id, h.column_no, column_name, count(value) AS n_values, count(line_no) - count(value) AS n_missing,
       CASE WHEN n_values > 0 AND n_missing = 0 AND bool_and({_IS_INTEGER}) THEN 'bigint'
            WHEN coalesce(bool_and({_IS_DECIMAL}), true) THEN 'double' ELSE 'string' END AS inferred_type,
       CASE WHEN column_name = 'id' THEN 'key' WHEN column_name = 'loss' THEN 'target'
            WHEN inferred_type = 'string' THEN 'categorical' ELSE 'numeric' END AS column_role
FROM header_fields h LEFT JOIN cells USING (file_id, column_no)
GROUP BY file_id, h.column_no, column_name"""
