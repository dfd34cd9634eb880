WITH flags AS (
    SELECT sheet_id, COLUMNS('^column1$|provisional$') IS NULL,
           coalesce(isnan(COLUMNS('^y.*quarter$|^y2003$')::DOUBLE), true) AS "\0"
    FROM wide_rows
),
counts AS (
    SELECT sheet_id, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (sheet_id)) INTO NAME column_name VALUE is_missing)
    GROUP BY sheet_id, column_name
)
SELECT sheet_id, row_count, count(*) FILTER (missing_count * 10 > row_count) AS sparse_columns,
       true AS has_key,
       CASE WHEN row_count < 10 THEN 'too_few_rows' WHEN sparse_columns > 0 THEN 'missing_values'
            ELSE 'passed' END AS verdict
FROM counts
GROUP BY sheet_id, row_count
