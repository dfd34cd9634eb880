WITH flags AS (
    SELECT sheet_id, COLUMNS('^column1$|provisional$') IS NULL,
           coalesce(isnan(COLUMNS('^y.*quarter$|^y2003$')::DOUBLE), true) AS "\0"
    FROM wide_rows
)
SELECT sheet_id, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
       missing_count / row_count AS missing_ratio, missing_count * 10 <= row_count AS passed
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (sheet_id)) INTO NAME column_name VALUE is_missing)
GROUP BY sheet_id, column_name
