WITH filled AS (
    SELECT * FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND (cell_text IS NOT NULL OR NOT isnan(cell_number))
),
sheets AS (
    SELECT scan_id, greatest(max(row_no) - 5, 0)::BIGINT AS row_count, max(col_no) AS width,
           count(*) FILTER (row_no = 5 AND cell_text IN ('Column1', 'Category')) > 0 AS has_key
    FROM scanned_files LEFT JOIN filled USING (scan_id)
    GROUP BY scan_id
),
sparse AS (
    SELECT scan_id, col_no
    FROM (SELECT scan_id, row_count, unnest(generate_series(1, width)) AS col_no FROM sheets)
    LEFT JOIN (FROM filled WHERE row_no >= 6) USING (scan_id, col_no)
    GROUP BY scan_id, col_no, row_count
    HAVING (row_count - count(row_no)) * 10 > row_count
)
SELECT scan_id, row_count, count(col_no) AS sparse_columns, has_key,
       CASE WHEN row_count < 10 THEN 'too_few_rows' WHEN sparse_columns > 0 THEN 'missing_values'
            WHEN NOT has_key THEN 'missing_key_column' ELSE 'passed' END AS verdict
FROM sheets LEFT JOIN sparse USING (scan_id)
GROUP BY scan_id, row_count, has_key
