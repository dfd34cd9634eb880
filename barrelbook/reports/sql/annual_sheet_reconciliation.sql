WITH headers AS (
    SELECT scan_id, col_no, cell_text,
           nullif(regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1] AS quarter_key
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND row_no = 5
),
quarter_columns AS (
    SELECT scan_id, quarter_key[1:4]::INT AS data_year, min(col_no) AS col_no
    FROM headers WHERE quarter_key IS NOT NULL GROUP BY scan_id, quarter_key
),
year_columns AS (
    SELECT scan_id,
           CASE WHEN regexp_full_match(cell_text, '\d{4}') THEN cell_text::INT
                WHEN cell_number BETWEEN 1000 AND 9999 AND cell_number = floor(cell_number)
                THEN cell_number::INT END AS data_year,
           min(col_no) AS col_no
    FROM sheet_cells WHERE sheet_name = 'Annual' AND row_no = 5 GROUP BY ALL
),
numbers AS (SELECT * FROM sheet_cells WHERE row_no >= 6 AND isfinite(cell_number)),
sums AS (
    SELECT scan_id, row_no, data_year, sum(cell_number) AS total
    FROM numbers JOIN quarter_columns USING (scan_id, col_no)
    WHERE sheet_name = 'Quarter' GROUP BY scan_id, row_no, data_year HAVING count(*) = 4
)
SELECT scan_id, row_no, data_year, cell_number AS annual_quantity, round(total, 6) AS quarter_sum,
       round(cell_number - total, 6) AS difference
FROM numbers JOIN year_columns USING (scan_id, col_no) JOIN sums USING (scan_id, row_no, data_year)
WHERE sheet_name = 'Annual' AND abs(difference) > 0.05
