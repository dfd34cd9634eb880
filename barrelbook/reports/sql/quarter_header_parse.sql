WITH headers AS (
    SELECT scan_id, col_no, cell_text,
           nullif(regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1] AS quarter_key
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND row_no = 5
)
SELECT scan_id, col_no, cell_text AS header_text,
       CASE WHEN quarter_key IS NULL THEN 'rejected'
            WHEN count(*) OVER (PARTITION BY scan_id, quarter_key) > 1 THEN 'repeated'
            ELSE 'quarter' END AS status,
       quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no, quarter_key
FROM headers
WHERE col_no >= 2
