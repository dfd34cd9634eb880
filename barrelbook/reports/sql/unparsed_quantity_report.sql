WITH headers AS (
    SELECT scan_id, col_no, cell_text,
           nullif(regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1] AS quarter_key
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND row_no = 5
)
SELECT feed_id, c.cell_text AS marker, count(*) AS cell_count, count(DISTINCT scan_id) AS file_count,
       min(quarter_key) AS first_quarter, max(quarter_key) AS last_quarter
FROM sheet_cells c JOIN headers USING (scan_id, col_no) JOIN scanned_files USING (scan_id)
WHERE sheet_name = 'Quarter' AND row_no >= 6 AND quarter_key IS NOT NULL AND cell_number IS NULL
  AND NOT regexp_full_match(c.cell_text, '-?\d+(\.\d+)?')
GROUP BY feed_id, c.cell_text
