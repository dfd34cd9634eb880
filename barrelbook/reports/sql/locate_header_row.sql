WITH best AS (
    SELECT scan_id, sheet_name, row_no, count(*) AS header_count
    FROM sheet_cells
    WHERE regexp_matches(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)')
    GROUP BY scan_id, sheet_name, row_no
    QUALIFY row_number() OVER (
        PARTITION BY scan_id ORDER BY count(*) DESC, sheet_name <> 'Quarter', sheet_name, row_no
    ) = 1
)
SELECT scan_id, sheet_name, row_no AS header_row, coalesce(header_count, 0) AS header_count,
       coalesce(sheet_name = 'Quarter' AND row_no = 5, false) AS is_standard
FROM scanned_files LEFT JOIN best USING (scan_id)
