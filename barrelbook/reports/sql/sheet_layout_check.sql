WITH row_labels AS (
    SELECT scan_id, row_no, cell_text AS raw_label,
           regexp_replace(trim(cell_text, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND col_no = 1 AND row_no >= 6 AND cell_text IS NOT NULL
),
expected AS (
    SELECT scan_id, unnest([6, 7, 8, 9, 10, 13]) AS row_no,
           unnest(['Indigenous production', 'Crude oil', 'NGLs', 'Feedstocks', 'Imports', 'Exports'])
               AS expected_label
    FROM (SELECT DISTINCT scan_id FROM sheet_cells WHERE sheet_name = 'Quarter')
)
SELECT scan_id, row_no, expected_label, label AS found_label
FROM expected LEFT JOIN row_labels USING (scan_id, row_no)
WHERE label IS DISTINCT FROM expected_label
