WITH headers AS (
    SELECT scan_id, col_no, cell_text,
           nullif(regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1] AS quarter_key
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND row_no = 5
),
row_labels AS (
    SELECT scan_id, row_no, cell_text AS raw_label,
           regexp_replace(trim(cell_text, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND col_no = 1 AND row_no >= 6 AND cell_text IS NOT NULL
),
items AS (
    SELECT scan_id, 'quarter' AS item_kind, quarter_key AS item FROM headers WHERE item IS NOT NULL
    UNION SELECT scan_id, 'label', label FROM row_labels
),
pairs AS (
    SELECT scan_id, lag(scan_id) OVER (PARTITION BY feed_id ORDER BY modified_at, scan_id)
               AS previous_scan_id
    FROM scanned_files
    WHERE scan_id IN (SELECT scan_id FROM sheet_cells WHERE sheet_name = 'Quarter')
    QUALIFY previous_scan_id IS NOT NULL
),
later AS (SELECT p.*, item_kind, item FROM pairs p JOIN items i ON i.scan_id = p.scan_id),
earlier AS (SELECT p.*, item_kind, item FROM pairs p JOIN items i ON i.scan_id = p.previous_scan_id)
SELECT *, 'added' AS drift FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
