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
files AS (
    SELECT scan_id, feed_id,
           row_number() OVER (PARTITION BY feed_id ORDER BY modified_at DESC, scan_id DESC) AS age
    FROM scanned_files
    WHERE scan_id IN (SELECT scan_id FROM sheet_cells WHERE sheet_name = 'Quarter')
    QUALIFY age <= 2
),
grid AS (
    SELECT feed_id, age, label, occurrence, quarter_key,
           coalesce(CASE WHEN isfinite(cell_number) THEN cell_number END,
                    CASE WHEN regexp_full_match(cell_text, '-?\d+(\.\d+)?') THEN cell_text::DOUBLE END)
               AS quantity
    FROM files
    JOIN (SELECT *, row_number() OVER (PARTITION BY scan_id, label ORDER BY row_no)::INT AS occurrence
          FROM row_labels) USING (scan_id)
    JOIN (SELECT scan_id, quarter_key, min(col_no) AS col_no
          FROM headers WHERE quarter_key IS NOT NULL GROUP BY ALL) USING (scan_id)
    LEFT JOIN (FROM sheet_cells WHERE sheet_name = 'Quarter') USING (scan_id, row_no, col_no)
)
SELECT feed_id, label, occurrence, quarter_key, o.quantity AS old_quantity, n.quantity AS new_quantity
FROM grid o JOIN grid n USING (feed_id, label, occurrence, quarter_key)
WHERE o.age = 2 AND n.age = 1 AND o.quantity IS DISTINCT FROM n.quantity
