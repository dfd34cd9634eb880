WITH row_labels AS (
    SELECT scan_id, row_no, cell_text AS raw_label,
           regexp_replace(trim(cell_text, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND col_no = 1 AND row_no >= 6 AND cell_text IS NOT NULL
)
SELECT raw_label, label AS clean_label, count(*) AS cell_count, count(DISTINCT scan_id) AS file_count,
       label = '' OR contains(label, '[') OR unicode(label[1]) IN (9, 10, 13, 32, 160)
           OR unicode(label[-1]) IN (9, 10, 13, 32, 160) AS needs_review
FROM row_labels
GROUP BY raw_label, label
