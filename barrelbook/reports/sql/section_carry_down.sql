WITH row_labels AS (
    SELECT scan_id, row_no, cell_text AS raw_label,
           regexp_replace(trim(cell_text, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND col_no = 1 AND row_no >= 6 AND cell_text IS NOT NULL
),
kinds AS (
    SELECT *, regexp_full_match(label, '[ -~]*') AND lower(label) IN (
                  'crude oil', 'ngls', 'condensate', 'feedstocks', 'crude oil & ngls'
              ) AS is_product
    FROM row_labels
)
SELECT r.scan_id, r.row_no, max(h.row_no) AS head_row,
       coalesce(arg_max(h.label, h.row_no), r.label) AS category,
       coalesce(arg_max(h.label, h.row_no) || '_' || r.label, r.label) AS sub_category
FROM kinds r
LEFT JOIN kinds h ON h.scan_id = r.scan_id AND h.row_no < r.row_no AND r.is_product > h.is_product
GROUP BY r.scan_id, r.row_no, r.label
