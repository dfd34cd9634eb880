WITH headers AS (
    SELECT scan_id, sheet_name, row_no AS header_row, col_no,
           regexp_replace(cell_text, '(?s)^\D*(\d{4})\D+(\d).*', '\10\2') AS quarter_key
    FROM sheet_cells
    WHERE regexp_matches(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)')
),
best AS (
    SELECT scan_id, sheet_name, header_row FROM headers
    GROUP BY scan_id, sheet_name, header_row
    QUALIFY row_number() OVER (
        PARTITION BY scan_id ORDER BY count(*) DESC, sheet_name <> 'Quarter', sheet_name, header_row
    ) = 1
),
quarters AS (
    SELECT scan_id, sheet_name, quarter_key, min(col_no) AS col_no
    FROM headers JOIN best USING (scan_id, sheet_name, header_row)
    GROUP BY scan_id, sheet_name, quarter_key
),
row_labels AS (
    SELECT scan_id, row_no,
           regexp_replace(trim(cell_text, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label,
           regexp_full_match(label, '[ -~]*') AND lower(label) IN (
               'crude oil', 'ngls', 'condensate', 'feedstocks', 'crude oil & ngls'
           ) AS is_product
    FROM sheet_cells JOIN best USING (scan_id, sheet_name)
    WHERE col_no = 1 AND row_no > header_row AND cell_text IS NOT NULL
),
sections AS (
    SELECT r.scan_id, r.row_no, coalesce(arg_max(h.label, h.row_no), r.label) AS category,
           coalesce(arg_max(h.label, h.row_no) || '_' || r.label, r.label) AS sub_category
    FROM row_labels r
    LEFT JOIN row_labels h
        ON h.scan_id = r.scan_id AND h.row_no < r.row_no AND r.is_product > h.is_product
    GROUP BY r.scan_id, r.row_no, r.label
)
SELECT scan_id, sheet_name, row_no, category, sub_category, quarter_key,
       CASE WHEN isfinite(cell_number) THEN cell_number
            WHEN regexp_full_match(cell_text, '-?\d+(\.\d+)?') THEN cell_text::DOUBLE END AS quantity
FROM sheet_cells
JOIN quarters USING (scan_id, sheet_name, col_no)
JOIN sections USING (scan_id, row_no)
WHERE quantity IS NOT NULL
