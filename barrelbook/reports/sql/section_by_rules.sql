WITH ruled AS (
    SELECT sheet_id, row_pos, rule_id, section_name,
           regexp_replace(trim(column1, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label
    FROM wide_rows w
    LEFT JOIN section_rules r ON r.layout_name = w.layout_name AND row_pos BETWEEN pos_lo AND pos_hi
    QUALIFY row_number() OVER (PARTITION BY sheet_id, row_pos ORDER BY rule_id) = 1
)
SELECT sheet_id, row_pos, rule_id,
       CASE WHEN rule_id IS NULL OR label IS NULL THEN label
            ELSE split_part(section_name, '_', 1) END AS category,
       CASE WHEN rule_id IS NULL THEN label
            ELSE coalesce(section_name || '_' || label, section_name) END AS sub_category
FROM ruled
