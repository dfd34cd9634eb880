WITH typed AS (
    SELECT sheet_id, row_pos,
           regexp_replace(trim(column1, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label,
           CASE WHEN row_pos IN (1, 2, 3) THEN 'Indigenous production'
                WHEN row_pos IN (5, 6) THEN 'Imports' WHEN row_pos IN (8, 9) THEN 'Exports' END
               AS section_name,
           COLUMNS('quarter$')::DOUBLE,
           CASE WHEN regexp_full_match(y2003_4th_quarter_provisional, '-?\d+(\.\d+)?')
                THEN y2003_4th_quarter_provisional::DOUBLE END AS y2003_4th_quarter
    FROM wide_rows
),
figures AS (
    SELECT sheet_id, section_name, label, header[2:5] || '0' || header[7] AS quarter_key,
           CASE WHEN NOT isnan(cell) THEN cell END AS quantity
    FROM typed UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('quarter$')))
)
SELECT sheet_id, CASE WHEN label IS NOT NULL THEN coalesce(section_name, label) END AS category,
       coalesce(section_name || '_' || label, section_name, label) AS sub_category,
       quarter_key, quantity, '15/01/2009' AS processed_date
FROM figures
WHERE sub_category IS NOT NULL
  AND (section_name = 'Indigenous production' AND label IN ('Crude oil', 'NGLs')) IS NOT TRUE
UNION ALL
SELECT sheet_id, section_name, section_name || '_Crude Oil & NGLs', quarter_key, sum(quantity),
       '15/01/2009'
FROM figures
WHERE section_name = 'Indigenous production' AND label <> 'Feedstocks'
GROUP BY sheet_id, section_name, quarter_key
