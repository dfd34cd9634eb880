WITH keyed AS (
    SELECT sheet_id,
           regexp_replace(trim(column1, ' '), '[\s\v]*\[note[\s\v]*\d+\]', '', 'g') AS label,
           CASE WHEN row_pos IN (1, 2, 3) THEN 'Indigenous production'
                WHEN row_pos IN (5, 6) THEN 'Imports' WHEN row_pos IN (8, 9) THEN 'Exports' END
               AS section_name,
           nullif(COLUMNS('^y(\d{4})_(\d).*quarter$')::DOUBLE, 'NaN'::DOUBLE) AS "\10\2",
           CASE WHEN regexp_full_match(y2003_4th_quarter_provisional, '-?\d+(\.\d+)?')
                THEN y2003_4th_quarter_provisional::DOUBLE END AS "200304"
    FROM wide_rows
)
SELECT sheet_id, CASE WHEN label IS NOT NULL THEN coalesce(section_name, label) END AS category,
       coalesce(section_name || '_' || label, section_name, label) AS sub_category,
       COLUMNS('^\d{6}$')
FROM keyed
WHERE sub_category IS NOT NULL
  AND (section_name = 'Indigenous production' AND label IN ('Crude oil', 'NGLs')) IS NOT TRUE
UNION ALL
SELECT sheet_id, section_name, section_name || '_Crude Oil & NGLs', sum(COLUMNS('^\d{6}$'))
FROM keyed
WHERE section_name = 'Indigenous production' AND label <> 'Feedstocks'
GROUP BY sheet_id, section_name
