WITH sections AS (
    SELECT feed_id, section_name, quarter_key,
           max(quantity) FILTER (sub_category = section_name) AS head_quantity,
           sum(quantity) FILTER (sub_category <> section_name) AS member_sum,
           count(*) FILTER (sub_category <> section_name) AS member_count
    FROM balances
    JOIN (VALUES ('Indigenous production'), ('Imports'), ('Exports')) s (section_name)
      ON sub_category = section_name OR starts_with(sub_category, section_name || '_')
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
    GROUP BY ALL
)
SELECT *, round(head_quantity - member_sum, 6) AS difference,
       CASE WHEN head_quantity IS NULL THEN 'no_head' WHEN member_count = 0 THEN 'no_members'
            WHEN abs(difference) > 0.05 THEN 'mismatch' END AS finding
FROM sections
WHERE finding IS NOT NULL
