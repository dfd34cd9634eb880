WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
totals AS (
    SELECT feed_id, sub_category, section_name,
           sum(quantity) FILTER (data_year = 1999) AS total_1999,
           sum(quantity) FILTER (data_year = 2000) AS total_2000
    FROM figures
    JOIN (VALUES ('Indigenous production'), ('Imports'), ('Exports')) s (section_name)
      ON sub_category = section_name OR starts_with(sub_category, section_name || '_')
    WHERE data_year IN (1999, 2000)
    GROUP BY ALL
)
SELECT *, round(total_2000 - total_1999, 6) AS change_amount,
       100 * change_amount / nullif(total_1999, 0) AS change_pct
FROM totals
