WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
totals AS (
    SELECT feed_id, data_year,
           sum(quantity) FILTER (ends_with(sub_category, 'NGLs')) AS crude_total,
           sum(quantity) FILTER (ends_with(sub_category, 'Feedstocks')) AS feedstocks_total
    FROM figures
    WHERE data_year BETWEEN 1999 AND 2003 AND sub_category IN (
        'Indigenous production_Crude Oil & NGLs', 'Indigenous production_Feedstocks'
    )
    GROUP BY ALL
)
SELECT *, round(crude_total - feedstocks_total, 6) AS difference,
       feedstocks_total / nullif(crude_total, 0) AS feedstocks_ratio
FROM totals
