WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
years AS (
    SELECT feed_id, data_year, sum(quantity) AS total, count(*) AS quarter_count
    FROM figures WHERE sub_category = 'Indigenous production' GROUP BY ALL
)
SELECT y.*, p.total AS previous_total, round(y.total - p.total, 6) AS change_amount,
       100 * change_amount / nullif(p.total, 0) AS change_pct
FROM years y LEFT JOIN years p ON p.feed_id = y.feed_id AND p.data_year = y.data_year - 1
WHERE y.data_year BETWEEN 1999 AND 2003
