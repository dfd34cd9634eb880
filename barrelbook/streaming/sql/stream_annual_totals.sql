WITH winners AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
    ) = 1
),
up_to_date AS MATERIALIZED (
    SELECT feed_id, sub_category, quarter_key[1:4]::INT AS data_year,
           CASE WHEN w.update_id IS NULL THEN b.quantity ELSE w.quantity END AS quantity
    FROM balances b FULL JOIN winners w USING (feed_id, sub_category, quarter_key)
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
)
SELECT feed_id, sub_category, data_year, round(sum(quantity) FILTER (isfinite(quantity)), 6) AS total,
       count(*) FILTER (isfinite(quantity)) AS quarter_count
FROM up_to_date
WHERE sub_category IN ('Indigenous production', 'Imports', 'Exports')
GROUP BY ALL
