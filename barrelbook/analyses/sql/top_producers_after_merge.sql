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
),
totals AS (
    SELECT data_year, feed_id, round(sum(quantity), 6) AS total
    FROM up_to_date
    WHERE sub_category = 'Indigenous production' AND isfinite(quantity)
    GROUP BY data_year, feed_id HAVING count(*) = 4
)
SELECT data_year,
       row_number() OVER (PARTITION BY data_year ORDER BY total DESC, feed_id)::INT AS rank_no,
       feed_id, total, total / nullif(sum(total) OVER (PARTITION BY data_year), 0) AS year_share
FROM totals
QUALIFY rank_no <= 10
