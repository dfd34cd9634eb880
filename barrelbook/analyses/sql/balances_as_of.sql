WITH winners AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
    ) = 1
),
known AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
      AND loaded_at < TIMESTAMP '2008-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT feed_id, sub_category, quarter_key,
       CASE WHEN k.update_id IS NULL THEN b.quantity ELSE k.quantity END AS quantity,
       CASE WHEN k.update_id IS NULL THEN b.file_name ELSE k.file_name END AS file_name,
       CASE WHEN w.update_id IS NULL THEN b.quantity ELSE w.quantity END AS current_quantity
FROM balances b
FULL JOIN known k USING (feed_id, sub_category, quarter_key)
LEFT JOIN winners w USING (feed_id, sub_category, quarter_key)
