WITH winners AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
    ) = 1
)
SELECT feed_id,
       CASE WHEN w.update_id IS NULL THEN b.category ELSE w.category END AS category,
       sub_category, quarter_key,
       CASE WHEN w.update_id IS NULL THEN b.quantity ELSE w.quantity END AS quantity,
       CASE WHEN w.update_id IS NULL THEN b.file_name ELSE w.file_name END AS file_name,
       CASE WHEN w.update_id IS NULL THEN b.processed_date ELSE w.processed_date END AS processed_date,
       CASE WHEN w.update_id IS NULL THEN 'kept'
            WHEN b.file_name IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
FROM balances b FULL JOIN winners w USING (feed_id, sub_category, quarter_key)
