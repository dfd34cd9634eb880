WITH winners AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
    ) = 1
),
marks AS (
    SELECT feed_id, max(quarter_key) AS old_mark FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') GROUP BY feed_id
)
SELECT feed_id, category, sub_category, quarter_key, quantity, file_name, processed_date, old_mark,
       max(quarter_key) OVER (PARTITION BY feed_id) AS new_mark
FROM winners LEFT JOIN marks USING (feed_id)
WHERE old_mark IS NULL OR quarter_key > old_mark
