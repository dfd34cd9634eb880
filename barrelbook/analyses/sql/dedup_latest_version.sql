SELECT feed_id, sub_category, quarter_key, update_id, category, quantity, file_name, published_at,
       count(DISTINCT update_id) OVER (PARTITION BY feed_id, sub_category, quarter_key) AS versions
FROM balance_updates
QUALIFY row_number() OVER (
    PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at DESC, update_id DESC
) = 1
