SELECT DISTINCT update_id, feed_id, sub_category, quarter_key, quantity, published_at, loaded_at
FROM balance_updates
WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
