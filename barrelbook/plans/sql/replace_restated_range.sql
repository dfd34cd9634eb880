WITH newest_release AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY published_at = max(published_at) OVER (PARTITION BY feed_id)
),
spans AS (SELECT feed_id, min(quarter_key) AS lo, max(quarter_key) AS hi FROM newest_release GROUP BY ALL)
SELECT b.*, false AS from_release
FROM balances b LEFT JOIN spans USING (feed_id)
WHERE (regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND quarter_key BETWEEN lo AND hi) IS NOT TRUE
UNION ALL
SELECT feed_id, category, sub_category, quarter_key, quantity, file_name, processed_date, true
FROM newest_release
QUALIFY row_number() OVER (PARTITION BY feed_id, sub_category, quarter_key ORDER BY update_id DESC) = 1
