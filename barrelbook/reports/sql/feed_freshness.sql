WITH newest AS (
    SELECT feed_id, max(quarter_key) AS newest_quarter
    FROM (SELECT feed_id, quarter_key FROM balances
          UNION SELECT feed_id, quarter_key FROM balance_updates)
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    GROUP BY feed_id
)
SELECT feed_id, newest_quarter,
       (2008 - newest_quarter[1:4]::INT) * 4 + 4 - newest_quarter[6]::INT AS quarters_behind,
       (SELECT max(fetched_at) FROM page_fetches p WHERE p.feed_id = f.feed_id AND status_code = 200)
           AS last_success,
       CASE WHEN newest_quarter IS NULL THEN 'no_data'
            WHEN quarters_behind > 1 THEN 'stale' ELSE 'fresh' END AS freshness
FROM feeds f LEFT JOIN newest USING (feed_id)
