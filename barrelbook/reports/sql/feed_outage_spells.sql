WITH visits AS (
    SELECT *, status_code IS DISTINCT FROM 200 AS failed, lead(fetched_at) OVER feed AS next_at,
           count(*) FILTER (status_code = 200) OVER feed AS successes_so_far
    FROM (SELECT DISTINCT fetch_id, feed_id, fetched_at, status_code FROM page_fetches)
    WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, fetch_id)
)
SELECT feed_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (status_code IS NULL) AS timeouts,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at
FROM visits WHERE failed
GROUP BY feed_id, successes_so_far
