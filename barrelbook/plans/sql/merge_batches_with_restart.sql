WITH candidates AS (
    SELECT *, year(loaded_at) || '0' || quarter(loaded_at) AS batch_key,
           dense_rank() OVER (
               PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at, update_id
           ) AS recency
    FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key, batch_key
        ORDER BY published_at DESC, update_id DESC
    ) = 1
),
judged AS (
    SELECT *, recency < max(recency) OVER (
                  PARTITION BY feed_id, sub_category, quarter_key ORDER BY batch_key
              ) AS is_stale
    FROM candidates
),
outcomes AS (
    SELECT batch_key, feed_id,
           CASE WHEN is_stale THEN 'stale'
                WHEN row_number() OVER applied = 1 AND b.file_name IS NULL THEN 'inserted'
                WHEN j.quantity IS DISTINCT FROM lag(j.quantity, 1, b.quantity) OVER applied
                THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM judged j LEFT JOIN balances b USING (feed_id, sub_category, quarter_key)
    WINDOW applied AS (PARTITION BY feed_id, sub_category, quarter_key, is_stale ORDER BY batch_key)
)
SELECT batch_key, feed_id, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'stale') AS stale
FROM outcomes
GROUP BY ALL
