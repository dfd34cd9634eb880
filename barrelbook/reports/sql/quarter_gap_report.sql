WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no,
           quarter_key[1:4]::INT * 4 + quarter_key[6]::INT - 1 AS t
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
steps AS (
    SELECT *, lag(t) OVER (PARTITION BY feed_id, sub_category ORDER BY t) AS earlier FROM figures
)
SELECT feed_id, sub_category,
       printf('%04d%02d', (earlier + 1) // 4, (earlier + 1) % 4 + 1) AS gap_start,
       printf('%04d%02d', (t - 1) // 4, (t - 1) % 4 + 1) AS gap_end, t - earlier - 1 AS gap_length
FROM steps
WHERE t - earlier > 1
