WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no,
           quarter_key[1:4]::INT * 4 + quarter_key[6]::INT - 1 AS t
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
grid AS (
    SELECT feed_id, sub_category, unnest(generate_series(min(t), max(t))) AS t
    FROM figures GROUP BY feed_id, sub_category
)
SELECT g.feed_id, g.sub_category, printf('%04d%02d', (g.t) // 4, (g.t) % 4 + 1) AS quarter_key,
       CASE WHEN a.t = g.t THEN a.quantity
            ELSE round(a.quantity + (b.quantity - a.quantity) * (g.t - a.t) / (b.t - a.t), 9)
       END AS quantity,
       a.t <> g.t AS is_filled
FROM grid g
ASOF JOIN figures a ON a.feed_id = g.feed_id AND a.sub_category = g.sub_category AND g.t >= a.t
ASOF JOIN figures b ON b.feed_id = g.feed_id AND b.sub_category = g.sub_category AND g.t <= b.t
