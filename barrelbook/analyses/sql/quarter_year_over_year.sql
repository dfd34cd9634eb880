WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no,
           quarter_key[1:4]::INT * 4 + quarter_key[6]::INT - 1 AS t
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
)
SELECT f.feed_id, f.sub_category, f.quarter_key, f.quantity,
       q.quantity AS previous_quarter, y.quantity AS year_before,
       100 * (f.quantity - q.quantity) / nullif(abs(q.quantity), 0) AS qoq_pct,
       100 * (f.quantity - y.quantity) / nullif(abs(y.quantity), 0) AS yoy_pct
FROM figures f
LEFT JOIN figures q ON q.feed_id = f.feed_id AND q.sub_category = f.sub_category AND q.t = f.t - 1
LEFT JOIN figures y ON y.feed_id = f.feed_id AND y.sub_category = f.sub_category AND y.t = f.t - 4
