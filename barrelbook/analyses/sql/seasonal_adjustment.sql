WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no,
           quarter_key[1:4]::INT * 4 + quarter_key[6]::INT - 1 AS t
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
trends AS (
    SELECT f.feed_id, f.sub_category, f.quarter_key, f.quarter_no, f.quantity,
           CASE WHEN count(*) = 5
                THEN sum(e.quantity * CASE WHEN abs(e.t - f.t) = 2 THEN 0.125 ELSE 0.25 END)
           END AS trend
    FROM figures f
    JOIN figures e
      ON e.feed_id = f.feed_id AND e.sub_category = f.sub_category AND abs(e.t - f.t) <= 2
    GROUP BY f.feed_id, f.sub_category, f.quarter_key, f.quarter_no, f.quantity
),
effects AS (
    SELECT feed_id, sub_category, quarter_no,
           avg(quantity - trend) - avg(avg(quantity - trend)) OVER series AS effect
    FROM trends WHERE trend IS NOT NULL
    GROUP BY feed_id, sub_category, quarter_no
    WINDOW series AS (PARTITION BY feed_id, sub_category)
    QUALIFY count(*) OVER series = 4
)
SELECT feed_id, sub_category, quarter_key,
       CASE WHEN abs(trend) < 1e-6 THEN 0 ELSE trend END AS trend,
       CASE WHEN abs(effect) < 1e-6 THEN 0 ELSE effect END AS seasonal,
       CASE WHEN abs(quantity - effect) < 1e-6 THEN 0 ELSE quantity - effect END AS adjusted
FROM trends JOIN effects USING (feed_id, sub_category, quarter_no)
