WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year, quarter_key[6]::INT AS quarter_no,
           quarter_key[1:4]::INT * 4 + quarter_key[6]::INT - 1 AS t
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
)
SELECT f.feed_id, f.sub_category, f.quarter_key, count(*) AS quarter_count,
       CASE WHEN count(*) = 4 THEN round(sum(e.quantity), 6) END AS rolling_total,
       round(sum(e.quantity) FILTER (e.data_year = f.data_year), 6) AS year_to_date
FROM figures f
JOIN figures e
  ON e.feed_id = f.feed_id AND e.sub_category = f.sub_category AND e.t BETWEEN f.t - 3 AND f.t
GROUP BY f.feed_id, f.sub_category, f.quarter_key
