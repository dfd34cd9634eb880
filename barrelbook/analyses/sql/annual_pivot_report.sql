SELECT *, round(q1 + q2 + q3 + q4, 6) AS year_total
FROM (
    SELECT feed_id, sub_category, quarter_key[1:4]::INT AS data_year,
           max(quantity) FILTER (quarter_key[6] = '1' AND isfinite(quantity)) AS q1,
           max(quantity) FILTER (quarter_key[6] = '2' AND isfinite(quantity)) AS q2,
           max(quantity) FILTER (quarter_key[6] = '3' AND isfinite(quantity)) AS q3,
           max(quantity) FILTER (quarter_key[6] = '4' AND isfinite(quantity)) AS q4
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    GROUP BY ALL
)
