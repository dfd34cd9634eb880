SELECT feed_id, sub_category, quarter_key, count(*) AS row_count,
       count(DISTINCT update_id) AS update_count,
       count(DISTINCT coalesce(quantity, 'NaN'::DOUBLE)) AS value_count,
       CASE WHEN update_count = 1 THEN 'redelivered'
            WHEN value_count = 1 THEN 'restated' ELSE 'conflicting' END AS kind
FROM balance_updates
GROUP BY feed_id, sub_category, quarter_key
HAVING count(*) > 1
