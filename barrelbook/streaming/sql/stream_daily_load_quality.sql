SELECT feed_id, published_at::DATE AS publish_date, count(*) AS row_count,
       count(*) FILTER (quantity IS NULL OR isnan(quantity)) AS missing_count,
       count(*) FILTER (loaded_at > published_at + INTERVAL 24 HOURS) AS late_count,
       CASE WHEN row_count < 10 THEN 'too_few_rows'
            WHEN missing_count * 10 > row_count THEN 'missing_values' ELSE 'passed' END AS verdict
FROM (SELECT DISTINCT * FROM balance_updates)
GROUP BY feed_id, publish_date
