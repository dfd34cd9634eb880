SELECT feed_id, sum(quantity) FILTER (isfinite(quantity)) AS total, count(*) AS product_count,
       count(*) FILTER (quantity IS NULL OR NOT isfinite(quantity)) AS missing_count
FROM balances
WHERE quarter_key = '200104' AND starts_with(sub_category, 'Indigenous production_')
GROUP BY feed_id
