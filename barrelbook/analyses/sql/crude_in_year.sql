SELECT *, sum(quantity) OVER (PARTITION BY feed_id) AS year_total
FROM (
    SELECT feed_id, quarter_key, CASE WHEN isfinite(quantity) THEN quantity END AS quantity, file_name
    FROM balances
    WHERE sub_category = 'Indigenous production_Crude Oil & NGLs'
      AND quarter_key IN ('200001', '200002', '200003', '200004')
)
