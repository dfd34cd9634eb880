SELECT feed_id, sum(quantity) AS total, count(*) AS quarter_count,
       min(quarter_key) AS first_quarter, max(quarter_key) AS last_quarter
FROM balances
WHERE sub_category = 'Indigenous production_Crude Oil & NGLs'
  AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
GROUP BY feed_id
