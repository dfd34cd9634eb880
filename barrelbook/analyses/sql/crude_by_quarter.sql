SELECT quarter_key, sum(quantity) FILTER (isfinite(quantity)) AS total,
       count(DISTINCT feed_id) FILTER (isfinite(quantity)) AS reporting_feeds,
       count(DISTINCT feed_id) FILTER (quantity IS NULL OR NOT isfinite(quantity)) AS missing_feeds
FROM balances
WHERE sub_category = 'Indigenous production_Crude Oil & NGLs'
  AND regexp_full_match(quarter_key, '(1999|200[0-3])0[1-4]')
GROUP BY quarter_key
