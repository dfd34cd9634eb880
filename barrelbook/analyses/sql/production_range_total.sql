SELECT feed_id, sum(quantity) AS total, count(*) AS quarter_count, count(*) = 18 AS is_complete
FROM balances
WHERE sub_category = 'Indigenous production' AND quarter_key BETWEEN '199901' AND '200302'
  AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
GROUP BY feed_id
