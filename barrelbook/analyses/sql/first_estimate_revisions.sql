WITH figures AS (
    SELECT feed_id, sub_category,
           first(quantity ORDER BY published_at, update_id) AS estimate,
           last(quantity ORDER BY published_at, update_id) - estimate AS revision
    FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
      AND isfinite(quantity)
    GROUP BY feed_id, sub_category, quarter_key
    HAVING count(DISTINCT update_id) >= 2
)
SELECT feed_id, sub_category, count(*) AS figure_count,
       count(*) FILTER (revision <> 0) AS revised_count, round(sum(revision), 6) AS net_revision,
       round(sum(abs(revision)), 6) AS absolute_revision,
       absolute_revision / nullif(sum(abs(estimate)), 0) AS relative_revision
FROM figures
GROUP BY feed_id, sub_category
