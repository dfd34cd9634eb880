WITH RECURSIVE chains AS (
    SELECT component_label AS origin, target_label, factor::DOUBLE AS weight, 1 AS depth,
           [component_label, target_label] AS visited
    FROM rollup_rules WHERE component_label <> target_label
    UNION ALL
    SELECT c.origin, r.target_label, c.weight * r.factor, c.depth + 1,
           list_append(c.visited, r.target_label)
    FROM chains c JOIN rollup_rules r ON r.component_label = c.target_label
    WHERE NOT list_contains(c.visited, r.target_label)
)
SELECT feed_id, quarter_key, target_label, round(sum(quantity * weight), 6) AS total,
       count(*) AS figure_count, max(depth) AS max_depth
FROM balances JOIN chains ON origin = sub_category
WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
GROUP BY ALL
