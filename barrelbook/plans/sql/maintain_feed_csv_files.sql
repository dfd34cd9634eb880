WITH versions AS (
    SELECT * FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    UNION ALL BY NAME
    FROM balances
),
figures AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key
        ORDER BY published_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT feed_id, feed_id || '/TransformedEnergyData.csv' AS address,
       CASE WHEN feed_id NOT IN (SELECT feed_id FROM balances) THEN 'created'
            WHEN count(update_id) > 0 THEN 'replaced' ELSE 'kept' END AS publish_action,
       count(*) AS row_count,
       count(*) FILTER (quantity IS NULL OR isnan(quantity)) AS missing_count,
       sum(quantity) FILTER (isfinite(quantity)) AS quantity_sum,
       max(quarter_key) FILTER (regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')) AS last_quarter,
       count(DISTINCT file_name) AS source_files
FROM figures
GROUP BY feed_id
