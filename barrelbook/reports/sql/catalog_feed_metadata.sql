WITH stored AS (
    SELECT *, regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AS is_quarter,
           CASE WHEN regexp_full_match(processed_date, '\d\d/\d\d/\d{4}')
                 AND NOT ends_with(processed_date, '0000')
                THEN try_strptime(processed_date, '%d/%m/%Y')::DATE END AS processed_on
    FROM balances
)
SELECT feed_id, count(*) AS row_count, count(DISTINCT sub_category) AS series_count,
       count(DISTINCT file_name) AS file_count,
       count(*) FILTER (quantity IS NULL OR isnan(quantity)) AS missing_count,
       count(*) FILTER (NOT is_quarter) AS bad_key_count,
       min(quarter_key) FILTER (is_quarter) AS first_quarter,
       max(quarter_key) FILTER (is_quarter) AS last_quarter,
       max(processed_on) AS last_processed,
       last(file_name ORDER BY processed_on, file_name) FILTER (processed_on IS NOT NULL) AS last_file
FROM stored
GROUP BY feed_id
