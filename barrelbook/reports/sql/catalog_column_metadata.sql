WITH texts AS (
    UNPIVOT (SELECT * EXCLUDE (feed_id, quantity) FROM balances)
    ON COLUMNS(*) INTO NAME column_name VALUE characters
),
present AS (
    SELECT 'feed_id' AS column_name, feed_id AS whole FROM balances
    UNION ALL BY NAME
    SELECT 'quantity' AS column_name, quantity AS number FROM balances WHERE NOT isnan(quantity)
    UNION ALL BY NAME
    FROM texts
)
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM balances) AS row_count,
       (SELECT count(*) FROM balances) - count(whole) - count(number) - count(characters)
           AS missing_count,
       min(whole) AS least_integer, max(whole) AS greatest_integer,
       min(number) AS least_number, max(number) AS greatest_number,
       min(characters) AS least_text, max(characters) AS greatest_text,
       min(length(characters))::INTEGER AS shortest_text,
       max(length(characters))::INTEGER AS longest_text
FROM (DESCRIBE balances) LEFT JOIN present USING (column_name)
GROUP BY column_name, column_type
