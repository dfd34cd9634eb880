WITH published AS (
    SELECT feed_id, sub_category, quarter_key, published_at, file_name,
           CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity
    FROM balance_updates
    WHERE sub_category IS NOT NULL AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key, published_at ORDER BY update_id DESC
    ) = 1
),
changes AS (
    SELECT * FROM published
    WINDOW figure AS (PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at)
    QUALIFY row_number() OVER figure = 1 OR quantity IS DISTINCT FROM lag(quantity) OVER figure
)
SELECT feed_id, sub_category, quarter_key, row_number() OVER history AS version_no, quantity,
       published_at AS valid_from, lead(published_at) OVER history AS valid_to, file_name
FROM changes
WINDOW history AS (PARTITION BY feed_id, sub_category, quarter_key ORDER BY published_at)
