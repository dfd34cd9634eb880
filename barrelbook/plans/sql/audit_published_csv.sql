WITH latest AS (
    SELECT feed_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_exports
    QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY written_at DESC, export_id DESC) = 1
),
lines AS (
    SELECT feed_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM latest
),
split AS (
    SELECT feed_id, line_no,
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}')
),
published AS (
    SELECT feed_id, fields[2] AS sub_category, fields[3] AS quarter_key, count(*) AS lines,
           first(try_cast(fields[4] AS DOUBLE) ORDER BY line_no) AS published_quantity
    FROM split
    WHERE fields[2] <> '' AND regexp_full_match(fields[3], '[0-9]{4}0[1-4]')
      AND regexp_full_match(fields[4], '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?')
    GROUP BY ALL
),
kept AS (
    SELECT feed_id, sub_category, quarter_key, true AS is_stored,
           CASE WHEN NOT isnan(quantity) THEN quantity END AS stored_quantity
    FROM (FROM balance_updates UNION ALL BY NAME FROM balances)
    WHERE sub_category <> '' AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
      AND feed_id IN (SELECT feed_id FROM csv_exports)
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, sub_category, quarter_key
        ORDER BY published_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT feed_id, sub_category, quarter_key,
       CASE WHEN lines IS NULL THEN 'unpublished'
            WHEN is_stored IS NULL THEN 'not_stored'
            WHEN lines > 1 THEN 'repeated'
            WHEN published_quantity IS DISTINCT FROM stored_quantity THEN 'different' END AS finding,
       coalesce(lines, 0) AS line_count, published_quantity, stored_quantity
FROM published FULL JOIN kept USING (feed_id, sub_category, quarter_key)
WHERE finding IS NOT NULL
