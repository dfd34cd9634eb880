WITH figures AS MATERIALIZED (
    SELECT *, quarter_key[1:4]::INT AS data_year
    FROM balances
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
),
members AS (
    SELECT f.*, s.section_name, substr(sub_category, length(section_name) + 2) AS product
    FROM figures f
    JOIN (VALUES ('Indigenous production'), ('Imports'), ('Exports')) s (section_name)
      ON starts_with(sub_category, section_name || '_')
)
SELECT *, product_total / nullif(section_total, 0) AS product_share
FROM (
    SELECT feed_id, section_name, product, data_year, round(sum(quantity), 6) AS product_total,
           round(sum(sum(quantity)) OVER (PARTITION BY feed_id, section_name, data_year), 6)
               AS section_total
    FROM members
    GROUP BY feed_id, section_name, product, data_year
)
