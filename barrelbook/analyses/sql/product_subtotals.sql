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
SELECT ['product_year', 'product', 'section_year', 'section'][grouping(product, data_year) + 1]
           AS grain,
       section_name, product, data_year,
       sum(quantity) AS total, count(*) AS figure_count, count(DISTINCT feed_id) AS feed_count
FROM members
GROUP BY section_name, CUBE (product, data_year)
