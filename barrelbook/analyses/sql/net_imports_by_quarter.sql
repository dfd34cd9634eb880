SELECT *, round(imports - exports, 6) AS net_imports, round(production + net_imports, 6) AS supply,
       CASE WHEN supply > 0 THEN net_imports / supply END AS import_dependence
FROM (
    SELECT feed_id, quarter_key,
           max(quantity) FILTER (sub_category = 'Indigenous production') AS production,
           max(quantity) FILTER (sub_category = 'Imports') AS imports,
           max(quantity) FILTER (sub_category = 'Exports') AS exports
    FROM balances
    WHERE sub_category IN ('Indigenous production', 'Imports', 'Exports')
      AND regexp_full_match(quarter_key, '[0-9]{4}0[1-4]') AND isfinite(quantity)
    GROUP BY ALL
)
