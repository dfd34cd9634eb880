SELECT feed_id, quarter_key AS newest_quarter, published_at AS first_published, file_name,
       CASE WHEN latest_quarter IS NULL THEN '198401' ELSE
           nullif(regexp_extract(latest_quarter, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
           || '0' || regexp_extract(latest_quarter, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1]
       END AS configured_quarter,
       coalesce(quarter_key > configured_quarter, false) AS is_newer
FROM (
    SELECT * FROM balance_updates
    WHERE regexp_full_match(quarter_key, '[0-9]{4}0[1-4]')
    QUALIFY row_number() OVER (
        PARTITION BY feed_id ORDER BY quarter_key DESC, published_at, update_id
    ) = 1
) LEFT JOIN feeds USING (feed_id)
