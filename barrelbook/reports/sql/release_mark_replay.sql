WITH headers AS (
    SELECT scan_id, col_no, cell_text,
           nullif(regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(cell_text, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1] AS quarter_key
    FROM sheet_cells
    WHERE sheet_name = 'Quarter' AND row_no = 5
),
newest AS (
    SELECT scan_id, quarter_key AS newest_quarter, cell_text AS newest_header
    FROM headers WHERE quarter_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id ORDER BY quarter_key DESC, col_no) = 1
),
releases AS (
    SELECT scan_id, feed_id, newest_quarter, newest_header,
           CASE WHEN latest_quarter IS NULL THEN '198401' ELSE
               nullif(regexp_extract(latest_quarter, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 1), '')
               || '0' || regexp_extract(latest_quarter, '(?i)^[\s\v_]*(\d{4})[\s\v_]+(1st|2nd|3rd|3nd|4th)', 2)[1]
           END AS first_mark,
           max(newest_quarter) OVER (
               PARTITION BY feed_id ORDER BY modified_at, scan_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reached
    FROM scanned_files LEFT JOIN newest USING (scan_id) LEFT JOIN feeds USING (feed_id)
)
SELECT scan_id, feed_id, newest_quarter, newest_header,
       CASE WHEN reached > first_mark THEN reached ELSE first_mark END AS mark_before,
       coalesce(newest_quarter > mark_before, false) AS accepted
FROM releases
