SELECT sheet_id,
       CASE WHEN row_pos IN (1, 2, 3) THEN 'Indigenous production'
            WHEN row_pos IN (5, 6) THEN 'Imports' WHEN row_pos IN (8, 9) THEN 'Exports' END AS category,
       count(*) AS member_count,
       round(sum(y1999_1st_quarter::DOUBLE), 6) AS y199901,
       round(sum(y1999_2nd_quarter::DOUBLE), 6) AS y199902,
       round(sum(y1999_3rd_quarter) FILTER (isfinite(y1999_3rd_quarter)), 6) AS y199903,
       round(sum(y1999_4th_quarter) FILTER (isfinite(y1999_4th_quarter)), 6) AS y199904,
       round(sum(y2000_1st_quarter) FILTER (isfinite(y2000_1st_quarter)), 6) AS y200001,
       round(sum(y2000_2nd_quarter) FILTER (isfinite(y2000_2nd_quarter)), 6) AS y200002,
       round(sum(y2000_3rd_quarter) FILTER (isfinite(y2000_3rd_quarter)), 6) AS y200003,
       round(sum(y2000_4th_quarter) FILTER (isfinite(y2000_4th_quarter)), 6) AS y200004,
       round(sum(y2001_1st_quarter) FILTER (isfinite(y2001_1st_quarter)), 6) AS y200101,
       round(sum(y2001_2nd_quarter) FILTER (isfinite(y2001_2nd_quarter)), 6) AS y200102,
       round(sum(y2001_3nd_quarter) FILTER (isfinite(y2001_3nd_quarter)), 6) AS y200103,
       round(sum(y2001_4th_quarter) FILTER (isfinite(y2001_4th_quarter)), 6) AS y200104,
       round(sum(y2002_1st_quarter) FILTER (isfinite(y2002_1st_quarter)), 6) AS y200201,
       round(sum(y2002_2nd_quarter) FILTER (isfinite(y2002_2nd_quarter)), 6) AS y200202,
       round(sum(y2002_3rd_quarter) FILTER (isfinite(y2002_3rd_quarter)), 6) AS y200203,
       round(sum(y2002_4th_quarter) FILTER (isfinite(y2002_4th_quarter)), 6) AS y200204,
       round(sum(y2003_1st_quarter) FILTER (isfinite(y2003_1st_quarter)), 6) AS y200301,
       round(sum(y2003_2nd_quarter) FILTER (isfinite(y2003_2nd_quarter)), 6) AS y200302,
       round(sum(y2003_3rd_quarter) FILTER (isfinite(y2003_3rd_quarter)), 6) AS y200303,
       round(sum(try_cast(y2003_4th_quarter_provisional AS DOUBLE)) FILTER (
           regexp_full_match(y2003_4th_quarter_provisional, '-?\d+(\.\d+)?')
       ), 6) AS y200304
FROM wide_rows
WHERE category IS NOT NULL
GROUP BY sheet_id, category
