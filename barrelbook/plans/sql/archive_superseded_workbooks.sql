SELECT file_id, feed_id, file_name,
       row_number() OVER (PARTITION BY feed_id ORDER BY modified_at, file_id) AS version_no,
       CASE WHEN version_no = count(*) OVER (PARTITION BY feed_id) THEN 'current'
            ELSE 'archive' END AS layer,
       octet_length(file_bytes) AS byte_count, sha256(file_bytes) AS sha256
FROM workbooks
