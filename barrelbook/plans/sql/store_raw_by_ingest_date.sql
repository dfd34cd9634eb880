SELECT modified_at::DATE AS ingest_date, count(DISTINCT scan_id) AS file_count, count(*) AS cell_count,
       count(cell_number) AS number_count, coalesce(sum(length(cell_text)), 0)::BIGINT AS text_chars
FROM sheet_cells LEFT JOIN scanned_files USING (scan_id)
GROUP BY ALL
