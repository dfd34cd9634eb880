WITH RECURSIVE holdings AS (
    SELECT DISTINCT feed_id, sha256(file_bytes) AS digest
    FROM workbooks WHERE octet_length(file_bytes) > 0
),
links AS (
    SELECT a.feed_id, b.feed_id AS other, digest
    FROM holdings a JOIN holdings b USING (digest) WHERE a.feed_id <> b.feed_id
),
reach AS (
    SELECT DISTINCT feed_id, feed_id AS reached FROM workbooks
    UNION
    SELECT r.feed_id, l.other FROM reach r JOIN links l ON l.feed_id = r.reached
)
SELECT feed_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(DISTINCT digest) FROM links l WHERE l.feed_id = r.feed_id) AS shared_files
FROM reach r
GROUP BY feed_id
