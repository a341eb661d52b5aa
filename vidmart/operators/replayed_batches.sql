-- Batches appended more than once: more rows than distinct ingest_seq values.
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT ingest_seq) AS BIGINT) AS distinct_rows
FROM video_observations GROUP BY batch_id
HAVING count(*) > count(DISTINCT ingest_seq)
