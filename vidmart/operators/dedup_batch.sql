-- Per batch, the last row of each (video, keyword), null and '' keywords merged.
SELECT batch_id, ingest_seq, video_id, keyword
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, video_id, coalesce(keyword, '')
                                   ORDER BY ingest_seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM video_observations))
WHERE rn = 1
