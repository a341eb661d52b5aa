-- Raw rows whose counters are each null or non-negative.
SELECT batch_id, ingest_seq, views, likes, comments
FROM video_observations
WHERE (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0)
  AND (comments IS NULL OR comments >= 0)
