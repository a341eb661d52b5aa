-- Raw rows whose required text and time fields are all present.
SELECT batch_id, ingest_seq, video_id, keyword
FROM video_observations
WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
  AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
