-- Views gained by each video since the previous run that observed it.
WITH valid AS (
  SELECT DISTINCT video_id, batch_id, ingest_seq, views FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND views IS NOT NULL AND views >= 0 AND (likes IS NULL OR likes >= 0)
    AND (comments IS NULL OR comments >= 0)
), per_run AS (
  SELECT video_id, batch_id, views
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id, batch_id ORDER BY ingest_seq DESC) AS rn FROM valid)
  WHERE rn = 1
)
SELECT video_id, batch_id, views,
       lag(batch_id) OVER (PARTITION BY video_id ORDER BY batch_id) AS previous_batch_id,
       lag(views) OVER (PARTITION BY video_id ORDER BY batch_id) AS previous_views,
       views - lag(views) OVER (PARTITION BY video_id ORDER BY batch_id) AS views_gain
FROM per_run
