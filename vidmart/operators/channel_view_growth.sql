-- Views gained per channel and run since its videos were last observed.
WITH valid AS (
  SELECT DISTINCT video_id, batch_id, ingest_seq, views, channel_id FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND views >= 0 AND (likes IS NULL OR likes >= 0) AND (comments IS NULL OR comments >= 0)
), per_run AS (
  SELECT video_id, batch_id, arg_max(views, ingest_seq) AS views, arg_max(channel_id, ingest_seq) AS channel_id
  FROM valid GROUP BY ALL
), gains AS (
  SELECT now.channel_id, now.batch_id, now.views - before.views AS gain
  FROM per_run now ASOF JOIN per_run before ON now.video_id = before.video_id AND now.batch_id > before.batch_id
)
SELECT channel_id, batch_id, CAST(sum(gain) AS BIGINT) AS views_gained, count(*) AS videos
FROM gains GROUP BY channel_id, batch_id
