-- The top channels of every day, from a separate rebuild for each day.
WITH dated AS (
  SELECT o.*, CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS run_day
  FROM (SELECT DISTINCT * FROM video_observations) o JOIN fetch_runs r USING (batch_id)
), days AS (
  SELECT CAST(unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
), clean AS (
  SELECT day, dated.* FROM days JOIN dated ON run_day <= day
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0) AND (comments IS NULL OR comments >= 0)
  QUALIFY row_number() OVER (PARTITION BY day, video_id, keyword ORDER BY batch_id DESC, ingest_seq DESC) = 1
), names AS (
  SELECT day, channel_id, channel_title AS channel_name FROM clean
  QUALIFY row_number() OVER (PARTITION BY day, channel_id ORDER BY batch_id DESC, ingest_seq DESC) = 1
), facts AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY day, video_id ORDER BY batch_id DESC, ingest_seq DESC) = 1
), totals AS (
  SELECT day, channel_id, count(*) AS total_videos,
         CAST(sum(coalesce(views, 0) + coalesce(likes, 0) + coalesce(comments, 0)) AS BIGINT) AS total_engagement
  FROM facts GROUP BY day, channel_id
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_engagement DESC, channel_id) AS INTEGER) AS rank,
       channel_id, channel_name, total_engagement, total_videos
FROM totals JOIN names USING (day, channel_id)
QUALIFY rank <= 20
