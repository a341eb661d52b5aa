-- The clean table: per (video_id, keyword) the latest valid raw observation,
-- with normalised text and the UTC publication day.
WITH valid AS (
  SELECT * FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0)
    AND (comments IS NULL OR comments >= 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id, keyword
                               ORDER BY batch_id DESC, ingest_seq DESC) AS rn
  FROM valid
)
SELECT video_id,
       trim(lower(regexp_replace(title, '[^a-zA-Z0-9\\]', '', 'g'))) AS title,
       trim(lower(regexp_replace(description, '[^a-zA-Z0-9\\]', '', 'g'))) AS description,
       published_at AT TIME ZONE 'UTC' AS published_at,
       CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date,
       channel_id, channel_title, views, likes, comments, keyword, ingestion_date,
       batch_id, ingest_seq
FROM ranked WHERE rn = 1
