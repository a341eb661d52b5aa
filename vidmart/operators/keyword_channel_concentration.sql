-- Per keyword of the clean table: videos, the channel with most of them (ties by id) and its share.
WITH valid AS (
  SELECT * FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0)
    AND (comments IS NULL OR comments >= 0)
), clean AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, keyword
                                              ORDER BY batch_id DESC, ingest_seq DESC) AS rn
                 FROM valid) WHERE rn = 1
), per_channel AS (
  SELECT keyword, channel_id, count(*) AS n FROM clean WHERE keyword IS NOT NULL GROUP BY keyword, channel_id
), ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY keyword) AS videos,
         row_number() OVER (PARTITION BY keyword ORDER BY n DESC, channel_id ASC) AS rk
  FROM per_channel
)
SELECT keyword, CAST(videos AS BIGINT) AS videos, channel_id AS top_channel_id,
       CAST(n AS BIGINT) AS top_channel_videos, n / videos AS top_share
FROM ranked WHERE rk = 1
