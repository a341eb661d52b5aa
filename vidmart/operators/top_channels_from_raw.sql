-- Top channels by engagement straight from raw: clean, latest fact row per video and name per channel,
-- null counters as zero, ties by channel id.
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
), fact AS (
  SELECT video_id, channel_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
         coalesce(comments, 0) AS comments
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id DESC, ingest_seq DESC) AS rv
        FROM clean) WHERE rv = 1
), dim AS (
  SELECT channel_id, channel_title AS channel_name
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC, ingest_seq DESC) AS rc
        FROM clean) WHERE rc = 1
)
SELECT d.channel_id, d.channel_name,
       CAST(sum(f.views + f.likes + f.comments) AS BIGINT) AS total_engagement,
       CAST(count(*) AS BIGINT) AS total_videos
FROM fact f JOIN dim d ON f.channel_id = d.channel_id
GROUP BY d.channel_id, d.channel_name
ORDER BY total_engagement DESC, d.channel_id ASC, d.channel_name ASC NULLS FIRST
LIMIT 20
