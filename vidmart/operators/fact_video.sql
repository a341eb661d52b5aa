-- One row per video from its latest clean observation across keywords.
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
)
SELECT video_id, channel_id, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date,
       views, likes, comments
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id DESC, ingest_seq DESC) AS rv
      FROM clean)
WHERE rv = 1
