-- Channels with at least two distinct titles in the clean table, and their newest title.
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
SELECT c.channel_id, c.title_count, l.channel_title AS latest_title
FROM (SELECT channel_id, CAST(count(DISTINCT channel_title) AS BIGINT) AS title_count
      FROM clean GROUP BY channel_id HAVING count(DISTINCT channel_title) >= 2) AS c
JOIN (SELECT channel_id, channel_title
      FROM (SELECT *, row_number() OVER (PARTITION BY channel_id
                                         ORDER BY batch_id DESC, ingest_seq DESC) AS rc FROM clean)
      WHERE rc = 1) AS l
  ON c.channel_id = l.channel_id
