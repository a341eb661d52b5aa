-- Distinct (video, keyword) pairs of the clean table with a non-null keyword.
WITH valid AS (
  SELECT * FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0)
    AND (comments IS NULL OR comments >= 0)
)
SELECT DISTINCT video_id, keyword AS keyword_name FROM valid WHERE keyword IS NOT NULL
