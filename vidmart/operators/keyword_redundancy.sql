-- Videos only one keyword finds, and the keyword that shares most videos with it.
WITH bridge AS (
  SELECT DISTINCT video_id, keyword FROM video_observations
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL AND keyword IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0) AND (comments IS NULL OR comments >= 0)
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY video_id) AS keywords FROM bridge
), shared AS (
  SELECT a.keyword, b.keyword AS other, count(*) AS n
  FROM bridge a JOIN bridge b ON a.video_id = b.video_id AND a.keyword <> b.keyword
  GROUP BY a.keyword, b.keyword
  QUALIFY row_number() OVER (PARTITION BY a.keyword ORDER BY n DESC, other) = 1
)
SELECT c.keyword AS keyword_name, count(*) AS total_videos, count(*) FILTER (keywords = 1) AS own_videos,
       any_value(other) AS closest_keyword, coalesce(any_value(n), 0) AS shared_videos
FROM counted c LEFT JOIN shared USING (keyword)
GROUP BY c.keyword
