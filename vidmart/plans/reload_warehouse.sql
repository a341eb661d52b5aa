-- The fifteen key and reference checks of a star rebuilt from the clean table (all zero).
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
), new_channels AS (
  SELECT channel_id, channel_title AS channel_name
  FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY batch_id DESC, ingest_seq DESC) AS rc
        FROM clean) WHERE rc = 1
), new_keywords AS (
  SELECT DISTINCT keyword AS keyword_name FROM clean WHERE keyword IS NOT NULL
), new_videos AS (
  SELECT video_id, channel_id, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS publish_date, views, likes, comments
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_id DESC, ingest_seq DESC) AS rv
        FROM clean) WHERE rv = 1
), new_video_keywords AS (
  SELECT DISTINCT video_id, keyword AS keyword_name FROM clean WHERE keyword IS NOT NULL
)
SELECT 'dim_channel' AS table_name, 'duplicate_key' AS rule,
       CAST((SELECT count(*) FROM (SELECT channel_id FROM new_channels WHERE channel_id IS NOT NULL
                                   GROUP BY channel_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'dim_channel', 'null_channel_id', CAST(count_if(channel_id IS NULL) AS BIGINT) FROM new_channels
UNION ALL SELECT 'dim_channel', 'null_channel_name', CAST(count_if(channel_name IS NULL) AS BIGINT) FROM new_channels
UNION ALL SELECT 'dim_keyword', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT keyword_name FROM new_keywords WHERE keyword_name IS NOT NULL
                                   GROUP BY keyword_name HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dim_keyword', 'null_keyword_name', CAST(count_if(keyword_name IS NULL) AS BIGINT) FROM new_keywords
UNION ALL SELECT 'fact_video', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT video_id FROM new_videos WHERE video_id IS NOT NULL
                                   GROUP BY video_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fact_video', 'null_video_id', CAST(count_if(video_id IS NULL) AS BIGINT) FROM new_videos
UNION ALL SELECT 'fact_video', 'null_channel_id', CAST(count_if(channel_id IS NULL) AS BIGINT) FROM new_videos
UNION ALL SELECT 'fact_video', 'null_publish_date', CAST(count_if(publish_date IS NULL) AS BIGINT) FROM new_videos
UNION ALL SELECT 'bridge_video_keyword', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT video_id, keyword_name FROM new_video_keywords
                                   WHERE video_id IS NOT NULL AND keyword_name IS NOT NULL
                                   GROUP BY video_id, keyword_name HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'bridge_video_keyword', 'null_video_id', CAST(count_if(video_id IS NULL) AS BIGINT) FROM new_video_keywords
UNION ALL SELECT 'bridge_video_keyword', 'null_keyword_name', CAST(count_if(keyword_name IS NULL) AS BIGINT) FROM new_video_keywords
UNION ALL
SELECT 'fact_video' AS table_name, 'channel_fk' AS rule,
       CAST(count(*) AS BIGINT) AS violations
FROM new_videos f
WHERE f.channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM new_channels c WHERE c.channel_id = f.channel_id)
UNION ALL
SELECT 'bridge_video_keyword', 'video_fk', CAST(count(*) AS BIGINT)
FROM new_video_keywords b
WHERE b.video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM new_videos f WHERE f.video_id = b.video_id)
UNION ALL
SELECT 'bridge_video_keyword', 'keyword_fk', CAST(count(*) AS BIGINT)
FROM new_video_keywords b
WHERE b.keyword_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM new_keywords k WHERE k.keyword_name = b.keyword_name)
