-- Per star table: current (landed) and rebuilt row counts and the multiset differences.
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
SELECT 'dim_channel' AS table_name,
       (SELECT count(*) FROM wh_channels) AS current_rows, (SELECT count(*) FROM new_channels) AS rebuilt_rows,
       (SELECT count(*) FROM (SELECT channel_id, channel_name FROM wh_channels EXCEPT ALL SELECT * FROM new_channels)) AS only_current,
       (SELECT count(*) FROM (SELECT * FROM new_channels EXCEPT ALL SELECT channel_id, channel_name FROM wh_channels)) AS only_rebuilt
UNION ALL
SELECT 'dim_keyword', (SELECT count(*) FROM wh_keywords), (SELECT count(*) FROM new_keywords),
       (SELECT count(*) FROM (SELECT keyword_name FROM wh_keywords EXCEPT ALL SELECT * FROM new_keywords)),
       (SELECT count(*) FROM (SELECT * FROM new_keywords EXCEPT ALL SELECT keyword_name FROM wh_keywords))
UNION ALL
SELECT 'fact_video', (SELECT count(*) FROM wh_videos), (SELECT count(*) FROM new_videos),
       (SELECT count(*) FROM (SELECT * FROM wh_videos EXCEPT ALL SELECT * FROM new_videos)),
       (SELECT count(*) FROM (SELECT * FROM new_videos EXCEPT ALL SELECT * FROM wh_videos))
UNION ALL
SELECT 'bridge_video_keyword', (SELECT count(*) FROM wh_video_keywords), (SELECT count(*) FROM new_video_keywords),
       (SELECT count(*) FROM (SELECT * FROM wh_video_keywords EXCEPT ALL SELECT * FROM new_video_keywords)),
       (SELECT count(*) FROM (SELECT * FROM new_video_keywords EXCEPT ALL SELECT * FROM wh_video_keywords))
