-- Duplicate primary keys and nulls in key and required columns of the warehouse tables.
SELECT 'dim_channel' AS table_name, 'duplicate_key' AS rule,
       CAST((SELECT count(*) FROM (SELECT channel_id FROM wh_channels WHERE channel_id IS NOT NULL
                                   GROUP BY channel_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'dim_channel', 'null_channel_id', CAST(count_if(channel_id IS NULL) AS BIGINT) FROM wh_channels
UNION ALL SELECT 'dim_channel', 'null_channel_name', CAST(count_if(channel_name IS NULL) AS BIGINT) FROM wh_channels
UNION ALL SELECT 'dim_keyword', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT keyword_name FROM wh_keywords WHERE keyword_name IS NOT NULL
                                   GROUP BY keyword_name HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'dim_keyword', 'null_keyword_name', CAST(count_if(keyword_name IS NULL) AS BIGINT) FROM wh_keywords
UNION ALL SELECT 'fact_video', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT video_id FROM wh_videos WHERE video_id IS NOT NULL
                                   GROUP BY video_id HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'fact_video', 'null_video_id', CAST(count_if(video_id IS NULL) AS BIGINT) FROM wh_videos
UNION ALL SELECT 'fact_video', 'null_channel_id', CAST(count_if(channel_id IS NULL) AS BIGINT) FROM wh_videos
UNION ALL SELECT 'fact_video', 'null_publish_date', CAST(count_if(publish_date IS NULL) AS BIGINT) FROM wh_videos
UNION ALL SELECT 'bridge_video_keyword', 'duplicate_key',
       CAST((SELECT count(*) FROM (SELECT video_id, keyword_name FROM wh_video_keywords
                                   WHERE video_id IS NOT NULL AND keyword_name IS NOT NULL
                                   GROUP BY video_id, keyword_name HAVING count(*) > 1)) AS BIGINT)
UNION ALL SELECT 'bridge_video_keyword', 'null_video_id', CAST(count_if(video_id IS NULL) AS BIGINT) FROM wh_video_keywords
UNION ALL SELECT 'bridge_video_keyword', 'null_keyword_name', CAST(count_if(keyword_name IS NULL) AS BIGINT) FROM wh_video_keywords
