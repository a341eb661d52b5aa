-- Rows whose non-null reference matches no parent key.
SELECT 'fact_video' AS table_name, 'channel_fk' AS rule,
       CAST(count(*) AS BIGINT) AS violations
FROM wh_videos f
WHERE f.channel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_channels c WHERE c.channel_id = f.channel_id)
UNION ALL
SELECT 'bridge_video_keyword', 'video_fk', CAST(count(*) AS BIGINT)
FROM wh_video_keywords b
WHERE b.video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM wh_videos f WHERE f.video_id = b.video_id)
UNION ALL
SELECT 'bridge_video_keyword', 'keyword_fk', CAST(count(*) AS BIGINT)
FROM wh_video_keywords b
WHERE b.keyword_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wh_keywords k WHERE k.keyword_name = b.keyword_name)
