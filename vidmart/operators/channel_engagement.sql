-- Engagement and paired-row count per (channel_id, channel_name).
SELECT c.channel_id, c.channel_name,
       CAST(sum(coalesce(f.views, 0) + coalesce(f.likes, 0) + coalesce(f.comments, 0)) AS BIGINT) AS total_engagement,
       CAST(count(*) AS BIGINT) AS total_videos
FROM wh_videos f JOIN wh_channels c ON f.channel_id = c.channel_id
GROUP BY c.channel_id, c.channel_name
