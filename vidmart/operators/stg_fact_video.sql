-- The fact table with null counters read as zero; repeats kept.
SELECT video_id, channel_id, publish_date,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments
FROM wh_videos
