-- Every staged fact row with each matching channel row, or once with a null name.
SELECT f.video_id, c.channel_name, f.publish_date,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes, coalesce(f.comments, 0) AS comments
FROM wh_videos f LEFT JOIN wh_channels c ON f.channel_id = c.channel_id
