-- Staged fact rows paired with their channel rows; unknown channels dropped.
SELECT f.video_id, f.channel_id, c.channel_name,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes, coalesce(f.comments, 0) AS comments
FROM wh_videos f JOIN wh_channels c ON f.channel_id = c.channel_id
