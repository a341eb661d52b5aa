-- Bridge rows paired with their video's staged counters; repeats multiply.
SELECT b.keyword_name, b.video_id,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes, coalesce(f.comments, 0) AS comments
FROM wh_video_keywords b JOIN wh_videos f ON b.video_id = f.video_id
