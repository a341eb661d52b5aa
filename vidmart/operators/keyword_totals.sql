-- Distinct videos and counter sums per keyword over bridge rows paired with fact rows.
SELECT b.keyword_name,
       CAST(count(DISTINCT f.video_id) AS BIGINT) AS total_videos,
       CAST(sum(coalesce(f.views, 0)) AS BIGINT) AS total_views,
       CAST(sum(coalesce(f.likes, 0)) AS BIGINT) AS total_likes,
       CAST(sum(coalesce(f.comments, 0)) AS BIGINT) AS total_comments
FROM wh_video_keywords b JOIN wh_videos f ON b.video_id = f.video_id
GROUP BY b.keyword_name
