-- Fact rows and views (nulls as zero) per channel and publication day.
SELECT channel_id, publish_date, CAST(count(*) AS BIGINT) AS video_count,
       CAST(sum(coalesce(views, 0)) AS BIGINT) AS total_views
FROM wh_videos
GROUP BY channel_id, publish_date
