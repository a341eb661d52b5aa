-- Fact rows per publication day, ascending (a null day is its own row).
SELECT publish_date, CAST(count(*) AS BIGINT) AS video_count
FROM wh_videos GROUP BY publish_date ORDER BY publish_date ASC NULLS FIRST
