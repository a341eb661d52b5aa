-- The stage returns exactly the distinct observations written to it.
SELECT DISTINCT batch_id, ingest_seq, video_id, title, description,
       published_at AT TIME ZONE 'UTC' AS published_at, channel_id,
       channel_title, views, likes, comments, keyword
FROM video_observations
