-- The next fetch cursor: latest published_at, else now (2025-06-01 UTC) minus 7 days.
SELECT coalesce(max(published_at), TIMESTAMPTZ '2025-06-01 00:00:00+00' - INTERVAL 7 DAY) AT TIME ZONE 'UTC' AS cursor
FROM video_observations
