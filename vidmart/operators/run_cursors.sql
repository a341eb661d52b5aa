-- Per run: latest published_at of raw rows from runs started strictly earlier, else its lookback.
WITH per_batch AS (
  SELECT batch_id, max(published_at) AS m FROM video_observations GROUP BY batch_id
)
SELECT r.batch_id,
       coalesce((SELECT max(p.m) FROM per_batch p JOIN fetch_runs e ON e.batch_id = p.batch_id
                 WHERE e.started_at < r.started_at),
                r.started_at - to_days(r.lookback_days)) AT TIME ZONE 'UTC' AS cursor
FROM fetch_runs r
