-- Each run's cursor as text: seconds, a fraction only when non-zero, then Z or +00:00.
WITH per_batch AS (
  SELECT batch_id, max(published_at) AS m FROM video_observations GROUP BY batch_id
), cursors AS (
  SELECT r.batch_id,
         coalesce((SELECT max(p.m) FROM per_batch p JOIN fetch_runs e ON e.batch_id = p.batch_id
                   WHERE e.started_at < r.started_at),
                  r.started_at - to_days(r.lookback_days)) AS cursor
  FROM fetch_runs r
), parts AS (
  SELECT batch_id, strftime(cursor AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS secs,
         CAST(epoch_us(cursor) % 1000000 AS BIGINT) AS us
  FROM cursors
)
SELECT batch_id,
       secs || CASE WHEN us <> 0 THEN '.' || lpad(CAST(us AS VARCHAR), 6, '0') ELSE '' END || 'Z' AS zulu_text,
       secs || CASE WHEN us <> 0 THEN '.' || lpad(CAST(us AS VARCHAR), 6, '0') ELSE '' END || '+00:00' AS stage_text
FROM parts
