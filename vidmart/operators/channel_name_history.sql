-- Periods in which a channel kept its name, from the name each run saw last.
WITH valid AS (
  SELECT DISTINCT o.channel_id, o.batch_id, r.started_at, o.ingest_seq, o.channel_title
  FROM video_observations o JOIN fetch_runs r USING (batch_id)
  WHERE video_id IS NOT NULL AND title IS NOT NULL AND description IS NOT NULL
    AND published_at IS NOT NULL AND channel_id IS NOT NULL AND channel_title IS NOT NULL
    AND (views IS NULL OR views >= 0) AND (likes IS NULL OR likes >= 0) AND (comments IS NULL OR comments >= 0)
), names AS (
  SELECT channel_id, batch_id, started_at, arg_max(channel_title, ingest_seq) AS name FROM valid GROUP BY ALL
), marked AS (
  SELECT *, lag(name) OVER (PARTITION BY channel_id ORDER BY started_at, batch_id) AS before FROM names
)
SELECT channel_id, batch_id AS first_batch_id, name AS channel_name, started_at AS valid_from,
       lead(started_at) OVER (PARTITION BY channel_id ORDER BY started_at, batch_id) AS valid_to
FROM marked WHERE before IS DISTINCT FROM name
