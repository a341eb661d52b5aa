-- Accounting of every raw row: copies, incomplete, negative counters, superseded, kept.
WITH d AS (SELECT DISTINCT * FROM video_observations),
flag AS (
  SELECT *,
         (video_id IS NULL OR title IS NULL OR description IS NULL OR published_at IS NULL
          OR channel_id IS NULL OR channel_title IS NULL) AS incomplete,
         (coalesce(views, 0) < 0 OR coalesce(likes, 0) < 0 OR coalesce(comments, 0) < 0) AS negative
  FROM d
), counts AS (
  SELECT (SELECT count(*) FROM video_observations) AS total,
         (SELECT count(*) FROM d) AS distinct_rows,
         (SELECT count(*) FROM flag WHERE incomplete) AS incomplete,
         (SELECT count(*) FROM flag WHERE NOT incomplete AND negative) AS negative,
         (SELECT count(*) FROM flag WHERE NOT incomplete AND NOT negative) AS valid,
         (SELECT count(*) FROM (SELECT DISTINCT video_id, keyword FROM flag
                                WHERE NOT incomplete AND NOT negative)) AS kept
)
SELECT 'rows' AS rule, CAST(total AS BIGINT) AS row_count FROM counts
UNION ALL SELECT 'copies', CAST(total - distinct_rows AS BIGINT) FROM counts
UNION ALL SELECT 'incomplete', CAST(incomplete AS BIGINT) FROM counts
UNION ALL SELECT 'negative_counter', CAST(negative AS BIGINT) FROM counts
UNION ALL SELECT 'superseded', CAST(valid - kept AS BIGINT) FROM counts
UNION ALL SELECT 'kept', CAST(kept AS BIGINT) FROM counts
