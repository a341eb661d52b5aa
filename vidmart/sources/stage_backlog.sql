-- Per staged batch: lines pending, already in raw, and unloadable.
WITH l AS (
  SELECT batch_id, line_no, obj, CASE WHEN obj THEN raw_line ELSE '{}' END AS line
  FROM (SELECT batch_id, line_no, line AS raw_line,
               CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
        FROM stage_lines)
), c AS (
  SELECT *,
    obj
    AND (coalesce(json_type(line, '$.views'), 'NULL') IN ('BIGINT', 'NULL')
         OR (json_type(line, '$.views') = 'UBIGINT' AND TRY_CAST(line->>'$.views' AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(line, '$.likes'), 'NULL') IN ('BIGINT', 'NULL')
         OR (json_type(line, '$.likes') = 'UBIGINT' AND TRY_CAST(line->>'$.likes' AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(line, '$.comments'), 'NULL') IN ('BIGINT', 'NULL')
         OR (json_type(line, '$.comments') = 'UBIGINT' AND TRY_CAST(line->>'$.comments' AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(line, '$.published_at'), 'NULL') = 'NULL'
         OR (json_type(line, '$.published_at') = 'VARCHAR'
             AND regexp_full_match(line->>'$.published_at',
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?'))) AS well_formed
  FROM l
), r AS (
  SELECT *,
    CASE WHEN NOT well_formed THEN 'malformed'
         WHEN line->>'$.video_id' IS NULL OR line->>'$.title' IS NULL OR line->>'$.description' IS NULL
           OR line->>'$.published_at' IS NULL OR line->>'$.channel_id' IS NULL
           OR line->>'$.channel_title' IS NULL THEN 'missing_required' END AS reason
  FROM c
), known AS (
  SELECT DISTINCT batch_id, ingest_seq FROM video_observations
), states AS (
  SELECT r.batch_id, reason IS NOT NULL AS bad, known.batch_id IS NOT NULL AS drained
  FROM r LEFT JOIN known ON known.batch_id = TRY_CAST(line->>'$.batch_id' AS BIGINT)
                        AND known.ingest_seq = TRY_CAST(line->>'$.ingest_seq' AS BIGINT)
)
SELECT batch_id, count(*) FILTER (NOT bad AND NOT drained) AS pending_lines,
       count(*) FILTER (NOT bad AND drained) AS drained_lines, count(*) FILTER (bad) AS quarantined_lines
FROM states GROUP BY batch_id
