-- A strict drain appends nothing when any line cannot be loaded, else every line.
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
), drained AS (
  SELECT coalesce(TRY_CAST(line->>'$.batch_id' AS BIGINT), batch_id) AS batch_id,
         TRY_CAST(line->>'$.ingest_seq' AS BIGINT) AS ingest_seq,
         line->>'$.video_id' AS video_id, line->>'$.title' AS title,
         line->>'$.description' AS description,
         TRY_CAST(line->>'$.published_at' AS TIMESTAMPTZ) AS published_at,
         line->>'$.channel_id' AS channel_id, line->>'$.channel_title' AS channel_title,
         TRY_CAST(line->>'$.views' AS BIGINT) AS views, TRY_CAST(line->>'$.likes' AS BIGINT) AS likes,
         TRY_CAST(line->>'$.comments' AS BIGINT) AS comments, line->>'$.keyword' AS keyword
  FROM r WHERE reason IS NULL
)
SELECT batch_id, ingest_seq, video_id, title, description,
       published_at AT TIME ZONE 'UTC' AS published_at, channel_id, channel_title,
       views, likes, comments, keyword,
       strftime(published_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingestion_date
FROM drained
WHERE NOT EXISTS (SELECT 1 FROM r WHERE reason IS NOT NULL)
