-- Counters per (run, keyword, video): last response, then last position, wins.
WITH stats_items AS (
  SELECT batch_id, keyword, response_no,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) AS pos
  FROM stat_responses
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
), stats AS (
  SELECT batch_id, keyword, video_id,
         CASE WHEN regexp_full_match(v, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(v) AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(l, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(l) AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(c, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(c) AS BIGINT) END AS comments
  FROM (SELECT batch_id, keyword, it->>'$.id' AS video_id,
               it->>'$.statistics.viewCount' AS v, it->>'$.statistics.likeCount' AS l,
               it->>'$.statistics.commentCount' AS c,
               row_number() OVER (PARTITION BY batch_id, keyword, it->>'$.id'
                                  ORDER BY response_no DESC, pos DESC) AS rn
        FROM stats_items WHERE it->>'$.id' IS NOT NULL)
  WHERE rn = 1
)
SELECT batch_id, keyword, video_id, views, likes, comments FROM stats
