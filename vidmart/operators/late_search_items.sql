-- Records published strictly before their run's cursor.
WITH pages AS (
  SELECT DISTINCT batch_id, keyword, page_no, payload FROM search_pages
), parsed AS (
  SELECT batch_id, keyword, page_no, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM pages
), flags AS (
  SELECT batch_id, keyword, page_no, payload, ok,
         CASE WHEN ok THEN coalesce(payload->>'$.nextPageToken', '') <> '' ELSE false END AS has_next
  FROM parsed
), stops AS (
  SELECT batch_id, keyword, min(page_no) FILTER (WHERE NOT has_next) AS stop
  FROM flags GROUP BY batch_id, keyword
), kept AS (
  SELECT f.* FROM flags f
  JOIN stops s ON s.batch_id = f.batch_id AND s.keyword = f.keyword
  LEFT JOIN fetch_runs r ON r.batch_id = f.batch_id
  WHERE (s.stop IS NULL OR f.page_no <= s.stop) AND f.page_no < coalesce(r.max_pages, 4)
), items AS (
  SELECT batch_id, keyword, page_no,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS item_pos
  FROM kept WHERE CASE WHEN ok THEN json_type(payload, '$.items') = 'ARRAY' ELSE false END
), records AS (
  SELECT batch_id, keyword, page_no, CAST(item_pos AS INTEGER) AS item_pos,
         it->>'$.id.videoId' AS video_id,
         coalesce(it->>'$.snippet.title', '') AS title,
         coalesce(it->>'$.snippet.description', '') AS description,
         CASE WHEN regexp_full_match(it->>'$.snippet.publishedAt',
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
              THEN TRY_CAST(it->>'$.snippet.publishedAt' AS TIMESTAMPTZ) END AS published_at,
         coalesce(it->>'$.snippet.channelId', '') AS channel_id,
         coalesce(it->>'$.snippet.channelTitle', '') AS channel_title
  FROM items
), valid_records AS (
  SELECT * FROM records
  WHERE video_id IS NOT NULL AND video_id <> '' AND published_at IS NOT NULL
), per_batch AS (
  SELECT batch_id, max(published_at) AS m FROM video_observations GROUP BY batch_id
), cursors AS (
  SELECT r.batch_id,
         coalesce((SELECT max(p.m) FROM per_batch p JOIN fetch_runs e ON e.batch_id = p.batch_id
                   WHERE e.started_at < r.started_at),
                  r.started_at - to_days(r.lookback_days)) AS cursor
  FROM fetch_runs r
)
SELECT r.batch_id, r.keyword, r.page_no, r.item_pos, r.video_id,
       r.published_at AT TIME ZONE 'UTC' AS published_at, c.cursor AT TIME ZONE 'UTC' AS cursor
FROM valid_records r JOIN cursors c ON c.batch_id = r.batch_id
WHERE r.published_at < c.cursor
