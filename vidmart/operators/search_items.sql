-- One row per item of every distinct landed page, fields as delivered.
WITH pages AS (
  SELECT DISTINCT batch_id, keyword, page_no, payload FROM search_pages
), items AS (
  SELECT batch_id, keyword, page_no,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS it,
         generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS item_pos
  FROM pages
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND json_type(payload, '$.items') = 'ARRAY' ELSE false END
)
SELECT batch_id, keyword, page_no, CAST(item_pos AS INTEGER) AS item_pos,
       it->>'$.id.kind' AS kind, it->>'$.id.videoId' AS video_id,
       it->>'$.snippet.publishedAt' AS published_at_text, it->>'$.snippet.channelId' AS channel_id,
       it->>'$.snippet.title' AS title, it->>'$.snippet.description' AS description,
       it->>'$.snippet.channelTitle' AS channel_title
FROM items
