-- Titles and descriptions keeping ASCII letters, digits and the six ASCII white space
-- characters, lowercased, with leading and trailing spaces removed.
SELECT DISTINCT batch_id, ingest_seq,
       trim(lower(regexp_replace(title, '[^a-zA-Z0-9 \t\n\r\f\v]', '', 'g'))) AS title_norm,
       trim(lower(regexp_replace(description, '[^a-zA-Z0-9 \t\n\r\f\v]', '', 'g'))) AS description_norm
FROM video_observations
