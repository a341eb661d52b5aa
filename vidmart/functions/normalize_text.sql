-- Titles and descriptions with everything but ASCII letters, digits and backslash deleted,
-- then lowercased and trimmed; one row per distinct observation.
SELECT DISTINCT batch_id, ingest_seq,
       trim(lower(regexp_replace(title, '[^a-zA-Z0-9\\]', '', 'g'))) AS title_norm,
       trim(lower(regexp_replace(description, '[^a-zA-Z0-9\\]', '', 'g'))) AS description_norm
FROM video_observations
