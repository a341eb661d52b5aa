-- Every distinct raw row once.
SELECT DISTINCT batch_id, ingest_seq, * EXCLUDE (batch_id, ingest_seq) FROM video_observations
