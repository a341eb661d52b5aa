-- The 100 most viewed distinct rows per (batch, keyword).
SELECT batch_id, keyword, CAST(rank AS INTEGER) AS rank, video_id, ingest_seq, views
FROM (SELECT batch_id, keyword, video_id, ingest_seq, views,
             row_number() OVER (PARTITION BY batch_id, keyword
                                ORDER BY views DESC NULLS LAST, video_id ASC, ingest_seq ASC) AS rank
      FROM (SELECT DISTINCT batch_id, keyword, video_id, ingest_seq, views FROM video_observations))
WHERE rank <= 100
