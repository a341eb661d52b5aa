"""vidmart: trending-keyword video analytics on Apache Spark.

Landed trend feeds, search responses and statistics responses become an
append-only raw table of video observations.  The raw table is cleaned and
deduplicated, modelled as a star schema (channels, keywords, videos and the
video-keyword bridge) and summarised as four marts.

* ``vidmart.functions``: column expressions (normalisation, parsing, formatting)
* ``vidmart.operators``: DataFrame-to-DataFrame operators, no I/O
* ``vidmart.sources``: reads and writes (landed tables, stage, lake, JDBC, catalog)
* ``vidmart.streaming``: the stage drain and continuous cleaning
* ``vidmart.plans``: multi-step jobs that read and write tables
* ``vidmart.jobs``: one runnable job per query, ``job(spark, folder)``
"""
