"""DataFrame-to-DataFrame operators: cleaning, star schema, marts, quality, keywords, ingest."""
