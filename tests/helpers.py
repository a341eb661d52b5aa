"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from vidmart import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def raw_frame(spark, rows):
    """Raw rows given as dicts; missing fields are null, ingestion_date derived."""
    out = []
    for r in rows:
        r = dict(r)
        if r.get("published_at") is not None and "ingestion_date" not in r:
            r["ingestion_date"] = r["published_at"].strftime("%Y-%m-%d")
        out.append(tuple(r.get(c) for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(out, schemas.RAW)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=repr)
