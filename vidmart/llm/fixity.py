"""WARC records and a Merkle audit of their replicas.

Pages are laid out as WARC records in archives.  Each record has a hash; records in
one stretch of bytes form a leaf, and every further level joins a fixed number of
neighbouring ranges, up to one root per archive.  Two replicas are compared from their
roots down: only branches whose hashes differ are followed, until the records
that are altered, missing or added are found.  Records of these branches are matched
by content and id, so one that only moved to another offset is intact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vidmart.llm.storage import written

FAN_OUT = 16
LEAF_BYTES = 64 * 1024
BLANK_LINE, FIRST_LINE = b"\r\n\r\n", b"WARC/1.1\r\n"
RECORD_ID = re.compile(rb"\r\nWARC-Record-ID: <urn:page:(-?\d{1,18})>\r\n")
BODY_LENGTH = re.compile(rb"\r\nContent-Length: (\d{1,18})\r\n\r\n")
STORED = pa.schema([("archive", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                    ("record", pa.binary())])


def warc_records(pages: DataFrame, pages_per_archive: int = 1000) -> DataFrame:
    """archive, offset, length, page_id and the full text of each page's WARC record.

    An archive holds the pages of one range of page ids, in order of id; offsets count bytes.
    Null urls and bodies count as empty; pages without an id are left out.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"))
    records = (pages.filter(F.col("page_id").isNotNull())
               .select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), "page_id",
                       F.concat(head, body, F.lit("\r\n\r\n")).alias("record"))
               .withColumn("length", F.octet_length("record").cast("long")))
    before = (Window.partitionBy("archive").orderBy("page_id", "record")
              .rowsBetween(Window.unboundedPreceding, -1))
    return records.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length",
                          "page_id", "record")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the records as WARC text files, one folder per archive, in order of their offsets."""
    (records.repartition("archive").sortWithinPartitions("archive", "offset")
     .select("archive", F.expr("left(record, length(record) - 4)").alias("record"))
     .write.partitionBy("archive").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", 0).text(path))


def split_records(data: bytes) -> Iterator[tuple[int, int, int | None, bytes]]:
    """offset, length, page id and bytes of every record of an archive.

    A record whose stated length does not lead to the next one ends where the next one
    begins; one whose id cannot be read has none.
    """
    at = 0
    while at < len(data):
        head = data[at:data.find(BLANK_LINE, at) + 4]
        stated, page = BODY_LENGTH.search(head), RECORD_ID.search(head)
        end = at + len(head) + int(stated[1]) + 4 if stated else 0
        if not stated or data[end - 4:end] != BLANK_LINE or end < len(data) and not data.startswith(FIRST_LINE, end):
            following = data.find(BLANK_LINE + FIRST_LINE, at)
            end = len(data) if following < 0 else following + 4
        yield at, end - at, int(page[1]) if page else None, data[at:end]
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives that ``write_archives`` wrote, like ``warc_records`` but with ``record`` as bytes."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch.column("archive"), batch.column("content")):
                rows = [(archive.as_py(), *record) for record in split_records(data.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), STORED)], schema=STORED)

    files = spark.read.format("binaryFile").load(path).select(F.col("archive").cast("long"), "content")
    return files.mapInArrow(split, "archive long, offset long, length long, page_id long, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    return records.select("archive", "offset", "length", "page_id", F.sha2("record", 256).alias("hash"))


def tree_level(children: DataFrame, width: int) -> DataFrame:
    """One hash per archive and range of ``width`` bytes, over its children in order of offset."""
    start = F.col("offset") - F.pmod("offset", F.lit(width))
    parts = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    joined = F.transform(parts, lambda p: F.concat_ws(":", p["offset"], p["hash"]))
    return (children.groupBy("archive", start.alias("range_start")).agg(F.sha2(F.array_join(joined, "\n"), 256).alias("hash"))
            .withColumnRenamed("range_start", "offset"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas differ: archive, offset, both page ids and hashes, and ``fault``.

    Inputs are ``warc_records``-like tables (archive, offset, length, page_id,
    record).  ``fault`` is altered, missing (not in the right replica) or added (only there);
    ``offset`` is the left one unless the record is added.  Records that only moved are no faults.
    One whose id is unreadable on the right is missing under its id and added without one.
    Equal replicas, also empty ones, give no rows; repeated records at one offset
    count as one.
    """
    sides = [written(record_hashes(side).distinct(), "record-hashes") for side in (left, right)]
    end = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels, width = [tuple(sides)], LEAF_BYTES
    while True:
        levels.append(tuple(written(tree_level(side, width), "range-hashes") for side in levels[-1]))
        if width > end:
            break
        width *= FAN_OUT
    suspect = differing(*levels[-1]).select("archive", "offset")
    for below in reversed(levels[:-1]):
        parent = F.col("offset") - F.pmod("offset", F.lit(width))
        branches = [side.withColumn("parent", parent).join(
            suspect.withColumnRenamed("offset", "parent"), ["archive", "parent"], "left_semi").drop("parent")
            for side in below]
        if below is levels[0]:
            return differing_records(*branches)
        suspect, width = differing(*branches), max(LEAF_BYTES, width // FAN_OUT)


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """archive and offset of the ranges whose hash is not the same on both sides."""
    return (left.withColumnRenamed("hash", "left_hash")
            .join(right.withColumnRenamed("hash", "right_hash"), ["archive", "offset"], "full_outer")
            .filter(~F.col("left_hash").eqNullSafe(F.col("right_hash"))).select("archive", "offset"))


def differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records without an equal one on the other side, paired by page id; equal copies match one to one."""
    def numbered(side: DataFrame, key: str) -> DataFrame:
        return side.withColumn("copy", F.row_number().over(Window.partitionBy("archive", key).orderBy("offset", "hash")))

    sides = [numbered(side, "hash") for side in (left, right)]
    changed = [numbered(one.join(other.select("archive", "hash", "copy"), ["archive", "hash", "copy"], "left_anti"), "page_id")
               .select("archive", "copy", "page_id", *[F.col(c).alias(f"{name}_{c}") for c in ("offset", "hash")],
                       F.col("page_id").alias(f"{name}_page_id"))
               for name, one, other in (("left", *sides), ("right", *reversed(sides)))]
    fault = (F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "added")
             .otherwise("altered"))
    return (changed[0].join(changed[1], ["archive", "page_id", "copy"], "full_outer")
            .select("archive", F.coalesce("left_offset", "right_offset").alias("offset"), "left_page_id", "left_hash",
                    "right_page_id", "right_hash", fault.alias("fault")))
