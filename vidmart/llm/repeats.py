"""Removal of long repeated byte strings by column-wise suffix sorting.

Every string of the wanted length contains an anchor: the window with the smallest hash among all windows of
a fixed, smaller width in it.  Equal strings have the same anchor at the
same place.  So repeats are found by comparing the segments around equal
anchors, lined up at the anchor.

Segments that equal another one are repeated throughout.  The others are sorted by
suffix, column by column from the right: each round inserts one byte per
segment, which yields the sorted order of the suffixes that start there and the common prefix of
neighbours.  Where it reaches the wanted length, a repeated string starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from vidmart.llm.hashing import prefix_sums, range_hashes
from vidmart.llm.storage import written

LENGTH = 400
#: Fills up segments cut short by the start or end of a text; no byte has this value.
NOTHING = 256
#: Segments sorted together.
SORTED_AT_ONCE = 20_000
#: Anchors with more different segments than a task can hold (65 MB) are resolved by counting strings instead.
CROWDED = 100_000


class Sizes(NamedTuple):
    """Lengths in bytes that follow from the length of the shortest string to remove."""

    length: int

    @property
    def anchor(self) -> int:
        return self.length * 3 // 8

    @property
    def reach(self) -> int:
        """An anchor may start this far from the start of a string that contains it."""
        return self.length - self.anchor

    @property
    def width(self) -> int:
        return self.length + self.reach


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window, from running minima within blocks of the window's width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: np.ndarray, sizes: Sizes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all anchors, their hashes, and the hashes of the segments around them."""
    reach = sizes.reach
    sums = prefix_sums(data)
    starts = np.arange(len(data) - sizes.anchor + 1)
    hashes = range_hashes(sums, starts, starts + sizes.anchor)
    smallest = sliding_minimum(hashes, reach + 1)
    edge = np.zeros(reach, dtype=np.uint64)
    highest = ~sliding_minimum(~np.concatenate([edge, smallest, edge]), reach + 1)
    at = np.flatnonzero(highest == hashes)
    before, after = np.minimum(at, reach), np.minimum(len(data) - at, sizes.length)
    around = range_hashes(sums, at - before, at + after) + (before * 1000 + after).astype(np.uint64)
    return at, hashes[at], around


def find_anchors(batches: Iterator[pd.DataFrame], sizes: Sizes) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for first in range(0, len(rows), 500):
            some = rows.iloc[first:first + 500]
            ids, found = [], []
            for doc_id, text in zip(some["doc_id"], some["text"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
                if len(data) >= sizes.length:
                    found.append(anchors(data, sizes))
                    ids.append(np.full(len(found[-1][0]), doc_id))
            if found:
                at, anchor, segment = (np.concatenate(part) for part in zip(*found))
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "at": at.astype(np.int32),
                                    "anchor": anchor.view(np.int64), "segment": segment.view(np.int64)})


def repeated_starts(columns: np.ndarray, lengths: np.ndarray, length: int) -> np.ndarray:
    """For each segment (a row, padded to one width) and column: does a repeated string start there?

    ``order`` holds the rows sorted by their suffix from the current column on, ``common`` the length of the
    prefix that each shares with the one before it.
    """
    rows, width = columns.shape
    order, common = np.arange(rows), np.zeros(rows + 1, dtype=np.int32)
    found = np.zeros((rows, width), dtype=bool)
    for column in range(width - 1, -1, -1):
        inserted = columns[order, column]
        places = np.argsort(inserted, kind="stable")
        symbols = inserted[places]
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        shared = np.zeros(rows, dtype=np.int32)
        for start, end in zip(first, [*first[1:], rows]):
            if end - start > 1:
                same = places[start:end]
                # the prefix shared by two rows is the least of all between them in the former order
                shared[start + 1:end] = np.minimum.reduceat(common, same + 1)[:-1] + 1
        order, common[:-1] = order[places], shared
        if column + length <= width:
            long = shared >= length
            found[order, column] = long | np.concatenate([long[1:], [False]])
    return found & (np.arange(width) + length <= lengths[:, None])


def cut_segments(batches: Iterator[pd.DataFrame], sizes: Sizes) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted segments, laid out so that the anchor is always in the same column."""
    for rows in batches:
        for text, wanted in zip(rows["text"], rows["wanted"]):
            data = text.encode("utf-8", "replace")
            yield pd.DataFrame([(w["anchor"], w["segment"], max(0, sizes.reach - w["at"]),
                                 data[max(0, w["at"] - sizes.reach):w["at"] + sizes.length]) for w in wanted],
                               columns=["anchor", "segment", "indent", "data"])


def compare_segments(batches: Iterator[pd.DataFrame], sizes: Sizes) -> Iterator[pd.DataFrame]:
    """Repeated stretches of each segment; rows come sorted by anchor."""
    waiting: list[pd.DataFrame] = []
    for rows in batches:
        waiting.append(rows)
        if sum(map(len, waiting)) >= SORTED_AT_ONCE:
            rows = pd.concat(waiting, ignore_index=True)
            whole = int(np.searchsorted(rows["anchor"], rows["anchor"].iloc[-1]))
            waiting = [rows.iloc[whole:]]
            yield from repeated_stretches(rows.iloc[:whole], sizes)
    if waiting:
        yield from repeated_stretches(pd.concat(waiting, ignore_index=True), sizes)


def repeated_stretches(rows: pd.DataFrame, sizes: Sizes) -> Iterator[pd.DataFrame]:
    if len(rows) < 2:
        return
    columns = np.full((len(rows), sizes.width), NOTHING, dtype=np.uint16)
    for row, indent, data in zip(columns, rows["indent"], rows["data"]):
        row[indent:indent + len(data)] = np.frombuffer(data, dtype=np.uint8)
    indents = rows["indent"].to_numpy()
    found = repeated_starts(columns, indents + rows["data"].map(len).to_numpy(), sizes.length)
    found &= np.arange(sizes.width) >= indents[:, None]
    row, first, last = runs(found)
    yield pd.DataFrame({"anchor": rows["anchor"].to_numpy()[row], "segment": rows["segment"].to_numpy()[row],
                        "first": first - sizes.reach, "last": last - sizes.reach + sizes.length})


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of true values."""
    edges = np.diff(np.pad(flags.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def string_hashes(batches: Iterator[pd.DataFrame], sizes: Sizes) -> Iterator[pd.DataFrame]:
    """Hash of every string of full length in each segment, with its place relative to the anchor."""
    for rows in batches:
        for anchor, segment, indent, data in zip(rows["anchor"], rows["segment"], rows["indent"], rows["data"]):
            starts = np.arange(len(data) - sizes.length + 1)
            if len(starts):
                hashes = range_hashes(prefix_sums(np.frombuffer(data, dtype=np.uint8)), starts, starts + sizes.length)
                yield pd.DataFrame({"anchor": anchor, "segment": segment, "first": starts + indent - sizes.reach,
                                    "string": hashes.view(np.int64)})


def join_starts(batches: Iterator[pd.DataFrame], sizes: Sizes) -> Iterator[pd.DataFrame]:
    """Stretches covered by strings that start at neighbouring places."""
    for rows in batches:
        for anchor, segment, starts in zip(rows["anchor"], rows["segment"], rows["starts"]):
            parts = np.split(np.sort(starts), np.flatnonzero(np.diff(np.sort(starts)) > 1) + 1)
            yield pd.DataFrame({"anchor": anchor, "segment": segment, "first": [p[0] for p in parts],
                                "last": [p[-1] + sizes.length for p in parts]})


def repeated_spans(docs: DataFrame, sizes: Sizes) -> DataFrame:
    """doc_id and ``spans``, the (start, end) byte ranges covered by repeated strings; they may overlap."""
    found = docs.mapInPandas(partial(find_anchors, sizes=sizes), "doc_id long, at int, anchor long, segment long")
    places = Window.partitionBy("anchor")
    meeting = written(found.select("*", F.count("*").over(places).alias("places"),
                                   (F.min("segment").over(places) != F.max("segment").over(places)).alias("differ"))
                      .filter("places > 1").drop("places"), "shared-anchors")
    segments = written(meeting.groupBy("anchor", "segment", "differ")
                       .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("sample")), "segments")
    copied = (meeting.join(segments.filter("copies > 1").select("anchor", "segment"), ["anchor", "segment"])
              .select("doc_id", F.greatest(F.col("at") - sizes.reach, F.lit(0)).alias("start"),
                      (F.col("at") + sizes.length).alias("end")))

    wanted = (segments.filter("differ").groupBy(F.col("sample.doc_id").alias("doc_id"))
              .agg(F.collect_list(F.struct("anchor", "segment", F.col("sample.at").alias("at"))).alias("wanted")))
    cut = written(docs.join(wanted, "doc_id").mapInPandas(
        partial(cut_segments, sizes=sizes), "anchor long, segment long, indent int, data binary"), "segment-bytes")
    crowds = (segments.filter("differ").groupBy("anchor").agg(F.count("*").alias("kinds"))
              .filter(F.col("kinds") > CROWDED).select("anchor"))
    stretch = "anchor long, segment long, first int, last int"
    sorted_out = (cut.join(crowds, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "segment")
                  .mapInPandas(partial(compare_segments, sizes=sizes), stretch))
    strings = cut.join(crowds, "anchor", "left_semi").mapInPandas(
        partial(string_hashes, sizes=sizes), "anchor long, segment long, first int, string long")
    repeated = (strings.groupBy("anchor", "first", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n"))
    counted = (strings.join(repeated, ["anchor", "first", "string"])
               .groupBy("anchor", "segment").agg(F.collect_list("first").alias("starts"))
               .mapInPandas(partial(join_starts, sizes=sizes), stretch))
    partly = (meeting.join(sorted_out.unionByName(counted), ["anchor", "segment"])
              .select("doc_id", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last")).alias("end")))
    return copied.union(partly).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def keep_rest(data: bytes, spans: list) -> tuple[bytes, int]:
    """What the spans leave of ``data``, and in how many runs they remove the rest."""
    change = np.zeros(len(data) + 1, dtype=np.int64)
    for span in spans:
        change[span["start"]] += 1
        change[min(span["end"], len(data))] -= 1
    removed = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, dtype=np.uint8)[~removed].tobytes()
    return kept, int(np.count_nonzero(np.diff(np.concatenate([[False], removed]).astype(np.int8)) == 1))


def rest_of(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text; characters that lose some of their bytes go as a whole."""
    found = []
    for text, removed in zip(texts, spans):
        data = text.encode("utf-8", "replace")
        kept, n_spans = keep_rest(data, removed) if removed is not None else (data, 0)
        found.append((len(data), len(data) - len(kept), n_spans, kept.decode("utf-8", "ignore"),
                      hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "text", "sha256"])


def with_rest(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with a struct ``rest``: n_bytes, n_removed, n_spans, text (what is left) and sha256 of its bytes.

    A byte is removed if a string of ``length`` bytes that covers it also
    starts anywhere else, in the same text or another; all copies go, the first
    too.  Null texts count as empty; shorter texts stay whole.  Ids are unique,
    and rows without one stay whole; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = written(repeated_spans(texts, Sizes(length)), "repeated-spans")
    # not deterministic to Spark, so that a filter on the result does not cut every text a second time
    rest = F.pandas_udf(rest_of, "n_bytes long, n_removed long, n_spans long, text string, sha256 string").asNondeterministic()
    return (docs.join(spans, "doc_id", "left")
            .withColumn("rest", rest(F.coalesce("text", F.lit("")), "spans")).drop("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept text and kept_sha256 of every document, by the rules of ``with_rest``.

    ``docs`` needs doc_id and text; other columns are ignored.
    """
    return with_rest(docs.select("doc_id", "text")).select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.col("rest.text").alias("kept"),
        F.col("rest.sha256").alias("kept_sha256"))
