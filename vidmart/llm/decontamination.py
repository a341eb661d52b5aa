"""Benchmark decontamination: find and remove passages of test items in documents.

The distinct word windows of all items form a hash set that is sent to every
task.  A document's words are hashed once; the hash of every window of its words
follows from their sums.  What the set holds is compared word by word before it counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from vidmart.llm.hashing import POWERS, prefix_sums, range_hashes, scrambled
from vidmart.llm.storage import written
from vidmart.llm.words import spaced

#: Windows sent to the tasks at once, some 100 MB; larger benchmarks take several passes over the documents.
WINDOWS_AT_ONCE = 500_000
LEAKS = "struct<n_words: bigint, hits: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a spaced text starts and ends."""
    edges = np.flatnonzero(np.diff(np.frombuffer(b" " + text + b" ", dtype=np.uint8) != 0x20))
    return edges[::2], edges[1::2]


def word_sums(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Running sums of the words' hashes, from which ``window_hashes`` takes those of any window."""
    hashes = range_hashes(prefix_sums(np.frombuffer(text, dtype=np.uint8)), starts, ends)
    up, _ = POWERS.upto(len(hashes))
    return np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * up, dtype=np.uint64)])


def window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    _, down = POWERS.upto(len(sums))
    return scrambled((sums[size:] - sums[:-size]) * down[:len(sums) - size] + np.uint64(size))


def item_windows(size: int):
    """Windows of each item: ``size`` words, or all of them if there are fewer."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for item, text in zip(rows["item"], rows["text"]):
                text = spaced(text)
                words = text.split()
                if words:
                    n = min(size, len(words))
                    hashes = window_hashes(word_sums(text, *word_places(text)), n)
                    yield pd.DataFrame({"item": item, "size": n, "hash": hashes.view(np.int64),
                                        "words": [b" ".join(words[i:i + n]) for i in range(len(hashes))]})
    return cut


@dataclass
class WindowSet:
    """Distinct windows of one size, sorted by hash, with the items that each occurs in."""

    size: int
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]
    #: True at the low bits of every hash; rules out most windows of a document with one look.
    seen: np.ndarray

    @classmethod
    def of(cls, size: int, rows: pd.DataFrame) -> "WindowSet":
        groups = rows.assign(hash=rows["hash"].to_numpy().view(np.uint64)).groupby(["hash", "words"])["item"].agg(list)
        hashes = groups.index.get_level_values("hash").to_numpy(dtype=np.uint64)
        seen = np.zeros(1 << min(26, max(16, (16 * len(hashes)).bit_length())), dtype=bool)
        seen[hashes & np.uint64(len(seen) - 1)] = True
        return cls(size, hashes, groups.index.get_level_values("words").tolist(), groups.tolist(), seen)

    def occurring(self, text: bytes, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first word, window) of every window of the text that is in the set."""
        if len(starts) < self.size:
            return
        hashes = window_hashes(sums, self.size)
        places = np.flatnonzero(self.seen[hashes & np.uint64(len(self.seen) - 1)])
        low, high = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
        equal = low < high
        for place, first, last in zip(places[equal].tolist(), low[equal].tolist(), high[equal].tolist()):
            words = b" ".join(text[starts[place]:ends[place + self.size - 1]].split())
            for window in range(first, last):
                if self.words[window] == words:
                    yield place, window


def look_up(text: str | None, sets: list[WindowSet], hits: Iterable = (), items: Iterable = ()) -> tuple[int, list[dict], list[str]]:
    """Number of words, runs of words inside occurring windows, and their items; ``hits`` and ``items`` are known before."""
    text = spaced(text)
    starts, ends = word_places(text)
    change, items = np.zeros(len(starts) + 1, dtype=np.int64), set(items)
    for run in hits:
        change[run["first"]] += 1
        change[run["last"]] -= 1
    sums = word_sums(text, starts, ends)
    for some in sets:
        windows = set()
        for place, window in some.occurring(text, starts, ends, sums):
            change[place] += 1
            change[place + some.size] -= 1
            windows.add(window)
        items.update(*(some.items[window] for window in windows))
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    return len(starts), [{"first": a, "last": b} for a, b in edges.reshape(-1, 2).tolist()], sorted(items)


def with_leaks(docs: DataFrame, items: DataFrame, size: int = 10, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``docs`` with a struct ``leaks``: n_words, hits (runs of words, ``last`` excluded) and the ids of the items found.

    ``items`` has item_id and text.  A run of ``size`` consecutive words of an
    item is a leak wherever it occurs in a document, and so is a whole item
    of fewer words.  Letter case and ASCII punctuation do not matter.  Null
    texts and items without words have no windows; repeated rows are judged alike, and
    repeated items count once.
    """
    spark = docs.sparkSession
    cut = written(items.select(F.col("item_id").cast("string").alias("item"), "text")
                  .mapInPandas(item_windows(size), "item string, size int, hash long, words binary").distinct(), "item-windows")
    blocks = max(1, -(-cut.count() // windows_at_once))
    for block in range(blocks):
        rows = cut.filter(F.pmod(F.xxhash64("hash", "item"), F.lit(blocks)) == block).toPandas()
        sets = spark.sparkContext.broadcast([WindowSet.of(int(n), some) for n, some in rows.groupby("size")])
        if block:
            docs = with_more_leaks(written(docs, "decontaminated"), sets)
        else:
            docs = docs.withColumn("leaks", found_in(sets)("text"))
    return docs


def found_in(sets: Broadcast):
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([look_up(text, sets.value) for text in texts], columns=["n_words", "hits", "items"])

    return F.pandas_udf(find, LEAKS)


def with_more_leaks(docs: DataFrame, sets: Broadcast) -> DataFrame:
    """Add what ``sets`` finds to the leaks found before."""
    def find(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([look_up(text, sets.value, hits, items) for text, hits, items
                             in zip(texts, before["hits"], before["items"])], columns=["n_words", "hits", "items"])

    return docs.withColumn("leaks", F.pandas_udf(find, LEAKS)("text", "leaks"))


def n_hit(leaks: str = "leaks") -> Column:
    """Number of words inside leaked passages."""
    return F.aggregate(F.col(leaks)["hits"], F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])


def without_leaks(text: str = "text", leaks: str = "leaks") -> Column:
    """The text without its leaked passages, from the first letter of each to its last."""
    def cut(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
        left = []
        for text, hits in zip(texts, found["hits"]):
            if text is not None and hits is not None and len(hits):
                data = text.encode("utf-8", "replace")
                starts, ends = word_places(spaced(text))
                kept = [0, *(place for run in hits for place in (starts[run["first"]], ends[run["last"] - 1])), len(data)]
                text = b"".join(data[a:b] for a, b in zip(kept[::2], kept[1::2])).decode("utf-8", "replace")
            left.append(text)
        return pd.Series(left, dtype=object)

    return F.pandas_udf(cut, "string")(F.col(text), F.col(leaks))


def without_leaked_documents(docs: DataFrame, items: DataFrame, most: float = 0.5, size: int = 10) -> DataFrame:
    """``docs`` without those of whose words more than a share of ``most`` is leaked; from the others the passages are cut."""
    found = written(with_leaks(docs, items, size), "leaks")
    kept = found.filter(n_hit() <= F.col("leaks.n_words") * most)
    return kept.withColumn("text", without_leaks()).drop("leaks")
