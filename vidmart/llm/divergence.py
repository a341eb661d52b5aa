"""Source divergence audit: how the word use of each source differs from that of others in its language.

Texts are first counted as chunks between white space.  Every distinct chunk is
then split into terms once, and its terms take over its counts.

Counts travel as rows of (word, lang, source, doc, n).  About documents it only matters whether a
term occurs in enough of them.  So once that is known of a word, its rows no longer name
documents (``doc`` is null) and are added up by source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vidmart.llm.storage import written

#: Lower-cases ASCII letters and turns all other ASCII characters but the line end into spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() or b == 0x0A else 0x20 for b in bytes(range(256)).lower())
#: Bytes of text, rows of counts and terms that a task handles at once.
TEXT_AT_ONCE, COUNTS_AT_ONCE, TERMS_AT_ONCE = 32_000_000, 2_000_000, 20_000
UNITS = 10**9
COUNTS = "word string, lang string, source string, doc long, n long"


def combined(counts: pd.DataFrame, enough: int) -> pd.DataFrame:
    """Add up counts (integer columns; ``doc`` is -1 where no document is named).

    Words that occur in ``enough`` documents of a language lose the names of these documents.
    """
    known = counts.assign(docs=np.where(counts["doc"] < 0, enough, 1)).groupby(["word", "lang"], sort=False)["docs"].transform("sum") >= enough
    common = counts[known].groupby(["word", "lang", "source"], as_index=False, sort=False)["n"].sum()
    return pd.concat([counts[~known], common.assign(doc=-1)], ignore_index=True)


def as_rows(counts: pd.DataFrame, **names: pa.Array) -> pa.RecordBatch:
    """Counts with the strings that their numbers stand for."""
    texts = [names[c].take(pa.array(counts[c].to_numpy())) for c in ("word", "lang", "source")]
    doc = counts["doc"].to_numpy()
    return pa.record_batch([*texts, pa.array(doc, mask=doc < 0), pa.array(counts["n"].to_numpy())],
                           names=["word", "lang", "source", "doc", "n"])


class ChunkCounts:
    """Counts of the chunks in some documents, one document after another."""

    def __init__(self) -> None:
        self.places: defaultdict[bytes, int] = defaultdict()
        self.places.default_factory = self.places.__len__
        self.documents: list[tuple] = []
        self.size = 0

    def add(self, doc: int, lang: str, source: str, text: bytes) -> None:
        chunks = Counter(text.split())
        self.documents.append((doc, lang, source, np.fromiter(map(self.places.__getitem__, chunks), np.int32, len(chunks)),
                               np.fromiter(chunks.values(), np.int32, len(chunks))))
        self.size += len(text)

    def rows(self, enough: int) -> pa.RecordBatch:
        docs, langs, sources, words, n = zip(*self.documents)
        sizes = [len(found) for found in words]
        lang, source = (pa.array(names, pa.string()).dictionary_encode() for names in (langs, sources))
        counts = pd.DataFrame({
            "word": np.concatenate(words), "lang": np.repeat(np.asarray(lang.indices), sizes),
            "source": np.repeat(np.asarray(source.indices), sizes), "doc": np.repeat(np.array(docs, dtype=np.int64), sizes),
            "n": np.concatenate(n).astype(np.int64)})
        return as_rows(combined(counts, enough), word=pa.array(self.places, pa.binary()).cast(pa.string()),
                       lang=lang.dictionary, source=source.dictionary)


def terms_of(chunks: list[str]) -> list[list[bytes]]:
    """The terms of each chunk; chunks hold no white space, so they can share lines of one text."""
    return [line.split() for line in "\n".join(chunks).encode("utf-8", "replace").translate(TERM_BYTES).split(b"\n")]


def term_counts(rows: pa.Table, enough: int) -> pa.RecordBatch:
    """Counts of terms from those of chunks; each distinct chunk is split once."""
    chunk, lang, source = (rows[name].combine_chunks().dictionary_encode() for name in ("word", "lang", "source"))
    places: defaultdict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    terms = terms_of(chunk.dictionary.to_pylist())
    sizes = np.fromiter(map(len, terms), np.int64, len(terms))
    flat = np.fromiter((places[term] for found in terms for term in found), np.int64, int(sizes.sum()))
    of_chunk, starts = np.asarray(chunk.indices), np.cumsum(sizes) - sizes
    each = sizes[of_chunk]
    row = np.repeat(np.arange(len(of_chunk)), each)
    within = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    counts = pd.DataFrame({
        "word": flat[starts[of_chunk[row]] + within], "lang": np.asarray(lang.indices)[row],
        "source": np.asarray(source.indices)[row], "doc": rows["doc"].fill_null(-1).to_numpy()[row],
        "n": rows["n"].to_numpy()[row]})
    # a document may hold a term in several chunks
    counts = counts.groupby(["word", "lang", "source", "doc"], as_index=False, sort=False)["n"].sum()
    return as_rows(combined(counts, enough), word=pa.array(places, pa.binary()).cast(pa.string()),
                   lang=lang.dictionary, source=source.dictionary)


def count_chunks(enough: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for rows in batches:
            for i in range(len(rows)):
                doc, lang, source, text = (column[i].as_py() for column in rows.columns)
                counts.add(doc, lang, source, text.encode("utf-8", "replace"))
                if counts.size >= TEXT_AT_ONCE:
                    yield counts.rows(enough)
                    counts = ChunkCounts()
        if counts.documents:
            yield counts.rows(enough)
    return count


def split_chunks(enough: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for rows in batches:
            waiting.append(rows)
            size += len(rows)
            if size >= COUNTS_AT_ONCE:
                yield term_counts(pa.Table.from_batches(waiting), enough)
                waiting, size = [], 0
        if size:
            yield term_counts(pa.Table.from_batches(waiting), enough)
    return split


def kept_terms(docs: DataFrame, enough: int) -> DataFrame:
    """lang, term and ``counts``, an array of (source, n), of every term in at least ``enough`` documents of a language.

    ``docs`` has lang, source and text, without nulls.
    """
    chunks = (docs.select(F.monotonically_increasing_id().alias("doc"), "lang", "source", "text")
              .mapInArrow(count_chunks(enough), COUNTS))
    terms = chunks.repartition("word").mapInArrow(split_chunks(enough), COUNTS)
    # partitions by language and term serve all three steps
    return (terms.repartition("lang", "word")
            .groupBy("lang", "word", "source", "doc").agg(F.sum("n").alias("n"))
            .groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc").isNull(), enough).otherwise(1)).alias("docs"))
            .groupBy("lang", "word").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= enough).select("lang", F.col("word").alias("term"), "counts"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNITS * (counts + 2) / total), digit by digit so that nothing overflows."""
    rest, share = counts + 2, np.zeros(np.broadcast(counts, total).shape, dtype=np.int64)
    for _ in range(9):
        rest = rest * 10
        share = share * 10 + rest // total
        rest = rest % total
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare(sources: dict[str, dict[str, int]], terms: dict[str, int], top: int):
    """Differences between all sources of a language, added up over some terms, and each source's most typical of these terms.

    ``sources`` has the number of kept words of every source by language, ``terms`` the number of kept terms.
    """
    def of_language(lang: str, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        names = list(sources[lang])
        place = {name: i for i, name in enumerate(names)}
        counts = np.zeros((len(names), len(rows)), dtype=np.int64)
        for i, found in enumerate(rows["counts"]):
            for pair in found:
                counts[place[pair["source"]], i] = pair["n"]
        total = np.array(list(sources[lang].values()), dtype=np.int64)
        p = shares(counts, total[:, None] + 2 * terms[lang])
        whole = shares(counts.sum(axis=0), total.sum() + 2 * terms[lang])
        items = rows["term"].to_numpy()
        order = np.argsort([item.encode() for item in items], kind="stable")
        for i, name in enumerate(names):
            sums = distance(p, p[i]).sum(axis=1)
            yield pd.DataFrame({"lang": lang, "source": name, "part": "pair", "item": names, "value": sums}).drop(index=i)
            typical = order[((counts[i] > 0) & (p[i] > whole))[order]]
            value = distance(p[i][typical], whole[typical])
            best = np.argsort(-value, kind="stable")[:top]
            yield pd.DataFrame({"lang": lang, "source": name, "part": "term", "item": items[typical[best]], "value": value[best]})

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, some in rows.groupby("lang"):
                yield from of_language(lang, some)

    return work


def source_divergence(docs: DataFrame, enough: int = 10, top: int = 10) -> DataFrame:
    """How far each source's use of words is from every other source of its language, and what is typical of it.

    ``docs`` has text, lang and source (nulls count as ''); other columns are ignored.  Rows are documents, repeated ones too.  Each
    language keeps the terms that occur in ``enough`` of its documents.

    Returns lang, source, part, item, value and rank.  In part ``pair`` the item is another source, and
    the value is their distance over all kept terms, 0 if there are none.  In part ``term`` the item is
    one of the ``top`` terms that the source uses more than its language does.  Ranks go by falling value, then by item.

    The number of kept words of each source is gathered on the driver: one
    row a source, where the result has one for every two sources.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = written(kept_terms(docs, enough), "kept-terms")
    groups = written(docs.select("lang", "source").distinct(), "sources")
    words = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    sources: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.join(words, ["lang", "source"], "left").collect():
        sources[row["lang"]][row["source"]] = row["n"] or 0
    terms = {row["lang"]: row["count"] for row in kept.groupBy("lang").count().collect()}

    found = kept.mapInPandas(compare(dict(sources), terms, top), "lang string, source string, part string, item string, value long")
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").filter("source <> item")
    nothing = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    total = found.union(nothing).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    return (total.withColumn("rank", F.row_number().over(order))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top)))
