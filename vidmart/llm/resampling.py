"""Importance resampling: draw the documents that look most like a target collection.

Features are runs of one or more words, hashed into buckets by their CRC.  For
each stretch of texts the distinct words go into an Aho-Corasick dictionary,
each between two delimiters and with its CRC and length as payload.  A scan
emits the payloads of a text's words in order.  The CRC of a longer run follows from
those of its words and their lengths, so no run is ever spelled out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from vidmart.llm.ranking import ranked
from vidmart.llm.storage import written
from vidmart.llm.words import spaced

#: Bytes of text that share a dictionary; longer texts are scanned piece by piece.
AT_ONCE = 4_000_000
GAIN_UNITS = 1000
HASH_RANGE = 1 << 32


def _zero_byte_steps() -> list[np.ndarray]:
    """``steps[k][j, b]``: what 2**k zero bytes make of a CRC that has only byte ``j`` set, to ``b``."""
    ends = HASH_RANGE - 1
    after_byte = np.array([zlib.crc32(bytes([b]), ends) ^ ends for b in range(256)], dtype=np.uint32)
    single = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    steps = [after_byte[single & 255] ^ (single >> 8)]
    for _ in range(31):
        steps.append(_stepped(steps[-1], steps[-1]))
    return steps


def _stepped(step: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


STEPS = _zero_byte_steps()


def joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs of strings put together from two parts, given the parts' CRCs and the right parts' lengths."""
    left = left.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = (lengths >> k & 1).astype(bool)
        left[longer] = _stepped(STEPS[k], left[longer])
    return left ^ right


def scan(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text of spaced words, the payloads of its words in order: length << 32 | CRC."""
    dictionary = ahocorasick.Automaton()
    for word in set(b" ".join(texts).split()):
        dictionary.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    dictionary.make_automaton()
    for text in texts:
        found = dictionary.iter(f" {text.decode('latin-1')} ") if len(dictionary) else ()
        yield np.fromiter(map(itemgetter(1), found), dtype=np.int64)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``AT_ONCE`` bytes, cut between words."""
    start = 0
    while len(text) - start > AT_ONCE and (end := text.find(b" ", start + AT_ONCE)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def run_buckets(payloads: np.ndarray, longest: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``longest`` consecutive words, joined by one space."""
    crcs, lengths = (payloads & HASH_RANGE - 1).astype(np.uint32), payloads >> 32
    found, runs = [crcs], crcs
    space = np.uint32(zlib.crc32(b" "))
    for more in range(1, longest):
        ends = crcs[more:]
        runs = joined(joined(runs[:len(ends)], space, np.ones(len(ends), dtype=np.int64)), ends, lengths[more:])
        found.append(runs)
    return (np.concatenate(found) % buckets).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)


def hashed_features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` (a key and ``text``) with n_words and the feature buckets packed into ``features``, in place of the text."""
    key = texts.columns[0]

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[list[bytes]]]]:
        keys, parts, size = [], [], 0
        for rows in batches:
            for name, text in zip(rows[key], rows["text"]):
                keys.append(name)
                parts.append(list(pieces(spaced(text))))
                size += sum(map(len, parts[-1]))
                if size >= AT_ONCE:
                    yield keys, parts
                    keys, parts, size = [], [], 0
        yield keys, parts

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, parts in stretches(batches):
            short = scan([p[0] for p in parts if len(p) == 1])
            payloads = [next(short) if len(p) == 1 else np.concatenate([next(scan([piece])) for piece in p]) for p in parts]
            yield pd.DataFrame({key: pd.Series(keys, dtype=object), "n_words": [len(p) for p in payloads],
                                "features": [run_buckets(p, longest, buckets).tobytes() for p in payloads]})

    return texts.mapInPandas(features, f"`{key}` {texts.schema[key].dataType.simpleString()}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for rows in batches:
            for packed in rows["features"]:
                total += np.bincount(np.frombuffer(packed, dtype=kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets)
    for row in (features.select("features").mapInPandas(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row["bucket"]] = row["n"]
    return counts


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw a share of them, likelier ones more often.

    ``docs`` has doc_id and text, ``target`` has text; other columns are ignored.
    Returns doc_id, n_features, weight, score and rank of every document.  The
    weight adds up, over a document's features, how much more common each one's bucket is in the
    target (in thousandths of a natural logarithm).  The score is the weight plus noise that depends on
    the id and ``seed`` only; so the highest scores are a sample without replacement.  ``rank``
    numbers the drawn documents: ``percent`` of those with ``least_words`` words.  It is null for all others.

    Null texts have no words and weigh 0.  Ties go to the smaller id.  Repeated rows count as documents of
    their own.  An empty target or table is no error.
    """
    kind = np.uint16 if buckets <= 1 << 16 else np.uint32
    features = written(hashed_features(docs.select("doc_id", "text"), longest, buckets), "features")
    aims = hashed_features(target.select(F.lit(0).alias("part"), "text"), longest, buckets)
    have, want = bucket_counts(features, buckets), bucket_counts(aims, buckets)
    gains = np.floor(GAIN_UNITS * np.log((want + 1) * (have.sum() + buckets) / ((have + 1) * (want.sum() + buckets))))
    gains = gains.astype(np.int64)

    def weigh(packed: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(p, dtype=kind) for p in packed]
        return pd.DataFrame({"n_features": [len(f) for f in found], "weight": [int(gains[f].sum()) for f in found]})

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / HASH_RANGE
    noise = F.floor(-GAIN_UNITS * F.log(-F.log(chance))).cast("long")
    scored = written(features.select("doc_id", "n_words", F.pandas_udf(weigh, "n_features long, weight long")("features").alias("found"))
                     .select("doc_id", "n_words", "found.n_features", "found.weight",
                             (F.col("found.weight") + noise).alias("score")), "scores")
    usable = F.col("n_words") >= least_words
    drawn = scored.filter(usable).count() * percent // 100
    order = ranked(scored.filter(usable), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (order.withColumn("rank", rank).unionByName(scored.filter(~usable).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
