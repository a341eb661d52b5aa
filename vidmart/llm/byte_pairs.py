"""Byte-level BPE encoding and decoding with recursive queries.

Texts are split into words by a pattern, and every word is encoded by itself.
In each Spark task DuckDB holds the merge table.  A recursive query starts from the
bytes of each new word, where pairs that nothing else can claim are merged already.  In each step it
joins neighbouring tokens with the merge table and contracts the word's lowest-ranked pair, the leftmost if it
occurs more than once, until no pair can be merged.  Decoding joins tokens with their bytes, in order.
A worker remembers the words it meets often, within a fixed limit.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from vidmart.llm.storage import bound_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words that a worker learns before it forgets those not met since the last such moment (some 350 bytes each), and words
#: encoded by one query.
REMEMBERED, AT_ONCE = 150_000, 20_000
#: Texts split into words at once.
TEXTS_AT_ONCE = 400

#: ``place`` and ``pair`` hold two numbers in one, as single numbers sort and compare fastest: a token's word and position,
#: and the lowest rank with the position of its leftmost pair.
CONTRACT = """
WITH RECURSIVE state(place, token, step) AS (
  SELECT place, token, 0 FROM starts
  UNION ALL (
    WITH neighbours AS (
      SELECT place, token, step, lag(place) OVER places AS last_place, lead(place) OVER places AS next_place,
        lead(token) OVER places AS next_token
      FROM state WINDOW places AS (ORDER BY place)),
    lowest AS (
      SELECT place >> 32 AS word, min((merged::BIGINT << 32) + (place & 4294967295)) AS pair
      FROM neighbours JOIN merges ON token = merges.first AND next_token = merges.second
      WHERE place >> 32 = next_place >> 32 GROUP BY place >> 32),
    chosen AS (SELECT word, (word << 32) + (pair & 4294967295) AS first_place, (pair >> 32)::INTEGER AS merged FROM lowest)
    SELECT place, CASE WHEN place = first_place THEN merged ELSE token END, step + 1
    FROM neighbours JOIN chosen ON place >> 32 = word WHERE last_place IS DISTINCT FROM first_place))
SELECT last.word, token
FROM state JOIN (SELECT place >> 32 AS word, max(step) AS step FROM state GROUP BY place >> 32) AS last
  ON place >> 32 = last.word AND state.step = last.step
ORDER BY place
"""

DECODE = "SELECT bytes FROM encoded JOIN vocabulary USING (token) ORDER BY place"

#: Stands for the rank of a pair that cannot be merged.
NEVER = np.iinfo(np.int32).max


class FirstMerges:
    """Merges pairs of bytes that every order of merging would merge, all at once.

    A pair is merged for certain if neither of its bytes can go to a token beside it first, whatever that token grows into.
    The pair's own token must not take part in merges of lower rank, since it would then come too early for its neighbours.
    """

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        first, second, merged = merges
        ends = np.zeros((max(ranks.values()) + 1, 3), dtype=np.int32)
        ends[list(ranks.values())] = [(token[0], token[-1], len(token)) for token in ranks]
        head, tail, length = ends.T
        self.byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)
        #: Lowest rank at which the first byte of a pair goes to a token that starts with the second, and at which the
        #: second goes to a token that ends with the first.
        self.to_right, self.to_left, self.pairs = (np.full((256, 256), NEVER, dtype=np.int32) for _ in range(3))
        one = length[first] == 1
        np.minimum.at(self.to_right, (head[first[one]], head[second[one]]), merged[one])
        one = length[second] == 1
        np.minimum.at(self.to_left, (tail[first[one]], head[second[one]]), merged[one])
        used = np.full(len(ends), NEVER, dtype=np.int32)
        np.minimum.at(used, first, merged)
        np.minimum.at(used, second, merged)
        sure = (length[merged] == 2) & (used[merged] > merged)
        self.pairs[head[first[sure]], head[second[sure]]] = merged[sure]

    def starts(self, words: list[str]) -> pa.Table:
        """Places and tokens of all words (none empty) after these merges."""
        data = [word.encode("utf-8", "replace") for word in words]
        lengths = np.array([len(d) for d in data])
        codes = np.frombuffer(b"".join(data), dtype=np.uint8)
        word = np.repeat(np.arange(len(data)), lengths)
        places = (word << 32) + np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        together = word[1:] == word[:-1]
        rank, to_right, to_left = (np.where(together, table[codes[:-1], codes[1:]], NEVER)
                                   for table in (self.pairs, self.to_right, self.to_left))
        # among equal pairs the leftmost is merged first
        sure = np.flatnonzero((rank < NEVER) & (rank <= np.append(to_right[1:], NEVER)) & (rank < np.append(NEVER, to_left[:-1])))
        tokens = self.byte_tokens[codes]
        tokens[sure] = rank[sure]
        return pa.table({"place": np.delete(places, sure + 1), "token": np.delete(tokens, sure + 1)})


def join_lists(offsets: pa.Array, values: pa.Array, between: str | bytes) -> list:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), between).to_pylist()


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes words to token ids and back for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.remembered = REMEMBERED
        merges = np.array([(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                           for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks],
                          dtype=np.int32).reshape(-1, 3).T
        self.first_merges = FirstMerges(ranks, merges)
        self.db = duckdb.connect(config={"threads": 1, "allocator_flush_threshold": "1MB"})
        self.load("merges", pa.table(dict(zip(("first", "second", "merged"), merges))))
        self.load("vocabulary", pa.table({"token": pa.array(ranks.values(), pa.int32()),
                                          "bytes": pa.array(ranks, pa.binary())}))
        #: Ids (decimal, joined by commas) and decoded bytes of each word met lately, and of those met before.
        self.words: dict[str, tuple[str, bytes]] = {}
        self.older: dict[str, tuple[str, bytes]] = {}

    def load(self, name: str, rows: pa.Table) -> None:
        self.db.register("loading", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM loading")
        self.db.unregister("loading")

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Token ids of each word; words are not empty."""
        self.db.register("starts", self.first_merges.starts(words))
        found = self.db.sql(CONTRACT).to_arrow_table()
        lengths = np.bincount(found["word"].to_numpy(), minlength=len(words))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), found["token"].combine_chunks())

    def decode_items(self, items: pa.ListArray) -> list[bytes]:
        """Bytes of each list of token ids; lists are not empty."""
        self.db.register("encoded", pa.table({"place": np.arange(len(items.values)), "token": items.values}))
        return join_lists(items.offsets, self.db.sql(DECODE).to_arrow_table()["bytes"].combine_chunks(), b"")

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words not remembered, and decode what came out; ``self.words`` has all of ``words`` then."""
        if len(self.words) > self.remembered:
            self.words, self.older = {}, self.words
        new = []
        for word in words:
            if word not in self.words:
                if (known := self.older.get(word)) is not None:
                    self.words[word] = known
                else:
                    new.append(word)
        for i in range(0, len(new), AT_ONCE):
            some = new[i:i + AT_ONCE]
            encoded = self.encode_words(some)
            ids = join_lists(encoded.offsets, encoded.values.cast(pa.string()), ",")
            self.words.update(zip(some, zip(ids, self.decode_items(encoded))))

    def rest(self) -> None:
        """Give back what queries have left in memory: the worker may stay on next to other work."""
        self.db.execute("SET memory_limit = '64MB'")
        self.db.execute("RESET memory_limit")
        pa.default_memory_pool().release_unused()


#: One per Python worker and vocabulary, so that tasks which follow each other share what was learnt.
WORKER_PAIRS: dict[str, BytePairs] = {}


def worker_pairs(key: str, ranks: dict[bytes, int], remembered: int) -> BytePairs:
    if key not in WORKER_PAIRS:
        WORKER_PAIRS.clear()
        WORKER_PAIRS[key] = BytePairs(ranks)
    WORKER_PAIRS[key].remembered = remembered
    return WORKER_PAIRS[key]


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], keep_tokens: bool = True,
                      remembered: int = REMEMBERED) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``docs`` needs doc_id and text; other columns are ignored.  Columns:
    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded bytes) and, with ``keep_tokens``, the ids as
    ``tokens`` and the decoded ``decoded``.  A null or empty text has no tokens.  Repeated rows are
    encoded one by one; an empty table gives no rows.

    A worker that may remember fewer words needs less memory and encodes some words again; the result is the same.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shipped = spark.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    split = regex.compile(SPLIT)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = worker_pairs(key, shipped.value, remembered)
        for rows in batches:
            for start in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.iloc[start:start + TEXTS_AT_ONCE]
                # a word that these texts repeat is held once
                once: dict[str, str] = {}
                words = [[once.setdefault(word, word) for word in split.findall(text)] for text in some["text"]]
                pairs.learn(once)
                yield pd.DataFrame([digest(doc_id, found, pairs) for doc_id, found in zip(some["doc_id"], words)], columns=columns)
        pairs.rest()

    def digest(doc_id: int, words: list[str], pairs: BytePairs) -> tuple:
        encoded = [pairs.words[word] for word in words]
        ids, decoded = ",".join([ids for ids, _ in encoded]), b"".join([data for _, data in encoded])
        found = (doc_id, ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                 hashlib.sha256(decoded).hexdigest())
        return (*found, np.fromstring(ids, dtype=np.int32, sep=",") if ids else np.empty(0, np.int32), decoded) if keep_tokens else found

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", tokens array<int>, decoded binary" if keep_tokens else ""
    columns = [part.split()[0] for part in schema.split(", ")]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, schema)
