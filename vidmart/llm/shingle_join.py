"""Exact n-gram Jaccard join of whole texts.

Every text becomes the set of its hashed word shingles.  Texts with equal sets
are joined first and go on as one.  Two sets that are similar enough almost surely share one of their
smallest hashes, so those are the keys under which sets meet; within a key, sets are laid out
in tiles by size, since similar sets have similar sizes.  In a tile, the
bits in which two sets' hashed bitmaps differ bound their overlap from above.
Pairs that stay possible are checked by intersecting the sorted shingles of
the two texts.

Pairs that are connected already need no check.  So the first passes take one
possible link between any two groups of a tile: among the rows of each block of a crowded key, then among
one row for each group found in these blocks.  The last pass goes through every pair that is
still possible between different groups, inside the tiles, and returns only
links; none that matters for the result is left out.  There the rows of a crowd's largest group stay in their block, and
only the others visit every block.

Keys: each of the k smallest hashes of two sets together is in both with a probability as high as their similarity.
So similar sets share more than ``LEFT_OUT`` of their ``KEYS`` smallest hashes, and still
meet when each leaves out that many, those most frequent in all sets.  This keeps texts from meeting only for a passage
that many have.  For the default values two similar sets fail to meet with a probability below 3e-10, and
never if they have fewer than 132 different shingles together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from vidmart.llm.components import components
from vidmart.llm.hashing import prefix_sums, range_hashes, scrambled
from vidmart.llm.storage import written

WORDS = 5
PERCENT = 75
KEYS = 48
#: So many of a set's keys, the most frequent ones, are left out.
LEFT_OUT = 15
TILE_ROWS = 1024
#: At most so many ids of texts, 16 bytes each, are sent to every executor.
BROADCAST_IDS = 4_000_000
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True
#: The columns of one tile's rows.
Tile = dict[str, np.ndarray]
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle, one without words none."""
    codes = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[codes], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = range_hashes(prefix_sums(codes), starts, ends)
    n = min(WORDS, len(words))
    joined = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        joined = scrambled(joined + words[i:i + len(joined)])
    return np.unique(joined)


def bitmap(hashes: np.ndarray) -> bytes:
    """A set's hashes as bits of a map at least four times as long as the set."""
    width = max(64, 1 << (4 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(hashes >> np.uint64(20)) % np.uint64(width)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def folded(maps: Sequence[bytes]) -> np.ndarray:
    """All maps at the width of the shortest, halves of longer ones laid over each other."""
    width = min(map(len, maps)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(m, dtype=np.uint64).reshape(-1, width), axis=0) for m in maps])


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            hashes = shingles(text)
            signed = hashes.view(np.int64)
            found.append((doc_id, len(hashes), int(signed.sum()), int(scrambled(hashes).view(np.int64).sum()),
                          signed[:KEYS].tolist(), bitmap(hashes) if len(hashes) else b""))
        yield pd.DataFrame(found, columns=["doc_id", "n_shingles", "sum_a", "sum_b", "keys", "bits"])


def possible_partners(sizes: np.ndarray, bits: np.ndarray, home: np.ndarray,
                      groups: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of a tile, in order of size: later rows of other groups that may be similar enough, and their distance.

    ``groups`` may change between steps; rows of one group are not paired.
    """
    reach = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
    for i in range(len(sizes)):
        later = slice(i + 1, reach[i])
        others = i + 1 + np.flatnonzero((groups[later] != groups[i]) & (home[later] | home[i]))
        if not len(others):
            continue
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        total = sizes[others] + sizes[i]
        overlap = (total - apart) // 2
        fits = 100 * overlap >= PERCENT * (total - overlap)
        if fits.any():
            yield i, others[fits], apart[fits]


def each_tile(batches: Iterator[pd.DataFrame]) -> Iterator[Tile]:
    """The rows of every tile that holds more than one group; rows come sorted by tile."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        tile = rows["tile"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
        rest = rows.iloc[starts[-1]:]
        yield from several_groups(rows, starts)
    if rest is not None:
        yield from several_groups(rest, np.array([0, len(rest)]))


def several_groups(rows: pd.DataFrame, edges: np.ndarray) -> Iterator[Tile]:
    columns = {name: rows[name].to_numpy() for name in rows}
    home, groups = columns["home"], columns["component"]
    for start, end in zip(edges[:-1], edges[1:]):
        if end - start > 1 and home[start:end].any() and (groups[start:end] != groups[start]).any():
            yield {name: values[start:end] for name, values in columns.items()}


def gathered(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of a bounded size."""
    rows = iter(rows)
    while some := list(islice(rows, 50_000)):
        yield pd.DataFrame(some, columns=columns)


def closest_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Possible links, one for each row and group: the closest row stands for its group, which counts as joined from then on."""
    def links() -> Iterator[tuple[int, int]]:
        for tile in each_tile(batches):
            ids, groups = tile["id"], tile["component"].copy()
            for i, others, apart in possible_partners(tile["n_shingles"], folded(tile["bits"]), tile["home"], groups):
                others = others[np.argsort(apart, kind="stable")]
                joined, first = np.unique(groups[others], return_index=True)
                yield from ((ids[i], ids[j]) for j in others[first])
                groups[np.isin(groups, joined)] = groups[i]

    return gathered(links(), ["left", "right"])


def open_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that may still be similar enough to a row of another group in their tile."""
    columns = ["tile", "key", "id", "home", "n_shingles", "component"]

    def still_open() -> Iterator[tuple]:
        for tile in each_tile(batches):
            still = np.zeros(len(tile["id"]), dtype=bool)
            for i, others, _ in possible_partners(tile["n_shingles"], folded(tile["bits"]), tile["home"],
                                                  tile["component"]):
                still[i] = True
                still[others] = True
            if still.any():
                yield from zip(*[tile[c][still] for c in columns])

    return gathered(still_open(), columns)


def remaining_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the groups of each tile, by intersecting the shingles of every pair that is still possible.

    Two sets may meet under several keys; only the smallest one that they share counts.
    """
    def links() -> Iterator[tuple[int, int]]:
        for tile in each_tile(batches):
            sets = [shingles(text) for text in tile["text"]]
            keys = [set(some) for some in tile["keys"]]
            ids, groups, key = tile["id"], tile["component"].copy(), tile["key"][0]
            for i, others, _ in possible_partners(tile["n_shingles"], folded([bitmap(s) for s in sets]), tile["home"],
                                                  groups):
                for j in others:
                    if (groups[i] != groups[j] and min(keys[i] & keys[j], default=None) == key
                            and similar(sets[i], sets[j])):
                        yield ids[i], ids[j]
                        groups[groups == groups[j]] = groups[i]

    return gathered(links(), ["left", "right"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= PERCENT * (len(one) + len(other) - shared)


def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether the texts of each pair are similar enough, by intersecting their sorted shingles."""
    for rows in batches:
        last, known, linked = None, None, []
        for left, text, other in zip(rows["left"], rows["left_text"], rows["right_text"]):
            known, last = (known if left == last else shingles(text)), left
            linked.append(similar(known, shingles(other)))
        yield rows[["left", "right"]].assign(linked=linked)


def rare_keys(sets: DataFrame) -> DataFrame:
    """id, n_shingles and ``keys`` of each set: those it shares with others, without the most frequent ones.

    Similar sets share at least 75 percent of the smaller one's shingles, so very small sets leave out fewer.
    """
    keyed = sets.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1")
    left_out = F.least(F.lit(LEFT_OUT), F.ceil(F.col("n_shingles") * PERCENT / 100) - 1).cast("int")
    return (keyed.join(shared, "key").groupBy("id", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("rows", "key")), asc=False)["key"].alias("keys"))
            .select("id", "n_shingles", F.slice("keys", left_out + 1, F.lit(KEYS)).alias("keys")))


def meetings(sets: DataFrame) -> DataFrame:
    """Where sets meet: (id, home, key, band, rows) for the keys that at least two sets of fitting size share.

    A size band reaches from one size to the next that could be similar.  A
    set is at home in its own band and visits the band below.  Similar sets share many keys, so
    of all keys under which the very same sets meet only the smallest is used.  ``rows`` is the size of the crowd.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(np.log(100 / PERCENT)))
    keyed = sets.select("id", F.explode("keys").alias("key"), band.alias("own_band"))
    placed = keyed.select("id", "key", F.explode(F.array(
        F.struct(F.col("own_band").alias("band"), F.lit(True).alias("home")),
        F.struct((F.col("own_band") - 1).alias("band"), F.lit(False).alias("home")))).alias("at"))
    placed = placed.select("id", "key", "at.band", "at.home")
    crowds = (placed.groupBy("key", "band")
              .agg(F.count("*").alias("rows"), F.max("home").alias("used"),
                   F.bit_xor(F.xxhash64("id", "home")).alias("members"))
              .filter((F.col("rows") > 1) & F.col("used"))
              .groupBy("band", "rows", "members").agg(F.min("key").alias("key")).drop("members"))
    return placed.join(crowds, ["key", "band"]).select("id", "home", "key", "band", "rows")


def block_of(row: str, rows: str) -> Column:
    """The block of its crowd that a row belongs to."""
    return F.pmod(F.xxhash64(row), F.ceil(F.col(rows) / TILE_ROWS))


def in_blocks(met: DataFrame) -> DataFrame:
    """Every row in the tile of its own block."""
    return met.withColumn("tile", F.xxhash64("key", "band", block_of("id", "rows")))


def one_per_group(met: DataFrame) -> DataFrame:
    """For crowds of several blocks, one row of each group (``component``), in tiles of groups."""
    groups = (met.filter(F.col("rows") > TILE_ROWS).groupBy("key", "band", "component")
              .agg(F.min(F.struct("id", "home")).alias("first")))
    sizes = groups.groupBy("key", "band").agg(F.count("*").alias("groups")).filter("groups > 1")
    return (groups.join(sizes, ["key", "band"])
            .select("first.id", F.lit(True).alias("home"), "key", "component",
                    F.xxhash64("key", "band", F.lit("groups"), block_of("component", "groups")).alias("tile")))


def across_blocks(met: DataFrame) -> DataFrame:
    """Tiles in which all rows of different groups meet: rows of the largest group are in one block, others in all."""
    groups = met.groupBy("key", "band", "component").agg(F.count("*").alias("n"))
    largest = (groups.groupBy("key", "band").agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                                 F.count("*").alias("groups"))
               .filter("groups > 1").drop("groups"))
    own = block_of("id", "rows")
    blocks = F.when(F.col("component") == F.col("largest"), F.array(own)).otherwise(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col("rows") / TILE_ROWS) - 1))
    return (met.join(largest, ["key", "band"])
            .select("id", "home", "key", "band", "component", F.explode(blocks).alias("block"))
            .select("id", "home", "key", "component", F.xxhash64("key", "band", "block").alias("tile")))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable by links) of every document.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts link when the
    shared shingles are at least 75 percent of all distinct shingles of both.  Null, empty and blank
    texts have no shingles and link with nothing.  Ids are unique; repeated
    rows fall into one component.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    described = written(texts.mapInPandas(
        describe, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>, bits binary"), "shingle-sets")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    # equal sets have equal keys and bitmaps, so any row's will do
    sets = written(described.filter("n_shingles > 0").groupBy(*same_set)
                   .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("bits").alias("bits")),
                   "distinct-sets")
    classes = sets.select(*same_set, "id")
    keys = written(rare_keys(sets), "rare-keys")
    met = written(meetings(keys), "meetings")
    bitmaps = sets.select("id", "n_shingles", "bits")

    def in_tiles(rows: DataFrame) -> DataFrame:
        return rows.repartition("tile").sortWithinPartitions("tile", "n_shingles", "id")

    def linked(placed: DataFrame) -> DataFrame:
        """Links between the groups of each tile, one at most for any two groups."""
        possible = written(in_tiles(placed.select("id", "home", "key", "component", "tile").join(bitmaps, "id"))
                           .mapInPandas(closest_links, "left long, right long").distinct(), "possible-links")
        return written(with_texts(possible, texts_of(texts, possible.select(F.col("left").alias("id")).union(possible.select("right"))))
                       .mapInPandas(confirm, "left long, right long, linked boolean").filter("linked").select("left", "right"), "links")

    def grouped(links: DataFrame) -> DataFrame:
        return met.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))

    links = linked(in_blocks(met).withColumn("component", F.col("id")))
    if not met.filter(F.col("rows") > TILE_ROWS).isEmpty():
        few = written(one_per_group(grouped(links)), "group-rows")
        links = links.union(linked(F.broadcast(few) if few.count() <= BROADCAST_IDS // 4 else few))
    remaining = written(in_tiles(across_blocks(grouped(links)).join(bitmaps, "id")).mapInPandas(
        open_rows, "tile long, key long, id long, home boolean, n_shingles long, component long"), "open-rows")
    contents = texts_of(texts, remaining.select("id")).join(keys.select("id", "keys"), "id")
    last = in_tiles(remaining.join(contents, "id")).mapInPandas(remaining_links, "left long, right long")
    groups = components(links.union(last))
    by_class = classes.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return (described.select("doc_id", *same_set).join(by_class, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Id and text of some documents."""
    ids = written(ids.distinct(), "wanted-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)  # else all texts would be shuffled to find a few
    return written(texts.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi").dropDuplicates(["id"]), "wanted-texts")


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Both texts (columns id, text) of every pair."""
    right = texts.select(F.col("id").alias("right"), F.col("text").alias("right_text"))
    left = texts.select(F.col("id").alias("left"), F.col("text").alias("left_text"))
    return pairs.join(right, "right").join(left, "left").select("left", "left_text", "right", "right_text")
