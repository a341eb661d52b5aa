"""Nearest neighbours as a block matrix join with int8 tiles.

Vectors are packed into blocks.  Each tile pairs a block of queries with a block of
candidates and multiplies their int8 forms.  The quantisation error of both
vectors bounds how far such a distance can be off, so most candidates are ruled out safely;
the others are measured again on the original values in double precision.  The
result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Parts of the candidates that meet the queries independently of each other.
SLOTS = 32
FOUND = "query_id long, vec_id long, score double"
FOUND_ARROW = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def blocks(vectors: DataFrame, rows_per_block: int, prefix: str) -> DataFrame:
    """One row per block of vectors of one dimension: their ids, and their components end to end.

    Repeated rows fall into one block and enter it once.
    """
    n = max(1, -(-vectors.count() // rows_per_block))
    packed = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n))).repartition("dimension", "block")
              .dropDuplicates(["dimension", "block", "vec_id", "embedding"]).groupBy("dimension", "block")
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows")))
    return packed.select("dimension", F.col("rows.vec_id").alias(f"{prefix}_ids"),
                         F.flatten("rows.embedding").alias(f"{prefix}_values"))


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, the scale of each row, and the length of what rounding lost."""
    scale = np.abs(values).max(axis=1) / 127
    codes = np.rint(values / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(values - codes * scale[:, None], axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray,
                    k: int) -> Iterator[tuple[int, int, float]]:
    """The k nearest candidates of each query within one tile."""
    (q_codes, q_scale, q_lost), (codes, scale, lost) = quantised(queries), quantised(values)
    # float32 holds sums of int8 products exactly up to 2**24
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    products = (q_codes.astype(exact) @ codes.astype(exact).T).astype(np.float64)
    q_square = (q_codes.astype(np.float64) ** 2).sum(axis=1) * q_scale ** 2
    square = (codes.astype(np.float64) ** 2).sum(axis=1) * scale ** 2
    about = np.sqrt(np.maximum(0, q_square[:, None] + square - 2 * products * q_scale[:, None] * scale))
    off = q_lost[:, None] + lost + 1e-6 * (np.sqrt(q_square)[:, None] + np.sqrt(square))
    own = query_ids[:, None] == ids
    highest = np.where(own, np.inf, about + off)
    reach = np.partition(highest, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(query_ids), np.inf)
    possible = (about - off <= reach[:, None]) & ~own
    for row, query in enumerate(queries):
        near = np.flatnonzero(possible[row])
        distance = np.sqrt(((values[near] - query) ** 2).sum(axis=1))
        for score, vec_id in heapq.nsmallest(k, zip(distance.tolist(), ids[near].tolist())):
            yield int(query_ids[row]), vec_id, score


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, query_block: int = 512,
            candidate_block: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of each query's k nearest other vectors.

    Both inputs need vec_id and embedding; other columns are ignored.  Vectors
    that are null, zero or hold null or non-finite components take no part;
    vectors of different length never meet.  Ties go to the smaller vec_id; with fewer than k candidates all are
    returned; repeated rows are one candidate; empty tables give no rows.
    """
    def ready(frame: DataFrame) -> DataFrame:
        return (frame.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .withColumn("dimension", F.size("embedding")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                query_ids, query_values, ids, values = (
                    row.column(name).flatten().to_numpy(zero_copy_only=False)
                    for name in ("query_ids", "query_values", "candidate_ids", "candidate_values"))
                found = list(tile_neighbours(query_ids, query_values.reshape(len(query_ids), -1),
                                             ids, values.reshape(len(ids), -1), k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), FOUND_ARROW)],
                                                     schema=FOUND_ARROW)

    query_blocks = blocks(ready(queries), query_block, "query")
    candidate_blocks = blocks(ready(vectors), candidate_block, "candidate")
    slots = F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1)))
    tiles = (candidate_blocks.withColumn("slot", F.pmod(F.xxhash64("candidate_ids"), F.lit(SLOTS)).cast("int"))
             .join(query_blocks.withColumn("slot", slots), ["dimension", "slot"]))
    found = tiles.mapInArrow(search, FOUND).distinct()
    best_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
