"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

1. Every unit vector is turned by one random rotation into ``bits`` coordinates, and
   only their signs are kept: a code of ``bits`` bits.  With it goes one correction
   scalar, the inner product of the vector and its code.
2. A query is rotated the same way and rounded to 4 bits a coordinate.  Its inner
   product with a code is then a few bit counts, and dividing by the correction
   scalar estimates the cosine without bias.
3. The error of that estimate has a known spread.  A candidate is ranked again with
   its full vector if its upper bound reaches the k-th best lower bound.

Queries and candidates are dealt into blocks, and one task compares one block of
each, so the work grows with queries times candidates and no task with either.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import materialized

BITS = 256
#: Standard errors between an estimate and its bounds.
SPREAD = 3.0
#: Queries, and candidates, that one task compares.
BLOCK = 1 << 16
#: Bits that a coordinate of a rotated query keeps.
QUERY_BITS = 4


@lru_cache(maxsize=4)
def _rotation(size: int, bits: int) -> np.ndarray:
    """``bits`` x ``size`` matrix with orthonormal columns, the same in every task."""
    drawn = np.random.default_rng(size).standard_normal((bits, size))
    return np.linalg.qr(drawn)[0]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, one a row."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def encode(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes as 64-bit words (words x vectors), and each vector's correction scalar."""
    turned = _units(vectors) @ _rotation(vectors.shape[1], bits).T
    codes = np.packbits(turned > 0, axis=1).view(np.uint64)
    return np.ascontiguousarray(codes.T), np.abs(turned).sum(axis=1) / np.sqrt(bits)


def estimate(query: np.ndarray, codes: np.ndarray, scalars: np.ndarray, ones: np.ndarray,
             bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of one rotated unit ``query`` and every code, and their errors.

    ``ones`` counts the set bits of every code.  An error is one standard error.
    """
    low = query.min()
    step = (query.max() - low) / ((1 << QUERY_BITS) - 1) or 1.0
    levels = np.rint((query - low) / step).astype(np.uint8)
    inner = np.zeros(codes.shape[1], np.int32)
    for place in range(QUERY_BITS):
        plane = np.packbits(levels >> place & 1).view(np.uint64)
        for code, word in zip(codes, plane, strict=True):
            inner += np.bitwise_count(code & word).astype(np.int32) << place
    rounded_sum = low * bits + step * levels.sum(dtype=np.int64)
    signed = (2 * (low * ones + step * inner) - rounded_sum) / np.sqrt(bits)
    error = np.sqrt(np.maximum(1 - scalars ** 2, 0) / (bits - 1) + step ** 2 / 12)
    return signed / scalars, error / scalars


def _search(k: int, bits: int, spread: float):
    """The ``k`` nearest candidates of every query of one pair of blocks."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        asked, near, scores = [], [], []
        if queries.num_rows and candidates.num_rows:
            vectors = _matrix(candidates.column("vector"))
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            first = candidates.column("ids").combine_chunks()
            first = first.flatten().to_numpy()[first.offsets.to_numpy()[:-1] - first.offsets[0].as_py()]
            codes, scalars = encode(vectors, bits)
            ones = np.bitwise_count(codes).sum(axis=0, dtype=np.int64)
            wanted = _matrix(queries.column("vector"))
            turned = _units(wanted) @ _rotation(wanted.shape[1], bits).T
            for i, (vector, query) in enumerate(zip(wanted, turned, strict=True)):
                cosine, error = estimate(query, codes, scalars, ones, bits)
                if len(cosine) > k:
                    low = cosine - spread * error
                    chosen = np.flatnonzero(
                        cosine + spread * error >= np.partition(low, len(low) - k)[len(low) - k])
                else:
                    chosen = np.arange(len(cosine))
                exact = (vectors[chosen] * vector).sum(axis=1) / (
                    lengths[chosen] * np.sqrt((vector * vector).sum()))
                best = np.lexsort((first[chosen], -exact))[:k]
                asked.append(np.full(len(best), i))
                near.append(chosen[best])
                scores.append(exact[best])
        place = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
        return pa.table({
            "query_id": queries.column("query_id").take(place(asked)),
            "ids": candidates.column("ids").take(place(near)).cast(pa.list_(pa.int64())),
            "score": pa.array(np.concatenate(scores) if scores else [], pa.float64())})

    return run


def nearest_vectors(rows: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", bits: int = BITS, spread: float = SPREAD,
                    block: int = BLOCK) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row where ``queries`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine of the
    original vectors in double precision); ties go to the smaller id.  A row is never
    its own neighbour.  Rows without an id, and vectors that are null, empty, all zero
    or hold a null, NaN or infinite component, take no part; vectors are compared with
    those of their own length only.  Equal vectors are searched once, however many rows
    hold them.  If an id names several vectors, it is as near as the nearest of them.
    ``bits`` is a multiple of 64 and no less than the length of a vector.
    """
    if bits % 64 or bits < 64:
        raise ValueError("bits must be a positive multiple of 64")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("vector")
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(
        "array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")).where(
        F.col("id").isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    # Of rows with equal vectors, the k + 1 smallest ids can be among the nearest k of a
    # row.  The rank limit is applied before the shuffle, so a vector may fill the table.
    by_vector = Window.partitionBy("vector").orderBy("id")
    index = materialized(usable.select("id", "vector").withColumn(
        "n", F.dense_rank().over(by_vector)).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_set("id")).alias("ids")))
    asking = usable.where("asked").select(F.col("id").alias("query_id"), "vector")
    lanes = max(-(-index.count() // block), rows.sparkSession.sparkContext.defaultParallelism)
    columns = max(-(-asking.count() // block), 1)
    size = F.size("vector").alias("size")
    lane = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asking.select("*", size, lane("query_id", columns).alias("column"), every(lanes).alias("lane"))
    right = index.select("*", size, lane("vector", lanes).alias("lane"), every(columns).alias("column"))
    cell = ["size", "lane", "column"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _search(k + 1, bits, spread), "query_id long, ids array<long>, score double")
    # The k + 1 best vectors of each query hold its k best rows, itself left out.
    order = lambda key: Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    vectors = found.withColumn("first", F.col("ids")[0]).withColumn(
        "n", F.row_number().over(order("first"))).where(F.col("n") <= k + 1)
    pairs = vectors.select("query_id", F.explode("ids").alias("vec_id"), "score").where(
        "vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(order("vec_id"))).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
