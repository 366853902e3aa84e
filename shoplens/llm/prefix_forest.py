"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit per random hyperplane,
and keeps the strings as a sorted array, so vectors that share a prefix stand
together. A query descends in each tree to its longest match. Then it ascends in
all trees at once: every step shortens the prefix by a bit and adds the vectors
that share it. The best candidates so far say when to stop, because the angle to
a vector fixes how likely it is that no tree has shown it yet.

The table is cut into shards with a forest each. A shard is read once, and all
queries stream past it, so memory depends on the size of a shard alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shoplens.llm.vectors import as_matrix, is_finite

TREES = 32
BITS = 32
SHARD_ROWS = 16_384
#: Highest probability that a vector as near as the last one reported was not looked at.
MISS_PROBABILITY = 0.05

#: For each prefix length, the bits behind the prefix.
_TAILS = np.array([(1 << (BITS - depth)) - 1 for depth in range(BITS + 1)], np.uint32)


def _packed(signs: np.ndarray) -> np.ndarray:
    """One number for the last axis of booleans, the first bit on top."""
    return np.packbits(signs, axis=-1).view(">u4")[..., 0].astype(np.uint32)


class PrefixForest:
    """Sorted hash strings of vectors that have one length each. Both vectors and keys stay as given."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, trees: int = TREES, seed: int = 5):
        self.vectors, self.ids, self.trees = vectors, ids, trees
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        self.longest = lengths.max()
        # A further component makes all vectors equally long, so that angles order them as inner products do.
        rest = np.sqrt(np.maximum(0, 1 - (lengths / self.longest) ** 2))
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, trees * BITS))
        hashes = self._hash(np.column_stack([vectors / self.longest, rest]))
        self.order = np.argsort(hashes, axis=0, kind="stable").T.copy()
        self.hashes = np.take_along_axis(hashes.T, self.order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        parts = [vectors[i : i + 2048] @ self.planes > 0 for i in range(0, len(vectors), 2048)]
        return np.concatenate([_packed(p.reshape(len(p), self.trees, BITS)) for p in parts])

    def _ranges(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query, prefix length and tree, the part of the sorted array that shares the prefix."""
        low = np.empty((len(query_hashes), BITS + 1, self.trees), np.int64)
        high = np.empty_like(low)
        for tree, hashes in enumerate(self.hashes):
            wanted = query_hashes[:, tree, None]
            low[:, :, tree] = np.searchsorted(hashes, wanted & ~_TAILS, "left")
            high[:, :, tree] = np.searchsorted(hashes, wanted | _TAILS, "right")
        return low, high

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, miss: float) -> Iterator[tuple[int, int, float]]:
        """(query's key, key, inner product) of the k best vectors found for each query, its own key left out."""
        lengths = np.linalg.norm(queries, axis=1)
        low, high = self._ranges(self._hash(np.column_stack([queries / lengths[:, None], np.zeros(len(queries))])))
        for q, query in enumerate(queries):
            seen = self.ids == own[q]
            rows, scores = np.zeros(0, np.int64), np.zeros(0)
            # The longest prefix that is shared often enough for k vectors, besides the query itself in each tree.
            shared = (high[q] - low[q]).sum(axis=1) >= k + self.trees
            longest = int(shared.sum()) - 1 if shared[0] else 0
            left = right = low[q, longest]
            for depth in range(longest, -1, -1):
                fresh = np.zeros(len(seen), bool)
                fresh[self._between(low[q, depth], left, right, high[q, depth])] = True
                fresh &= ~seen
                seen |= fresh
                left, right = low[q, depth], high[q, depth]
                rows, scores = self._best(rows, scores, np.flatnonzero(fresh), query, lengths[q], k)
                if len(rows) == k and self._missed(scores[-1] / lengths[q], depth) <= miss:
                    break
            for row, score in zip(rows, scores):
                yield int(own[q]), int(self.ids[row]), float(score)

    def _best(self, rows: np.ndarray, scores: np.ndarray, fresh: np.ndarray, query: np.ndarray, length: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of known and fresh vectors. Scores in the precision of the vectors say which fresh ones need an exact score."""
        rough = self.vectors[fresh] @ query.astype(self.vectors.dtype)
        if len(rows) + len(fresh) > k:
            slack = len(query) * np.finfo(self.vectors.dtype).eps * length * self.longest
            fresh = fresh[rough >= np.partition(np.append(scores, rough), -k)[-k] - 2 * slack]
        rows, scores = np.append(rows, fresh), np.append(scores, self.vectors[fresh].astype(float) @ query)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[best], scores[best]

    def _between(self, low: np.ndarray, left: np.ndarray, right: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The vectors on both sides of the part of each tree that has been looked at."""
        sizes = np.concatenate([left - low, high - right])
        begins = np.concatenate([low, right]) + np.tile(np.arange(self.trees), 2) * len(self.ids)
        return self.order.ravel()[np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]

    def _missed(self, score: float, depth: int) -> float:
        """Probability that a vector with this score for a query of length 1 shares no prefix with it in any tree."""
        same_bit = 1 - math.acos(max(-1.0, min(1.0, score / self.longest))) / math.pi
        return (1 - same_bit**depth) ** self.trees


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of the batches in which all ``keys`` stay the same."""
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        cuts = [0, *(i for i in range(1, len(values)) if values[i] != values[i - 1]), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield values[start], batch.slice(start, end - start)


def _unique(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors; of rows that repeat a key, the one with the smallest vector."""
    ids, vectors = rows["id"].to_numpy(), as_matrix(rows["vector"])
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        first = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def nearest_found(
    df: DataFrame, is_query: Column, k: int = 20, miss: float = MISS_PROBABILITY, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k nearest rows found for each row where ``is_query`` holds: query_id, rank, key, score.

    The score is the inner product in double precision. A row among the k best is
    missed with a probability of at most about ``miss``. Equal scores rank by
    key; a query is not its own match. Vectors that are null, empty, zero or hold
    null or non-finite components take no part, nor do rows without a key;
    vectors of different lengths do not match. Of rows that repeat a key, the one
    with the smallest vector counts. Other columns are ignored.
    """
    valid = df.where(is_finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull())
    precision = "array<float>" if df.schema[vector].dataType == ArrayType(FloatType()) else "array<double>"
    rows = valid.select(
        F.col(key).cast("bigint").alias("id"),
        F.col(vector).cast(precision).alias("vector"),
        F.size(vector).alias("size"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    shards = 1 + rows.count() // SHARD_ROWS
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    searched = rows.select("size", own, F.lit(False).alias("asks"), "id", "vector")
    # Queries with one key meet in one place first, so that each is asked once.
    asked = rows.where("asks").groupBy("id").agg(F.min(F.struct("size", "vector")).alias("q"))
    asked = asked.select("q.size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "id", "q.vector")
    match = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shard, forest = None, None
        for (size, number, asks), rows in _runs(batches, ["size", "shard", "asks"]):
            if (size, number) != shard:
                shard, forest, held = (size, number), None, []
            if not asks:
                held.append(rows)
                continue
            if held:
                ids, vectors = _unique(pa.Table.from_batches(held))
                forest, held = PrefixForest(vectors, ids), []
            if forest:
                found = list(forest.nearest(as_matrix(pa.Table.from_batches([rows])["vector"]).astype(float), rows.column("id").to_numpy(), k, miss))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 3, match)], schema=match)

    sides = searched.union(asked).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
    found = sides.mapInArrow(search, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
