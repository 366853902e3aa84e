"""Exact top-k search by inner product with an impact-ordered index, score at a time.

The components of the searched vectors are postings. They are quantised by size
and processed from the largest to the smallest, for all dimensions and queries
at once. What has not been processed, and the error of quantising, is a known
length for each vector, which bounds its score from both sides. The scan stops
only once the bounds prove that few vectors can still be among the best, and
those are scored exactly.

Searched vectors are cut into shards and queries into groups, and every shard
meets every group once, so tasks have the same size whatever the table's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.vectors import as_matrix, is_finite

LEVELS = 16
SHARD_ROWS = 8192
QUERY_ROWS = 512
#: Part of a shard that is scored exactly in the end.
RESCORED = 0.05


class ImpactIndex:
    """Postings of integer vectors by descending quantised size."""

    def __init__(self, vectors: np.ndarray, levels: int = LEVELS):
        self.vectors = vectors
        size = np.abs(vectors)
        width = max(1.0, (int(size.max()) + 1) / levels) if size.size else 1.0
        level = (size / width).astype(np.int64)
        impact = np.sign(vectors) * (level + 0.5) * width
        rest = vectors.astype(float)
        #: For each level: by dimension, the rows and their impacts; and how long the rest of each row is.
        self.segments = []
        for at in np.unique(level)[::-1]:
            here = level == at
            rest = np.where(here, vectors - impact, rest)
            postings = [(rows, impact[rows, d]) for d in range(vectors.shape[1]) if len(rows := np.flatnonzero(here[:, d]))]
            dims = np.flatnonzero(here.any(axis=0))
            self.segments.append((dims, postings, np.linalg.norm(rest, axis=1) * (1 + 1e-12) + 1e-6))

    def possible(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which rows (by query) can be among the k best."""
        n, m = len(self.vectors), len(queries)
        if n <= k:
            return np.ones((n, m), bool)
        lengths = np.linalg.norm(queries.astype(float), axis=1) * (1 + 1e-12)
        scores = np.zeros((n, m))
        open_ = np.ones((n, m), bool)
        for dims, postings, rest in self.segments:
            for d, (rows, impacts) in zip(dims, postings):
                scores[rows] += np.outer(impacts, queries[:, d])
            slack = np.outer(rest, lengths)
            floor = np.partition(scores - slack, n - k, axis=0)[n - k]
            open_ = scores + slack >= floor - 1e-3
            if open_.sum() <= RESCORED * n * m:
                break
        return open_

    def best(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
        """(query number, id, score) of the k best of each query without itself, ties to the smaller id."""
        possible = self.possible(queries, k + 1)
        for q, query in enumerate(queries):
            rows = np.flatnonzero(possible[:, q] & (ids != own[q]))
            scores = self.vectors[rows] @ query
            for i in np.lexsort((ids[rows], -scores))[:k]:
                yield q, int(ids[rows[i]]), int(scores[i])


def top_matches(
    df: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k rows with the highest score for each row where ``is_query`` holds: query_id, rank, key, score.

    The score is the inner product of the vectors with every component x turned
    into floor(``scale`` * x); it must fit 53 bits. A query is not its own
    match, equal scores rank by key. Vectors that are null, empty or hold null
    or non-finite components take no part, vectors of different lengths do not
    match. Keys must be unique integers; rows without one take no part.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    valid = df.where(is_finite(vector) & F.col(key).isNotNull())
    rows = valid.select(
        F.col(key).cast("bigint").alias("id"), whole.alias("vector"), F.size(vector).alias("size"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    shards, groups = 1 + total // SHARD_ROWS, 1 + asking // QUERY_ROWS

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    searched = rows.select("id", "vector", "size", part(shards).alias("shard"), every(groups).alias("group"))
    queries = rows.where("asks").select("id", "vector", "size", part(groups).alias("group"), every(shards).alias("shard"))
    match = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(shard: pa.Table, group: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and group.num_rows:
            own = group["id"].to_numpy()
            index = ImpactIndex(as_matrix(shard["vector"]))
            found = [(int(own[q]), i, s) for q, i, s in index.best(as_matrix(group["vector"]), shard["id"].to_numpy(), own, k)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)], schema=match)

    cell = ["size", "shard", "group"]
    found = searched.groupBy(*cell).cogroup(queries.groupBy(*cell)).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
