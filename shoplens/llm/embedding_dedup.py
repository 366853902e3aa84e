"""Near-duplicate vectors by a tiled comparison in order of principal components.

Only vectors with the same label are compared. They are turned so that the
first dimensions carry most of their length. A tile adds up the products of the
leading dimensions for all its pairs; the norms of what is left bound the rest,
so a pair is dropped as soon as its cosine cannot reach the threshold, and only
the others go on to the next dimensions.

Equal vectors are compared once. A tile returns the number of links of each
vector and one connection to the rest of its group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.vectors import as_matrix, is_finite
from shoplens.session import materialize

MIN_COSINE = 0.93
#: Vectors on each side of a tile.
TILE_ROWS = 1500
#: Leading dimensions that are added up before each test.
STEP = 8

_LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1, also where squares would overflow or vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """By vector length: the axes (columns) from the most to the least varied.

    The sums of products are formed by task and added up by Spark; dimensions
    squared numbers reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(0)])
            for size in np.unique(sizes):
                rows = unit_rows(as_matrix(pa.chunked_array([batch.column(0).filter(pa.array(sizes == size))])))
                sums[int(size)] = sums.get(int(size), 0) + rows.T @ rows
        for size, total in sums.items():
            cells = np.arange(size * size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size * size, size)), pa.array(cells), pa.array(total.ravel())], ["size", "cell", "total"]
            )

    cells = vectors.select("vector").mapInArrow(products, "size bigint, cell bigint, total double")
    found: dict[int, np.ndarray] = {}
    for size, cell, total in cells.groupBy("size", "cell").agg(F.sum("total")).collect():
        found.setdefault(size, np.zeros(size * size))[cell] = total
    return {size: np.linalg.eigh(total.reshape(size, size))[1][:, ::-1] for size, total in found.items()}


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` with a cosine of at least ``least``."""
    left, right = unit_rows(a), unit_rows(b)
    p, q = left @ axes, right @ axes
    rest_p, rest_q = (np.sqrt(np.cumsum(x[:, ::-1] ** 2, axis=1))[:, ::-1] for x in (p, q))
    size = p.shape[1]
    cosine = p[:, :STEP] @ q[:, :STEP].T
    slack = 1e-9
    if size > STEP:
        i, j = np.nonzero(cosine + np.outer(rest_p[:, STEP], rest_q[:, STEP]) >= least - slack)
    else:
        i, j = np.nonzero(cosine >= least - slack)
    cosine = cosine[i, j]
    for start in range(STEP, size, STEP):
        end = start + STEP
        cosine += np.einsum("ij,ij->i", p[i, start:end], q[j, start:end])
        rest = rest_p[i, end] * rest_q[j, end] if end < size else 0
        likely = cosine + rest >= least - slack
        i, j, cosine = i[likely], j[likely], cosine[likely]
    close = np.abs(cosine - least) <= slack
    sure = cosine >= least
    sure[close] = np.einsum("ij,ij->i", left[i[close]], right[j[close]]) >= least
    return i[sure], j[sure]


def _least_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one that the links ``a``-``b`` connect it to."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def near_duplicate_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = MIN_COSINE
) -> DataFrame:
    """One row per row of ``df`` with an integer key: key, n_links, component_id and kept.

    ``n_links`` counts the other vectors with the same label and a cosine of at
    least ``least``; ``component_id`` is the smallest key reachable over links.
    A vector that is null, empty, zero or has null or non-finite components is
    linked with nothing, and neither is one without a label or key. Vectors of
    different lengths are never linked. Keys must be unique; other columns are
    ignored.
    """
    rows = df.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull() & F.col("label").isNotNull()
    firsts = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    firsts = materialize(firsts)
    shared = df.sparkSession.sparkContext.broadcast(principal_axes(firsts))

    # Every two parts of a label meet in one tile.
    members = firsts.withColumn("size", F.size("vector"))
    parts = members.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("parts"))
    members = members.join(parts, ["label", "size"])
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.select(
        "node", "copies", "vector", "part", "label", "size", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )

    def compare(tile: pa.Table) -> pa.Table:
        ids, copies, part = (tile[c].to_numpy() for c in ("node", "copies", "part"))
        vectors = as_matrix(tile["vector"])
        one = np.flatnonzero(part == tile["i"][0].as_py())
        two = np.flatnonzero(part == tile["j"][0].as_py())
        a, b = similar_pairs(vectors[one], vectors[two], shared.value[vectors.shape[1]], least) if len(one) and len(two) else ([], [])
        a, b = one[a], two[b]
        if tile["i"][0] == tile["j"][0]:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        other = ids[_least_reachable(len(ids), a, b)]
        used = links > 0
        return pa.table([pa.array(x[used].astype(np.int64)) for x in (ids, links, other)], schema=_LINKS)

    found = members.groupBy("label", "size", "i", "j").applyInArrow(compare, "id bigint, links bigint, other bigint")
    found = materialize(found)
    components = connected_components(found.select("id", "other"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        firsts.join(links, firsts["node"] == links["id"], "left")
        .drop("id")
        .join(components, "node", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("least"))
    )
    out = rows.join(known, ["label", "vector"], "left")
    own = F.when(usable, F.col("least")).otherwise(F.col("id"))
    return out.select(
        F.col("id").cast(df.schema[key].dataType).alias(key),
        F.when(usable, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"),
        F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )
