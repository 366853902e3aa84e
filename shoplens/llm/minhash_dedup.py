"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact verification.

A document is its set of five-word shingles. MinHash signatures are cut into
bands, and documents that agree on a whole band are candidates. Candidates are
compared a batch of signature values at a time: after each batch a pair is
dropped once the posterior probability that its similarity reaches the
threshold falls below a chosen miss probability. What survives is verified on
the full shingle sets, so no reported link is wrong.

Copies with equal shingle sets are one candidate. Buckets with the same members
are compared once, and inside a bucket only documents that are not connected
yet, so a group of thousands of near copies gives a spanning tree and not all
its pairs. Large buckets are split into tiles that cover every pair of members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_groups import batches_of, sorted_groups
from shoplens.llm.components import connected_components
from shoplens.llm.id_filter import split_by_ids
from shoplens.session import materialize

SHINGLE_WORDS = 5
PERCENT = 85
#: Values in a signature and, by default, in a band of it. Pairs at the threshold share no band with a probability of 0.000007.
VALUES, BAND_ROWS = 150, 6
MISS_PROBABILITY = 1e-6
#: Limits of a group that one task compares: shingles and members.
TILE_SHINGLES, TILE_MEMBERS = 4_000_000, 1000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(11)
_FACTORS = _seeds.integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _seeds.integers(0, 1 << 32, VALUES, dtype=np.uint32)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words none.

    A-Z are lower-cased; words end at spaces and at the control characters from tab to carriage return.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    rows = len(found) - size + 1
    total = np.full(rows, size, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * _MIX + hashes[i : i + rows]
    return np.unique((total ^ (total >> np.uint64(32))) * _MIX)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [(short[i : i + 4096] * _FACTORS + _SHIFTS).min(axis=0) for i in range(0, len(short), 4096)]
    return np.min(parts, axis=0)


def band_keys(values: np.ndarray, band_rows: int = BAND_ROWS) -> list[int]:
    """One signed 64-bit key for each band."""
    rows = values.reshape(-1, band_rows)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), i) - (1 << 63) for i, row in enumerate(rows)]


def least_agreement(seen: int, percent: int = PERCENT, miss: float = MISS_PROBABILITY) -> int:
    """Fewest equal values among ``seen`` for which a pair may still be similar enough.

    With a uniform prior the similarity follows a beta distribution, whose upper
    tail is a binomial sum.
    """
    t, tail = percent / 100, 0.0
    for equal in range(seen + 1):
        tail += math.comb(seen + 1, equal) * t**equal * (1 - t) ** (seen + 1 - equal)
        if tail >= miss:
            return equal
    return seen


def is_similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[at] == small).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def link_members(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Verified links (positions) that connect all members connected by similar pairs."""
    values = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    step = values.shape[1] // 5
    stops = [(end, least_agreement(end, percent)) for end in range(step, values.shape[1] + 1, step)]
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        ratio = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
        others = others[ratio]
        equal = np.zeros(len(others), np.int64)
        for end, least in stops:
            if not len(others):
                break
            equal += (values[others, end - step : end] == values[i, end - step : end]).sum(axis=1)
            likely = equal >= least
            others, equal = others[likely], equal[likely]
        for j in others:
            if group[j] != group[i] and is_similar(sets[i], sets[j], percent):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _sketches(df: DataFrame, key: str, text: str, band_rows: int) -> DataFrame:
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for key_, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    shingles = shingle_set(value.as_py())
                    if len(shingles):
                        same = xxhash.xxh3_128_digest(shingles.tobytes())
                        yield key_, len(shingles), same, band_keys(signature(shingles), band_rows)
                    else:
                        yield key_, 0, None, None

        return batches_of(rows(), schema)

    kinds = "id bigint, n_shingles bigint, same binary, bands array<bigint>"
    return df.select(F.col(key).cast("bigint"), text).mapInArrow(sketch, kinds)


def _tiles(firsts: DataFrame) -> DataFrame:
    """(id, tiles): the groups in which each document is compared."""
    bands = firsts.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("n_shingles").alias("shingles"),
        F.bit_xor(F.xxhash64("id")).alias("who"),
        F.min("id").alias("least"),
    )
    buckets = buckets.where("members > 1").groupBy("members", "shingles", "who", "least").agg(F.min("bucket").alias("bucket"))
    parts = F.greatest(F.ceil(F.col("shingles") / TILE_SHINGLES), F.ceil(F.col("members") / TILE_MEMBERS)).cast("int")
    members = bands.select("id", "bucket").join(buckets.select("bucket", parts.alias("parts")), "bucket")
    own = F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int")
    tiles = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.xxhash64("bucket", F.least(own, i), F.greatest(own, i))
    )
    return members.select("id", tiles.alias("tiles")).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("tiles"))).alias("tiles"))


def _verified_links(df: DataFrame, tiles: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    member = pa.schema([("tile", pa.int64()), ("id", pa.int64()), ("shingles", pa.binary())])
    link = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for id_, value, into in zip(*(batch.column(i) for i in range(3))):
                    shingles = shingle_set(value.as_py()).tobytes()
                    for tile in into.as_py():
                        yield tile, id_.as_py(), shingles

        return batches_of(rows(), member)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for _, group in sorted_groups(batches, "tile"):
                ids = group["id"].to_pylist()
                order = sorted(range(len(ids)), key=ids.__getitem__)
                sets = [np.frombuffer(group["shingles"][i].as_buffer(), np.uint64) for i in order]
                for a, b in link_members(sets, percent):
                    yield ids[order[a]], ids[order[b]]

        return batches_of(rows(), link)

    texts = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    # Texts without a candidate stay where they are.
    texts = split_by_ids(texts, "id", tiles)[0].join(tiles, "id")
    members = texts.select("id", "text", "tiles").mapInArrow(spread, "tile bigint, id bigint, shingles binary")
    return members.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, band_rows: int = BAND_ROWS
) -> DataFrame:
    """One row per row of ``df``: key, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``percent`` / 100. Lower thresholds need shorter bands: with 5
    values in a band, pairs at 80 percent are missed as rarely as those at 85
    percent with 6. ``band_rows`` must divide ``VALUES``. ``component_id`` is the smallest integer key
    reachable over links, and the document with that key is the one to keep. A
    text without words (or null) is linked with nothing. A row without a key
    has no component and is kept. Keys must be unique; rows that repeat a key
    are taken as one document and marked alike. Other columns are ignored.
    """
    sketches = materialize(_sketches(df, key, text, band_rows))
    firsts = (
        sketches.where("same is not null and id is not null")
        .groupBy("same")
        .agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
        .select("same", "first.*")
    )
    tiles = materialize(_tiles(firsts))
    components = connected_components(_verified_links(df, tiles, key, text, percent))
    found = (
        sketches.select("id", "n_shingles", "same")
        .join(firsts.select("same", F.col("id").alias("node")), "same", "left")
        .join(components, "node", "left")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "node", "id"))
    return found.select(
        F.col("id").cast(df.schema[key].dataType).alias(key),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
