"""Remove passages that an earlier document has, by hashing runs of clauses.

Texts are split into clauses at line ends and punctuation, so that a passage
pasted into the middle of a line is still found. Short clauses are joined with
their neighbours: from each clause on, and back from each clause, the shortest
run that is long enough is normalised (case and white space) and hashed. These
runs together cover every longer one, so a repeated line, passage or document
goes as a whole, with its short clauses. Digests are grouped over the whole
corpus, the occurrence that ranks first stays, and all others are removed with
their place in the original text. Most runs occur once: a first pass counts half
digests only, and a bit map of the repeated ones holds nearly all other runs back
before places are matched with digests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

#: What ends a clause. For whole lines take ``"\n"``, for paragraphs ``"\n\n"``.
UNIT_ENDS = r"[\n.,!?;:。，、！？；：]"
#: Shorter runs are common speech and not removed.
MIN_WORDS = 8
#: Scripts without spaces: two Chinese or Japanese characters, or four Thai, Lao, Burmese or Khmer ones, count as a word.
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}")
#: Runs that are handed to Spark at once.
BATCH_RUNS = 50_000
#: Size of the bit map at most. A full one only lets more runs through to the exact match.
MAX_MAP_BITS = 1 << 29
#: The bit map is put together in so many parts.
MAP_PARTS = 256
#: Places stay below 2^31; the bits above hold a hash of the text, which tells rows with the same key apart.
PLACE_BITS = 31


def find_runs(text: str, ends: re.Pattern, min_words: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end (code points, the ending mark included) of the shortest runs that are long enough."""
    unspaced = not text.isascii() and _UNSPACED.search(text)
    starts, stops, clauses, words_to = [], [], [], [0]
    start = 0
    for end in [*(m.end() for m in ends.finditer(text)), len(text)]:
        words = text[start:end].lower().split()
        if words:
            clause = " ".join(words)
            starts.append(start)
            stops.append(end)
            clauses.append(clause.encode("utf-8", "surrogatepass"))
            words_to.append(words_to[-1] + (max(len(words), len(_UNSPACED.findall(clause))) if unspaced else len(words)))
        elif stops:
            stops[-1] = end  # blank lines go with the clause before them
        else:
            continue
        start = end
    first = 0
    for last, stop in enumerate(stops):
        before = first
        while first <= last and words_to[last + 1] - words_to[first] >= min_words:
            first += 1
        # All starts from which a run gets long enough here; without one, the nearest start before.
        for i in range(max(0, min(before, first - 1)), first):
            yield xxhash.xxh3_128_digest(b" ".join(clauses[i : last + 1])), starts[i], stop


def merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Spans sorted by start, with those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        start, end = span["start"], span["end"]
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _bit_map(digests: DataFrame) -> np.ndarray:
    """Bytes of a map, its size in bits a power of two, with the bit set that the low end of each ``high`` names."""
    size = min(MAX_MAP_BITS, max(8 * MAP_PARTS, 1 << (8 * digests.count()).bit_length()))
    part_bits = size // MAP_PARTS

    def pack(rows: pa.Table) -> pa.Table:
        bits = np.zeros(part_bits, np.uint8)
        at = rows["bit"].to_numpy()
        bits[at % part_bits] = 1
        return pa.table({"part": pa.array([at[0] // part_bits], pa.int64()), "packed": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bits = digests.select(F.col("high").bitwiseAND(F.lit(size - 1)).alias("bit")).distinct()
    packed = bits.groupBy(F.floor(F.col("bit") / part_bits)).applyInArrow(pack, "part bigint, packed binary").collect()
    whole = np.zeros((MAP_PARTS, part_bits // 8), np.uint8)
    for part, values in packed:
        whole[part] = np.frombuffer(values, np.uint8)
    return whole.ravel()


def _runs(texts: DataFrame, pattern: re.Pattern, min_words: int, known: np.ndarray | None = None) -> DataFrame:
    """Digest (two halves) and place of each run; with ``known`` only of those whose bit is set.

    ``start`` and ``end`` carry the row's ``mark`` above the place.
    """
    shared = None if known is None else texts.sparkSession.sparkContext.broadcast(known)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, places = [], []

        def batch_of_runs() -> pa.RecordBatch:
            rows = np.column_stack([np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2), np.array(places, np.int64)])
            digests.clear()
            places.clear()
            if shared is not None:
                bit = rows[:, 0] & (8 * len(shared.value) - 1)
                rows = rows[(shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], ["high", "low", "id", "start", "end"])

        for batch in batches:
            for id_, mark, value in zip(batch.column("id").to_pylist(), batch.column("mark").to_pylist(), batch.column("text")):
                base = mark << PLACE_BITS
                for digest, start, end in find_runs(value.as_py(), pattern, min_words):
                    digests.append(digest)
                    places.append((id_, base + start, base + end))
                    if len(digests) >= BATCH_RUNS:
                        yield batch_of_runs()
        if digests:
            yield batch_of_runs()

    return texts.mapInArrow(split, "high bigint, low bigint, id bigint, start bigint, end bigint")


def remove_repeated_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", unit_ends: str = UNIT_ENDS, min_words: int = MIN_WORDS
) -> DataFrame:
    """One row per row of ``df``: key, ``removed`` (start, end) and ``kept``, the text without them.

    Every run of clauses with at least ``min_words`` words that occurs before is
    removed. Occurrences rank by key and then by place, so a document's own
    repeats go too. Places are code points of the original text, end exclusive.
    A null text stays null, and an empty one empty. Rows without a key are left as they are
    and take no part. Different texts under one key are told apart by 32 bits of a hash and
    rank by it; rows equal in key and text count as one and come out alike. Other columns
    are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, found in zip(batch.column("text"), batch.column("removed").to_pylist()):
                body, spans = value.as_py(), merge_spans(found)
                if spans:
                    edges = [0, *(x for s in spans for x in s), len(body)]
                    body = "".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(body)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(removed, pa.list_(span)), pa.array(kept, pa.string())], ["id", "removed", "kept"]
            )

    mark = F.shiftrightunsigned(F.xxhash64(text), 32).alias("mark")
    texts = df.select(F.col(key).cast("bigint").alias("id"), mark, F.col(text).alias("text"))
    with_text, pattern = texts.where("id is not null and text is not null"), re.compile(unit_ends)
    # Partial sums leave one row per task and digest, however common a run is.
    counted = _runs(with_text, pattern, min_words).groupBy("high").agg(F.count(F.lit(1)).alias("times"))
    repeated = materialize(counted.where("times > 1").select("high"))
    runs = materialize(_runs(with_text, pattern, min_words, _bit_map(repeated)))
    firsts = runs.groupBy("high", "low").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("times"))
    # Written on its own, so that the join can split the places of a very common run.
    known = materialize(firsts.where("times > 1").drop("times"))
    later = runs.join(known, ["high", "low"]).where(F.struct("id", "start", "end") > F.col("first"))
    # A repeat that begins inside the first occurrence leaves that one whole.
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    place = F.lit((1 << PLACE_BITS) - 1)
    span_of_text = F.struct(start.bitwiseAND(place).alias("start"), F.col("end").bitwiseAND(place).alias("end"))
    removed = later.groupBy("id", F.shiftright("start", PLACE_BITS).alias("mark")).agg(
        F.array_sort(F.collect_set(span_of_text)).alias("removed")
    )
    spans = "array<struct<start:bigint,end:bigint>>"
    marked = texts.join(removed, ["id", "mark"], "left").select("id", "text", F.coalesce("removed", F.array().cast(spans)).alias("removed"))
    found = marked.mapInArrow(cut, f"id bigint, removed {spans}, kept string")
    return found.select(F.col("id").cast(df.schema[key].dataType).alias(key), "removed", "kept")
