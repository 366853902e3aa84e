"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into whole sequences and a rest. How
the rests go together is a cutting-stock problem over the histogram of their
lengths, solved by column generation: a linear program spreads the demand over
known patterns (which lengths share a sequence), and a knapsack dynamic program
prices new patterns until none would save a sequence. The solution is rounded
down, the few pieces left over are packed first-fit, and then the ranked pieces
of each length take the slots that the patterns hold for it.

Only the histogram (256 length classes) reaches the driver. Lengths are rounded
up to their class, which costs about half a class width per piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow_groups import small_batches
from shoplens.llm.tokenizers import Encoder, read_ranks
from shoplens.session import materialize

SEQUENCE_TOKENS = 2048
CLASSES = 256
END_ID = 1
#: Pieces that are ranked together in one window.
RANKED_TOGETHER = 20_000


def cut_documents(
    df: DataFrame,
    ranks_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Returns key, start, length, doc_tokens and ``ids`` (the piece's token ids
    as little-endian unsigned 32-bit integers). A null or empty text is one
    piece with just the end id. Other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # the vocabulary, of fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Encoder(shared.value)
        for batch in small_batches(batches):
            rows, starts, lengths, sizes, pieces = [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.array([*tokenizer.encode(value.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(i)
                    starts.append(start)
                    lengths.append(len(piece))
                    sizes.append(len(ids))
                    pieces.append(piece.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    *(pa.array(x, pa.int64()) for x in (starts, lengths, sizes)),
                    pa.array(pieces, pa.binary()),
                ],
                ["key", "start", "length", "doc_tokens", "ids"],
            )

    schema = f"key {df.schema[key].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return df.select(key, text).mapInArrow(cut, schema).withColumnRenamed("key", key)


def best_pattern(value: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable set of lengths 1..n that fits in n, by a knapsack dynamic program.

    ``value[i]`` is the worth of length ``i + 1``; lengths may repeat.
    """
    n = len(value)
    best, last = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for room in range(1, n + 1):
        worth = value[:room] + best[room - 1 :: -1][:room]
        i = int(worth.argmax())
        if worth[i] > best[room - 1]:
            best[room], last[room] = worth[i], i + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(n, np.int64), n
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= last[room] or 1
    return float(best[n]), pattern


def cutting_stock(demand: np.ndarray, rounds: int = 4000) -> list[tuple[np.ndarray, int]]:
    """Patterns over lengths 1..n and how often to use each, so that every piece has a slot.

    ``demand[i]`` is the number of pieces of length ``i + 1``; a sequence holds
    length n. Every intermediate solution covers the demand, so ending after
    ``rounds`` patterns costs padding at most, never pieces.
    """
    n = len(demand)
    sizes = np.arange(1, n + 1)
    patterns = np.diag(n // sizes).astype(float)  # columns
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    for _ in range(rounds):
        worth, pattern = best_pattern(inverse.sum(axis=0))
        if worth <= 1 + 1e-7:
            break
        step = inverse @ pattern
        rising = step > 1e-9
        ratio = np.full(n, np.inf)
        ratio[rising] = use[rising] / step[rising]
        out = int(ratio.argmin())
        amount = ratio[out]
        use = np.maximum(use - amount * step, 0)
        use[out] = amount
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = pattern
    plan, left = [], demand.astype(np.int64).copy()
    for column, times in zip(patterns.T.astype(np.int64), np.floor(use + 1e-6).astype(np.int64)):
        fits = [left[i] // column[i] for i in np.flatnonzero(column)]
        times = min(int(times), *map(int, fits))
        if times:
            plan.append((column, times))
            left -= times * column
    return plan + [(column, 1) for column in _first_fit(left)]


def _first_fit(left: np.ndarray) -> list[np.ndarray]:
    """Patterns for the pieces that rounding left over: fewer than the patterns have slots."""
    n = len(left)
    left = left.copy()
    out = []
    while left.any():
        column, room = np.zeros(n, np.int64), n
        for i in np.flatnonzero(left)[::-1]:
            take = min(int(left[i]), room // int(i + 1))
            column[i] += take
            room -= take * int(i + 1)
        left -= column
        out.append(column)
    return out


def _slots(plan: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length class: the first rank that a pattern serves, its slots a sequence, its first sequence."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    served: dict[int, int] = {}
    sequence = 0
    for column, times in plan:
        for i in map(int, np.flatnonzero(column)):
            rows.setdefault(i + 1, []).append((served.get(i, 0), int(column[i]), sequence))
            served[i] = served.get(i, 0) + times * int(column[i])
        sequence += times
    return {size: tuple(np.array(x, np.int64) for x in zip(*found)) for size, found in rows.items()}


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece lies in one sequence, without gaps from offset 0. Columns named
    ``size_class``, ``spread``, ``sequence_id`` and ``offset`` are replaced; all
    others are carried along, so leave out what is not needed. An empty table
    stays empty.
    """
    width = -(-capacity // CLASSES)
    columns = [c for c in pieces.columns if c not in ("size_class", "spread", "sequence_id", "offset")]
    sized = pieces.select(*columns, F.ceil(F.col("length") / width).cast("int").alias("size_class"))
    sized = materialize(sized)
    # A common length is ranked in parts; the parts' sizes give each one its first rank.
    parts = 1 + sized.count() // RANKED_TOGETHER
    sized = sized.withColumn("spread", F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int"))
    sizes = sized.groupBy("size_class", "spread").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("size_class").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("size_class", "spread", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("size_class", "spread").orderBy(*columns)
    ranked = sized.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["size_class", "spread"])
    ranked = ranked.select(*columns, "size_class", (F.col("first") + F.col("rank")).alias("rank"))

    demand = np.zeros(capacity // width, np.int64)
    for size, n in sizes.groupBy("size_class").agg(F.sum("pieces")).collect():
        demand[size - 1] = n
    slots = _slots(cutting_stock(demand))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("size_class", "rank"))
            sequence = np.zeros(len(size), np.int64)
            for s in np.unique(size):
                first, each, start = slots[int(s)]
                here = size == s
                at = np.searchsorted(first, rank[here], "right") - 1
                sequence[here] = start[at] + (rank[here] - first[at]) // each[at]
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence)], [*columns, "sequence_id"])

    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns) + ", sequence_id bigint"
    placed = ranked.mapInArrow(assign, schema)
    here = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *columns)
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
