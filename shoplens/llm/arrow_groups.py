"""Working through Arrow batches by group and in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

#: Bytes of binary or text values in one output batch, beyond one row.
BATCH_BYTES = 16_000_000


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Each group of rows with an equal ``key``; the batches must be sorted by it."""
    parts: list[pa.RecordBatch] = []
    current: object = None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        start = 0
        for i in range(len(keys)):
            if (parts or start < i) and keys[i] != current:
                if start < i:
                    parts.append(batch.slice(start, i - start))
                yield current, pa.Table.from_batches(parts)
                parts, start = [], i
            current = keys[i]
        if start < len(keys):
            parts.append(batch.slice(start))
    if parts:
        yield current, pa.Table.from_batches(parts)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results made from them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def batches_of(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches from rows, none holding much more than ``BATCH_BYTES``."""
    held: list[Sequence] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 50 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if size >= BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
