"""Remove every repeated string of 50 bytes, wherever it stands, with suffix arrays.

Suffix arrays over a whole corpus do not fit a machine, so repeated strings are
first brought together. Texts are worked through in blocks, and only anchors
(see ``anchors``) travel:

1. each block sends the hashes of its distinct anchor contexts, by gram;
2. contexts that a smaller document has in full are repeated; those that share
   only half a context with another one are asked for;
3. the blocks send the bytes asked for, again by gram;
4. a suffix array of those bytes shows which strings of 50 bytes a smaller
   document has as well;
5. each block marks what was found in its texts and cuts it out.

A context is sent once per block, however many documents of it share it. All
steps read one shuffled copy of the texts. Contexts are told apart by 64-bit hashes:
with a billion different ones, two are mistaken for equal with a probability of 3 percent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.anchors import BEFORE, SPAN, STARTS, find_anchors
from shoplens.llm.suffix_array import repeats_last, suffix_array

#: Text in a block.
BLOCK_BYTES = 8_000_000
#: Parts of the anchors, by gram, for each block of text.
PARTS_PER_BLOCK = 2
#: Bytes that go into one suffix array, beyond those around one anchor. Sorting takes about 40 times as much memory.
PIECE_BYTES = 1_000_000

_ALL = (1 << STARTS) - 1
#: Ends each context among the bytes of a suffix array; no UTF-8 text has this byte.
_STOP = 255


def _column(group: pa.Table, name: str, dtype: str) -> np.ndarray:
    """The arrays in a binary column, one after the other."""
    return np.frombuffer(b"".join(x for x in group[name].to_pylist() if x), dtype)


def _repeated(group: pa.Table, name: str, dtype: str, of: str, width: int) -> np.ndarray:
    """The integer column ``name`` once for each ``width`` bytes of the binary column ``of``."""
    return np.repeat(group[name].to_numpy().astype(dtype), [len(x or b"") // width for x in group[of].to_pylist()])


class _Block:
    """The texts of a block in order of their ids, and their anchors."""

    def __init__(self, texts: pa.Table):
        texts = texts.sort_by("id")
        self.rest = texts["rest"]
        self.ids = texts["id"].to_numpy()
        data = [(t or "").encode("utf-8", "surrogatepass") for t in texts["text"].to_pylist()]
        self.ends = np.cumsum([len(d) for d in data], dtype=np.int64)
        self.data = np.frombuffer(b"".join(data), np.uint8)
        found = find_anchors(self.data, self.ends)
        self.text, self.left, self.right, self.at, self.gram, self.before, self.after, self.context = found
        # The first document with each context speaks for all of the block.
        self.distinct, self.first, self.which = np.unique(self.context, return_index=True, return_inverse=True)


def _summarise(parts: int):
    """Step 1: (part, block, contexts, ids, before, after) of a block's distinct contexts."""

    def summarise(group: pa.Table) -> pa.Table:
        block = _Block(group)
        first = block.first
        part = (block.gram[first] % np.uint64(parts)).astype(np.int64)
        first = first[np.argsort(part, kind="stable")]
        sizes = np.bincount(part, minlength=1)
        used = np.flatnonzero(sizes)
        cuts = np.cumsum(sizes[used])[:-1]
        columns = (
            block.context[first],
            block.ids[block.text[first]].astype("<i8"),
            (block.before[first] >> np.uint64(32)).astype("<u4"),
            (block.after[first] >> np.uint64(32)).astype("<u4"),
        )
        blobs = [pa.array([x.tobytes() for x in np.split(c, cuts)][: len(used)], pa.binary()) for c in columns]
        number = group["block"][0].as_py()
        return pa.table([pa.array(used), pa.array([number] * len(used), pa.int32()), *blobs], _SUMMARY.names)

    return summarise


def _compare(group: pa.Table) -> pa.Table:
    """Step 2: (block, repeated, asked) for the contexts of one part."""
    context, ids = _column(group, "context", "<u8"), _column(group, "ids", "<i8")
    block = _repeated(group, "block", "i4", "context", 8)
    order = np.lexsort((ids, context))
    new = np.diff(context[order], prepend=0) != 0
    new[:1] = True
    kind = np.cumsum(new) - 1
    least = ids[order][new]
    repeated = np.zeros(len(ids), bool)
    repeated[order] = ids[order] > least[kind]
    first = order[new]
    asked = np.zeros(len(ids), bool)
    for half in ("before", "after"):
        _, which, count = np.unique(_column(group, half, "<u4")[first], return_inverse=True, return_counts=True)
        asked[first[count[which] > 1]] = True
    blocks = np.unique(block[repeated | asked])
    rows = [[context[flag & (block == b)].tobytes() for b in blocks] for flag in (repeated, asked)]
    return pa.table([pa.array(blocks, pa.int32()), *(pa.array(r, pa.binary()) for r in rows)], ["block", "repeated", "asked"])


def _send(parts: int):
    """Step 3: (part, block, repeated, context, ids, left, size, bytes) of the contexts asked for."""

    def send(texts: pa.Table, answers: pa.Table) -> pa.Table:
        number = answers["block"][0].as_py() if answers.num_rows else 0
        # What is repeated in full only passes through on its way back to the block.
        rows = [(number % parts, number, _column(answers, "repeated", "u1").tobytes(), None, None, None, None, None)]
        asked = np.unique(_column(answers, "asked", "<u8"))
        if len(asked) and texts.num_rows:
            block = _Block(texts)
            first = block.first[np.isin(block.distinct, asked, assume_unique=True)]
            part = (block.gram[first] % np.uint64(parts)).astype(np.int64)
            for p in np.unique(part):
                here = first[part == p]
                left, right = block.left[here], block.right[here]
                pieces = [block.data[a:b].tobytes() for a, b in zip(left, right)]
                own = (
                    block.context[here],
                    block.ids[block.text[here]].astype("<i8"),
                    (block.at[here] - left).astype("u1"),
                    (right - left).astype("u1"),
                )
                rows.append((int(p), number, None, *(x.tobytes() for x in own), b"".join(pieces)))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _SENT)], schema=_SENT)

    return send


def _sort(group: pa.Table) -> pa.Table:
    """Step 4: (block, context, starts), a bit for each repeated string of a context.

    Strings around different anchors have nothing to do with each other, so a part is sorted in pieces by anchor.
    """
    context, ids = _column(group, "context", "<u8"), _column(group, "ids", "<i8")
    left, size = (_column(group, c, "u1").astype(np.int32) for c in ("left", "size"))
    data = _column(group, "bytes", "u1")
    block = _repeated(group, "block", "i4", "context", 8)
    found = np.zeros(len(context), np.uint64)
    if len(context):
        begins = np.cumsum(size, dtype=np.int64) - size
        anchor = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[begins + left]
        order = np.argsort(anchor, kind="stable")
        # Pieces end where the anchor changes.
        piece = np.cumsum(size[order], dtype=np.int64) // PIECE_BYTES
        starts = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[0]]) != 0)
        piece = np.repeat(piece[starts], np.diff(np.append(starts, len(order))))
        for here in np.split(order, np.flatnonzero(np.diff(piece)) + 1):
            found[here] = _repeated_starts(data, begins[here], left[here], size[here], ids[here])
    rows = []
    for b in np.unique(block[found > 0]):
        here = (block == b) & (found > 0)
        rows.append((int(b), context[here].tobytes(), found[here].tobytes()))
    for b, whole in zip(group["block"].to_pylist(), group["repeated"].to_pylist()):
        if whole:
            rows.append((b, whole, np.full(len(whole) // 8, _ALL, "<u8").tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)] if rows else _FOUND.empty_table().columns, schema=_FOUND)


def _repeated_starts(data: np.ndarray, begins: np.ndarray, left: np.ndarray, size: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each context (``size`` bytes from ``begins``), a bit for each string in it that a smaller id has as well."""
    # A stop follows each context, so a string that runs over its end equals none within another. Stops become 1.
    of = np.repeat(np.arange(len(begins), dtype=np.int32), size + 1)
    offset = np.arange(len(of), dtype=np.int32) - np.repeat((np.cumsum(size + 1) - size - 1).astype(np.int32), size + 1)
    text = np.full(len(of), _STOP, np.uint8)
    inside = offset < size[of]
    text[inside] = data[np.repeat(begins, size) + offset[inside]]
    order = suffix_array(np.append((text.astype(np.uint16) + 2) % 256, 0))[1:]
    new = ~repeats_last(text, order, SPAN)
    new[:1] = True
    owner, offset = of[order], offset[order]
    del of, text, order, inside
    least = np.minimum.reduceat(ids[owner], np.flatnonzero(new))
    run = np.cumsum(new, dtype=np.int32) - 1
    hit = np.flatnonzero((offset + SPAN <= size[owner]) & (ids[owner] > least[run]))
    owner = owner[hit]
    found = np.zeros(len(begins), np.uint64)
    np.bitwise_or.at(found, owner, np.uint64(1) << (BEFORE - left[owner] + offset[hit]).astype(np.uint64))
    return found


def _covered(block: _Block, starts: np.ndarray) -> np.ndarray:
    """Which bytes of a block lie in repeated strings, from the bits of its anchors."""
    found = np.zeros(len(block.data) + 1, bool)
    hit = np.flatnonzero(starts)
    for start in range(STARTS):
        first = hit[(starts[hit] >> np.uint64(start)) & np.uint64(1) > 0]
        at = block.at[first] - BEFORE + start
        found[at[(at >= block.left[first]) & (at + SPAN <= block.right[first])]] = True
    first = np.flatnonzero(found)
    # No byte lies in more than SPAN strings.
    edges = found.astype(np.int8)
    edges[first + SPAN] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def _cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Step 5: (id, n_bytes, spans, kept, rest) of each text of a block."""
    block = _Block(texts)
    starts = np.zeros(len(block.distinct), np.uint64)
    context, bits = _column(answers, "context", "<u8"), _column(answers, "starts", "<u8")
    if len(context) and len(starts):
        at = np.minimum(np.searchsorted(block.distinct, context), len(starts) - 1)
        known = block.distinct[at] == context
        np.bitwise_or.at(starts, at[known], bits[known])
    own = starts[block.which]
    # What the first document of the block has in full is repeated in all later ones.
    own[block.ids[block.text] > block.ids[block.text[block.first]][block.which]] = _ALL
    gone = _covered(block, own)
    rows, begin = [], 0
    for id_, end in zip(block.ids.tolist(), block.ends.tolist()):
        data, out = block.data[begin:end], gone[begin:end]
        spans = []
        if out.any():
            edges = np.flatnonzero(np.diff(out.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            spans, data = [{"start": a, "end": b} for a, b in edges.tolist()], data[~out]
        rows.append((id_, end - begin, spans, data.tobytes()))
        begin = end
    columns = zip(*rows) if rows else [[]] * len(_CUT)
    return pa.table([*(pa.array(c, f.type) for c, f in zip(columns, _CUT)), block.rest], [*_CUT.names, "rest"])


_SUMMARY = pa.schema([("part", pa.int64()), ("block", pa.int32()), *((n, pa.binary()) for n in ("context", "ids", "before", "after"))])
_SENT = pa.schema(
    [("part", pa.int64()), ("block", pa.int32())]
    + [(n, pa.binary()) for n in ("repeated", "context", "ids", "left", "size", "bytes")]
)
_FOUND = pa.schema([("block", pa.int32()), ("context", pa.binary()), ("starts", pa.binary())])
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("spans", _SPANS), ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary", _SPANS: "array<struct<start:bigint,end:bigint>>"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``df`` with an integer key: key, n_bytes, spans, kept and the columns in ``carry``.

    A byte goes if a string of 50 bytes around it also starts in a document
    with a smaller key. ``spans`` are the longest removed runs (byte offsets in
    UTF-8, end exclusive) and ``kept`` the bytes left over. A null text is
    empty. Rows without a key are returned whole, and never make another row's
    text a repeat. Rows that repeat a key count as one document, so they are
    never repeats of each other. Other columns are ignored.
    """
    rest = F.struct(F.lit(None).cast("int").alias("_"), *(F.col(c) for c in carry)).alias("rest")
    texts = df.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"), rest)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    parts = blocks * PARTS_PER_BLOCK
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    keyed = texts.where("id is not null").select("id", "text", "rest", block)
    summary = keyed.groupBy("block").applyInArrow(_summarise(parts), _ddl(_SUMMARY))
    answers = summary.groupBy("part").applyInArrow(_compare, "block int, repeated binary, asked binary")
    sent = keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_send(parts), _ddl(_SENT))
    found = sent.groupBy("part").applyInArrow(_sort, _ddl(_FOUND))
    result = StructType([*StructType.fromDDL(_ddl(_CUT)), keyed.schema["rest"]])
    cut = keyed.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut, result)
    whole = texts.where("id is null").select(
        "id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"),
        "rest",
    )
    kind = df.schema[key].dataType
    return cut.union(whole).select(F.col("id").cast(kind).alias(key), "n_bytes", "spans", "kept", *(f"rest.{c}" for c in carry))
