"""Byte-level BPE for a whole corpus: each distinct word is encoded once.

Texts are split into words (pre-tokens) a block at a time. Every distinct word
of a block goes, with its number in the block, to the part of the corpus
vocabulary that its hash belongs to; there it is encoded once for all blocks.
The ids return to their blocks and are put in the words' places. The places
travel along as one compressed sequence of word numbers for each block.

Decoding joins ids with the table of token bytes. That table is as small as the
vocabulary file, so every task holds it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_groups import batches_of, sorted_groups
from shoplens.llm.tokenizers import SPLIT_PATTERN, Encoder, read_ranks

#: Characters of text in a block. Larger blocks send fewer repeated words and take more memory.
BLOCK_CHARS = 12_000_000

_WORDS = pa.schema(
    [("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("numbers", pa.binary())]
    + [("keys", pa.string()), ("sizes", pa.binary()), ("places", pa.binary())]
)
_IDS = pa.schema(
    [("block", pa.int64()), ("numbers", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary()), *list(_WORDS)[4:]]
)
_TEXTS = pa.schema([("key", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "bigint", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def disputed_characters() -> str:
    """Characters that the pattern library takes for letters or digits and the tokenizer library does not.

    They follow different versions of Unicode.
    """
    import regex
    import tiktoken

    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    differ: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        own = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        differ |= set(regex.findall(kind, every)) - set(bytes(own.encode_ordinary(every)).decode())
    return "".join(sorted(differ))


def splitter(disputed: str):
    """A function from a text to its words; ``disputed`` characters are matched as symbols."""
    import regex

    words, differ = regex.compile(SPLIT_PATTERN), frozenset(disputed)
    as_symbols = str.maketrans(dict.fromkeys(differ, "!"))

    def split(text: str) -> list[str]:
        if text.isascii() or differ.isdisjoint(text):
            return words.findall(text)
        return [text[m.start() : m.end()] for m in words.finditer(text.translate(as_symbols))]

    return split


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=6).compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _by_plane(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: high bytes are mostly zero and compress well."""
    return values.astype("<u4").view("u1").reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "u1").reshape(4, -1).T.copy().view("<u4").ravel()


def _word_rows(block: int, keys: list, places: list[np.ndarray], numbers: dict[str, int], parts: int) -> Iterator[tuple]:
    """A row for each part of the vocabulary with the block's words in it; one of them, another for each block, has the places too."""
    sequence = np.concatenate(places)
    # The more frequent a word, the smaller its number.
    order = np.argsort(-np.bincount(sequence, minlength=len(numbers)), kind="stable")
    renumbered = np.empty(len(numbers), np.uint32)
    renumbered[order] = np.arange(len(numbers))
    words = [w.encode() for w in numbers]
    part = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(parts)
    by_part = order[np.argsort(part[order], kind="stable")]
    used, starts = np.unique(part[by_part], return_index=True)
    carrier = xxhash.xxh3_64_intdigest(str(block)) % max(1, len(used))
    about = (json.dumps(keys), np.array([len(p) for p in places], "<i8").tobytes(), _packed(_by_plane(renumbered[sequence])))
    if not len(used):
        yield 0, block, _packed(b""), _packed(b""), *about
    for i, (p, here) in enumerate(zip(used, np.split(by_part, starts[1:]))):
        lengths = np.array([len(words[w]) for w in here], np.uint32)
        body = len(here).to_bytes(4, "little") + lengths.tobytes() + b"".join([words[w] for w in here])
        steps = np.diff(renumbered[here].astype(np.int64), prepend=0)
        yield int(p), block, _packed(body), _packed(_by_plane(steps)), *(about if i == carrier else (None, None, None))


def encode(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``df`` with an integer key: key, n_tokens and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. They are those that
    the tokenizer library gives for the whole text, without special tokens. A
    null or empty text has none. Null and repeated keys are kept as they are,
    other columns are ignored. Blocks follow the order of ``df``'s partitions, so
    ``df`` should come from a table and not from an unordered computation.
    """
    spark = df.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    disputed = disputed_characters()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = splitter(disputed)

        def rows():
            block = TaskContext.get().partitionId() << 32
            keys, places, numbers, size = [], [], _Numbers(), 0
            for batch in batches:
                for key_, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    body = value.as_py() or ""
                    words = words_of(body)
                    keys.append(key_)
                    places.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                    size += len(body)
                    if size >= block_chars:
                        yield from _word_rows(block, keys, places, numbers, parts)
                        block += 1
                        keys, places, numbers, size = [], [], _Numbers(), 0
            if keys:
                yield from _word_rows(block, keys, places, numbers, parts)

        return batches_of(rows(), _WORDS)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Encoder(ranks.value)
        known: dict[bytes, bytes] = {}

        def rows():
            for batch in batches:
                for row in batch.to_pylist():
                    body = _unpacked(row["words"])
                    n = int.from_bytes(body[:4], "little")
                    ends = 4 + 4 * n + np.cumsum(np.frombuffer(body, "<u4", n, 4) if n else np.zeros(0), dtype=np.int64)
                    found, start = [], 4 + 4 * n
                    for end in ends.tolist():
                        word = body[start:end]
                        ids = known.get(word)
                        if ids is None:
                            ids = known[word] = np.array(tokenizer.encode_word(word.decode()), "<u4").tobytes()
                        found.append(ids)
                        start = end
                    counts = np.array([len(ids) // 4 for ids in found], "<u4")
                    ids = _by_plane(np.frombuffer(b"".join(found), "<u4"))
                    about = (row["keys"], row["sizes"], row["places"])
                    yield row["block"], row["numbers"], _packed(_by_plane(counts)), _packed(ids), *about

        return batches_of(rows(), _IDS)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for _, group in sorted_groups(batches, "block"):
                numbers, counts, ids = [], [], []
                for row in group.to_pylist():
                    steps = _from_planes(_unpacked(row["numbers"])).view("<i4")
                    numbers.append(np.cumsum(steps, dtype=np.int64))
                    counts.append(_from_planes(_unpacked(row["counts"])))
                    ids.append(_from_planes(_unpacked(row["ids"])))
                    if row["keys"] is not None:
                        keys, sizes = json.loads(row["keys"]), np.frombuffer(row["sizes"], "<i8")
                        places = _from_planes(_unpacked(row["places"]))
                numbers, counts, ids = map(np.concatenate, (numbers, counts, ids))
                count, first = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
                count[numbers] = counts
                first[numbers] = np.cumsum(counts, dtype=np.int64) - counts
                ends = np.append(0, np.cumsum(sizes))
                for i, key_ in enumerate(keys):
                    here = places[ends[i] : ends[i + 1]]
                    n = count[here]
                    after = np.cumsum(n)
                    total = int(after[-1]) if len(after) else 0
                    own = ids[np.repeat(first[here] - after + n, n) + np.arange(total)]
                    yield key_, total, own.tobytes()

        return batches_of(rows(), _TEXTS)

    texts = df.select(F.col(key).cast("bigint"), text)
    encoded = texts.mapInArrow(split, _ddl(_WORDS)).repartition("part").mapInArrow(encode_words, _ddl(_IDS))
    found = encoded.repartition("block").sortWithinPartitions("block").mapInArrow(assemble, _ddl(_TEXTS))
    return found.select(F.col("key").cast(df.schema[key].dataType).alias(key), "n_tokens", "ids")


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes of the tokens in the binary column ``ids``, as ``encode`` returns them.

    A null stays null. An existing column called ``name`` is replaced.
    """
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    shared = df.sparkSession.sparkContext.broadcast(tokens)
    columns = [c for c in df.columns if c != name]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.binary())
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                found = []
                for value in batch.column(ids):
                    body = value.as_buffer()
                    if body is None:
                        found.append(None)
                        continue
                    own = table.take(pa.array(np.frombuffer(body, "<u4")))
                    ends = np.frombuffer(own.buffers()[1], "<i4")
                    found.append(own.buffers()[2].to_pybytes()[: ends[len(own)]] if len(own) else b"")
                kept = [batch.column(c) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], [*columns, name])

    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
    return df.select(*columns).mapInArrow(join, f"{schema}, `{name}` binary")
