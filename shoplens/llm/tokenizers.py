"""Byte-level BPE vocabularies read from rank files (base-64 token, rank)."""

from __future__ import annotations

import base64
import re
from functools import cached_property

#: How texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids. ``path`` is read where this is called: on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Runs of white space too long for the split pattern, which would try every end of them on a stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


class Encoder:
    """A tokenizer without special tokens: their strings in a text are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def _encoding(self, pattern: str):
        import tiktoken

        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _split(self):
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _whole(self):
        return self._encoding("(?s:.+)")

    def encode_word(self, word: str) -> list[int]:
        """Ids of one match of the split pattern."""
        return self._whole.encode_ordinary(word)

    def encode(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run belongs to the word after it.
            end = run.end() - (run.end() < len(text))
            ids += self._split.encode_ordinary(text[done : run.start()]) + self.encode_word(text[run.start() : end])
            done = end
        return ids + self._split.encode_ordinary(text[done:])
