"""Suffix arrays by induced sorting, a whole character bucket at a time.

Suffixes are classified as smaller or larger than the one after them. The
leftmost smaller ones are sorted first: their substrings by one induction,
equal substrings by the ranks of what follows. A second induction then derives
the order of all suffixes from them in linear time. Each step handles all
suffixes of a bucket that are ready at once, so the loops run over the alphabet
and not over the text.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last symbol is unique and the smallest."""
    change = np.flatnonzero(text[:-1] != text[1:])
    kind = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    return np.append(kind, True)


class _Buckets:
    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        self.text, self.smaller = text, smaller
        self.sizes = np.bincount(text)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Order of all suffixes, given the leftmost smaller ones in order."""
        text, smaller, symbols = self.text, self.smaller, len(self.sizes)
        order = np.empty(len(text), np.int32)
        seeds = seeds[np.argsort(text[seeds], kind="stable")]
        seed_ends = np.cumsum(np.bincount(text[seeds], minlength=symbols))
        heads = self.starts.copy()

        def place(found: np.ndarray, edge: np.ndarray, sign: int) -> None:
            at = text[found]
            found = found[np.argsort(at, kind="stable")]
            sizes = np.bincount(at, minlength=symbols)
            offset = np.arange(len(found), dtype=np.int32)
            below = np.cumsum(sizes) - sizes
            first = edge - below if sign > 0 else edge - 1 + below
            order[np.repeat(first.astype(np.int32), sizes) + sign * offset] = found
            edge += sign * sizes

        def before(part: np.ndarray, kind: bool) -> np.ndarray:
            found = part[part > 0] - 1
            return found[smaller[found] == kind]

        for c in range(symbols):
            done = self.starts[c]
            while done < heads[c]:
                part, done = order[done : heads[c]], heads[c]
                if len(found := before(part, False)):
                    place(found, heads, 1)
            part = seeds[seed_ends[c - 1] if c else 0 : seed_ends[c]]
            if len(found := before(part, False)):
                place(found, heads, 1)
        tails = self.ends.copy()
        order[0] = len(text) - 1
        for c in range(symbols - 1, -1, -1):
            done = self.ends[c]
            while done > tails[c]:
                part, done = order[tails[c] : done][::-1], tails[c]
                if len(found := before(part, True)):
                    place(found, tails, -1)
            if len(found := before(order[self.starts[c] : heads[c]][::-1], True)):
                place(found, tails, -1)
        return order


def _sorted_ranks(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks.

    Each round doubles the length that the ranks cover and sorts only the
    suffixes that are still tied.
    """
    n = len(names)
    order = np.argsort(names)
    ranks = np.empty(n, np.int64)
    keys, slots, reach = names[order].astype(np.int64), np.arange(n), 1
    while len(slots):
        new = np.diff(keys, prepend=-1) != 0
        items = order[slots]
        ranks[items] = np.maximum.accumulate(np.where(new, slots, 0))
        slots = slots[~(new & np.append(new[1:], True))]
        items = order[slots]
        after = np.where(items + reach < n, ranks[np.minimum(items + reach, n - 1)] + 1, 0)
        keys = ranks[items] * (n + 1) + after
        by_key = np.argsort(keys)
        order[slots], keys = items[by_key], keys[by_key]
        reach *= 2
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.

    ``text`` holds small integers and ends with a 0 that occurs nowhere else.
    """
    if len(text) < 2:
        return np.zeros(len(text), np.int64)
    smaller = _smaller(text)
    buckets = _Buckets(text, smaller)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    rough = buckets.induce(leftmost)
    number = np.full(len(text), -1, np.int32)
    number[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    found = number[rough]
    found = found[found >= 0]  # the leftmost smaller suffixes, ordered by their first substring
    ends = np.append(leftmost[1:], len(text) - 1)
    new = _differ_from_last(text, leftmost[found], ends[found] - leftmost[found])
    names = np.empty(len(leftmost), np.int64)
    names[found] = np.cumsum(new) - 1
    exact = found if new.all() else _sorted_ranks(names)
    return buckets.induce(leftmost[exact])


def _differ_from_last(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each substring (its last symbol included) differs from the one before it in the list."""
    new = np.ones(len(starts), bool)
    same = 1 + np.flatnonzero(lengths[1:] == lengths[:-1])
    step = 0
    while len(same):
        same = same[text[starts[same] + step] == text[starts[same - 1] + step]]
        whole = lengths[same] == step
        new[same[whole]] = False
        same = same[~whole]
        step += 1
    return new


def repeats_last(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffix at each place of ``order`` shares ``length`` bytes with the one before it.

    The comparison runs over text positions (permuted common prefixes), eight
    bytes at a time, and goes on only where all bytes so far are equal.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.ndarray(len(data) + length, "<u8", padded, strides=(1,))
    before = np.full(len(data), -1, np.int32)
    before[order[1:]] = order[:-1]
    same = np.flatnonzero(before >= 0)
    for step in [*range(0, length - 7, 8), length - 8]:
        same = same[words[same + step] == words[before[same] + step]]
    shared = np.zeros(len(data), bool)
    shared[same] = True
    return shared[order]
