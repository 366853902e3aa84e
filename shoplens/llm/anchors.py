"""Content-chosen positions in byte texts, so that equal strings meet without comparing all positions.

Of every :data:`SPAN` consecutive bytes, the short string with the smallest hash
is an anchor (winnowing). The choice depends on those bytes alone, so two copies
of a string of that length have an anchor at the same place within it. About
every twentieth position is one.

The context of an anchor holds every string of :data:`SPAN` bytes that covers
it. A text is repeated there exactly if two contexts share such a string, at the
same distance from their anchors. Each such string also covers the half context
to the left or to the right of the anchor, so a cheap comparison of half
contexts rules out most anchors.
"""

from __future__ import annotations

import numpy as np

SPAN = 50
GRAM = 12
#: Start positions of the strings of SPAN bytes around an anchor, from BEFORE bytes ahead of it to the anchor itself.
STARTS = SPAN - GRAM + 1
BEFORE = STARTS - 1
HALF = BEFORE // 2

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Bytes hashed at a time, few enough for a processor's cache.
_CHUNK = 1 << 16
_REACH = 2 * SPAN


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64) -> np.ndarray:
    values = np.full(_CHUNK + 2 * _REACH + 1, base)
    values[0] = 1
    return np.multiply.accumulate(values)


_WEIGHTS, _UNWEIGHTS = _powers(_BASE), _powers(_INVERSE)
_VALUES = _scrambled((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


def _slid(best: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``best`` of each STARTS consecutive values."""
    width = 1
    while width * 2 <= STARTS:
        values, width = best(values[:-width], values[width:]), width * 2
    rest = STARTS - width
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that stand one after the other in ``data``, each up to its place in ``ends``.

    Returns for each anchor: its text, the start and end of its context, its
    position, and hashes of gram, left half, right half and context. Texts
    below SPAN bytes have none.
    """
    none = np.zeros(0, np.uint64)
    parts = [(none.astype(np.int64),) * 4 + (none,) * 4]
    for start in range(0, max(0, len(data) - SPAN + 1), _CHUNK):
        lo, hi = max(0, start - _REACH), min(len(data), start + _CHUNK + _REACH)
        n = hi - lo
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data[lo:hi]] * _WEIGHTS[:n], out=sums[1:])

        def hashed(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            return _scrambled((sums[last - lo] - sums[first - lo]) * _UNWEIGHTS[first - lo])

        grams = _scrambled((sums[GRAM:] - sums[:-GRAM]) * _UNWEIGHTS[: n + 1 - GRAM])
        # An anchor is the smallest of some window that starts at most BEFORE positions ahead of it.
        edge = np.zeros(BEFORE, np.uint64)
        highest = _slid(np.maximum, np.concatenate([edge, _slid(np.minimum, grams), edge]))
        at = np.flatnonzero(grams == highest) + lo
        at = at[(at >= start) & (at < start + _CHUNK)]
        text = np.searchsorted(ends, at, "right")
        begin, end = np.where(text > 0, ends[text - 1], 0), ends[text]
        left, right = np.maximum(at - BEFORE, begin), np.minimum(at + SPAN, end)
        inside = (at + GRAM <= end) & (right - left >= SPAN)
        text, begin, end, left, right, at = (x[inside] for x in (text, begin, end, left, right, at))
        # Contexts cut short by an end of the text differ from others with the same bytes.
        context = hashed(left, right) ^ _scrambled((at - left).astype(np.uint64))
        before = hashed(np.maximum(at - HALF, begin), at + GRAM)
        after = hashed(at, np.minimum(at + GRAM + HALF, end))
        parts.append((text, left, right, at, grams[at - lo], before, after, context))
    return tuple(map(np.concatenate, zip(*parts)))
