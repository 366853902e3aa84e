"""Find credentials in texts: known key formats, and random-looking strings.

Three patterns find the common forms (a value assigned to a password-like
name, cloud access key ids, long hexadecimal strings). Keys without a known
form are found by their randomness: over each long run of key characters a
window slides one character at a time, its Shannon entropy kept up to date from
the counts of the character that enters and the one that leaves. Each character
class has its own threshold, as hexadecimal digits carry less entropy than
base-64 ones. Where a run touches a known form, the window slides over the parts
outside it. Strings on the allow list and readable paths are not reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.arrow_groups import small_batches

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# Runs of a class are taken whole, so a length limit in the pattern finds the same ones as a check after it.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character class, and the entropy in bits at which a window of that class looks random.
CLASS_THRESHOLDS = (("0123456789", 3.1), ("0123456789abcdefABCDEF", 3.2), ("", 3.8))
#: Harmless strings that look random: dates and times, UUIDs and keys that documentation shows.
ALLOWED = (
    r"(19|20)[0-9]{2}([_-]?[0-9]{2}){2}([T_-]?[0-9]{2}([_-]?[0-9]{2}){1,2}([_-]?[0-9]{3,9})?)?",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"([A-Za-z0-9]+/){0,2}[A-Za-z0-9]+EXAMPLEKEY",
    r"[A-Z0-9]+EXAMPLE",
)
#: Words and short numbers between separators, as in paths and names.
_READABLE = re.compile(r"[/_=+-]*(([A-Za-z]+[0-9]{0,4}|[0-9]{1,8})([/_=+-]+|$))+")

Span = tuple[str, int, int]


def known_forms(text: str) -> list[Span]:
    """Spans of the three patterns, as code point offsets."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def random_windows(run: str, threshold: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``run`` covered by windows whose entropy reaches ``threshold``."""
    cost = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    counts: dict[str, int] = {}
    total = 0.0  # sum of c * log2(c) over the counts in the window
    start = end = None
    for i, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += cost[c + 1] - cost[c]
        if i < window - 1:
            continue
        if math.log2(window) - total / window >= threshold - 1e-9:
            first = i - window + 1
            if start is None:
                start = first
            elif first > end:
                yield start, end
                start = first
            end = i + 1
        gone = run[i - window + 1]
        c = counts[gone]
        counts[gone] = c - 1
        total += cost[c - 1] - cost[c]
    if start is not None:
        yield start, end


def _threshold(run: str) -> float:
    return next(limit for chars, limit in CLASS_THRESHOLDS if not chars or not run.strip(chars))


def _outside(start: int, end: int, spans: Sequence[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a stretch that no span covers; the spans are sorted by start."""
    for _, a, b in spans:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def harmless(allow: Sequence[str]) -> re.Pattern | None:
    """The patterns in ``allow`` where no letter, digit or plus touches them."""
    return re.compile(rf"(?<![A-Za-z0-9+])(?:{'|'.join(allow)})(?![A-Za-z0-9+])") if allow else None


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[Span]:
    """All spans of one text, by start and then kind; random strings inside a known form are not repeated.

    What ``allowed`` matches is left out on its own, so a secret beside it is still found.
    """
    if not text:
        return []
    spans = known_forms(text)
    # Neither known forms nor harmless strings are searched for random ones.
    skipped = sorted(spans, key=lambda s: s[1])
    for m in _CANDIDATE.finditer(text):
        within = skipped
        if allowed and (more := [("", *a.span()) for a in allowed.finditer(text, *m.span())]):
            within = sorted([*skipped, *more], key=lambda s: s[1])
        for start, end in _outside(*m.span(), within):
            part = text[start:end]
            if len(part) >= WINDOW:
                found = random_windows(part, _threshold(part))
                spans += [("entropy", start + a, start + b) for a, b in found if not _READABLE.fullmatch(part, a, b)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: Sequence[Span], mark: str) -> str:
    """``text`` with each group of overlapping spans replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(
    df: DataFrame, key: str = "doc_id", text: str = "text", allow: Sequence[str] = ALLOWED, mark: str | None = None
) -> DataFrame:
    """One row per row of ``df``: key and ``spans`` (kind, start, end; code points, end exclusive).

    ``allow`` holds patterns of strings that are not secrets; they hold back
    random-looking strings only, never the known forms or what stands beside
    them. With ``mark`` a
    column ``redacted`` gives the text with every span replaced by it. A null
    or empty text has no spans, and a null one stays null when redacted.
    Repeated keys give repeated rows; other columns are ignored.
    """
    allowed = harmless(allow)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, clean = [], []
            for value in batch.column(1):
                body = value.as_py()
                spans = find_secrets(body, allowed)
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                if mark is not None:
                    clean.append(redact(body, spans, mark) if spans else body)
            columns, names = [batch.column(0), pa.array(found, pa.list_(span))], ["key", "spans"]
            if mark is not None:
                columns, names = [*columns, pa.array(clean, pa.string())], [*names, "redacted"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"key {df.schema[key].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    schema += ", redacted string" if mark is not None else ""
    return df.select(key, text).mapInArrow(scan, schema).withColumnRenamed("key", key)
