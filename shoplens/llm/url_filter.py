"""Judge web addresses by host and path rules and by a weighted vocabulary.

Every address is split into host and path. A rule for the host (or a parent
domain) and a path prefix decides where one fits, the longest first. All other
addresses are judged by the words anywhere in them, query string and fragment
included and percent signs decoded: an Aho-Corasick automaton finds every vocabulary term in
one pass, a term counts only when no letter or digit touches it, and the address
is blocked when the weights of its distinct terms reach 1. A strict term weighs 1, so one is enough; soft terms
weigh less, so several different ones are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

#: Terms that block an address alone, in several languages.
STRICT_TERMS = """
porn porno pornos pornography pornografie pornographie pornografia xxx hentai milf camgirls sexcam sexcams sexshop sexchat
casino kasino viagra cialis levitra kamagra warez keygen keygens free-bets free-spins cheap-pills
""".split()
#: Terms that also occur on harmless sites; two different ones block.
SOFT_TERMS = """
adult sex sexe sexo sesso sexy nude nudes naked nackt nackte nue nues desnuda desnudas nuda erotic erotik erotique erotica
escort escorts dating hookup singles bet bets betting gambling jackpot roulette ruleta poker slots lottery lotterie loterie
loteria wetten sportwetten gluecksspiel apuestas tragamonedas scommesse apostas pills pillen pilules pastillas pharmacy
steroids steroide cheap payday loans replica replicas crack cracked serials torrent torrents spam phishing malware
""".split()
#: Advertising words that every shop uses; they only add to others.
WEAK_TERMS = "free gratis gratuit kostenlos bonus win winner deal deals".split()
DEFAULT_TERMS = {**dict.fromkeys(WEAK_TERMS, 0.2), **dict.fromkeys(SOFT_TERMS, 0.5), **dict.fromkeys(STRICT_TERMS, 1.0)}

_UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    if url is None:
        return "", ""
    _, mark, rest = url.partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER_TO_LOWER), slash + path


class _Rules:
    """Rules by host; a lookup tries the host and each parent domain."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for host, path, verdict in rules:
            self.by_host.setdefault(host, []).append((path, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        fits = []
        parent = host
        while parent:
            for start, verdict in self.by_host.get(parent, ()):
                if path.startswith(start):
                    fits.append((len(parent) + len(start), parent + start, verdict))
            parent = parent.partition(".")[2]
        return max(fits)[1:] if fits else None


def _automaton(terms: Mapping[str, float]):
    import ahocorasick

    words = ahocorasick.Automaton()
    for term in terms:
        words.add_word(term, term)
    words.make_automaton()
    return words


def _distinct_terms(words, text: str) -> set[str]:
    found = set()
    for end, term in words.iter(text):
        start = end - len(term)
        if (start < 0 or not text[start].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
            found.add(term)
    return found


def judge_urls(
    df: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    terms: Mapping[str, float] = DEFAULT_TERMS,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per row of ``df``: key, host, path, rule, verdict, terms, weight.

    ``rules`` are (host, path prefix, "allow" or "block"), with hosts in lower
    case; a rule covers its host and all subdomains. ``terms`` maps lower-case
    terms to weights. An address without ``://`` has no host, path or rule and is
    judged by its terms alone; a null one is allowed. Other columns of ``df`` are
    ignored, repeated keys give repeated rows.
    """
    terms = dict(terms)
    rules = list(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lookup = _automaton(terms), _Rules(rules)
        for batch in batches:
            rows = []
            for address in batch.column(1).to_pylist():
                host, path = split_url(address)
                found = sorted(_distinct_terms(words, unquote(address or "").translate(_UPPER_TO_LOWER))) if terms else []
                weight = sum(terms[t] for t in found)
                rule, verdict = lookup.match(host, path) or (None, "block" if weight >= 1 else "allow")
                rows.append((host, path, rule, verdict, found, float(weight)))
            kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.float64())
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["key", "host", "path", "rule", "verdict", "terms", "weight"]
            )

    kind = df.schema[key].dataType.simpleString()
    schema = f"key {kind}, host string, path string, rule string, verdict string, terms array<string>, weight double"
    return df.select(key, url).mapInArrow(judge, schema).withColumnRenamed("key", key)
