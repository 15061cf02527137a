"""Find credentials in texts: by fixed patterns, and by formats learned from what those find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.automata import FormatAutomaton
from tallyfold.llm.storage import stored
from tallyfold.session import ship_package

KINDS = ("assign", "access", "hex", "format")  # the last: found by its learned format only
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_NAMES = ("passw", "secret", "token", "api")   # every assignment has one of these, in some case
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")

# A format is a string of character classes: digit, a-f, other small letter, capital; other characters stand for themselves.
_CLASSES = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"),
                          **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")})
_SYMBOLS = 10
STRINGS_PER_KIND = 500
LEAST_ODDS = 7.0         # log likelihood ratio; ordinary strings are about a thousand times more frequent


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the matches of the fixed patterns."""
    spans = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    small = text.lower()
    if any(name in small for name in _NAMES):
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return spans


def other_candidates(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and text of long runs of credential characters outside the known spans."""
    for match in _CANDIDATE.finditer(text):
        if not any(start < match.end() and match.start() < end for start, end, _ in spans):
            yield match.start(), match.end(), match[0]


def strings_to_learn_from(documents: DataFrame) -> dict[str, list[str]]:
    """Up to 500 distinct strings of each kind of credential, and ordinary ones (kind ``format``).

    The credentials are those that the fixed patterns find anywhere in ``documents``, the ordinary strings all other
    candidates.  Those with the smallest hashes are chosen, first within each task and then among all.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = {kind: {} for kind in KINDS}
        for batch in batches:
            for text in filter(None, batch.column("text").to_pylist()):
                spans = known_spans(text)
                for start, end, kind in spans:
                    value = _ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]
                    chosen[kind][value] = _place(value)
                chosen["format"].update((run, _place(run)) for _, _, run in other_candidates(text, spans))
            chosen = {kind: dict(nsmallest(STRINGS_PER_KIND, values.items(), key=lambda v: v[::-1]))
                      for kind, values in chosen.items()}
        rows = [(kind, value, place) for kind, values in chosen.items() for value, place in values.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
            ["kind", "value", "place"])

    found = stored(documents.select("text").mapInArrow(collect, "kind string, value string, place long").distinct())
    return {kind: sorted(r.value for r in found.filter(F.col("kind") == kind)
                         .orderBy("place", "value").limit(STRINGS_PER_KIND).collect()) for kind in KINDS}


def _place(string: str) -> int:
    return xxhash.xxh3_64_intdigest(string) >> 1


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row of ``documents`` (``doc_id``, ``text``).

    Fixed patterns find assigned passwords and tokens, access keys and long hexadecimal numbers.  For each of these kinds
    an automaton learns the format; all other long strings whose format is far likelier under one of them than under
    that of ordinary strings are added as kind ``format``.  Ordinary strings are learned in two halves, and each string is
    judged by the half that it does not belong to, so that a rare one does not vouch for itself in a small table.  Positions count characters and exclude the end; spans are in
    order of their start, then kind.  Null and empty texts have none.  Repeated rows stay.  Without any credential to learn
    from, only the patterns apply.
    """
    ship_package(documents.sparkSession)
    strings = strings_to_learn_from(documents)
    halves = [[s for s in strings["format"] if _place(s) % 2 == half] for half in range(2)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = lambda values: FormatAutomaton(sorted(v.translate(_CLASSES) for v in values))
        automata = [learned(strings[kind]) for kind in KINDS[:3] if strings[kind]]
        ordinary = [learned(half) for half in halves] if automata else []

        @lru_cache(200_000)
        def like_a_secret(shape: str, half: int) -> bool:
            usual = ordinary[1 - half].log_likelihood(shape, _SYMBOLS)
            return any(a.log_likelihood(shape, _SYMBOLS) - usual > LEAST_ODDS for a in automata)

        def spans(text: str | None) -> list[dict]:
            found = known_spans(text or "")
            if automata:
                found += [(start, end, "format") for start, end, run in other_candidates(text or "", found)
                          if like_a_secret(run.translate(_CLASSES), _place(run) % 2)]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            return [{"kind": kind, "start": start, "end": end} for start, end, kind in found]

        kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(spans, batch.column("text").to_pylist()), kind_type)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
