"""Find quotes of benchmark items in documents by the q-gram lemma and banded local alignment.

A quote of ``n`` bytes with ``e`` edits keeps all but ``q * e`` of its q-grams, and they lie on at most ``e + 1``
neighbouring diagonals (text position minus item position).  Overlapping bands of diagonals that hold
enough shared q-grams are aligned with the item; the others cannot match.

A quote of twice the least length or more has a half with no more edits for its length.  So only quotes shorter than
that are looked for, and each of them lies within one of the half-overlapping parts that long items are cut into.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored
from tallyfold.llm.text import utf8_texts
from tallyfold.session import ship_package

Q = 10                    # bytes in a q-gram; every quote keeps at least one whole
QUOTE = 64                # least bytes of an item that count as a quote; shorter items count as a whole
BYTES_PER_EDIT = 20       # a quote may have one edit for so many of its bytes
PART = 4 * QUOTE          # longer items are cut into half-overlapping parts
MOST_EDITS = (2 * QUOTE - 1) // BYTES_PER_EDIT
BAND = MOST_EDITS + 1     # diagonals that a quote can spread over
ALIGNED = 1_000           # parts aligned at a time
HITS = 1_000_000          # shared q-grams counted at a time
NEARBY = 2 * QUOTE + MOST_EDITS   # bytes around a place that a quote there can reach
BLOCK_BYTES = 2_000_000   # benchmark text searched for in one pass over the documents
_FILTER_BITS = 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def plain(text: bytes) -> bytes:
    """Words of letters and digits with A-Z lower-cased, separated by single spaces."""
    return b" ".join(text.lower().translate(_SPACED).split())


def gram_codes(text: bytes) -> np.ndarray:
    """A 64-bit code for the q-gram at each position."""
    count = len(text) - Q + 1
    if count < 1:
        return np.empty(0, np.uint64)
    eights = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    codes = eights[:count] * _ODD
    codes ^= eights[Q - 8:]
    codes ^= codes >> np.uint64(31)
    codes *= _ODD
    return codes


def byte_pairs(text: bytes) -> np.ndarray:
    return np.ndarray(len(text) - 1, "<u2", text, strides=(1,))


def first_of_alike(codes: np.ndarray) -> np.ndarray:
    """Whether no earlier place of a text has the same surroundings, as far as a quote there can reach.

    The first occurrence of any quote keeps all its q-grams, so the others need no search.
    """
    base = int(_ODD)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes) - 1, base, np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * powers)])
    places = np.arange(len(codes))
    ends, starts = np.minimum(places + NEARBY + 1, len(codes)), np.maximum(places - NEARBY, 0)
    inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes) - 1, pow(base, -1, 1 << 64), np.uint64)]))
    first = np.zeros(len(codes), bool)
    first[np.unique((sums[ends] - sums[starts]) * inverse, return_index=True)[1]] = True
    return first


@dataclass
class ItemIndex:
    """Parts of some benchmark items, and where each q-gram occurs in them."""

    items: np.ndarray       # benchmark item of each part
    parts: list[bytes]
    codes: np.ndarray       # sorted distinct q-grams
    bounds: np.ndarray      # of each q-gram's entries
    owners: np.ndarray      # part and position of each entry, by part
    offsets: np.ndarray
    pairs: np.ndarray       # every two neighbouring bytes of each part

    @classmethod
    def build(cls, items: list[tuple[int, bytes]]) -> ItemIndex:
        owners, parts = [], []
        for item, text in items:
            text = plain(text)
            last = max(0, len(text) - PART)
            for start in sorted({*range(0, last, PART // 2), last}) if len(text) >= Q else ():
                owners.append(item)
                parts.append(text[start:start + PART])
        grams = [gram_codes(p) for p in parts]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        order = np.argsort(every, kind="stable")
        codes, counts = np.unique(every, return_counts=True)
        return cls(np.array(owners, np.int64), parts, codes, np.concatenate([[0], np.cumsum(counts)]),
                   np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order],
                   np.concatenate([np.empty(0, np.int64), *(np.arange(len(g)) for g in grams)])[order],
                   np.array([byte_pairs(p.ljust(PART, b"\n")) for p in parts]).reshape(-1, PART - 1))

    def owned_by(self, entry: np.ndarray, part: int) -> np.ndarray:
        """Where the entries of some q-grams reach ``part`` or a later one."""
        low, high = self.bounds[entry].copy(), self.bounds[entry + 1].copy()
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.owners) - 1)
            before = (self.owners[middle] < part) & (low < high)
            low, high = np.where(before, middle + 1, low), np.where(before, high, np.where(low < high, middle, high))
        return low

    def least_quotes(self) -> np.ndarray:
        """Bytes of each part that a quote has at least."""
        return np.minimum(QUOTE, np.array([len(p) for p in self.parts], np.int64))

    def gram_filter(self) -> np.ndarray:
        """Which leading bits of a code occur, to pass over most of a text cheaply."""
        held = np.zeros(1 << _FILTER_BITS, bool)
        held[self.codes >> np.uint64(64 - _FILTER_BITS)] = True
        return held


def longest_quotes(parts: list[bytes], text: bytes, diagonals: np.ndarray) -> np.ndarray:
    """For each part and each number of edits up to ``MOST_EDITS``, the most bytes in a row that ``text`` repeats with
    so many edits, within ``2 * BAND`` diagonals from the part's own first one.

    Parts are aligned together, one byte of each at a time.  Cell ``[part, e, c]`` has the longest quote with ``e`` edits
    that ends on diagonal ``c + e``, so that a byte inserted in the text leads to the next ``e`` of the same ``c``.
    """
    sizes = np.array([len(p) for p in parts])
    rows = np.zeros((len(parts), sizes.max()), np.uint8)
    for row, part in zip(rows, parts, strict=True):
        row[:len(part)] = np.frombuffer(part, np.uint8)
    margin = PART + 3 * BAND
    padded = np.concatenate([np.zeros(margin, np.uint8), np.frombuffer(text, np.uint8), np.zeros(2 * margin, np.uint8)])
    edits = np.arange(MOST_EDITS + 1)
    places = diagonals[:, None, None] + margin + edits[:, None] + np.arange(-MOST_EDITS, 2 * BAND)
    length = np.zeros(places.shape, np.int16)
    longest = np.zeros_like(length)
    for i in range(rows.shape[1]):
        more = length + np.int16(1)
        length = more * (padded[places + i] == rows[:, i, None, None])
        np.maximum(length[:, 1:, :-1], more[:, :-1, 1:], out=length[:, 1:, :-1])
        np.maximum(length[:, 1:, :-2], more[:, :-1, 2:], out=length[:, 1:, :-2])
        length = np.maximum.accumulate(length, axis=1)
        length[sizes <= i] = 0
        np.maximum(longest, length, out=longest)
    return longest.max(axis=2)


def bands_with_quotes(index: ItemIndex, least: np.ndarray, codes: np.ndarray, places: np.ndarray, entry: np.ndarray):
    """Parts and bands of diagonals that share enough q-grams for a quote, given where q-grams of items occur in a text.

    A few parts at a time, so that memory does not grow with the occurrences of a phrase times the items that have it.
    """
    counts = index.bounds[entry + 1] - index.bounds[entry]
    if counts.sum() > HITS:
        first = first_of_alike(codes)[places]
        places, entry, counts = places[first], entry[first], counts[first]
    steps = min(len(index.parts), 1 + counts.sum() // HITS)
    span = len(codes) + Q + 2 * PART
    begin = index.bounds[entry]
    for step in range(1, steps + 1):
        end = index.bounds[entry + 1] if step == steps else index.owned_by(entry, step * len(index.parts) // steps)
        counts = end - begin
        entries = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        begin, owners = end, index.owners[entries]
        # Bands are twice as wide as the edits spread and start at every half, so one holds all of a match.
        upper = (np.repeat(places, counts) - index.offsets[entries] + PART) // BAND
        keys, shared = np.unique(np.concatenate([owners * span + upper, owners * span + np.maximum(upper - 1, 0)]),
                                 return_counts=True)
        owners, bands = keys // span, keys % span
        enough = shared >= np.maximum(1, least[owners] - Q + 1 - Q * (least[owners] // BYTES_PER_EDIT))
        yield owners[enough], bands[enough]


def may_quote(pairs: np.ndarray, least: np.ndarray, text: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """Whether parts have a run of the least length in which all but two pairs of bytes for each edit are in the text, on
    the diagonals of the band.  Most parts that share just a phrase with the text do not."""
    places = diagonals[:, None] + PART + np.arange(PART - 1)
    found = np.zeros(pairs.shape, bool)
    for diagonal in range(2 * BAND):
        found |= text[places + diagonal] == pairs
    sums = np.concatenate([np.zeros((len(pairs), 1), np.int64), np.cumsum(found, axis=1)], axis=1)
    ends = np.minimum(np.arange(PART) + least[:, None] - 1, PART - 1)
    most = (np.take_along_axis(sums, ends, axis=1) - sums).max(axis=1)
    return most >= least - 1 - 2 * np.where(least < QUOTE, least // BYTES_PER_EDIT, MOST_EDITS)


def find_quotes(text: bytes, index: ItemIndex, held: np.ndarray, least: np.ndarray) -> dict[int, int]:
    """Benchmark items quoted in ``text``, each with the fewest edits of a quote."""
    text = plain(text)
    codes = gram_codes(text)
    places = np.flatnonzero(held[codes >> np.uint64(64 - _FILTER_BITS)])
    entry = np.searchsorted(index.codes, codes[places])
    known = index.codes[np.minimum(entry, len(index.codes) - 1)] == codes[places]
    places, entry = places[known], entry[known]
    if not len(places):
        return {}
    padded = byte_pairs(b"\0" * PART + text + b"\0" * (3 * PART))
    found: dict[int, int] = {}
    for owners, bands in bands_with_quotes(index, least, codes, places, entry):
        for start in range(0, len(owners), ALIGNED):
            some, diagonals = owners[start:start + ALIGNED], bands[start:start + ALIGNED] * BAND - PART
            likely = may_quote(index.pairs[some], least[some], padded, diagonals)
            some, diagonals = some[likely], diagonals[likely]
            if not len(some):
                continue
            longest = longest_quotes([index.parts[o] for o in some], text, diagonals)
            quoted = longest >= np.maximum(least[some][:, None], BYTES_PER_EDIT * np.arange(MOST_EDITS + 1))
            for row in np.flatnonzero(quoted.any(axis=1)):
                item, edits = int(index.items[some[row]]), int(quoted[row].argmax())
                found[item] = min(edits, found.get(item, edits))
    return found


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it quotes.

    Returns ``doc_id, text_hash, item_id, edits`` (the fewest edits of a quote).  Case, punctuation and spacing are
    ignored.  A quote is any run of at least 64 bytes of an item, or the whole item if it is shorter, and may
    differ by 5 % of its length.  Documents with nothing in common are left out, as are null and empty texts, items
    shorter than a q-gram and items without an id.  Repeated rows of documents repeat in the result.

    The benchmark is read in blocks of about 2 MB; each is sent to all tasks, which search whole documents.  All texts
    of an item are in the same block, so no pair is found twice for one row.
    """
    ship_package(documents.sparkSession)
    items = benchmark.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, item_id long, edits long"
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        matches = texts.mapInArrow(_search([(r.item_id, r.text.encode()) for r in rows]), schema)
        found.append(matches if blocks == 1 else stored(matches))
    return reduce(DataFrame.unionByName, found)


def _search(items: list[tuple[int, bytes]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.build(items)
        held, least = index.gram_filter(), index.least_quotes()
        for batch in batches:
            if not index.parts:
                continue
            matches = [(row, item, edits) for row, text in enumerate(utf8_texts(batch.column("text")))
                       for item, edits in find_quotes(text, index, held, least).items()]
            rows, found, edits = (pa.array([m[k] for m in matches], pa.int64()) for k in range(3))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), found, edits],
                ["doc_id", "text_hash", "item_id", "edits"])
    return search
