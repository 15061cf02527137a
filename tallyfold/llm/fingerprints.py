"""Group documents by SimHash fingerprint: 64-bit summaries that differ in few bits for alike texts.

Fingerprints are compared bit-sliced.  A block holds 64 fingerprints as 64 words, one word for each bit position, so one
bitwise operation updates 64 distances at once.  The distances are counters that are themselves spread over words and
added to with carries; a block is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components
from tallyfold.llm.storage import stored
from tallyfold.llm.text import utf8_texts
from tallyfold.session import ship_package

RADIUS = 2                # fingerprints that differ in at most so many bits are linked
SEED = 42
SHINGLES_AT_ONCE = 65_536
BUCKET_SIZE = 65_536      # larger buckets are divided once more
TASK_SIZE = 400_000       # fingerprints compared in one task
PAIRS_AT_ONCE = 500_000   # pairs of a fingerprint and a block
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included: a bit is set if more than half of their hashes have it.

    A-Z are lower-cased and words joined by one space.  A shorter text is one shingle, a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(k, k + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[part], ends[part])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def fingerprinted(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""
    ship_package(documents.sparkSession)

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(summarised, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """One row for each bit position, one word for each block of 64 fingerprints; the last block is padded."""
    padded = np.zeros(-(-len(prints) // 64) * 64, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_places(planes: np.ndarray, prints: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which fingerprints of ``blocks`` lie within the radius of ``prints``, both given pair by pair.

    Returns the pair and the place of the fingerprint found.
    """
    alive = np.arange(len(prints))
    ones, twos, beyond = (np.zeros(len(prints), np.uint64) for _ in range(3))
    for bit in range(64):
        wanted = np.uint64(0) - ((prints[alive] >> np.uint64(bit)) & np.uint64(1))
        differs = planes[bit][blocks[alive]] ^ wanted
        carry = ones & differs
        ones ^= differs
        beyond |= carry & twos
        twos ^= carry
        if bit % 8 == 7:
            beyond |= ones & twos
            some = beyond != ALL
            alive, ones, twos, beyond = alive[some], ones[some], twos[some], beyond[some]
    pair, place = np.nonzero(np.unpackbits((~beyond).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
    return alive[pair], 64 * blocks[alive[pair]] + place


def unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of linked items in place; an item's root is the smallest item of its group."""
    left, right = roots[left], roots[right]
    while (apart := left != right).any():
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
        left, right = roots[left], roots[right]


def linked_prints(prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """For each fingerprint one that represents those it is linked to, itself or through others.

    Compares the fingerprints of a bucket; both arrays are sorted by bucket.
    """
    known, item = np.unique(prints, return_inverse=True)
    roots = np.arange(len(known))
    ends = np.searchsorted(buckets, buckets, "right")
    first = np.arange(len(prints)) // 64
    n_blocks = (ends - 1) // 64 - first + 1
    n_blocks[ends == np.arange(len(prints)) + 1] = 0          # nothing follows in the bucket
    planes, total = bit_planes(prints), np.cumsum(n_blocks)
    start = 0
    while start < len(prints):
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        counts = n_blocks[start:stop]
        seeker = np.repeat(np.arange(start, stop), counts)
        blocks = first[seeker] + np.arange(len(seeker)) - np.repeat(np.cumsum(counts) - counts, counts)
        pair, place = close_places(planes, prints[seeker], blocks)
        real = place < len(prints)
        unite(roots, item[seeker[pair[real]]], item[place[real]])
        start = stop
    return known[roots[item]]


def _equal_quarters(value: Column, width: int) -> Column:
    """The six choices of two quarters of a ``width``-bit value, each with its number.

    Values that differ in two bits or fewer have at least two quarters in common, so they agree in one choice.
    """
    size = width // 4
    quarter = lambda k: F.shiftright(value, size * k).bitwiseAND((1 << size) - 1)
    return F.array(*(F.struct(F.lit(n).alias("choice"), (quarter(a) * (1 << size) + quarter(b)).alias("bits"),
                              (quarter(c) * (1 << size) + quarter(d)).alias("others"))
                     for n, (a, b) in enumerate(combinations(range(4), 2)) for c, d in [sorted({0, 1, 2, 3} - {a, b})]))


def link_fingerprints(prints: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links (``node, linked``) that connect the distinct fingerprints (``fingerprint``) within the radius of each other.

    Only fingerprints that agree in two of their four quarters are compared.  Those of a bucket of more than
    ``bucket_size`` must also agree in two quarters of their other half, which leaves 65,536 different ones at most.
    """
    keyed = prints.select("fingerprint", F.explode(_equal_quarters(F.col("fingerprint"), 64)).alias("half"))
    key = [F.col("half.choice").alias("choice"), F.col("half.bits").alias("bits")]
    shared = stored(keyed.groupBy(*key).agg(F.count("*").alias("size")).filter("size > 1"))
    whole = F.array(F.struct(F.lit(-1).alias("choice"), F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("others")))
    members = (keyed.select("fingerprint", *key, "half.others").join(shared, ["choice", "bits"])
               .select("fingerprint", "choice", "bits", F.explode(
                   F.when(F.col("size") > bucket_size, _equal_quarters(F.col("others"), 32)).otherwise(whole)).alias("rest")))
    tasks = 1 + (shared.agg(F.sum(F.when(F.col("size") > bucket_size, 6).otherwise(1) * F.col("size"))).first()[0] or 0) // TASK_SIZE

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")]).combine_chunks()
        prints = table.column("fingerprint").to_numpy()
        linked = linked_prints(prints.view(np.uint64), table.column("bucket").to_numpy()).view(np.int64)
        other = prints != linked
        return pa.table({"node": prints[other], "linked": linked[other]})

    bucket = F.xxhash64("choice", "bits", "rest.choice", "rest.bits")
    return (members.select("fingerprint", bucket.alias("bucket")).withColumn("task", F.pmod("bucket", F.lit(tasks)))
            .groupBy("task").applyInArrow(compare, "node long, linked long"))


def group_by_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and component of every row of ``documents`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``RADIUS`` bits are linked.  Returns ``doc_id, fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable by links.  Null and blank texts have
    fingerprint zero and are linked like any other.  Rows with a null id take part; a component of such rows alone has a
    null ``component_id``.  Repeated rows get equal results.  Each distinct fingerprint is compared once.
    """
    rows = stored(fingerprinted(documents, shingle_words))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(link_fingerprints(prints))
    named = stored(prints.join(linked, prints["fingerprint"] == linked["node"], "left")
                   .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = stored(named.groupBy("component").agg(F.min("first").alias("component_id")))
    components = stored(named.join(smallest, "component").select("fingerprint", "component_id"))
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
