"""Fingerprints and their comparison against plain Python on made-up texts."""

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyfold.llm.fingerprints import group_by_fingerprint, link_fingerprints, linked_prints
from tallyfold.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint int, component string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints, ids):
    """Smallest id that each item reaches over fingerprints at most two bits apart."""
    found = list(ids)
    for _ in prints:
        before = list(found)
        for i, a in enumerate(prints):
            found[i] = min([found[i]] + [found[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2])
        if found == before:
            return found
    return found


def test_documents_group_as_in_plain_python(spark):
    rng = np.random.default_rng(5)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", " \n\t", "One", "one two", "ONE\x0btwo three", "Été x y z", "long text here " * 40_000]
    for _ in range(10):
        base = list(rng.choice(words, 400))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            changed = list(base)
            for place in rng.integers(0, len(base), edits):
                changed[place] = "Changed"
            texts.append("  ".join(changed))
    prints = [plain_fingerprint(t) for t in texts]
    expected = smallest_linked(prints, range(len(texts)))
    got = group_by_fingerprint(spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    got = {r.doc_id: r for r in got}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 10


def test_chains_and_divided_buckets_lose_no_link(spark):
    rng = np.random.default_rng(6)
    prints = []
    for start in rng.integers(0, 1 << 63, 12).tolist():
        for _ in range(25):
            prints.append(start)
            for bit in rng.choice(64, rng.integers(1, 5), replace=False).tolist():
                start ^= 1 << bit
    prints = sorted(set(prints))
    expected = smallest_linked(prints, prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bucket_size in (65_536, 3):
        groups = {r.node: r.component for r in connected_components(link_fingerprints(table, bucket_size)).collect()}
        got = [groups.get(p, p) for p in signed]
        assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))
    together = linked_prints(np.array(prints, np.uint64), np.zeros(len(prints), np.int64)).tolist()
    assert len(set(zip(together, expected))) == len(set(together)) == len(set(expected))


def test_rows_without_text_or_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c", 1, "x"), (7, None, 1, "x"), (5, "", 1, "x"), (5, "", 1, "x")], SCHEMA)
    got = sorted(((r.doc_id, r.component_id) for r in group_by_fingerprint(rows).collect()), key=str)
    assert got == [(5, 5), (5, 5), (7, 5), (None, None)]
    assert group_by_fingerprint(rows.filter("false")).count() == 0
