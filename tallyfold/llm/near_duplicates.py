"""Group documents whose sets of word shingles are alike, by circulant MinHash and exact comparison.

All signature coordinates come from two permutations of the 32-bit integers: the first scatters a document's
shingles once, the second is shifted by one position for each further coordinate.  Bands of coordinates
propose candidates; exact Jaccard similarity on full shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components
from tallyfold.llm.storage import stored
from tallyfold.llm.text import ROW_KEYS, utf8_texts, window_hashes, with_row_keys, word_hashes
from tallyfold.session import ship_package

# A pair at similarity 0.8 misses all 40 bands of six coordinates with a probability of about 5 in a million;
# one at 0.4 meets with a probability of 15 %.
BANDS, ROWS = 40, 6
SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
COLUMNS = 256               # shingles hashed at a time, so that intermediate values stay in the cache
GROUP_SHINGLES = 1_000_000  # shingles compared in one task


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(size, len(words)) or 1))


def _scatter(x: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Permute 32-bit integers in place."""
    x *= np.uint32(multipliers[0])
    x ^= x >> np.uint32(15)
    x *= np.uint32(multipliers[1])
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty shingle set."""
    places = _scatter((shingles >> np.uint64(32)).astype(np.uint32), (0x7FEB352D, 0x846CA68B))
    smallest = np.full(len(SHIFTS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), COLUMNS):
        shifted = places[start:start + COLUMNS] + SHIFTS
        np.minimum(smallest, _scatter(shifted, (0x2C1B3C6D, 0x297A2D39)).min(axis=1), out=smallest)
    return smallest


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band; equal bands at different places differ."""
    rows = np.column_stack([np.arange(BANDS, dtype=np.uint64), coordinates.reshape(BANDS, ROWS).astype(np.uint64)])
    return window_hashes(np.ascontiguousarray(rows.ravel()), ROWS + 1)[::ROWS + 1].view(np.int64)


def sketch(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles``, a 128-bit hash of the shingle set and its band hashes."""
    ship_package(documents.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands = [], [], []
            for text in utf8_texts(batch.column("text")):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_hashes(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(names, pa.string()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_name", "bands"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        hashed, "doc_id long, text_hash long, n_shingles long, set_name string, bands array<long>")


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component, where sets with at least ``percent`` % of their
    union in common are linked.

    Visits linked sets breadth first through an index from shingles to sets.  Sets leave the index once they
    are reached, so a large group of alike sets is not compared pair by pair.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(shingle, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    roots = np.full(len(sets), -1)
    indexed = left = len(sets)
    for root in range(len(sets)):
        if roots[root] >= 0:
            continue
        roots[root] = root
        waiting, left = [root], left - 1
        while waiting:
            if left < indexed // 2:
                stays = roots[holders] < 0
                bounds = np.concatenate([[0], np.cumsum(stays)])[bounds]
                holders, indexed = holders[stays], left
            current = waiting.pop()
            own = shingle[first[current]:first[current + 1]]
            starts, counts = bounds[own], bounds[own + 1] - bounds[own]
            entries = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(holders[entries], minlength=len(sets))
            union = sizes[current] + sizes - shared
            found = np.flatnonzero((roots < 0) & (shared > 0) & (100 * shared >= percent * union))
            roots[found] = root
            waiting.extend(found.tolist())
            left -= len(found)
    return roots


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``documents`` (``doc_id``, ``text``) among near-duplicates.

    Two documents are linked if the sets of their ``shingle_words``-word shingles (A-Z lower-cased) share at
    least ``percent`` % of their union.  Returns ``doc_id, text_hash, n_shingles, component_id, kept``: the smallest
    ``doc_id`` reachable by links, and whether the document is the one to keep of its component.  A text with fewer words
    is one shingle.  Null and empty texts have no shingles and stand alone.  Repeated rows get equal results.
    Rows with a null id are compared like all others; one of them is kept only if its component has no id, which is
    then null.

    Exact copies are reduced to one before anything is compared.  Documents that share a band form clusters; each
    cluster is compared as a whole, in blocks of bounded size where it is large, and every block pair is a task.
    """
    sketches = stored(sketch(documents, shingle_words))
    identity = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = stored(sketches.filter("set_name IS NOT NULL").groupBy("set_name")
                           .agg(F.min(F.struct(identity.alias("identity"), "n_shingles", "bands")).alias("first"))
                           .select(F.monotonically_increasing_id().alias("node"), "set_name", "first.*"))
    in_bands = distinct.select("node", F.explode("bands").alias("band"))
    # Aggregates are stored before they are joined, so that Spark can divide the rows of a hot band, cluster or component.
    shared = stored(in_bands.groupBy("band").agg(F.min("node").alias("linked"), F.max("node").alias("last"))
                    .filter("linked != last").drop("last"))
    clusters = connected_components(in_bands.join(shared, "band").select("node", "linked"))
    links = _confirmed_links(documents, distinct, clusters, shingle_words, percent)
    named = stored(distinct.select("node", "set_name", "identity").join(connected_components(links), "node", "left")
                           .select("set_name", "identity", F.coalesce("component", "node").alias("component")))
    first = stored(named.groupBy("component").agg(F.min("identity").alias("first")))
    return (sketches.join(named.join(first, "component").select("set_name", "first"), "set_name", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("set_name").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (F.col("set_name").isNull() | (identity == F.col("first"))).alias("kept")))


def _confirmed_links(documents: DataFrame, distinct: DataFrame, clusters: DataFrame, shingle_words: int,
                     percent: int) -> DataFrame:
    """Links ``node, linked`` that connect exactly the sets of a cluster that exact similarity connects."""
    members = stored(clusters.join(distinct.select("node", "identity.doc_id", "identity.text_hash", "n_shingles"), "node"))
    sizes = stored(members.groupBy("component").agg(F.sum("n_shingles").alias("size")))
    tasks = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES
    blocks = F.ceil(F.col("size") / GROUP_SHINGLES)
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Small clusters share tasks: their sets have nothing in common.  A block of a large one meets every other.
    placed = (members.join(sizes.withColumn("blocks", blocks), "component")
              .withColumn("large", F.when(F.col("blocks") > 1, F.col("component")))
              .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))))
              .withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "doc_id", "text_hash", "large", "task", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        sets = [shingle_set(t, shingle_words) for t in utf8_texts(table.column("text").combine_chunks())]
        nodes = table.column("node").to_numpy()
        return pa.table({"node": nodes, "linked": nodes[linked_sets(sets, percent)]})

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # The members grow with the documents, so the join is a shuffle at every size.  Repeated rows count once.
    return (with_row_keys(placed).drop("doc_id").hint("merge").join(with_row_keys(texts).drop("doc_id"), ROW_KEYS)
            .dropDuplicates([*ROW_KEYS, "low", "high"]).groupBy("large", "task", "low", "high")
            .applyInArrow(compare, "node long, linked long"))
