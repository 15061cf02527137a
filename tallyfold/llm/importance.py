"""Select the documents most like good text, by importance resampling over hashed n-grams.

Two generative models give the probability of each bucket of hashed words and word pairs: one of labelled good
texts, one of all texts.  A document's weight is the ratio of its probabilities; adding Gumbel noise to its
logarithm and taking the largest values samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored
from tallyfold.llm.text import utf8_texts, window_hashes, word_hashes
from tallyfold.session import ship_package

BUCKETS = 10_000
GOOD_TEXTS = 5_000
_BINS = 1024
_LAST_BIN = 10_000


def bucket_counts(text: bytes) -> np.ndarray:
    """How many words and word pairs of ``text`` fall into each bucket; A-Z are lower-cased."""
    words = word_hashes(text.lower().split())
    both = np.concatenate([words, window_hashes(words, 2)])
    return np.bincount((both % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """Bucket counts over all rows of ``texts`` (column ``text``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                total += bucket_counts(text)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int64()), pa.array(total)], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(BUCKETS)
    totals[[r.bucket for r in rows]] = [r.n for r in rows]
    return totals


def largest(table: DataFrame, value: str, count: int, order: list[str]) -> DataFrame:
    """The ``count`` rows of ``table`` with the largest ``value`` (a double), marked in column ``kept``.

    Rows with equal values are taken by ``order``; rows equal in those too are taken together.  The smallest value
    taken is found by counting rows in ever narrower ranges, so no task sorts more than a few thousand rows.
    """
    spread = table.agg(F.min(value), F.max(value), F.count("*")).first()
    low, high, rows = spread
    if count >= rows or count <= 0:
        return table.withColumn("kept", F.lit(count > 0))
    within, above = table, 0
    while rows > _LAST_BIN and high > low:
        width = (high - low) / _BINS
        place = F.least(F.floor((F.col(value) - low) / width), F.lit(_BINS - 1))
        bins = (within.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(value).alias("low"),
                                                        F.max(value).alias("high")).orderBy(F.desc("bin")).collect())
        for row in bins:
            if above + row.n >= count:
                break
            above += row.n
        low, high, rows = row.low, row.high, row.n
        within = table.filter(F.col(value).between(low, high))
    last = (within.select(value, *order).orderBy(F.desc(value), *order).limit(count - above)
            .orderBy(F.col(value), *(F.desc(c) for c in order)).first())
    position = F.struct(-F.col(value), *order)
    return table.withColumn("kept", position <= F.struct(*(
        F.lit(v).cast(kind) for v, (_, kind) in zip([-last[0], *last[1:]], table.select(value, *order).dtypes, strict=True))))


def resample(documents: DataFrame, good: DataFrame, share: float = 0.85, seed: int = 1) -> DataFrame:
    """Sample ``share`` of the rows of ``documents`` in proportion to how much likelier ``good`` texts make them.

    Returns every row as ``doc_id, text_hash, log_weight, kept``.  ``good`` has a column ``text``.  Null and empty texts
    weigh 1.  Noise follows from the seed, id and text, so a repeated row gets the same result, and a
    recomputed task too.  Without any good text all weights are nearly equal.
    """
    ship_package(documents.sparkSession)
    target, raw = bucket_totals(good) + 1, bucket_totals(documents) + 1
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(bucket_counts(t) @ ratio) for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(weights, pa.float64())],
                                             ["doc_id", "text_hash", "log_weight"])

    weighed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        weigh, "doc_id long, text_hash long, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = stored(weighed.withColumn("noisy", F.col("log_weight") - F.log(-F.log(uniform))))
    return largest(noisy, "noisy", round(share * noisy.count()), ["doc_id", "text_hash"]).drop("noisy")


def good_texts(documents: DataFrame, labels: DataFrame, most: int = GOOD_TEXTS) -> DataFrame:
    """Texts of at most ``most`` documents labelled as of good quality, chosen by a hash of the id."""
    chosen = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
