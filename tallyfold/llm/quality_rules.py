"""Reject documents whose text statistics are outliers among texts of their language and source.

Each document becomes a vector of transformed statistics.  For every language and source, the mean and
covariance are those of the half of the documents (``SHARE``) with the smallest covariance determinant,
found by repeated concentration: measure all documents by the current estimate, then re-estimate from the
closest ones.  Documents far from that estimate by Mahalanobis distance are rejected.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored
from tallyfold.llm.text import utf8_texts, window_hashes, word_hashes
from tallyfold.session import ship_package

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_BLANKS = b" \t\n\x0b\x0c\r"
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = b"!?\"'()[]{}/\\_=+~^@`;:" + SYMBOLS

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_stutters")
COUNTS_SCHEMA = "doc_id long, text_hash long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)

# Statistics of a document's vector: each count for a word of text, and a typical value of it.  That many are
# added to each text, and PRIOR_WORDS typical words, so that short texts do not scatter more than long ones.
PRIOR_WORDS = 20
STATISTICS = {
    "word_chars": 6.0,
    "n_symbols": 0.02,
    "n_marks": 0.05,
    "n_capitals": 0.1,
    "n_repeat_words": 0.05,
    "n_stutters": 0.02,
}
# The least spread of each statistic, as most clean texts agree in some of them exactly.
LEAST_SPREAD = (0.05, 0.3, 0.3, 0.3, 0.3, 0.3)

SHARE = 0.75         # of the documents, the part that the estimate rests on
CONCENTRATIONS = 4
MIN_GROUP = 50       # smaller groups are judged by the estimate for their language, then for all texts
BINS_PER_DOUBLING = 8
CUTOFF = 100.0       # squared distance; the 0.999 quantile of normal data would be 20.5


def text_counts(text: bytes) -> tuple[int, ...]:
    """``COUNTS`` of one text."""
    words = text.split()
    hashes = word_hashes(words)
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeated_lines += bool(line.strip())
        seen.add(line)
    return (len(words), len(text.translate(None, _CONTINUATION + _BLANKS)),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, repeated_words(hashes),
            len(text) - len(text.translate(None, _PUNCTUATION)), len(text) - len(text.translate(None, _CAPITALS)),
            int(np.count_nonzero(hashes[1:] == hashes[:-1])))


def repeated_words(words: np.ndarray) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = window_hashes(words, WINDOW)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(counts) == len(windows):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def document_counts(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; null texts have none."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t) for t in utf8_texts(batch.column("text"))]
            columns = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
            kept = [batch.column(c) for c in ("doc_id", "text_hash", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)],
                                             ["doc_id", "text_hash", "lang", "source", *COUNTS])

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("lang", F.lit("")).alias("lang"),
                             F.coalesce("source", F.lit("")).alias("source"), "text")
    return texts.mapInArrow(count, COUNTS_SCHEMA)


def _vector() -> Column:
    return F.array(*(F.log((F.col(count) + PRIOR_WORDS * typical) / (F.col("n_words") + PRIOR_WORDS) + typical)
                     for count, typical in STATISTICS.items()))


def _distance(statistics: str = "x", mean: str = "mean", precision: str = "precision") -> Column:
    """Squared Mahalanobis distance of a vector from its group's estimate."""
    n = len(STATISTICS)
    centred = [F.col(statistics)[i] - F.col(mean)[i] for i in range(n)]
    total = F.lit(0.0)
    for i in range(n):
        for j in range(i, n):
            total = total + F.col(precision)[i * n + j] * centred[i] * centred[j] * (1.0 if i == j else 2.0)
    return total


def _estimate(group: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Mean and precision of the closest documents of one group, from sums for each distance bin."""
    n = len(STATISTICS)
    bins = bins.sort_values("bin")
    covered = bins["n"].cumsum()
    within = bins[covered.shift(fill_value=0) < SHARE * covered.iloc[-1]]
    count = within["n"].sum()
    sums = np.stack(within["sums"].to_list()).sum(axis=0) / count
    mean, products = sums[:n], np.zeros((n, n))
    products[np.triu_indices(n)] = sums[n:]
    products = np.triu(products) + np.triu(products, 1).T
    covariance = products - np.outer(mean, mean) + np.diag(np.square(LEAST_SPREAD))
    return pd.DataFrame({"level": [group[0]], "mean": [mean.tolist()],
                         "precision": [np.linalg.inv(covariance).ravel().tolist()]})


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate (level, mean, precision) for each ``level`` of ``vectors``.

    Concentration starts from the median and the least spread.  One step sums counts, values and products
    by level and distance bin before the shuffle, so a large group costs no more than a small one.
    """
    n = len(STATISTICS)
    start = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    estimates = vectors.groupBy("level").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 10_000) for i in range(n))).alias("mean")
    ).withColumn("precision", F.array(*map(F.lit, start)))
    values = [F.col("x")[i] for i in range(n)]
    products = [values[i] * values[j] for i, j in zip(*np.triu_indices(n), strict=True)]
    distance_bin = F.floor(F.log2(_distance() + 1e-3) * BINS_PER_DOUBLING)
    for _ in range(CONCENTRATIONS):
        estimates = stored(estimates)
        bins = (vectors.join(estimates, "level").groupBy("level", distance_bin.alias("bin"))
                .agg(F.count("*").alias("n"), F.array(*map(F.sum, values + products)).alias("sums")))
        estimates = bins.groupBy("level").applyInPandas(
            _estimate, "level string, mean array<double>, precision array<double>")
    return stored(estimates)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Keep or reject every row of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns ``doc_id, text_hash``, the counts, ``base_failed``, ``distance`` and ``kept``.  A text fails the base
    rules with fewer than 10 words or with over 20 % of its words in repeated five-word windows; others are
    kept unless their statistics are outliers.  Null and empty texts have no words and fail.  A null language
    or source is a group of its own; groups with under 50 texts use the estimate for their language, and small
    languages the one for all texts.  Each repeated row is judged like the first.
    """
    counted = stored(document_counts(documents))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    vectors = counted.withColumn("base_failed", failed).withColumn("x", _vector())
    levels = {"group": F.to_json(F.array("lang", "source")), "language": F.to_json(F.array("lang")), "all": F.lit("[]")}
    sizes = (vectors.filter("NOT base_failed").groupBy("lang", "source").agg(F.count("*").alias("group_size"))
             .withColumn("lang_size", F.sum("group_size").over(Window.partitionBy("lang"))))
    level = (F.when(F.col("group_size") >= MIN_GROUP, levels["group"])
             .when(F.col("lang_size") >= MIN_GROUP, levels["language"]).otherwise(levels["all"]))
    leveled = vectors.join(sizes.select("lang", "source", level.alias("own_level")), ["lang", "source"], "left")
    learned = (vectors.filter("NOT base_failed")
               .select("x", F.explode(F.array(*levels.values())).alias("level")))
    estimates = robust_estimates(learned).withColumnRenamed("level", "own_level")
    judged = leveled.join(estimates, "own_level", "left").withColumn("distance", _distance())
    return judged.select("doc_id", "text_hash", *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"))
