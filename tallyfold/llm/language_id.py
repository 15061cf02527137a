"""Tell a text's language by the rank order of its most frequent character n-grams.

A language's profile is the ranked list of the n-grams most frequent in its texts.  A text is compared with each
profile by how far its own most frequent n-grams are out of place there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.session import ship_package

LONGEST = 3            # characters in an n-gram
PROFILE_SIZE = 300     # n-grams in a profile
TEXTS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of one to three characters in the words of ``text``; a space
    stands for a word's edge."""
    letters = f" {_NO_LETTERS.sub(' ', text.lower()).strip()} "
    characters = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    grams, parts = characters, [characters[1:-1]]
    for size in range(2, LONGEST + 1):
        grams = (grams[:-1] << 21) | characters[size - 1:]
        parts.append(grams)
    return np.unique(np.concatenate(parts), return_counts=True)


def most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The codes of a profile, most frequent first; of equally frequent ones the smaller first."""
    if len(codes) > PROFILE_SIZE:
        least = np.partition(counts, len(counts) - PROFILE_SIZE)[len(counts) - PROFILE_SIZE]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profile of every language in ``labelled`` (``text``, ``lang``).

    About ``texts_per_language`` different whole texts of each language are counted, chosen by a hash of the text; a repeated
    text counts once.  Rows with a null language or text are passed over.  The result has one list of at most 300 n-grams
    for each language.
    """
    ship_package(labelled.sparkSession)
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("text_hash"))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.approx_count_distinct("text_hash").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    chosen = known.filter(F.pmod("text_hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    sample = chosen.dropDuplicates(["lang", "text_hash"]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                codes, counts = ngram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int64()),
                                                  pa.array(counts, pa.int64())], ["lang", "code", "n"])

    total = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = total.withColumn("place", place).filter(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row.lang, []).append(row.code)
    return profiles


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Most likely language of every whole text of ``documents``: ``doc_id, lang_pred, score``.

    ``score`` is 1 for a text whose n-grams all stand where the profile has them and 0 for one that
    shares none.  A text that is null or has no letter gets ``und`` and 0, as does every text without
    profiles.  Of equally close languages the first in alphabetical order wins.  Repeated rows stay.
    """
    ship_package(documents.sparkSession)
    languages = sorted(profiles)
    codes = np.array(sorted({c for p in profiles.values() for c in p}), np.int64)
    ranks = np.full((len(codes) + 1, len(languages)), PROFILE_SIZE)
    for column, lang in enumerate(languages):
        ranks[np.searchsorted(codes, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        if not text or not languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = most_frequent(*ngram_counts(text))
        rows = np.searchsorted(codes, own)
        rows[codes[np.minimum(rows, len(codes) - 1)] != own] = len(codes)
        found = ranks[rows]
        moved = np.abs(found - np.arange(len(own))[:, None])
        distance = np.where(found == PROFILE_SIZE, PROFILE_SIZE, moved).sum(axis=0) / (PROFILE_SIZE * max(1, len(own)))
        return languages[int(distance.argmin())], float(1 - distance.min())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([lang for lang, _ in judged], pa.string()),
                 pa.array([score for _, score in judged], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
