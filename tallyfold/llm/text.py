"""Text helpers shared by the operators: words, hashes of word windows, whole texts of a batch.

A word is a run of characters other than the ASCII blanks (space, tab, newline, vertical tab,
form feed, carriage return), which is what ``bytes.split`` returns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_BLANKS = " \t\n\x0b\x0c\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words, given the words' hashes."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = words[:count].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _STEP + words[k:k + count]
    mixed ^= mixed >> np.uint64(32)
    return mixed * _STEP


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def same_row(left, right, doc_id: str = "doc_id", text_hash: str = "text_hash") -> Column:
    """Join condition on a document's identity: its id (which may be null) and a hash of its text."""
    return left[doc_id].eqNullSafe(right[doc_id]) & (left[text_hash] == right[text_hash])


ROW_KEYS = ["known_id", "no_id", "text_hash"]


def with_row_keys(table: DataFrame) -> DataFrame:
    """Add ``ROW_KEYS``, a document's identity (``doc_id``, ``text_hash``) in columns that are never null.

    A join on them and a removal of repeats by them share one shuffle.
    """
    return table.withColumns({"known_id": F.coalesce("doc_id", F.lit(0)), "no_id": F.col("doc_id").isNull()})


def whole_rows(documents: DataFrame) -> DataFrame:
    """Each row as a struct ``document`` beside its ``ROW_KEYS``, so that columns of any name come through unchanged."""
    return with_row_keys(documents.select(F.struct(*documents.columns).alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"))
                         ).drop("doc_id")


def without_rows(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """``documents`` that are not among ``rejected`` (``doc_id, text_hash``), which may be as many as the documents; in the form
    of ``whole_rows``."""
    return whole_rows(documents).join(with_row_keys(rejected).select(*ROW_KEYS).hint("merge"), ROW_KEYS, "left_anti")
