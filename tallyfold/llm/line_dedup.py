"""Drop lines that several documents share, keeping them where they occur first."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored
from tallyfold.llm.text import ASCII_BLANKS, same_row


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z lower-cased (other letters are kept)."""
    bare = F.btrim(line, F.lit(ASCII_BLANKS))
    is_ascii = F.length(bare) == F.octet_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 2, min_length: int = 10) -> DataFrame:
    """Remove every line whose key at least ``min_documents`` documents hold, except in the
    document with the smallest ``doc_id`` holding it.

    Returns the rows of ``documents`` with ``text`` rewritten, plus ``n_lines`` (before dropping)
    and ``n_dropped``; columns of these names in the input are replaced.

    Lines are the parts of ``text`` between newlines; a null or empty text is one empty line and
    comes back empty.  Keys shorter than ``min_length`` characters are never dropped.  Each row
    counts as one document, so a repeated row counts twice, but rows that carry the smallest id all
    keep their lines.  Rows with a null id come after all ids: they lose lines that a document with
    an id also holds, and keep lines that only such rows hold.

    Only hashes of lines are shuffled to find the repeated ones; a line that a large share of all
    documents holds is counted before the shuffle, and the repeated ones are stored, so that Spark can divide the
    documents of such a line when it joins them.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    long_key = lambda key: F.when(F.length(key) >= min_length, F.md5(key))
    hashes = F.transform(lines, lambda line: long_key(line_key(line)))
    identity = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]

    repeated = stored(documents.select("doc_id", F.explode(F.array_distinct(hashes)).alias("line_hash"))
                      .filter("line_hash IS NOT NULL")
                      .groupBy("line_hash").agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("first_doc_id"))
                      .filter(F.col("n_documents") >= min_documents)
                      .select("line_hash", "first_doc_id"))
    dropped = (documents.select(*identity, F.posexplode(hashes).alias("position", "line_hash"))
               .filter("line_hash IS NOT NULL")
               .join(repeated, "line_hash")
               .filter(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
               .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("positions")))

    whole = documents.select(F.struct(*documents.columns).alias("document"), *identity, lines.alias("lines"))
    joined = whole.join(dropped, same_row(whole, dropped), "left")
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, F.coalesce("positions", F.array().cast("array<int>"))),
                       lambda position: F.col("lines")[position])
    results = {"text": F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long"),
               "n_dropped": F.coalesce(F.size("positions"), F.lit(0)).cast("long")}
    others = [F.col("document")[c].alias(c) for c in documents.columns if c not in results]
    made = joined.select(*others, *(value.alias(name) for name, value in results.items()))
    return made.select(*documents.columns, *(c for c in results if c not in documents.columns))
