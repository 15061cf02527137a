"""From stored documents to a training mix, in stages that each keep part of what the one before left.

``run`` applies the stages to table ``documents`` of a folder; every stage's result is stored and read again, so a lost
executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.decontamination import find_benchmark_passages
from tallyfold.llm.jobs import mix_documents, table
from tallyfold.llm.line_dedup import drop_repeated_lines
from tallyfold.llm.near_duplicates import near_duplicates
from tallyfold.llm.quality_rules import judge_quality
from tallyfold.llm.storage import stored
from tallyfold.llm.text import ASCII_BLANKS, ROW_KEYS, without_rows


def keep_good_quality(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them."""
    rejected = judge_quality(documents).filter("NOT kept").select("doc_id", "text_hash")
    return without_rows(documents, rejected).select("document.*")


def drop_shared_lines(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing else is left.

    A null or empty text stays as an empty one."""
    kept = drop_repeated_lines(documents.select("doc_id", "text", F.struct(*documents.columns).alias("document")))
    kept = kept.filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(ASCII_BLANKS)) != ""))
    rewritten = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(rewritten.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def keep_one_of_alike(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of a repeated document.

    Null and empty texts are alike to nothing."""
    rejected = near_duplicates(documents).filter("NOT kept").select("doc_id", "text_hash")
    return without_rows(documents, rejected).dropDuplicates(ROW_KEYS).select("document.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; null and empty texts hold none."""
    found = find_benchmark_passages(documents, table(spark, base_dir, "benchmark"))
    return without_rows(documents, found.select("doc_id", "text_hash")).select("document.*")


def mix(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Mix crawls, languages and sources to their target weights; null and empty texts cost nothing."""
    return mix_documents(documents)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_alike),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of the documents in ``base_dir``: their columns, and the epoch of each copy."""
    documents = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, base_dir))
    return documents
