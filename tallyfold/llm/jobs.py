"""Training-data jobs over the tables of one folder, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.credentials import KINDS, find_secrets
from tallyfold.llm.decontamination import find_benchmark_passages
from tallyfold.llm.fingerprints import group_by_fingerprint
from tallyfold.llm.importance import good_texts, resample
from tallyfold.llm.language_id import identify_languages, learn_profiles
from tallyfold.llm.line_dedup import drop_repeated_lines
from tallyfold.llm.mixing import mix_sources, source_family
from tallyfold.llm.near_duplicates import near_duplicates
from tallyfold.llm.quality_rules import judge_quality
from tallyfold.llm.text import held_out
from tallyfold.llm.toxicity import learn_toxicity, score_toxicity

# Target weights of the training mix.
MIX_WEIGHTS = {"language": {"en": 4, "de": 2, "fr": 2, "es": 2}}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; profiles come from two thirds of the labelled ones."""
    documents = table(spark, base_dir, "documents")
    profiles = learn_profiles(documents.filter(~held_out(F.col("doc_id"))))
    return identify_languages(documents, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents mixed to ``MIX_WEIGHTS`` over crawls, languages and sources, with the epoch of each copy."""
    return mix_documents(table(spark, base_dir, "documents")).select("doc_id", "lang", "source", "epoch")


def mix_documents(documents: DataFrame) -> DataFrame:
    levels = {"domain": source_family(F.col("source")), "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, levels, MIX_WEIGHTS)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what it keeps."""
    kept = drop_repeated_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of those of known patterns, and all spans."""
    found = find_secrets(table(spark, base_dir, "documents"))
    patterns = KINDS[:3]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"].isin(*patterns))
    return found.select("doc_id", *map(count, patterns), F.sha2(_span_list(known).cast("binary"), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether its quality is good enough to keep it."""
    return judge_quality(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return find_benchmark_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")).drop("text_hash")


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document by four-word shingles."""
    return near_duplicates(table(spark, base_dir, "documents"), shingle_words=4).drop("text_hash")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and its component among those with nearly the same one."""
    return group_by_fingerprint(table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from two thirds of the labelled ones."""
    documents = table(spark, base_dir, "documents")
    known = ~held_out(F.col("doc_id"))
    model = learn_toxicity(documents.filter(known), table(spark, base_dir, "labels").filter(known))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", (~known).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents a sample in proportion to their likeness to good texts keeps."""
    documents = table(spark, base_dir, "documents")
    return resample(documents, good_texts(documents, table(spark, base_dir, "labels"))).drop("text_hash")
