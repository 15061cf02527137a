"""Streaming jobs: each runs its stream over every available input file, then returns the
published result.  Checkpoints and outputs live in a fresh folder under the checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder
from ..sources.tables import read_table, table_path
from ..streaming import intake


def stream_submission_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals kept current while submission rows arrive as a stream."""
    folder = run_folder(spark, "stream-totals")
    return intake.run_submission_totals(spark, table_path(base_dir, "sector_rows"), "*.parquet",
                                        read_table(spark, base_dir, "dictionary_entries"),
                                        f"{folder}/checkpoint", f"{folder}/totals")


def stream_news_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen news items per link while listing pages arrive as a stream."""
    folder = run_folder(spark, "stream-news")
    return intake.run_news_items(spark, table_path(base_dir, "news_pages"), "*.parquet", f"{folder}/checkpoint", f"{folder}/items")
