"""Structured Streaming intake: running control totals of submission rows, and first-seen news
items of arriving listing pages.

Both queries keep their state in Spark's state store under a checkpoint folder, so a stop
and restart neither skips nor repeats input: the file source records which files each
micro-batch read, and the aggregation state is restored from the checkpoint.  Every
micro-batch publishes only the groups it changed, with one rename; readers take the newest
state of each group.  So the work of a batch follows what arrived, readers always find whole
results, and a batch repeated after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import audit_number, exact_sum
from ..operators import news
from ..operators.audit import TOTAL_KEYS, _sectors_auditing
from ..plans.main_sector import MainSectorBatch
from ..plans.specs import AUDIT_COLUMNS
from ..sources.file_names import stem
from ..sources.html_listing import extract_listing
from ..sources.sinks import Warehouse, path_exists


CHANGES = "changes"


def _run(groups: DataFrame, keys: Sequence[str], checkpoint: str, output: str) -> DataFrame:
    """Process all available input of the streaming aggregate ``groups`` and return the current state of every group.

    ``output`` holds the changes of one stream only, so a new checkpoint needs a new output.
    """
    spark = groups.sparkSession
    results = Warehouse(spark, output)
    if path_exists(spark, results.table_dir(CHANGES)) and not path_exists(spark, checkpoint):
        raise ValueError(f"{output} holds the results of another stream")
    query = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(lambda changed, number: results.append(CHANGES, changed, str(number)))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    folder = results.table_dir(CHANGES)
    changes = spark.read.option("basePath", folder).parquet(folder)
    values = [c for c in groups.columns if c not in keys]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def running_totals(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Streaming aggregate: row count and exact sums per file, sector, city and period."""
    conformed = MainSectorBatch(rows, entries).conformed.withColumn("File_Name", stem("_file"))
    return conformed.groupBy(*TOTAL_KEYS).agg(F.count(F.lit(1)).alias("Num_Record"),
                                              *[exact_sum(F.col(m)).alias(f"_sum_{m}") for m in AUDIT_COLUMNS])


def finish_totals(snapshot: DataFrame) -> DataFrame:
    """Exact sums to audit totals: null counts 0, truncated; measures the sector does not audit are null."""
    out = [F.col(k) for k in TOTAL_KEYS] + [F.col("Num_Record").cast("long").alias("Num_Record")]
    for m in AUDIT_COLUMNS:
        out.append(F.when(F.col("Sector").isin(*_sectors_auditing(m)), audit_number(F.col(f"_sum_{m}"))).cast("long").alias(m))
    return snapshot.select(*out)


def _file_stream(spark: SparkSession, folder: str, pattern: str, files_per_trigger: int) -> DataFrame:
    """Parquet files of ``folder`` matching ``pattern``, as a stream of new files; a table that is a single
    file may stand in its place."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    # A stream takes a path without wildcards for a folder, so the last part is written as one.
    parent, name = folder.rstrip("/").rsplit("/", 1)
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(f"{parent}/{{{name}}}"))


def run_submission_totals(spark: SparkSession, folder: str, pattern: str, entries: DataFrame, checkpoint: str,
                          output: str, files_per_trigger: int = 1_000) -> DataFrame:
    """Process every submission file in ``folder`` matching ``pattern`` (then stop) and return
    the current totals.  Rerunning with the same ``checkpoint`` continues where the last run
    ended: files already read are not read again, and new files update their groups."""
    stream = _file_stream(spark, folder, pattern, files_per_trigger)
    return finish_totals(_run(running_totals(stream, entries), TOTAL_KEYS, checkpoint, output))


ITEM_COLUMNS = ("page_id", "position", "topic", "title", "link", "summary", "time_text")


def run_news_items(spark: SparkSession, folder: str, pattern: str, checkpoint: str, output: str,
                   files_per_trigger: int = 1_000) -> DataFrame:
    """Extract the items of every page file in ``folder`` matching ``pattern`` and keep the first
    item per link (by page fetch time, page and position)."""
    pages = _file_stream(spark, folder, pattern, files_per_trigger).select("page_id", "url", "fetched_at", "html")
    items = news.drop_ad_links(extract_listing(pages, keep=("fetched_at",))).withColumnRenamed("fetched_at", "_fetched_at")
    firsts = items.groupBy("link").agg(
        F.min_by(F.struct(*ITEM_COLUMNS), F.struct("_fetched_at", "page_id", "position")).alias("_first"))
    return _run(firsts, ["link"], checkpoint, output).select("_first.*")
