"""Streaming intake: totals after a stop and a restart equal the batch totals of all rows."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfold.jobs import checks
from tallyfold.sources.tables import read_table
from tallyfold.streaming import intake


def test_totals_survive_a_restart(spark, sf0001):
    rows = read_table(spark, sf0001, "sector_rows")
    entries = read_table(spark, sf0001, "dictionary_entries")
    work = tempfile.mkdtemp(prefix="tallyfold-stream-test-")
    inbox, checkpoint, output = (os.path.join(work, n) for n in ("inbox", "checkpoint", "output"))
    # Rows arrive in two deliveries, split by file name, in a folder the stream watches.
    first = F.crc32(F.col("_file")) % 2 == 0
    rows.filter(first).coalesce(1).write.parquet(os.path.join(work, "part1"))
    rows.filter(~first).coalesce(1).write.parquet(os.path.join(work, "part2"))
    os.makedirs(inbox)

    def deliver(part):
        for name in os.listdir(os.path.join(work, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(work, part, name), os.path.join(inbox, f"{part}-{name}"))

    deliver("part1")
    intake.run_submission_totals(spark, inbox, "*.parquet", entries, checkpoint, output)
    deliver("part2")
    after = intake.run_submission_totals(spark, inbox, "*.parquet", entries, checkpoint, output)
    again = intake.run_submission_totals(spark, inbox, "*.parquet", entries, checkpoint, output)
    want = Counter(tuple(r) for r in checks.source_totals(spark, sf0001).collect())
    assert Counter(tuple(r) for r in after.collect()) == want
    assert Counter(tuple(r) for r in again.collect()) == want

    # A delivery publishes the totals of its own files, not all totals again.
    published = spark.read.parquet(os.path.join(output, "changes"))
    assert published.count() == len(want)
    with pytest.raises(ValueError):
        intake.run_submission_totals(spark, inbox, "*.parquet", entries, checkpoint + "-new", output)


def test_later_deliveries_change_groups_that_exist(spark, tmp_path):
    inbox, checkpoint, output = (str(tmp_path / n) for n in ("inbox", "checkpoint", "output"))
    for number, minute in enumerate((5, 3, 9)):
        page = f'<ul><li class="news-item"><a href="/same">seen at {minute}</a></li><li class="news-item"><a href="/{number}">x</a></li></ul>'
        pages = spark.createDataFrame([(number, "https://news.example/a/", page)], "page_id long, url string, html string")
        pages.withColumn("fetched_at", F.lit(f"2023-01-01 10:0{minute}:00").cast("timestamp")).coalesce(1).write.mode("append").parquet(inbox)
        items = intake.run_news_items(spark, inbox, "*.parquet", checkpoint, output).collect()
        assert len(items) == number + 2
        assert {r.title for r in items if r.link.endswith("/same")} == {f"seen at {5 if number == 0 else 3}"}
