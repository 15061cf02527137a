"""Sinks: append-only warehouse tables, full refreshes, CSV reports and audit logs.

A warehouse table is a folder of batches, ``<root>/<table>/batch=<id>/``.  A batch is first
written to a staging folder and then published with one rename, so readers never see part
of a batch and a rerun of the same batch id finds it either complete or absent.  No
transactional table format is assumed; one writer per table at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {src} as {dst}")


_POINTER = "version long, path string"


class Warehouse:
    """Append-only tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def batch_dir(self, table: str, batch_id: str) -> str:
        return f"{self.table_dir(table)}/batch={batch_id}"

    def has_batch(self, table: str, batch_id: str) -> bool:
        return path_exists(self.spark, self.batch_dir(table, batch_id))

    def append(self, table: str, df: DataFrame, batch_id: str) -> bool:
        """Publish ``df`` as batch ``batch_id`` of ``table``; a batch already published is left
        as it is (returns False), which makes a rerun idempotent."""
        final = self.batch_dir(table, batch_id)
        if path_exists(self.spark, final):
            return False
        staging = f"{self.root}/_staging/{table}/{batch_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(staging)
        _rename(self.spark, staging, final)
        return True

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """The rows that one batch appended to ``table``."""
        return self.spark.read.parquet(self.batch_dir(table, batch_id))

    def replace(self, table: str, df: DataFrame, batch_id: str) -> None:
        """Full refresh: publish a new complete version of ``table`` under ``<table>__v/<id>`` and
        point readers at it by a one-row pointer table (never overwrites a path being read).
        Every call makes a version of its own, under a known ``batch_id`` too."""
        version_id = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        version_dir = f"{self.root}/{table}__v/{version_id}"
        df.write.mode("errorifexists").parquet(version_dir)
        number = self.read(f"{table}__current", schema=_POINTER).count() + 1
        self.append(f"{table}__current", self.spark.createDataFrame([(number, version_dir)], _POINTER), version_id)

    def read(self, table: str, schema=None) -> DataFrame:
        path = self.table_dir(table)
        if not path_exists(self.spark, path):
            if schema is None:
                raise FileNotFoundError(path)
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", path).parquet(path)
        return df.drop("batch") if "batch" in df.columns else df

    def read_current(self, table: str) -> DataFrame:
        """The newest full refresh of ``table``."""
        newest = self.read(f"{table}__current").agg(F.max_by("path", "version")).first()[0]
        return self.spark.read.parquet(newest)


@dataclass(frozen=True)
class LoadRun:
    """One run of a load: the warehouse it publishes into, its time and its batch id.  A rerun
    with the id of a stopped run completes that run; a new run has an id of its own."""

    warehouse: Warehouse
    run_ts: str
    batch_id: str

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` as this run's batch; the rows as stored."""
        self.warehouse.append(table, df, self.batch_id)
        return self.warehouse.read_batch(table, self.batch_id)

    def log(self, totals: DataFrame, target: str) -> None:
        """Append the control totals of what was loaded into ``target`` to the audit log, stamped
        with the run time."""
        self.warehouse.append("audit_log", stamp(totals, self.run_ts), f"{self.batch_id}-{target}")


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV files with a header; nulls as empty fields."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").option("emptyValue", "\"\"").csv(path)


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def stamp(df: DataFrame, run_ts: str, column: str = "Import_Date") -> DataFrame:
    """Add the run time to every row (audit log rows, applied patches)."""
    return df.withColumn(column, F.lit(run_ts).cast("timestamp_ntz"))

