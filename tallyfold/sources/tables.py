"""Warehouse table scans (parquet folders named after the table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None, where=None) -> DataFrame:
    """Scan table ``name`` under ``base_dir``, optionally projecting and filtering.

    Projection and filter are plain ``select``/``filter`` calls, so Catalyst pushes them into
    the parquet scan (column pruning, row-group skipping).
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).sector_rows``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
