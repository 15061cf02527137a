"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyfold.session import checkpoint_root


def stored(table: DataFrame) -> DataFrame:
    """Write ``table`` to a new folder under ``spark.checkpoint.dir`` and return it as read from there.

    What follows starts from those files, also after an executor is lost.  The folder belongs to the
    result, which may be evaluated at any later time; it goes with the checkpoint folder.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
