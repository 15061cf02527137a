"""Shared parameters of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..session import run_folder
from ..sources.sinks import LoadRun, Warehouse

# Load time stamped on rows written by a run; later than every stored import.
RUN_TS = "2023-10-02 09:00:00"
# Import quarter summarised by the warehouse summaries.
IMPORT_YEAR, IMPORT_QUARTER = 2023, 3
# News items from pages fetched before this time count as already stored.
NEWS_CUTOFF = "2023-01-01 00:00:00"


def new_run(spark: SparkSession, purpose: str, warehouse: Warehouse | None = None) -> LoadRun:
    """A new run into ``warehouse``, or into a fresh one under the session's checkpoint root."""
    batch_id = f"{RUN_TS.replace(' ', 'T').replace(':', '')}-{uuid.uuid4().hex[:8]}"
    return LoadRun(warehouse or Warehouse(spark, run_folder(spark, purpose)), RUN_TS, batch_id)
