"""Versioned snapshot facts: the current version of each file and the current row per project.

A version is the set of rows sharing ``(File_Name, Import_Date)``; the newest is current.
The newest import per file is found with a partial-then-final aggregate and a semi join,
not a window over the file, so a single huge file never lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import int_key_date


def latest_version(facts: DataFrame, file_col: str = "File_Name", ts_col: str = "Import_Date",
                   extra_keys: Iterable[str] = ()) -> DataFrame:
    """All rows of the newest import of each file (and ``extra_keys``), unchanged."""
    keys = [file_col, *extra_keys]
    names = {k: f"_v{i}" for i, k in enumerate(keys)}
    newest = (facts.groupBy(*[F.col(k).alias(names[k]) for k in keys])
              .agg(F.max(ts_col).alias("_newest")))
    cond = F.col(ts_col) == F.col("_newest")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(names[k]))
    return facts.join(newest, cond, "left_semi")


def valid_periods(facts: DataFrame, date_col: str = "Date_Key") -> DataFrame:
    """Rows whose int ``yyyyMMdd`` period is a real calendar date."""
    return facts.filter(int_key_date(F.col(date_col)).isNotNull())


def current_project_snapshot(facts: DataFrame) -> DataFrame:
    """One row per ``(Project_Key, Date_Key)`` over the current versions: highest ``Import_Date``,
    then highest ``Surrogate_ID``.  Invalid periods are dropped."""
    cur = valid_periods(latest_version(facts))
    cols = facts.columns
    best = (cur.groupBy("Project_Key", "Date_Key")
            .agg(F.max_by(F.struct(*cols), F.struct("Import_Date", "Surrogate_ID")).alias("_r")))
    return best.select("_r.*")
