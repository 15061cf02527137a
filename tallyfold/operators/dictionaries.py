"""Dictionary lookups: map free-text values to their cleaned form.

The dictionary table is long: ``(entry_id, domain, sector, raw_value, cleaned_value, ...)``,
where ``entry_id`` is also the entry order.  A lookup first reduces the entries of one domain
to one cleaned value per match key (first or last entry wins, so rows never multiply), then
joins.  Spark broadcasts the reduced dictionary if it is small in bytes and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ascii_fold, match_key, title_case


class Dictionary:
    """The dictionary entries of one run."""

    def __init__(self, entries: DataFrame):
        self.entries = entries.select("entry_id", "domain", "sector", "raw_value", "cleaned_value")

    def reduced(self, domain: str, scope: str | None = None, last_wins: bool = False, fold_raw: bool = False,
                scoped_by_row: bool = False) -> DataFrame:
        """One ``(_k[, _scope], _cleaned)`` row per match key of ``domain``.

        ``scope`` keeps entries of one sector scope; ``scoped_by_row`` keeps the scope as a
        join column so each row matches entries of its own sector.
        """
        e = self.entries.filter(F.col("domain") == domain)
        if scope is not None:
            e = e.filter(F.col("sector") == scope)
        raw = F.col("raw_value")
        key = match_key(ascii_fold(raw) if fold_raw else raw)
        pick = F.max_by if last_wins else F.min_by
        groups = [key.alias("_k")] + ([F.col("sector").alias("_scope")] if scoped_by_row else [])
        return (e.filter(raw.isNotNull()).groupBy(*groups)
                .agg(pick("cleaned_value", "entry_id").alias("_cleaned")))

    def lookup(self, df: DataFrame, column: str, domain: str, out: str | None = None, *, scope: str | None = None,
               row_scope: Column | None = None, last_wins: bool = False, fold_raw: bool = False,
               matched_flag: str | None = None, key_col: str | None = None) -> DataFrame:
        """Left-join ``column`` to the reduced dictionary; ``out`` (default: ``column``) gets the
        cleaned value or null.  ``matched_flag`` names a boolean column telling whether an entry
        matched; ``key_col`` keeps the value's match key."""
        out = out or column
        table = self.reduced(domain, scope, last_wins, fold_raw, scoped_by_row=row_scope is not None)
        value = F.col(column)
        key = match_key(ascii_fold(value) if fold_raw else value)
        tagged = df.withColumn("_lk", key)
        if row_scope is not None:
            tagged = tagged.withColumn("_ls", row_scope)
            cond = (F.col("_lk") == F.col("_k")) & (F.col("_ls") == F.col("_scope"))
        else:
            cond = F.col("_lk") == F.col("_k")
        joined = tagged.join(table, cond, "left")
        if matched_flag:
            joined = joined.withColumn(matched_flag, F.col("_k").isNotNull())
        if key_col:
            joined = joined.withColumn(key_col, F.col("_lk"))
        joined = joined.withColumn(out, F.col("_cleaned"))
        drop = ["_lk", "_k", "_cleaned"] + (["_ls", "_scope"] if row_scope is not None else [])
        return joined.drop(*drop)

    def passthrough(self, df: DataFrame, column: str, domain: str) -> DataFrame:
        """Unmatched values are kept; the last entry wins; the result is title-cased."""
        mapped = self.lookup(df, column, domain, out="_mapped", last_wins=True)
        return mapped.withColumn(column, title_case(F.coalesce(F.col("_mapped"), F.col(column)))).drop("_mapped")


def strict_lookups(dictionary: Dictionary, df: DataFrame, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Strict lookups of several ``(column, domain)`` pairs; each column gains ``<column>__ok``
    and ``<column>__key`` for the violation reports."""
    out = df
    for column, domain in columns:
        out = dictionary.lookup(out, column, domain, matched_flag=f"{column}__ok", key_col=f"{column}__key")
    return out


def apply_dictionary_overrides(entries: DataFrame, run_ts: str) -> DataFrame:
    """Fold raw values (case and spaces kept), let a pending ``update_value`` replace the cleaned
    value and stamp ``last_update``; entries with a null raw value are dropped."""
    has_update = F.col("update_value").isNotNull()
    return (entries.filter(F.col("raw_value").isNotNull())
            .select("entry_id", "domain", "sector",
                    ascii_fold(F.col("raw_value")).alias("raw_value"),
                    F.when(has_update, F.col("update_value")).otherwise(F.col("cleaned_value")).alias("cleaned_value"),
                    F.when(has_update, F.lit(run_ts).cast("timestamp_ntz"))
                    .otherwise(F.col("last_update")).alias("last_update")))


def empty_override_sheet(entries: DataFrame) -> DataFrame:
    """A blank edit sheet with the dictionary's columns."""
    return entries.limit(0)
