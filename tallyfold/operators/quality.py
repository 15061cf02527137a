"""Data-quality checks that decide whether a file may be loaded.

Every check returns a report DataFrame; nothing is printed or mailed.  Checks keyed by file
are written as partial-then-final aggregates followed by a join back, not as windows over
the file, so one very large file (or one very common key) is spread over many tasks and
adaptive execution can split a skewed join partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.specs import DEFAULT_LENGTH_LIMIT


def repeated_occurrences(rows: DataFrame, group: Iterable[str], order: str = "_row") -> DataFrame:
    """Every row of a group (nulls equal) that is not its group's last row by ``order``.

    Groups with more than one row are found by aggregation (map-side combined); the rows are
    then matched back to their group's last ``order`` value with a null-safe join.
    """
    group = list(group)
    last = (rows.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("_last"))
            .filter(F.col("_n") > 1)
            .drop("_n"))
    names = {c: f"_g{i}" for i, c in enumerate(group)}
    last = last.select(*[F.col(c).alias(names[c]) for c in group], "_last")
    cond = None
    for c in group:
        term = F.col(c).eqNullSafe(F.col(names[c]))
        cond = term if cond is None else cond & term
    joined = rows.join(last, cond, "inner")
    return joined.filter(F.col(order) < F.col("_last")).drop("_last", *names.values())


def repeated_keys(rows: DataFrame, group: Iterable[str], order: str = "_row") -> DataFrame:
    """The groups (nulls equal) of which ``repeated_occurrences`` lists any row, once each."""
    group = list(group)
    ends = rows.groupBy(*group).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    return ends.filter("_first < _last").select(*group)


def find_duplicates(rows: DataFrame, key: str = "Sub_Project_Name", scope: Iterable[str] = ()) -> DataFrame:
    """Occurrences of a raw key within a file (and scope), except the last: ``_file, _row,
    *scope, key``.  Keys A, B, A, A in rows 1-4 give rows 1 and 3."""
    cols = ["_file", "_row", *scope, key]
    base = rows.select(*cols)
    return repeated_occurrences(base, ["_file", *scope, key]).select(*cols)


def check_lengths(rows: DataFrame, columns: Iterable[str], limits: Mapping[str, int] | None = None,
                  default_limit: int = DEFAULT_LENGTH_LIMIT) -> DataFrame:
    """Per file and column, the longest non-null value when it exceeds the column's limit."""
    limits = dict(limits or {})
    columns = list(columns)
    longest = rows.groupBy("_file").agg(*[F.max(F.length(F.col(c))).alias(c) for c in columns])
    stacked = longest.select(
        "_file",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("max_length"),
                                     F.lit(limits.get(c, default_limit)).alias("limit")) for c in columns])).alias("s"))
    return (stacked.select("_file", "s.column_name", "s.max_length", "s.limit")
            .filter(F.col("max_length") > F.col("limit")))


def check_template(rows: DataFrame, columns: Iterable[str], templates: Mapping[str, Iterable[str]],
                   sector: Column) -> DataFrame:
    """Compare each file's headers with its sector's template, by position.

    A file's headers are the columns holding a value in at least one of its rows, in sheet
    order.  One row per mismatching position: ``_file, position, actual, expected``; a missing
    trailing column has a null ``actual``, an extra one a null ``expected``.
    """
    columns = list(columns)
    present = (rows.select("_file", sector.alias("_sector"), *columns)
               .groupBy("_file").agg(F.max("_sector").alias("_sector"),
                                     *[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in columns]))
    headers = F.filter(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return compare_headers(present.select("_file", "_sector", headers.alias("headers")), templates, F.col("_sector"))


def compare_headers(files: DataFrame, templates: Mapping[str, Iterable[str]], sector: Column) -> DataFrame:
    """Compare the ``headers`` (names in sheet order) of every ``_file`` with its sector's template, by position.

    One row per mismatching position, as in ``check_template``.  These are the names that the header row holds, so an empty
    column is no mismatch, but two swapped ones are.
    """
    template_map = F.create_map(*[x for s, t in templates.items() for x in (F.lit(s), F.array(*[F.lit(c) for c in t]))])
    expected = F.coalesce(F.try_element_at(template_map, sector), F.array().cast("array<string>"))
    both = files.select("_file", F.col("headers").alias("_actual"), expected.alias("_expected"))
    width = F.greatest(F.size("_actual"), F.size("_expected"))
    positions = both.select("_file", "_actual", "_expected", F.explode(F.sequence(F.lit(1), F.greatest(width, F.lit(1)))).alias("position"))
    out = positions.select("_file", "position",
                           F.try_element_at("_actual", F.col("position")).alias("actual"),
                           F.try_element_at("_expected", F.col("position")).alias("expected"))
    return out.filter(~F.col("actual").eqNullSafe(F.col("expected")))


def missing_values(looked: DataFrame, checks: Iterable[tuple[str, str]], file_col: str = "File_Name") -> DataFrame:
    """Distinct unmatched (or null) values per file and dictionary: ``File_Name, Flag,
    Missing_Values`` (the value's match key, null for null).  ``checks`` are ``(column,
    domain)`` pairs of strict lookups done with ``strict_lookups``."""
    parts = F.array(*[F.struct(F.lit(domain).alias("Flag"), F.col(f"{col}__key").alias("Missing_Values"),
                               F.col(f"{col}__ok").alias("_ok")) for col, domain in checks])
    # Most rows match everywhere, so only the others are taken apart.
    unmatched = looked.filter(~reduce(lambda a, b: a & b, [F.col(f"{col}__ok") for col, _ in checks]))
    stacked = unmatched.select(F.col(file_col).alias("File_Name"), F.explode(parts).alias("s"))
    return (stacked.filter(~F.col("s._ok"))
            .select("File_Name", "s.Flag", "s.Missing_Values")
            .distinct())


def propose_entries(missing: DataFrame, file_sector: Column, file_period: Column) -> DataFrame:
    """Identity mappings for review: one row per non-null ``(domain, sector, raw_value)`` with the
    latest period among the files showing it."""
    return (missing.filter(F.col("Missing_Values").isNotNull())
            .select(F.col("Flag").alias("domain"), file_sector.alias("sector"),
                    F.col("Missing_Values").alias("raw_value"), file_period.alias("_period"))
            .groupBy("domain", "sector", "raw_value")
            .agg(F.max("_period").alias("date_key"))
            .select("domain", "sector", "raw_value", F.col("raw_value").alias("cleaned_value"), "date_key"))


def gate(files: DataFrame, violations: Mapping[str, DataFrame], file_col: str = "File_Name") -> DataFrame:
    """One status row per file: a count of each violation report's rows and ``accepted`` when
    all counts are zero, else ``rejected``.  Each file is judged alone."""
    out = files.select(file_col).distinct()
    for name, report in violations.items():
        counts = report.groupBy(file_col).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, file_col, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))
    ok = None
    for name in violations:
        term = F.col(name) == 0
        ok = term if ok is None else ok & term
    return out.withColumn("status", F.when(ok, "accepted").otherwise("rejected"))
