"""Row-level cleaning and conforming of submissions.

Each function is one ``select`` (or ``filter``) over the whole batch of files: a file is a
column (``_file``), never a loop iteration, and nothing is collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ascii_fold, date_key, null_tokens, parse_double, parse_int32, squish, strip_decimal_zero, title_case
from ..functions.numbers import decimal_value, finite, numeric_text
from ..functions.text import NULL_TOKENS_ANY_CASE, NULL_TOKENS_EXACT, single_spaced
from ..plans.specs import DEFAULT_DEVELOPER, DEFAULT_GRADE, GRADED_SECTORS
from ..session import staged
from ..sources.file_names import stem

TECHNICAL = ("_file", "_row")


def data_columns(df: DataFrame, exclude: Iterable[str] = TECHNICAL) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def drop_blank_rows(df: DataFrame, columns: Iterable[str] | None = None, required: Iterable[str] | None = None) -> DataFrame:
    """Drop rows whose data cells are all null (a cell of spaces is not null), or rows lacking
    any ``required`` column."""
    cols = list(columns) if columns is not None else data_columns(df)
    out = df.na.drop(how="all", subset=cols) if cols else df
    if required:
        out = out.na.drop(how="any", subset=list(required))
    return out


_SPARK_UNNAMED = re.compile(r"^_c[0-9]+$")


def normalize_headers(df: DataFrame, keep: Iterable[str] = TECHNICAL) -> DataFrame:
    """Drop headerless columns (blank names, or Spark's ``_cN`` placeholders) even if they hold
    data, and remove all white space from the remaining names, in one aliased ``select``."""
    keep = set(keep)
    out = []
    for c in df.columns:
        if c in keep:
            out.append(F.col(f"`{c}`"))
            continue
        clean = re.sub(r"\s+", "", c)
        if not clean or _SPARK_UNNAMED.match(clean):
            continue
        out.append(F.col(f"`{c}`").alias(clean))
    return df.select(*out)


# Older apartment sheets named net sellable area NFA, and net floor area GFA (its prices CFA).
APARTMENT_LEGACY_RENAMES = {
    "Area_NFA_Max": "Area_NSA_Max", "Area_NFA_Min": "Area_NSA_Min",
    "Area_GFA_Max": "Area_NFA_Max", "Area_GFA_Min": "Area_NFA_Min",
    "NFA_Primary_Price": "NSA_Primary_Price", "CFA_Primary_Price": "NFA_Primary_Price",
    "NFA_Secondary_Price": "NSA_Secondary_Price", "CFA_Secondary_Price": "NFA_Secondary_Price",
}
APARTMENT_LEGACY_MARKS = ("Area_GFA_Max", "Area_GFA_Min")
# Older product-mix sheets had a mix name in place of the product code.
PRODUCT_MIX_LEGACY_RENAMES = {"Mix_Name": "Product_Code"}


def rename_legacy_columns(df: DataFrame, renames: Mapping[str, str], trigger_prefix: str | None = None) -> DataFrame:
    """Rename old headers to current ones, all at once (a chain of renames would let one
    entry feed the next).  With ``trigger_prefix`` the map applies only to frames that have
    a column starting with it."""
    if trigger_prefix is not None and not any(c.startswith(trigger_prefix) for c in df.columns):
        return df
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])


def clean_cell(c, zero_is_null: bool = True, remove_commas: bool = False, titled: bool = True) -> Column:
    """One cell through the cleaning profile: squish, strip ``.0``, null tokens, zero, title case.

    Fine for a few cells; ``clean_cells`` runs the same steps over many columns."""
    x = null_tokens(strip_decimal_zero(squish(c)))
    if zero_is_null:
        x = F.when(x != F.lit("0"), x)
    if remove_commas:
        x = F.regexp_replace(x, ",", "")
    return title_case(x) if titled else x


def each_cell(df: DataFrame, columns: Iterable[str], *steps: Callable[[Column], Column]) -> DataFrame:
    """Apply ``steps``, one after another, to every cell of the text ``columns``.

    The cells of a row pass through each step as one array.  So the plan holds every step once, and stays small enough for
    the JVM to compile, however many columns there are.
    """
    places = {c: i for i, c in enumerate(c for c in df.columns if c in set(columns))}
    if not places:
        return df
    cells = F.array(*[F.col(f"`{c}`").cast("string") for c in places])
    for step in steps:
        cells = F.transform(cells, step)
    packed = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in places], cells.alias("_cells"))
    return packed.select(*[F.get("_cells", F.lit(places[c])).alias(c) if c in places else F.col(f"`{c}`") for c in df.columns])


def clean_cells(df: DataFrame, columns: Iterable[str] | None = None, zero_is_null: bool = True,
                comma_free: Iterable[str] = (), untitled: Iterable[str] = ()) -> DataFrame:
    """Apply the cleaning profile to ``columns`` (default: all but ``_file``/``_row``).

    Load profile: zero becomes null.  Patch profile (``zero_is_null=False``): zero is kept and
    commas leave the ``comma_free`` columns.  ``untitled`` columns (links) keep their case.
    All ``columns`` are cleaned together, so name only those that are used.
    """
    cols = [c for c in (columns if columns is not None else data_columns(df)) if c in df.columns]
    comma_free, untitled = set(comma_free), set(untitled)
    empty = ("", "0") if zero_is_null else ("",)

    def no_placeholder(x: Column) -> Column:
        # Placeholders are short, so longer cells need no lower-cased copy.
        short = F.octet_length(x) <= max(map(len, NULL_TOKENS_ANY_CASE + NULL_TOKENS_EXACT))
        return F.when(~(short & (x.isin(*empty, *NULL_TOKENS_EXACT) | F.lower(x).isin(*NULL_TOKENS_ANY_CASE))), x)

    out = df
    for without_commas in (False, True):
        for keeps_case in (False, True):
            group = [c for c in cols if (c in comma_free) == without_commas and (c in untitled) == keeps_case]
            steps = [single_spaced] + [lambda x: F.replace(x, F.lit(","), F.lit(""))] * without_commas
            steps += [strip_decimal_zero, no_placeholder] + [title_case] * (not keeps_case)
            out = each_cell(out, group, *steps)
    return out


def per_value(df: DataFrame, columns: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done once for each different combination of ``columns`` (nulls equal) instead of in every row.

    ``work`` takes and returns a frame of these columns and may add others.  Meant for cells that take few values, such as cities
    or grades; many values cost a shuffle but change no result.  ``df`` is read once more, so it should be stored.
    """
    columns = list(columns)
    given = df.select(*columns).distinct().select("*", *[F.col(c).alias(f"_given_{c}") for c in columns])
    # Stored, so that Spark knows before the join whether the values are few enough to broadcast.
    values = staged(work(given), "cell-values")
    rows = df.withColumnsRenamed({c: f"_cell_{c}" for c in columns})
    same = reduce(lambda a, b: a & b, [F.col(f"_cell_{c}").eqNullSafe(F.col(f"_given_{c}")) for c in columns])
    return rows.join(values, same).drop(*[f"{mark}_{c}" for mark in ("_cell", "_given") for c in columns])


def fold_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    plain = lambda x: F.octet_length(x) == F.char_length(x)
    return each_cell(df, columns, lambda x: F.when(plain(x), x).otherwise(ascii_fold(x)))


def fill_from_column(df: DataFrame, target: str, source: str) -> DataFrame:
    """Null ``target`` takes ``source`` of the same row; only null counts as missing."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def fill_defaults(df: DataFrame, sector_col: str = "Sector", developer_col: str = "Developer",
                  grade_col: str = "Grade") -> DataFrame:
    """Null developer -> ``No Information``; null grade -> ``Unrated`` in graded sectors."""
    out = fill_developer(df, developer_col)
    return fill_grade(out, sector_col, grade_col) if grade_col in df.columns else out


def fill_developer(df: DataFrame, developer_col: str = "Developer") -> DataFrame:
    return df.withColumn(developer_col, F.coalesce(F.col(developer_col), F.lit(DEFAULT_DEVELOPER)))


def fill_grade(df: DataFrame, sector_col: str = "Sector", grade_col: str = "Grade") -> DataFrame:
    graded = F.col(sector_col).isin(*GRADED_SECTORS)
    return df.withColumn(grade_col, F.when(graded & F.col(grade_col).isNull(), F.lit(DEFAULT_GRADE)).otherwise(F.col(grade_col)))


def enforce_date_key(rows: DataFrame, file_date_key: Column) -> DataFrame:
    """Per-file period check: one row per ``_file`` with the period its name gives, the number
    of distinct trimmed ``Date_Key`` cells (null counted once) and a status
    (``multiple``/``different``/``ok``).  A partial-then-final aggregate, so one huge file is
    still spread over many tasks."""
    t = F.trim(F.regexp_replace(F.col("Date_Key"), r"(?U)^\s+|\s+\z", ""))
    per_file = (rows.select("_file", t.alias("_dk"))
                .groupBy("_file")
                .agg(F.count_distinct("_dk").alias("_n"),
                     F.max(F.col("_dk").isNull().cast("int")).alias("_has_null"),
                     F.max("_dk").alias("_any"))
                .withColumn("date_key", file_date_key))
    n_values = (F.col("_n") + F.col("_has_null")).cast("long")
    single_differs = ~F.col("_any").eqNullSafe(F.col("date_key").cast("string"))
    status = (F.when(n_values > 1, "multiple").when(single_differs, "different").otherwise("ok"))
    return per_file.select("_file", "date_key", n_values.alias("n_values"), status.alias("status"))


def add_lineage(rows: DataFrame, manifest: DataFrame, run_ts: str) -> DataFrame:
    """Stamp rows with ``File_Name`` (stem), ``File_Date`` (latest modification of the file of
    that exact name) and ``Import_Date`` (the run time)."""
    latest = manifest.groupBy(F.col("name").alias("_lineage_name")).agg(F.max("modified_at").alias("File_Date"))
    out = rows.join(latest, rows["_file"] == latest["_lineage_name"], "left").drop("_lineage_name")
    return (out.withColumn("File_Name", stem("_file"))
            .withColumn("Import_Date", F.lit(run_ts).cast("timestamp_ntz")))


def conform_schema(cleaned: DataFrame, measures: Iterable[str], int_columns: Iterable[str] = (),
                   double_columns: Iterable[str] = (), date_column: str = "Date_Key") -> DataFrame:
    """Cast cleaned text to the stored types: the period by its ``yyyyMMdd`` form, integers by
    ``parse_int`` (int range), doubles by ``parse_double``.  Absent columns come out null."""
    def col_or_null(c):
        return F.col(c) if c in cleaned.columns else F.lit(None).cast("string")

    out = [F.col("_file"), F.col("_row"), date_key(col_or_null(date_column)).alias(date_column)]
    out += [parse_int32(col_or_null(c)).alias(c) for c in int_columns]
    out += [parse_double(col_or_null(c)).alias(c) for c in list(double_columns) + list(measures)]
    return cleaned.select(*out)


def project_coordinates(cleaned: DataFrame, lat: str = "Latitude", lon: str = "Longtitude") -> DataFrame:
    """Latitude and longitude as doubles; out-of-range values give null."""
    la, lo = parse_double(F.col(lat)), parse_double(F.col(lon))
    return cleaned.select("_file", "_row",
                          F.when(F.abs(la) <= 90, la).alias("latitude"),
                          F.when(F.abs(lo) <= 180, lo).alias("longitude"))


def parse_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return each_cell(df, columns, numeric_text, decimal_value, finite)
