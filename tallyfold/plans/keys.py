"""Surrogate keys for main-sector submissions: new members, registration and key lookup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_int32, title_case
from ..operators import dimensions
from .main_sector import NK, natural_key_columns

NEW_MEMBER_COLUMNS = ("Sector", "Sub_Project_Name", "Project_District_Name", "Project_City_Name", "Type_Or_Grade")
MEMBER_COLUMNS = ("Project_Key", "Sector", "Project_Name", "Sub_Project_Name", "Project_District_Name",
                  "Project_City_Name", "Project_Type", "Project_Grade", "Current_Status", "Developer")


def dim_key_parts(prefix: str = ""):
    return natural_key_columns(sector=f"{prefix}Sector", sub=f"{prefix}Sub_Project_Name",
                               district=f"{prefix}Project_District_Name", city=f"{prefix}Project_City_Name",
                               type_col=f"{prefix}Project_Type", grade_col=f"{prefix}Project_Grade")


def known_members(dim: DataFrame) -> DataFrame:
    """Highest key per natural key of the dimension."""
    return dimensions.highest_key_per_member(dim, dim_key_parts(), NK)


def new_members(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct natural keys (lower-case match keys) of ``rows`` missing from ``dim``."""
    out = dimensions.find_new_members(rows, natural_key_columns(), dim, dim_key_parts(), NK)
    return out.select(*[F.col(n).alias(c) for n, c in zip(NK, NEW_MEMBER_COLUMNS)])


def first_rows_of_new_members(rows: DataFrame, dim: DataFrame, attributes) -> DataFrame:
    tagged = rows.select("*", *natural_key_columns())
    firsts = dimensions.first_row_per_key(tagged, NK, attributes)
    known = dim.select(*[c.alias(f"_d{n}") for c, n in zip(dim_key_parts(), NK)]).distinct()
    return firsts.join(known, dimensions.null_safe_join_condition(NK, [f"_d{n}" for n in NK]), "left_anti")


MEMBER_SOURCE = ("Sector", "Project_Name", "Sub_Project_Name", "Project_District_Name", "Project_City_Name",
                 "Sub_Project_Type", "Grade", "Project_Status", "Developer")


def register_members(rows: DataFrame, dim: DataFrame, extra_attributes=(),
                     describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One new member per new natural key, attributes from its first row (lowest ``_file``,
    then ``_row``), keys above every existing key, numbered in first-row order.  If the descriptive cells of ``rows`` are
    still raw, ``describe`` cleans them, in the first rows only."""
    firsts = first_rows_of_new_members(rows, dim, MEMBER_SOURCE + tuple(extra_attributes))
    firsts = describe(firsts) if describe else firsts
    floor = dim.agg(F.coalesce(F.max("Project_Key"), F.lit(0)).alias("m")).collect()[0]["m"]
    keyed = dimensions.assign_surrogate_keys(firsts, ["_file", "_row"], int(floor))
    titled = {"Project_Name": "Project_Name", "Sub_Project_Name": "Sub_Project_Name",
              "Project_District_Name": "Project_District_Name", "Project_City_Name": "Project_City_Name",
              "Project_Type": "Sub_Project_Type", "Project_Grade": "Grade", "Current_Status": "Project_Status",
              "Developer": "Developer"}
    return keyed.select(
        "Project_Key", F.upper(F.col("Sector")).alias("Sector"),
        *[title_case(F.col(source)).alias(name) for name, source in titled.items()], *extra_attributes, "_file", "_row")


def attach_keys(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows with the highest ``Project_Key`` of their natural key (null when unregistered)."""
    return dimensions.attach_keys(rows, natural_key_columns(), known_members(dim), NK)


def new_member_report(members: DataFrame) -> DataFrame:
    """Review list: display case, rows with a null key part dropped, ordered by city then launch
    year, nulls first."""
    shown = members.na.drop(subset=["Sub_Project_Name", "Project_District_Name", "Project_City_Name"])
    text = ("Project_Name", "Sub_Project_Name", "Project_City_Name", "Project_District_Name", "Project_Type",
            "Project_Grade", "Developer")
    return (shown.select("Sector", *[title_case(F.col(c)).alias(c) for c in text],
                         parse_int32(F.col("Launch_Year")).alias("Launch_Year"))
            .orderBy(F.col("Project_City_Name").asc_nulls_first(), F.col("Launch_Year").asc_nulls_first()))


def latest_key_per_member(dim: DataFrame, city_pattern: str, sector_pattern: str) -> DataFrame:
    """Highest key per exact natural key among members whose city and sector match the
    case-insensitive ``LIKE`` patterns."""
    cols = ["Sector", "Sub_Project_Name", "Project_District_Name", "Project_City_Name", "Project_Type", "Project_Grade"]
    return (dim.filter(F.col("Project_City_Name").ilike(city_pattern) & F.col("Sector").ilike(sector_pattern))
            .groupBy(*cols).agg(F.max("Project_Key").alias("Project_Key")))


def remap_keys(rows: DataFrame, dim: DataFrame, prefix: str = "New_") -> DataFrame:
    """Resolve each row's natural key and its ``New_*`` twin (a missing twin part falls back to
    the old part) to ``Project_Key`` and ``New_Project_Key``; ``resolved`` tells whether both
    exist.  Nothing is written."""
    parts = ("Sector", "Sub_Project_Name", "Project_District_Name", "Project_City_Name", "Sub_Project_Type", "Grade")
    twin = rows
    for p in parts:
        if f"{prefix}{p}" in rows.columns:
            twin = twin.withColumn(f"_twin_{p}", F.coalesce(F.col(f"{prefix}{p}"), F.col(p)))
        else:
            twin = twin.withColumn(f"_twin_{p}", F.col(p))
    members = known_members(dim)
    old = dimensions.attach_keys(twin, natural_key_columns(), members, NK)
    new_parts = natural_key_columns(*[f"_twin_{p}" for p in parts])
    renamed = old.withColumnRenamed("Project_Key", "_old_key")
    new = dimensions.attach_keys(renamed, new_parts, members, NK)
    out = new.withColumnRenamed("Project_Key", "New_Project_Key").withColumnRenamed("_old_key", "Project_Key")
    out = out.drop(*[f"_twin_{p}" for p in parts])
    return out.withColumn("resolved", F.col("Project_Key").isNotNull() & F.col("New_Project_Key").isNotNull())
