"""Cell-level jobs: one builder applied to one column of a submission table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as fx
from ..operators import cleaning
from ..plans.specs import PATCHABLE_MEASURES, SECTOR_MEASURES
from ..sources.file_names import file_sector
from ..sources.tables import read_table


def _one_column(spark, base_dir, table, column, builder, out="value", cast=None) -> DataFrame:
    df = read_table(spark, base_dir, table, columns=["_file", "_row", column])
    value = builder(F.col(column))
    if cast:
        value = value.cast(cast)
    return df.select("_file", "_row", F.col(column).alias("raw"), value.alias(out))


def squish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project names with white space collapsed."""
    return _one_column(spark, base_dir, "sector_rows", "Project_Name", fx.squish, "squished")


def title_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project names title-cased the way the loaders store text."""
    return _one_column(spark, base_dir, "sector_rows", "Project_Name", fx.title_case, "titled")


def match_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """City cells as match keys."""
    return _one_column(spark, base_dir, "sector_rows", "Project_City_Name", fx.match_key, "key")


def ascii_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """District names without diacritics."""
    return _one_column(spark, base_dir, "sector_rows", "Project_District_Name", fx.ascii_fold, "folded")


def null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """NLA cells with spreadsheet placeholders read as null."""
    return _one_column(spark, base_dir, "sector_rows", "NLA", fx.null_tokens)


def parse_double(spark: SparkSession, base_dir: str) -> DataFrame:
    """Primary prices read as numbers."""
    return _one_column(spark, base_dir, "sector_rows", "Primary_Price", fx.parse_double)


def parse_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch years read as whole numbers."""
    return _one_column(spark, base_dir, "sector_rows", "Launch_Year", fx.parse_int)


def strip_decimal_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launched-unit counts rendered without a trailing ``.0``."""
    return _one_column(spark, base_dir, "sector_rows", "Total_Launched_Units", fx.strip_decimal_zero)


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-investment registration dates read from ISO text."""
    return _one_column(spark, base_dir, "fdi_rows", "Registered_Date", fx.parse_iso_date)


def period_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and quarter of each row's period key."""
    df = read_table(spark, base_dir, "sector_rows", columns=["_file", "_row", "Date_Key"])
    d = fx.date_key_date(F.col("Date_Key"))
    return df.select("_file", "_row", F.col("Date_Key").alias("raw"), fx.date_key(F.col("Date_Key")).alias("date_key"),
                     F.year(d).alias("year"), fx.quarter_label(d).alias("quarter"))


def audit_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored NLA values in their audit form."""
    df = read_table(spark, base_dir, "sector_facts", columns=["Surrogate_ID", "NLA"])
    return df.select("Surrogate_ID", F.col("NLA").alias("value"), fx.audit_number(F.col("NLA")).alias("audit"))


def drop_blank_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission rows with at least one non-null data cell."""
    return cleaning.drop_blank_rows(read_table(spark, base_dir, "sector_rows"))


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission rows under white-space-free header names, headerless columns dropped."""
    return cleaning.normalize_headers(read_table(spark, base_dir, "sector_rows"))


def clean_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell through the load cleaning profile."""
    return cleaning.clean_cells(read_table(spark, base_dir, "sector_rows"))


def clean_patch_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every patch cell through the patch cleaning profile."""
    df = read_table(spark, base_dir, "fact_patches")
    return cleaning.clean_cells(df, zero_is_null=False, comma_free=PATCHABLE_MEASURES)


def fill_from_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing project names taken from the sub-project name."""
    df = read_table(spark, base_dir, "sector_rows", columns=["_file", "_row", "Project_Name", "Sub_Project_Name"])
    return cleaning.fill_from_column(df, "Project_Name", "Sub_Project_Name").select("_file", "_row", "Project_Name")


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default developer and grade labels, by the file's sector."""
    df = cleaning.clean_cells(read_table(spark, base_dir, "sector_rows", columns=["_file", "_row", "Developer", "Grade"]))
    df = df.withColumn("Sector", file_sector(F.col("_file")))
    return cleaning.fill_defaults(df).select("_file", "_row", "Sector", "Developer", "Grade")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned submission cells cast to the stored types."""
    cleaned = cleaning.clean_cells(read_table(spark, base_dir, "sector_rows"))
    return cleaning.conform_schema(cleaned, SECTOR_MEASURES, int_columns=("Launch_Year", "Project_Phase", "Branded_Flag"),
                                   double_columns=("Latitude", "Longtitude"))


def project_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latitude and longitude of each submission row as checked doubles."""
    cleaned = cleaning.clean_cells(read_table(spark, base_dir, "sector_rows", columns=["_file", "_row", "Latitude", "Longtitude"]))
    return cleaning.project_coordinates(cleaned)


def rename_legacy_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-mix rows under current header names (older layouts renamed)."""
    df = read_table(spark, base_dir, "mix_rows")
    return cleaning.rename_legacy_columns(df, cleaning.PRODUCT_MIX_LEGACY_RENAMES)


# Reference SQL (DuckDB, tables registered as views under their names) for the jobs above
# whose result SQL states directly; the tests compare each job with its statement.

# Audit form of stored NLA: null counts 0, then truncated toward zero.
AUDIT_NUMBER_SQL = """
SELECT Surrogate_ID, NLA AS value, CAST(coalesce(trunc(NLA), 0) AS BIGINT) AS audit FROM sector_facts
"""

# Missing project names filled from the sub-project name of the same row.
FILL_FROM_COLUMN_SQL = """
SELECT _file, _row, coalesce(Project_Name, Sub_Project_Name) AS Project_Name FROM sector_rows
"""

# Rows with at least one non-null data cell.
DROP_BLANK_ROWS_SQL = """
SELECT * FROM sector_rows
WHERE coalesce(Sector, Date_Key, Form, Project_Name, Sub_Project_Name, Project_City_Name, Project_District_Name,
               Project_Status, Project_Phase, Sub_Project_Type, Grade, Developer, Constructor, Operator,
               Construction_Status, Launch_Year, Latitude, Longtitude, Brand, Branded_Flag, NLA, GFA, Leased_Area,
               Vacant_Area, Avg_Gross_Rent, New_Supply, Leased_Area_End_Of_Q, Total_Supply, Leased_Rooms, Occupancy,
               Leased_Units, Avg_Rent, Total_Launched_Units, Total_Sold_Units, Available_Units, Quarterly_Sales,
               Primary_Price, Remark) IS NOT NULL
"""
