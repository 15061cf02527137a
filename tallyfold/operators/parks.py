"""Summaries of industrial parks, their tenants and foreign investment, and the check of their loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ascii_fold, date_key_date, parse_double, parse_int32, quarter_label
from ..sources.file_names import stem
from . import cleaning
from .audit import period_columns
from .dictionaries import Dictionary
from .versions import latest_version, valid_periods


def park_summary(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Number of parks and leased land per registered city and quarter; a park that several files report
    in one quarter counts once, as loaded last."""
    current = valid_periods(latest_version(facts))
    parks = (current.groupBy("Project_Key", *period_columns())
             .agg(F.max_by(F.struct("LAND_Leased_Land_Area"), F.struct("Import_Date", "Surrogate_ID")).alias("_r")))
    return (parks.join(dim.select("Project_Key", "City"), "Project_Key").groupBy("City", "Year", "Quarter")
            .agg(F.count(F.lit(1)).alias("Num_Record"), F.sum("_r.LAND_Leased_Land_Area").alias("Leased_Land")))


def nationality_mix(tenants: DataFrame) -> DataFrame:
    """Leased area per tenant nationality, park and quarter, and its share of the park's total."""
    park_quarter = ["Sub_Project_Name", "District", "City", "Year", "Quarter"]
    current = valid_periods(latest_version(tenants)).select("*", *period_columns())
    areas = current.groupBy(*park_quarter, "Nationality").agg(
        F.count(F.lit(1)).alias("Num_Record"), F.sum("Acquired_Area").alias("Leased_Area"))
    total = F.sum("Leased_Area").over(Window.partitionBy(*park_quarter))
    return (areas.withColumn("_total", total)
            .withColumn("share", F.when(F.col("_total") != 0, F.col("Leased_Area") / F.col("_total"))).drop("_total"))


def investment_flows(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Submitted investment records and capital per quarter, city, investor nationality and industry, under
    the dictionary's names (null where it has none).  Rows read twice count once."""
    text = ["City", "Investor_Nationality", "Industry_Lv1"]
    capital = ["Registered_FDI", "Additional_FDI"]
    period = date_key_date(F.col("Date_Key"))
    records = (cleaning.drop_blank_rows(rows.distinct())
               .select(F.year(period).alias("Year"), quarter_label(period).alias("Quarter"), *text, *capital))
    x = cleaning.clean_cells(records, columns=text + capital).withColumn("City", ascii_fold(F.col("City")))
    dictionary = Dictionary(entries)
    x = dictionary.lookup(x, "City", "City")
    x = dictionary.lookup(x, "Investor_Nationality", "Nationality", last_wins=True, fold_raw=True)
    x = dictionary.lookup(x, "Industry_Lv1", "Industry_Lv1", last_wins=True, fold_raw=True)
    return x.groupBy("Year", "Quarter", *text).agg(
        F.count(F.lit(1)).alias("Num_Record"), *[F.sum(parse_double(F.col(c))).alias(c) for c in capital])


COUNT_KEYS = ["File_Name", "City", "Date_Key"]


def submitted_counts(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Submitted rows that name a park, per file, mapped city and period; rows read twice count twice."""
    x = rows.select(stem("_file").alias("File_Name"), "City", parse_int32(F.col("Date_Key")).alias("Date_Key"),
                    "Sub_Project_Name")
    x = cleaning.clean_cells(x, columns=["City", "Sub_Project_Name"]).filter("Sub_Project_Name IS NOT NULL")
    x = Dictionary(entries).lookup(x.withColumn("City", ascii_fold(F.col("City"))), "City", "City")
    return x.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("Num_Record"))


def reconcile_counts(submitted: DataFrame, rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``submitted`` counts beside those of the current stored version, for files that both ``rows`` and
    ``facts`` hold; a group on one side only counts 0 on the other."""
    stored = valid_periods(latest_version(facts)).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("Num_Record"))
    none = F.lit(0).cast("long")
    sides = (submitted.select(*COUNT_KEYS, F.col("Num_Record").alias("_source"), none.alias("_stored"))
             .unionByName(stored.select(*COUNT_KEYS, none.alias("_source"), F.col("Num_Record").alias("_stored"))))
    in_both = rows.select(stem("_file").alias("File_Name")).distinct().join(
        facts.select("File_Name").distinct(), "File_Name", "left_semi")
    counts = sides.join(in_both, "File_Name", "left_semi").groupBy(*COUNT_KEYS).agg(
        F.sum("_source").alias("source_records"), F.sum("_stored").alias("stored_records"))
    return counts.withColumn("status", F.when(F.col("source_records") == F.col("stored_records"), "match").otherwise("differs"))
