"""Main-sector conforming, checking and control-total jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, cleaning, quality
from ..operators.versions import latest_version, valid_periods
from ..plans.main_sector import STRICT_CHECKS, MainSectorBatch, natural_key_columns
from ..sources.file_names import file_date_key, file_place, file_sector, stem
from ..sources.sinks import Warehouse
from ..sources.tables import read_table
from .common import RUN_TS, new_run


def batch(spark: SparkSession, base_dir: str, history: bool = False, reused: bool = False,
          measured: bool = True) -> MainSectorBatch:
    """The submission batch of ``base_dir``.  With ``reused`` its checked rows are stored
    once: jobs that read them twice, once for the gate and once for their output, would
    otherwise check every row twice.  Without ``measured`` they lack the measures."""
    return MainSectorBatch(read_table(spark, base_dir, "sector_rows"), read_table(spark, base_dir, "dictionary_entries"),
                           history=history, reused=reused, measured=measured)


def conform_main_sector_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submission rows cleaned, folded and mapped to the values the warehouse stores."""
    return batch(spark, base_dir).conformed


def dictionary_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, district and status replaced by their cleaned forms, with a violation count."""
    b = batch(spark, base_dir)
    n = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c, _ in STRICT_CHECKS)
    return b.looked.select("_file", "_row", *[c for c, _ in STRICT_CHECKS], n.cast("int").alias("n_violations"))


def dictionary_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade and type mapped leniently (unmatched -> null, no report)."""
    return batch(spark, base_dir).looked.select("_file", "_row", "Sector", "Grade", "Sub_Project_Type")


def find_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated sub-project names within a file, except their last occurrence."""
    return batch(spark, base_dir).duplicates()


def find_scoped_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated sub-project names within a file, period, city and district."""
    return batch(spark, base_dir).scoped_duplicates()


def ordered_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The duplicate report in its mailing projection and order."""
    b = batch(spark, base_dir)
    dups = b.duplicates().select("_file", "_row")
    full = b.non_blank_raw.join(dups, ["_file", "_row"], "left_semi")
    return (full.select(stem("_file").alias("File_Name"), "_row", "Sub_Project_Name", "Project_City_Name",
                        "Project_District_Name", "Date_Key")
            .orderBy("File_Name", "Sub_Project_Name", "_row"))


def check_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose longest raw value exceeds the declared limit, per file."""
    return batch(spark, base_dir).lengths()


def check_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header positions that differ from the sector template, per file."""
    return batch(spark, base_dir).template_mismatches()


def missing_dictionary_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values without a dictionary entry, per file and dictionary."""
    return batch(spark, base_dir).missing()


def propose_dictionary_entries(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Identity mappings proposed for the missing values, appended to the review table."""
    missing = batch(spark, base_dir).missing()
    proposed = quality.propose_entries(missing, file_sector(F.col("File_Name")), file_date_key(F.col("File_Name")))
    return new_run(spark, "proposals", warehouse).publish("proposed_dictionary_entries", proposed)


def gate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file accept/reject decision from duplicates and missing dictionary values."""
    return batch(spark, base_dir).gate()


def enforce_date_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file period check against the file name."""
    b = batch(spark, base_dir)
    return cleaning.enforce_date_key(b.non_blank_raw, file_date_key(F.col("_file")))


def add_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission row stamped with its file stem, file time and load time."""
    rows = read_table(spark, base_dir, "sector_rows", columns=["_file", "_row"])
    manifest = read_table(spark, base_dir, "submission_files", columns=["name", "modified_at"])
    return cleaning.add_lineage(rows, manifest, RUN_TS).select("_file", "_row", "File_Name", "File_Date", "Import_Date")


def source_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of each submitted file."""
    conformed = batch(spark, base_dir).conformed.withColumn("File_Name", stem("_file"))
    return audit.control_totals(conformed)


def stored_facts_of_submitted(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = read_table(spark, base_dir, "sector_facts")
    stems = read_table(spark, base_dir, "sector_rows", columns=["_file"]).select(stem("_file").alias("File_Name")).distinct()
    return valid_periods(latest_version(facts).join(stems, "File_Name", "left_semi"))


def stored_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of the current stored version of the submitted files."""
    return audit.control_totals(stored_facts_of_submitted(spark, base_dir))


def _stored_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sector_facts", columns=["File_Name"]).distinct()


def reconcile_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals that differ between a submitted file and its stored version."""
    files = _stored_files(spark, base_dir)
    src = source_totals(spark, base_dir).join(files, "File_Name", "left_semi")
    return audit.reconcile_cells(src, stored_totals(spark, base_dir))


def reconcile_loads(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per-file statement of whether stored totals agree with the file's own.  The differing
    totals go to table ``load_differences``, the files' totals to the audit log."""
    run = new_run(spark, "reconciliation", warehouse)
    stored_files = _stored_files(spark, base_dir)
    src = run.publish("source_totals", source_totals(spark, base_dir).join(stored_files, "File_Name", "left_semi"))
    run.log(src, "submissions")
    sto = stored_totals(spark, base_dir)
    diffs = run.publish("load_differences", audit.reconcile_cells(src, sto))
    submitted = (read_table(spark, base_dir, "sector_rows", columns=["_file"])
                 .select(stem("_file").alias("File_Name")).distinct())
    with_version = submitted.join(stored_files, "File_Name", "left_semi")
    return audit.reconcile_loads(src, sto, diffs, with_version)


def file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide audit row per submitted file."""
    looked = batch(spark, base_dir).looked.filter(F.col("_raw_Form").isNotNull())
    from ..plans.main_sector import conform
    conformed = conform(looked).withColumn("File_Name", stem("_file"))
    return audit.file_summary(conformed, file_place(F.col("_file")))


def dictionary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of submitted values each strict dictionary maps."""
    return audit.dictionary_coverage(batch(spark, base_dir).looked, STRICT_CHECKS)


def approx_distinct_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct projects per sector and period."""
    conformed = batch(spark, base_dir).conformed
    return audit.approx_distinct(conformed, ["Sector", "Date_Key"], natural_key_columns())


# Reference SQL (DuckDB, tables registered as views under their names) stating what some of
# the jobs above return; the tests compare each job with its statement.

_RAW_DATA_COLUMNS = ("Sector, Date_Key, Form, Project_Name, Sub_Project_Name, Project_City_Name, Project_District_Name, "
                     "Project_Status, Project_Phase, Sub_Project_Type, Grade, Developer, Constructor, Operator, "
                     "Construction_Status, Launch_Year, Latitude, Longtitude, Brand, Branded_Flag, NLA, GFA, Leased_Area, "
                     "Vacant_Area, Avg_Gross_Rent, New_Supply, Leased_Area_End_Of_Q, Total_Supply, Leased_Rooms, Occupancy, "
                     "Leased_Units, Avg_Rent, Total_Launched_Units, Total_Sold_Units, Available_Units, Quarterly_Sales, "
                     "Primary_Price, Remark")

# Repeated raw sub-project names within a file, every occurrence but the last; blank rows ignored.
FIND_DUPLICATES_SQL = """
WITH r AS (SELECT _file, _row, Sub_Project_Name FROM sector_rows WHERE coalesce(""" + _RAW_DATA_COLUMNS + """) IS NOT NULL)
SELECT _file, _row, Sub_Project_Name FROM (
  SELECT *, count(*) OVER (PARTITION BY _file, Sub_Project_Name) AS n,
            max(_row) OVER (PARTITION BY _file, Sub_Project_Name) AS last_row FROM r)
WHERE n > 1 AND _row < last_row
"""

# The same within a file, raw period, city and district.
FIND_SCOPED_DUPLICATES_SQL = """
WITH r AS (SELECT _file, _row, Date_Key, Project_City_Name, Project_District_Name, Sub_Project_Name FROM sector_rows
           WHERE coalesce(""" + _RAW_DATA_COLUMNS + """) IS NOT NULL)
SELECT _file, _row, Date_Key, Project_City_Name, Project_District_Name, Sub_Project_Name FROM (
  SELECT *, count(*) OVER w AS n, max(_row) OVER w AS last_row FROM r
  WINDOW w AS (PARTITION BY _file, Date_Key, Project_City_Name, Project_District_Name, Sub_Project_Name))
WHERE n > 1 AND _row < last_row
"""

# Every submission row stamped with its stem, the latest modification time of its file name and the run time.
ADD_LINEAGE_SQL = """
SELECT r._file, r._row, split_part(r._file, '.', 1) AS File_Name, m.File_Date,
       TIMESTAMP '2023-10-02 09:00:00' AS Import_Date
FROM sector_rows r
LEFT JOIN (SELECT name, max(modified_at) AS File_Date FROM submission_files GROUP BY name) m ON r._file = m.name
"""


def _truncated(measure: str, sectors: str) -> str:
    return (f"CASE WHEN Sector IN ({sectors}) THEN CAST(trunc(coalesce(sum(CAST({measure} AS DECIMAL(38,8))), 0)) AS BIGINT) "
            f"END AS {measure}")


# Control totals of the current stored version of every submitted file, valid periods only.
STORED_TOTALS_SQL = """
WITH cur AS (SELECT f.* FROM sector_facts f
             JOIN (SELECT File_Name, max(Import_Date) AS newest FROM sector_facts GROUP BY File_Name) n
               ON f.File_Name = n.File_Name AND f.Import_Date = n.newest),
v AS (SELECT * FROM cur
      WHERE File_Name IN (SELECT DISTINCT split_part(_file, '.', 1) FROM sector_rows)
        AND try_strptime(CAST(Date_Key AS VARCHAR), '%Y%m%d') IS NOT NULL)
SELECT File_Name, Sector, Project_City_Name, Date_Key, count(*) AS Num_Record,
""" + ",\n".join([
    _truncated("NLA", "'RETAIL', 'OFFICE'"),
    _truncated("Leased_Area", "'RETAIL'"),
    _truncated("New_Supply", "'RETAIL', 'OFFICE', 'HOTEL', 'SERVICED_APARTMENT'"),
    _truncated("Leased_Area_End_Of_Q", "'OFFICE'"),
    _truncated("Total_Supply", "'HOTEL', 'SERVICED_APARTMENT'"),
    _truncated("Leased_Rooms", "'HOTEL'"),
    _truncated("Leased_Units", "'SERVICED_APARTMENT'"),
    _truncated("Total_Launched_Units", "'APARTMENT', 'VLTH'"),
    _truncated("Total_Sold_Units", "'APARTMENT', 'VLTH'"),
    _truncated("Available_Units", "'APARTMENT', 'VLTH'"),
    _truncated("Quarterly_Sales", "'APARTMENT', 'VLTH'"),
]) + """
FROM v GROUP BY File_Name, Sector, Project_City_Name, Date_Key
"""
