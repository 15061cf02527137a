"""Main-sector submissions: conform, check and gate a whole batch of files as one plan.

``MainSectorBatch`` builds the shared intermediate frames once (lazily) so that the gate,
the reports, the keys and the control totals all reuse the same conformed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import date_key, match_key
from ..operators import cleaning, quality
from ..operators.dictionaries import Dictionary, strict_lookups
from ..session import staged
from ..sources.file_names import file_date_key, file_sector, stem
from .specs import (GRADED_SECTORS, LENGTH_LIMITS, MAIN_SECTORS, SECTOR_COLUMNS, SECTOR_FOLDED,
                    SECTOR_MEASURES, TYPED_SECTORS, sector_template)

STRICT_CHECKS = (("Project_City_Name", "City"), ("Project_District_Name", "District"), ("Project_Status", "Status"))

# Raw cells within which multi-period files are checked for duplicates.
RAW_SCOPE = ("Date_Key", "Project_City_Name", "Project_District_Name")

CONFORMED_COLUMNS = (
    "_file", "_row", "Sector", "Date_Key", "Project_Name", "Sub_Project_Name", "Project_City_Name",
    "Project_District_Name", "Project_Status", "Sub_Project_Type", "Grade", "Developer", *SECTOR_MEASURES,
)


def sector_data_columns(rows: DataFrame) -> list[str]:
    return [c for c in SECTOR_COLUMNS if c in rows.columns]


def submitted_cells(rows: DataFrame, measured: bool = True) -> DataFrame:
    """The raw cells of all rows that are not blank, with the ``File_Name``.

    ``_raw_*`` are the cells that checks of raw text need beside the cleaned ones.  Without ``measured`` the measures are left out.
    """
    data = sector_data_columns(rows)
    # Blank rows are judged on every data cell; afterwards only the columns the conformed
    # rows, the checks and the member report use are carried.  Sector and period are set later, whatever their cells hold.
    unused = ("Sector", "Date_Key") if measured else ("Sector", "Date_Key", *SECTOR_MEASURES)
    needed = [c for c in data if c in (*CONFORMED_COLUMNS, "Launch_Year") and c not in unused]
    return cleaning.drop_blank_rows(rows, columns=data).select(
        "_file", "_row", *needed, *[F.col(c).alias(f"_raw_{c}") for c in ("Form", *RAW_SCOPE)], stem("_file").alias("File_Name"))


def cleaned(df: DataFrame, columns: list[str]) -> DataFrame:
    # Title case cannot change how a measure parses (exponent letters are read in either
    # case and every other letter makes the cell unparsable), so measures skip that step.
    x = cleaning.clean_cells(df, columns=columns, untitled=SECTOR_MEASURES)
    return cleaning.fold_columns(x, [c for c in columns if c in SECTOR_FOLDED])


def with_strict_lookups(submitted: DataFrame, dictionary: Dictionary, stored: bool = False) -> DataFrame:
    """City, district and status cleaned and looked up (with match flags); all other cells are still raw.  This is all that
    decides, beside duplicates and periods, whether a file is accepted.  Of ``stored`` rows, each different cell is looked up once."""
    out = submitted
    for check in STRICT_CHECKS:
        out = each_value(out, check[:1], lambda x: strict_lookups(dictionary, cleaned(x, [check[0]]), [check]), stored)
    return out


def each_value(df: DataFrame, columns: Iterable[str], work: Callable[[DataFrame], DataFrame], stored: bool) -> DataFrame:
    return cleaning.per_value(df, columns, work) if stored else work(df)


def row_period(history: bool) -> Column:
    """The period from the file name or, for multi-period files, from the row's own cell."""
    return date_key(F.col("_raw_Date_Key")) if history else file_date_key(F.col("_file"))


def with_grade(x: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``Grade`` cleaned, its default filled and, in graded sectors, looked up leniently."""
    x = dictionary.lookup(cleaning.fill_grade(cleaned(x, ["Grade"])), "Grade", "Grade", out="_grade_map")
    graded = F.col("Sector").isin(*GRADED_SECTORS)
    return x.withColumn("Grade", F.when(graded, F.col("_grade_map")).otherwise(F.col("Grade"))).drop("_grade_map")


def with_type(x: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``Sub_Project_Type`` cleaned and, in typed sectors, looked up leniently among the sector's types."""
    x = dictionary.lookup(cleaned(x, ["Sub_Project_Type"]), "Sub_Project_Type", "Type", out="_type_map", row_scope=F.col("Sector"))
    typed = F.col("Sector").isin(*TYPED_SECTORS)
    return x.withColumn("Sub_Project_Type", F.when(typed, F.col("_type_map")).otherwise(F.col("Sub_Project_Type"))).drop("_type_map")


def identified(checked: DataFrame, dictionary: Dictionary, history: bool = False, stored: bool = False) -> DataFrame:
    """Rows ``with_strict_lookups`` with all that tells their project and period: sector, sub-project, type and grade.  The project
    name is filled; it and the other descriptive cells are still raw."""
    x = checked.drop(*[f"_raw_{c}" for c, _ in STRICT_CHECKS])
    x = cleaned(cleaning.fill_from_column(x, "Project_Name", "Sub_Project_Name"), ["Sub_Project_Name"])
    facts = {"Sector": file_sector(F.col("_file")), "Date_Key": row_period(history)}
    x = x.withColumns({name: fact for name, fact in facts.items() if name not in x.columns})
    x = each_value(x, ["Sector", "Grade"], lambda v: with_grade(v, dictionary), stored)
    return each_value(x, ["Sector", "Sub_Project_Type"], lambda v: with_type(v, dictionary), stored)


def described(identified_rows: DataFrame) -> DataFrame:
    """The descriptive cells and measures of ``identified`` rows cleaned and folded, and the developer's default filled."""
    cells = [c for c in ("Project_Name", "Developer", "Launch_Year", *SECTOR_MEASURES) if c in identified_rows.columns]
    return cleaning.fill_developer(cleaned(identified_rows, cells))


def completed(checked: DataFrame, dictionary: Dictionary, history: bool = False) -> DataFrame:
    """The other cells of rows ``with_strict_lookups``: project name filled, cells cleaned and folded, sector and period set,
    defaults filled, lenient lookups of grade and type."""
    return described(identified(checked, dictionary, history))


def parsed_measures(identified_rows: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Raw ``measures`` cleaned and read as doubles."""
    return cleaning.parse_doubles(cleaning.clean_cells(identified_rows, measures, untitled=measures), measures)


def conform(looked: DataFrame, extra=()) -> DataFrame:
    """The conformed rows: stored columns, measures as doubles (plus ``extra`` columns kept)."""
    return cleaning.parse_doubles(looked.select(*CONFORMED_COLUMNS, *extra), SECTOR_MEASURES)


class MainSectorBatch:
    """One batch of main-sector submission rows with its dictionary.

    ``history=True`` reads each row's period from its own ``Date_Key`` cell and checks
    duplicates per period, city and district (multi-period files).  ``reused=True`` stores the
    raw cells and the verdict on each file once, for jobs that read them several times.
    ``measured=False`` leaves out the measures, for jobs that only need to know the projects.

    Files are judged by a few cells of each row, so the others are cleaned only in rows that a job goes on with.
    """

    def __init__(self, rows: DataFrame, entries: DataFrame, history: bool = False, reused: bool = False,
                 measured: bool = True):
        self.rows = rows
        self.dictionary = Dictionary(entries)
        self.history = history
        self.reused = reused
        self.measured = measured

    @cached_property
    def non_blank_raw(self) -> DataFrame:
        return cleaning.drop_blank_rows(self.rows, columns=sector_data_columns(self.rows))

    @cached_property
    def checked(self) -> DataFrame:
        cells = submitted_cells(self.rows, self.measured)
        return with_strict_lookups(staged(cells, "submission-rows") if self.reused else cells, self.dictionary, self.reused)

    def completed(self, checked: DataFrame) -> DataFrame:
        return completed(checked, self.dictionary, self.history)

    @cached_property
    def looked(self) -> DataFrame:
        return self.completed(self.checked)

    @cached_property
    def conformed(self) -> DataFrame:
        return conform(self.looked)

    # -- checks -----------------------------------------------------------------------------
    @property
    def duplicate_scope(self) -> tuple[str, ...]:
        return RAW_SCOPE if self.history else ()

    def raw_keys(self) -> DataFrame:
        """Raw cells that tell duplicates, from the stored rows if there are any."""
        if not self.reused:
            return self.non_blank_raw
        return self.checked.select("_file", "_row", "Sub_Project_Name", *[F.col(f"_raw_{c}").alias(c) for c in RAW_SCOPE])

    def duplicates(self) -> DataFrame:
        return quality.find_duplicates(self.raw_keys(), "Sub_Project_Name", scope=self.duplicate_scope)

    def scoped_duplicates(self) -> DataFrame:
        return quality.find_duplicates(self.raw_keys(), "Sub_Project_Name", scope=RAW_SCOPE)

    def missing(self) -> DataFrame:
        return quality.missing_values(self.checked, STRICT_CHECKS)

    def invalid_periods(self) -> DataFrame:
        """Multi-period files: rows whose own period is null or not a date."""
        return self.checked.filter(row_period(self.history).isNull()).select("File_Name", "_row")

    def lengths(self) -> DataFrame:
        return quality.check_lengths(self.rows, sector_data_columns(self.rows), LENGTH_LIMITS)

    def template_mismatches(self) -> DataFrame:
        templates = {s: sector_template(s) for s in MAIN_SECTORS}
        return quality.check_template(self.rows, sector_data_columns(self.rows), templates, file_sector(F.col("_file")))

    def files(self) -> DataFrame:
        return self.rows.select(stem("_file").alias("File_Name")).distinct()

    def gate(self, duplicates: DataFrame | None = None, missing: DataFrame | None = None) -> DataFrame:
        """Status of each file.  Reports that are already stored are read instead of made again."""
        dups = (duplicates or self.duplicates()).select(stem("_file").alias("File_Name"))
        violations = {"n_duplicates": dups, "n_missing": missing or self.missing()}
        if self.history:
            violations["n_invalid_periods"] = self.invalid_periods()
        return quality.gate(self.files(), violations)

    def accepted_files(self) -> DataFrame:
        # The verdict needs no list of the single duplicates, only the keys that have some.
        files = self.gate(duplicates=quality.repeated_keys(self.raw_keys(), ["_file", *self.duplicate_scope, "Sub_Project_Name"]))
        return (staged(files, "submission-files") if self.reused else files).filter("status = 'accepted'").select("File_Name")

    def accepted_checked(self) -> DataFrame:
        """Checked rows of accepted files, with what the file's name tells of them."""
        name = F.col("File_Name")
        facts = {"Sector": file_sector(name)} | ({} if self.history else {"Date_Key": file_date_key(name)})
        return self.checked.join(self.accepted_files().withColumns(facts), "File_Name")

    def accepted_looked(self) -> DataFrame:
        return self.completed(self.accepted_checked())

    def accepted_projects(self) -> DataFrame:
        """Rows of accepted files as far as needed to know their projects; ``described`` cleans the other cells."""
        return identified(self.accepted_checked(), self.dictionary, self.history, stored=self.reused)

    def accepted_conformed(self) -> DataFrame:
        return conform(self.accepted_looked())


def natural_key_columns(sector: str = "Sector", sub: str = "Sub_Project_Name", district: str = "Project_District_Name",
                        city: str = "Project_City_Name", type_col: str = "Sub_Project_Type", grade_col: str = "Grade"):
    """Match keys of a main-sector natural key: sector, sub-project, district, city and the type
    (RETAIL, VLTH) or grade (other sectors)."""
    from .specs import TYPE_KEYED_SECTORS
    s = F.col(sector)
    tog = F.when(F.upper(s).isin(*TYPE_KEYED_SECTORS), F.col(type_col)).otherwise(F.col(grade_col))
    return [match_key(s).alias("_nk_sector"), match_key(F.col(sub)).alias("_nk_sub"),
            match_key(F.col(district)).alias("_nk_district"), match_key(F.col(city)).alias("_nk_city"),
            match_key(tog).alias("_nk_tog")]


NK = ("_nk_sector", "_nk_sub", "_nk_district", "_nk_city", "_nk_tog")

