"""Loaders of the other submission datasets: industrial parks, tenants, product mix, foreign
investment and keyless sheets, each driven by its ``DatasetSpec``.

The steps are the same as for main sectors: clean, fold, default, look up, check, gate each
file alone, then type the accepted rows, stamp lineage and append them.  Every load leaves in
the warehouse its rows, ``<dataset>_files`` (violations and status of each file), the missing
dictionary values and its control counts.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import date_key, match_key, null_tokens, parse_int32, parse_iso_date, squish
from ..operators import audit, cleaning, dimensions, quality
from ..operators.dictionaries import Dictionary, strict_lookups
from ..session import staged
from ..sources.file_names import expand_sector, file_date_key, file_sector, first_token, stem
from ..sources.sinks import LoadRun
from .main_sector import NK
from .specs import COMMENTARY, FDI, MACRO, PARK, PRODUCT_MIX, TENANT, DatasetSpec, Lookup


def repeated_keys(rows: DataFrame, key: str, scope) -> DataFrame:
    """Values of raw ``key`` that more than one row of a file and ``scope`` has (nulls equal), with
    their number of rows.  Rows read twice count as repeats."""
    return (rows.groupBy("_file", *scope, key).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")
            .withColumn("File_Name", stem("_file")).drop("_file"))


class DatasetBatch:
    """One batch of submission rows of a dataset, with its dictionary."""

    def __init__(self, spec: DatasetSpec, rows: DataFrame, entries: DataFrame, fill_project_name: bool = False,
                 drop_blank: bool = True):
        self.spec = spec
        self.rows = rows
        self.dictionary = Dictionary(entries)
        self.fill_project_name = fill_project_name
        self.drop_blank = drop_blank

    @cached_property
    def data_columns(self) -> list[str]:
        return cleaning.data_columns(self.rows)

    @cached_property
    def lookups(self) -> list[Lookup]:
        """The dataset's lookups, without those in domains that the dictionary does not keep."""
        if not any(lk.if_kept for lk in self.spec.lookups):
            return list(self.spec.lookups)
        kept = {r.domain for r in self.dictionary.entries.select("domain").distinct().collect()}
        return [lk for lk in self.spec.lookups if not lk.if_kept or lk.domain in kept]

    @cached_property
    def non_blank(self) -> DataFrame:
        return cleaning.drop_blank_rows(self.rows, self.data_columns) if self.drop_blank else self.rows

    @cached_property
    def looked(self) -> DataFrame:
        """Cleaned, folded and mapped rows, stored once for the checks and the load."""
        x = self.non_blank.withColumn("_raw_Date_Key", F.col("Date_Key"))
        if self.fill_project_name:
            x = cleaning.fill_from_column(x, "Project_Name", "Sub_Project_Name")
        x = cleaning.clean_cells(x, columns=[c for c in self.data_columns if c not in self.spec.links],
                                 untitled=self.spec.double_columns)
        x = x.withColumns({c: null_tokens(squish(F.col(c))) for c in self.spec.links})
        x = cleaning.fold_columns(x, self.spec.folded)
        for col, value in self.spec.defaults.items():
            x = x.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
        x = x.withColumn("File_Name", stem("_file"))
        for lk in self.lookups:
            x = self._lookup(x, lk)
        return staged(x, f"{self.spec.name}-rows")

    def _lookup(self, x: DataFrame, lk: Lookup) -> DataFrame:
        flag = f"{lk.column}__ok" if lk.strict else None
        key = f"{lk.column}__key" if lk.strict else None
        return self.dictionary.lookup(x, lk.column, lk.domain, scope=lk.scope, last_wins=lk.last_wins,
                                      fold_raw=lk.fold_raw, matched_flag=flag, key_col=key)

    def missing(self) -> DataFrame:
        return quality.missing_values(self.looked, [(lk.column, lk.domain) for lk in self.lookups if lk.strict])

    def gate(self, missing: DataFrame, extra: dict[str, DataFrame] | None = None) -> DataFrame:
        """Per file: repeated keys (if the dataset has any), ``missing`` values and ``extra`` violations."""
        violations = {"n_missing": missing, **(extra or {})}
        if self.spec.duplicate_key:
            violations["n_repeated_keys"] = repeated_keys(self.non_blank, self.spec.duplicate_key[0],
                                                          self.spec.duplicate_scope)
        return quality.gate(self.rows.select(stem("_file").alias("File_Name")).distinct(), violations)

    def counts(self, city_col: str) -> DataFrame:
        """Control counts: non-null count column per file, cleaned city and period (the cleaned
        period cell as an integer), over the non-blank rows."""
        x = cleaning.clean_cells(self.non_blank, columns=[city_col, "Date_Key", self.spec.count_column])
        x = x.select(stem("_file").alias("File_Name"), city_col, parse_int32(F.col("Date_Key")).alias("Date_Key"),
                     self.spec.count_column)
        return audit.count_totals(x, ["File_Name", city_col, "Date_Key"], self.spec.count_column)

    def accepted(self, run: LoadRun, extra: dict[str, DataFrame] | None = None) -> DataFrame:
        """Mapped rows of accepted files; publishes the verdicts and the missing values."""
        missing = run.publish(f"{self.spec.name}_missing_values", self.missing())
        files = run.publish(f"{self.spec.name}_files", self.gate(missing, extra))
        return self.looked.join(files.filter("status = 'accepted'"), "File_Name", "left_semi")

    def append(self, run: LoadRun, accepted: DataFrame, columns, manifest: DataFrame | None = None) -> DataFrame:
        """Append accepted rows, typed and stamped, and log their counts; the rows appended."""
        period = F.coalesce(date_key(F.col("_raw_Date_Key")), file_date_key(F.col("_file")))
        x = cleaning.parse_doubles(accepted.withColumn("Date_Key", period), self.spec.double_columns)
        if manifest is None:
            x = x.withColumn("Import_Date", F.lit(run.run_ts).cast("timestamp_ntz"))
        else:
            x = cleaning.add_lineage(x, manifest.select("name", "modified_at"), run.run_ts)
        written = run.publish(self.spec.name, x.selectExpr(*columns))
        run.log(audit.count_log_rows(written, self.spec.name, self.spec.city_column, self.spec.count_column), self.spec.name)
        return written


PARK_COLUMNS = ("Project_Key", "Date_Key", "Project_Name", "Sub_Project_Name", "City", "District", "Zone", "Project_Type",
                "Project_Sub_Type", "Status", "Developer_Name", *PARK.double_columns, "File_Name", "File_Date", "Import_Date")
PARK_ATTRIBUTES = ("Project_Name", "Sub_Project_Name", "City", "District", "Zone", "Phase", "Project_Type",
                   "Project_Sub_Type", "Developer_Name")
_PARK_KEY = [f"_pk{i}" for i in range(len(PARK.natural_key))]


def park_key_parts():
    return [match_key(F.col(c)) for c in PARK.natural_key]


def new_parks(accepted: DataFrame, dim: DataFrame) -> DataFrame:
    """Parks that ``dim`` lacks, attributes from their first row, with keys above the highest one."""
    tagged = accepted.select("*", *[p.alias(n) for p, n in zip(park_key_parts(), _PARK_KEY)])
    firsts = dimensions.first_row_per_key(tagged, _PARK_KEY, PARK_ATTRIBUTES)
    known = dim.select(*[p.alias(f"_d{n}") for p, n in zip(park_key_parts(), _PARK_KEY)]).distinct()
    new = firsts.join(known, dimensions.null_safe_join_condition(_PARK_KEY, [f"_d{n}" for n in _PARK_KEY]), "left_anti")
    floor = dim.agg(F.coalesce(F.max("Project_Key"), F.lit(0))).first()[0]
    return dimensions.assign_surrogate_keys(new, ["_file", "_row"], int(floor)).select("Project_Key", *PARK_ATTRIBUTES)


def load_parks(run: LoadRun, rows: DataFrame, manifest: DataFrame, entries: DataFrame, dim: DataFrame) -> DataFrame:
    """Append accepted park rows, after registering the parks that the dimension lacks in ``park_dim``."""
    batch = DatasetBatch(PARK, rows, entries, fill_project_name=True)
    accepted = batch.accepted(run)
    members = ["Project_Key", *PARK.natural_key]
    schema = ", ".join(f"{c} {'bigint' if c == 'Project_Key' else 'string'}" for c in members)
    registered = lambda: dim.select(*members).unionByName(run.warehouse.read("park_dim", schema=schema).select(*members))
    if not run.warehouse.has_batch("park_dim", run.batch_id):
        run.publish("park_dim", new_parks(accepted, registered()))
    known = dimensions.highest_key_per_member(registered(), park_key_parts(), _PARK_KEY)
    keyed = dimensions.attach_keys(accepted, park_key_parts(), known, _PARK_KEY)
    return batch.append(run, keyed, PARK_COLUMNS, manifest)


TENANT_COLUMNS = ("Date_Key", "Project_Name", "Sub_Project_Name", "City", "District", "Project_Type", "Project_Sub_Type",
                  "Tenant_Name_VN", "Tenant_Name_ENG", "Nationality", "Slot", "Industry_Lv1", "Industry_Lv2",
                  *TENANT.double_columns, "File_Name", "CAST(File_Date AS date) AS File_Date", "Import_Date")


def load_tenants(run: LoadRun, rows: DataFrame, manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Append accepted tenant rows, which have no keys."""
    batch = DatasetBatch(TENANT, rows, entries)
    return batch.append(run, batch.accepted(run), TENANT_COLUMNS, manifest)


MIX_COLUMNS = ("Project_Key", "Sector", "Date_Key", "Sub_Project_Name", "Project_City_Name", "Project_District_Name",
               "Grade", "Product_Code", *PRODUCT_MIX.double_columns, "File_Name", "Import_Date")
MIX_STRICT = (("Project_City_Name", "City"), ("Project_District_Name", "District"))


def mix_key_parts(grade: str = "Grade"):
    s = F.col("Sector")
    return [match_key(s), match_key(F.col("Sub_Project_Name")), match_key(F.col("Project_District_Name")),
            match_key(F.col("Project_City_Name")), match_key(F.when(s == "APARTMENT", F.col(grade)))]


def keyed_mix_rows(rows: DataFrame, entries: DataFrame, dim: DataFrame) -> DataFrame:
    """Product-mix rows cleaned, folded and strictly mapped (city, district), with the sector of each
    row (``APT`` read as ``APARTMENT``; the file's sector when the cell is empty) and the highest key
    of its project (by grade only for apartments; null when unregistered)."""
    x = cleaning.clean_cells(rows.withColumn("_raw_Date_Key", F.col("Date_Key")), columns=cleaning.data_columns(rows),
                             untitled=PRODUCT_MIX.double_columns)
    x = strict_lookups(Dictionary(entries), cleaning.fold_columns(x, PRODUCT_MIX.folded), MIX_STRICT)
    x = (x.withColumn("Sector", F.coalesce(expand_sector(F.col("Sector")), file_sector(F.col("_file"))))
         .withColumn("File_Name", stem("_file")))
    members = dimensions.highest_key_per_member(dim, mix_key_parts("Project_Grade"), NK)
    return dimensions.attach_keys(x, mix_key_parts(), members, NK)


class MixBatch(DatasetBatch):
    """Product-mix rows, each with the key of its existing project."""

    def __init__(self, rows: DataFrame, entries: DataFrame, dim: DataFrame):
        super().__init__(PRODUCT_MIX, rows, entries, drop_blank=False)
        self.dim = dim

    @cached_property
    def looked(self) -> DataFrame:
        keyed = keyed_mix_rows(self.rows, self.dictionary.entries, self.dim)
        return staged(self.dictionary.lookup(keyed, "Grade", "Grade"), "product-mix-rows")


def load_product_mix(run: LoadRun, rows: DataFrame, entries: DataFrame, dim: DataFrame) -> DataFrame:
    """Append accepted unit-type rows of existing projects.  A file that names an unknown project is
    rejected; ``product_mix_unknown_projects`` lists those rows."""
    batch = MixBatch(rows, entries, dim)
    unknown = batch.looked.filter("Project_Key IS NULL").select(
        "File_Name", "_row", "Sector", "Sub_Project_Name", "Project_City_Name", "Project_District_Name")
    unknown = run.publish("product_mix_unknown_projects", unknown)
    return batch.append(run, batch.accepted(run, extra={"n_unknown_projects": unknown}), MIX_COLUMNS)


FDI_COLUMNS = ("Date_Key", "Project_Name", "Project_Name_Eng", "Business_Name", "Investor_Name", "Investor_Nationality",
               "Industry_Lv1", "Investment_Form", "City", "District", "Registered_FDI", "Additional_FDI",
               "Registered_Date", "Additional_FDI_Date", "File_Name", "Import_Date")


def load_fdi(run: LoadRun, rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Append accepted foreign-investment rows with translated names, typed amounts and dates."""
    batch = DatasetBatch(FDI, rows, entries, drop_blank=False)
    named = batch.dictionary.lookup(batch.accepted(run), "Project_Name", "Project_Name", out="Project_Name_Eng",
                                    last_wins=True, fold_raw=True)
    dated = named.withColumns({c: parse_iso_date(F.col(c)) for c in ("Registered_Date", "Additional_FDI_Date")})
    return batch.append(run, dated, FDI_COLUMNS)


def load_keyless(run: LoadRun, spec: DatasetSpec, rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Append accepted rows of a dataset without keys (macro indicators, infrastructure)."""
    batch = DatasetBatch(spec, rows, entries)
    columns = ["Date_Key", *spec.text_columns, *spec.double_columns, "File_Name", "Import_Date"]
    return batch.append(run, batch.accepted(run), columns)


def load_macro(run: LoadRun, rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Append the macro indicators of accepted ``MACRO_`` files."""
    indicators = rows.filter(first_token(F.col("_file")) == "MACRO")
    return load_keyless(run, MACRO, indicators.select("_file", "_row", "Date_Key", *MACRO.text_columns, *MACRO.double_columns), entries)


def load_commentary(run: LoadRun, rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Append the commentary images of accepted ``COMMENTARY_`` files.  Their period is the date in the file name."""
    images = cleaning.drop_blank_rows(rows.filter(first_token(F.col("_file")) == "COMMENTARY"))
    period = file_date_key(F.col("_file")).cast("string")
    batch = DatasetBatch(COMMENTARY, images.select("_file", "_row", period.alias("Date_Key"), *COMMENTARY.text_columns), entries,
                         drop_blank=False)
    return batch.append(run, batch.accepted(run), ["Date_Key", *COMMENTARY.text_columns, "File_Name", "Import_Date"])


def union_by_name(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack frames by column name (never by position), absent columns null, tagged by source."""
    tagged = [df.withColumn("source", F.lit(name)) for name, df in frames.items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    cols = [c for c in out.columns if c != "source"] + ["source"]
    return out.select(*cols)


def translate_fdi(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Industry and investment form mapped through folded dictionaries, last entry winning."""
    d = Dictionary(entries)
    x = cleaning.clean_cells(rows, columns=["Industry_Lv1", "Investment_Form"])
    x = d.lookup(x, "Industry_Lv1", "Industry_Lv1", out="_ind", last_wins=True, fold_raw=True, matched_flag="_ind_ok")
    x = d.lookup(x, "Investment_Form", "Investment_Form", out="_form", last_wins=True, fold_raw=True)
    return x.select("_file", "_row", F.col("_ind").alias("Industry_Lv1"), F.col("_form").alias("Investment_Form"),
                    (F.col("Industry_Lv1").isNotNull() & ~F.col("_ind_ok")).alias("industry_missing"))


def load_reference_table(rows: DataFrame, warehouse, table: str, batch_id: str, fold=(), clean: bool = True,
                         key: tuple[str, ...] = (), replace: bool = True) -> DataFrame:
    """Load a reference table (schools, communes and districts, maps, surveys): blank rows
    dropped, headers normalised, cells cleaned and folded, optionally one row per ``key``; then
    a full refresh (``replace``) or an append.  Returns the table as published."""
    x = cleaning.normalize_headers(rows, keep=())
    x = cleaning.drop_blank_rows(x, columns=x.columns)
    if clean:
        x = cleaning.clean_cells(x, columns=x.columns)
    x = cleaning.fold_columns(x, fold)
    if key:
        others = [c for c in x.columns if c not in key]
        x = x.groupBy(*key).agg(*[F.min(c).alias(c) for c in others]) if others else x.select(*key).distinct()

    if replace:
        warehouse.replace(table, x, batch_id)
        return warehouse.read_current(table)
    warehouse.append(table, x, batch_id)
    return warehouse.read(table)
