"""Control totals, summaries and reconciliation.

All of these are grouped aggregates (partial then final, so a hot group is combined on the
map side) and null-safe joins of small summary tables.  Sums that are truncated to integers
are taken in exact decimal arithmetic, so the result never depends on the order in which
partitions are added.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import audit_total, int_key_date, quarter_label
from ..plans.specs import AUDIT_COLUMNS, AUDIT_MEASURES, SOLD_MEASURE, SUPPLY_MEASURE

TOTAL_KEYS = ("File_Name", "Sector", "Project_City_Name", "Date_Key")
COMMON_MEASURES = ("m1", "m2", "m3", "m4")


def _sectors_auditing(measure: str) -> list[str]:
    return [s for s, ms in AUDIT_MEASURES.items() if measure in ms]


def per_sector(sector: Column, mapping: Mapping[str, str | None], value=F.col) -> Column:
    """The column that ``mapping`` names for the row's sector; null for other sectors."""
    out = F.lit(None)
    for s, m in mapping.items():
        if m is not None:
            out = F.when(sector == s, value(m)).otherwise(out)
    return out


def control_totals(df: DataFrame, keys: Sequence[str] = TOTAL_KEYS, sector_col: str = "Sector") -> DataFrame:
    """Row count and exact, truncated sums of every audit measure per group; a measure the
    group's sector does not audit is null."""
    aggs = [F.count(F.lit(1)).alias("Num_Record")] + [audit_total(F.col(m)).alias(m) for m in AUDIT_COLUMNS]
    g = df.groupBy(*keys).agg(*aggs)
    return g.select(*keys, "Num_Record",
                    *[F.when(F.col(sector_col).isin(*_sectors_auditing(m)), F.col(m)).cast("long").alias(m)
                      for m in AUDIT_COLUMNS])


def count_totals(df: DataFrame, keys: Sequence[str], counted: str) -> DataFrame:
    """Non-null count of ``counted`` per group, for datasets without measures."""
    return df.groupBy(*keys).agg(F.count(F.col(counted)).alias("Num_Record"))


def as_control_totals(counts: DataFrame, dataset: str, city: str) -> DataFrame:
    """Counts per file, city and period in the layout of ``control_totals``, with the dataset's name as the sector."""
    return counts.select("File_Name", F.lit(dataset).alias("Sector"), F.col(city).alias("Project_City_Name"), "Date_Key",
                         "Num_Record", *[F.lit(None).cast("long").alias(m) for m in AUDIT_COLUMNS])


def count_log_rows(rows: DataFrame, dataset: str, city: str, counted: str) -> DataFrame:
    """Non-null count of ``counted`` per file, city and period, as control totals."""
    return as_control_totals(count_totals(rows, ["File_Name", city, "Date_Key"], counted), dataset, city)


def common_measures(df: DataFrame, sector_col: str = "Sector", cast: str = "double") -> list[Column]:
    """``m1..m4``: the sector's audit measures in audit order under common names."""
    sector = F.col(sector_col)
    out = []
    for i, name in enumerate(COMMON_MEASURES):
        mapping = {s: (ms[i] if i < len(ms) else None) for s, ms in AUDIT_MEASURES.items()}
        out.append(per_sector(sector, mapping).cast(cast).alias(name))
    return out


def reconcile_cells(source: DataFrame, stored: DataFrame, keys: Sequence[str] = TOTAL_KEYS,
                    columns: Sequence[str] = ("Num_Record", *AUDIT_COLUMNS)) -> DataFrame:
    """Every total that differs between two totals tables, matched null-safely on ``keys``; a
    group on one side only is compared against nulls.  ``keys, column_name, source_value,
    stored_value``."""
    s = source.select(*[F.col(k).alias(f"s_{k}") for k in keys], *[F.col(c).alias(f"s__{c}") for c in columns])
    t = stored.select(*[F.col(k).alias(f"t_{k}") for k in keys], *[F.col(c).alias(f"t__{c}") for c in columns])
    cond = reduce(lambda a, b: a & b, [F.col(f"s_{k}").eqNullSafe(F.col(f"t_{k}")) for k in keys])
    j = s.join(t, cond, "full_outer")
    from_source = F.col(f"s_{keys[0]}").isNotNull() | reduce(
        lambda a, b: a | b, [F.col(f"s__{c}").isNotNull() for c in columns])
    key_cols = [F.when(from_source, F.col(f"s_{k}")).otherwise(F.col(f"t_{k}")).alias(k) for k in keys]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(f"s__{c}").cast("long").alias("source_value"),
                                         F.col(f"t__{c}").cast("long").alias("stored_value")) for c in columns]))
    out = j.select(*key_cols, cells.alias("_c"))
    return (out.select(*keys, "_c.column_name", "_c.source_value", "_c.stored_value")
            .filter(~F.col("source_value").eqNullSafe(F.col("stored_value"))))


def file_summary(rows: DataFrame, place: Column) -> DataFrame:
    """One wide audit row per file: sector, city code, first row's period, count, ``m1..m4``."""
    g = (rows.groupBy("File_Name")
         .agg(F.max("Sector").alias("Sector"),
              F.min(place).alias("_place"),
              F.min_by("Date_Key", "_row").alias("Date_Key"),
              F.count(F.lit(1)).alias("Num_Record"),
              *[audit_total(F.col(m)).alias(m) for m in AUDIT_COLUMNS]))
    return g.select("File_Name", "Sector", F.substring_index(F.col("_place"), "-", 1).alias("city_code"),
                    "Date_Key", F.col("Num_Record").cast("long").alias("Num_Record"), *common_measures(g, cast="long"))


def period_columns(date_col: str = "Date_Key") -> list[Column]:
    d = int_key_date(F.col(date_col))
    return [F.year(d).alias("Year"), quarter_label(d).alias("Quarter")]


def summary_by_city(facts: DataFrame, city_col: str = "City") -> DataFrame:
    """Count and double sums of every audit measure per sector, city, year and quarter; rows with
    an invalid period drop out."""
    x = facts.select("Sector", F.col(city_col).alias("City"), int_key_date(F.col("Date_Key")).alias("_day"),
                     *[F.col(m) for m in AUDIT_COLUMNS]).filter("_day IS NOT NULL")
    return x.groupBy("Sector", "City", F.year("_day").alias("Year"), quarter_label("_day").alias("Quarter")).agg(
        F.count(F.lit(1)).alias("Num_Record"), *[F.sum(m).alias(m) for m in AUDIT_COLUMNS])


def to_common(summary: DataFrame) -> DataFrame:
    """A native-named summary under the common names ``m1..m4``."""
    return summary.select("Sector", "City", F.col("Year").cast("int").alias("Year"), "Quarter",
                          F.col("Num_Record").cast("long").alias("Num_Record"), *common_measures(summary))


def rounded(summary: DataFrame) -> DataFrame:
    """Measures rounded half to even at four places, null read as 0."""
    return summary.select("Sector", "City", "Year", "Quarter", "Num_Record",
                          *[F.bround(F.coalesce(F.col(m), F.lit(0.0)), 4).alias(m) for m in COMMON_MEASURES])


def matching_totals(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Summary rows equal in every column on both sides after rounding, as a set."""
    return rounded(stored).intersect(rounded(source))


def match_flag(stored: DataFrame, matching: DataFrame) -> DataFrame:
    """``W_MATCH`` = 1 for stored summary rows that are among ``matching``, else 0."""
    cols = ["Sector", "City", "Year", "Quarter", "Num_Record", *COMMON_MEASURES]
    m = matching.select(*[F.col(c).alias(f"_m_{c}") for c in cols]).withColumn("_hit", F.lit(1))
    r = rounded(stored)
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in cols])
    j = r.join(m, cond, "left")
    return j.select("Sector", "City", "Year", "Quarter", F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("W_MATCH"))


def audit_scope(summary: DataFrame, scopes: Iterable[Mapping[str, object]]) -> DataFrame:
    """Rows matching at least one scope tuple on every field it gives; omitted fields do not
    filter.  A plain filter, so it is pushed down as far as Catalyst can take it."""
    terms = []
    for scope in scopes:
        conds = [F.col(k) == F.lit(v) for k, v in scope.items() if v is not None]
        terms.append(reduce(lambda a, b: a & b, conds) if conds else F.lit(True))
    if not terms:
        return summary.limit(0)
    return summary.filter(reduce(lambda a, b: a | b, terms))


def latest_audit_row(log: DataFrame) -> DataFrame:
    """Newest audit row per sector, city, year and quarter (ties: higher file name); rows with a
    null city, year or quarter are dropped."""
    x = log.select("*", *period_columns()).filter(
        F.col("Project_City_Name").isNotNull() & F.col("Year").isNotNull() & F.col("Quarter").isNotNull())
    cols = x.columns
    best = x.groupBy("Sector", "Project_City_Name", "Year", "Quarter").agg(
        F.max_by(F.struct(*cols), F.struct("Import_Date", "File_Name")).alias("_r"))
    return best.select("_r.*")


def reconcile_loads(source: DataFrame, stored: DataFrame, differences: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Per file with a stored version: number of groups on either side, number of differing
    cells and ``match``/``differs``."""
    keys = list(TOTAL_KEYS)
    groups = (source.select(*keys).unionByName(stored.select(*keys)).distinct()
              .join(stored_files, "File_Name", "left_semi")
              .groupBy("File_Name").agg(F.count(F.lit(1)).alias("n_groups")))
    diffs = differences.groupBy("File_Name").agg(F.count(F.lit(1)).alias("n_differences"))
    out = (stored_files.join(groups, "File_Name", "left").join(diffs, "File_Name", "left")
           .select("File_Name", F.coalesce("n_groups", F.lit(0)).cast("long").alias("n_groups"),
                   F.coalesce("n_differences", F.lit(0)).cast("long").alias("n_differences")))
    return out.withColumn("status", F.when(F.col("n_differences") == 0, "match").otherwise("differs"))


def quarter_over_quarter(snapshot: DataFrame) -> DataFrame:
    """Supply and sold per sector, city and period with the previous quarter's values."""
    sector = F.col("Sector")
    d = int_key_date(F.col("Date_Key"))
    x = snapshot.select("Sector", "Project_City_Name", "Date_Key",
                        per_sector(sector, SUPPLY_MEASURE).alias("_supply"),
                        per_sector(sector, SOLD_MEASURE).alias("_sold"),
                        (F.year(d) * 4 + F.quarter(d)).alias("_qi"))
    cur = x.groupBy("Sector", "Project_City_Name", "Date_Key", "_qi").agg(
        F.count(F.lit(1)).alias("n_projects"), F.sum("_supply").alias("supply"), F.sum("_sold").alias("sold"))
    prev = cur.select(F.col("Sector").alias("_p_sector"), F.col("Project_City_Name").alias("_p_city"),
                      (F.col("_qi") + 1).alias("_p_qi"), F.col("supply").alias("prev_supply"),
                      F.col("sold").alias("prev_sold"))
    cond = ((F.col("Sector") == F.col("_p_sector")) & F.col("Project_City_Name").eqNullSafe(F.col("_p_city"))
            & (F.col("_qi") == F.col("_p_qi")))
    j = cur.join(prev, cond, "left")
    return j.select("Sector", "Project_City_Name", "Date_Key", F.col("n_projects").cast("long").alias("n_projects"),
                    "supply", "sold", "prev_supply", "prev_sold",
                    (F.col("supply") - F.col("prev_supply")).alias("delta_supply"),
                    (F.col("sold") - F.col("prev_sold")).alias("delta_sold"))


def approx_distinct(df: DataFrame, groups: Sequence[str], key_parts: Sequence[Column], rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct composite keys per group (HyperLogLog++); a null part is
    kept distinct from every text value."""
    composite = F.concat_ws("\u0001", *[F.coalesce(p, F.lit("\u0000")) for p in key_parts])
    return df.groupBy(*groups).agg(F.approx_count_distinct(composite, rsd).alias("n_projects"))


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per group."""
    q = F.percentile_approx(F.col(value), [0.5, 0.9], accuracy)
    g = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(*groups, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def dictionary_coverage(looked: DataFrame, checks: Iterable[tuple[str, str]]) -> DataFrame:
    """Per strict domain: distinct values seen, how many the dictionary maps, unmapped rows and
    the mapped share (null where only null was seen)."""
    parts = F.array(*[F.struct(F.lit(domain).alias("domain"), F.col(f"{col}__key").alias("k"),
                               F.col(f"{col}__ok").alias("ok")) for col, domain in checks])
    x = looked.select(F.explode(parts).alias("s")).select("s.*")
    g = x.groupBy("domain").agg(
        F.count_distinct("k").alias("n_values"),
        F.count_distinct(F.when(F.col("ok"), F.col("k"))).alias("n_mapped"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("n_rows_unmapped"))
    return g.select("domain", F.col("n_values").cast("long"), F.col("n_mapped").cast("long"),
                    F.col("n_rows_unmapped").cast("long"),
                    F.try_divide("n_mapped", "n_values").cast("double").alias("share_mapped"))


def audit_log_from_facts(facts: DataFrame) -> DataFrame:
    """Control totals of every stored version, stamped with its import time."""
    keys = [*TOTAL_KEYS, "Import_Date"]
    return control_totals(facts, keys)
