"""Sparse corrections of stored facts: validate patch files and republish touched files.

A patch row names a project by its natural key and a period; its null measures mean "leave
as is".  A patch file is applied whole or not at all.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import match_key, parse_double, parse_int32
from ..operators import cleaning, dimensions
from ..operators.dictionaries import Dictionary, strict_lookups
from ..operators.versions import latest_version
from ..session import staged
from ..sources.file_names import expand_sector, file_sector, stem
from ..sources.sinks import LoadRun, stamp
from .keys import known_members
from .main_sector import NK, natural_key_columns
from .specs import PATCHABLE_MEASURES

PATCH_STRICT = (("Project_City_Name", "City"), ("Project_District_Name", "District"))
PATCH_FOLDED = ("Sub_Project_Name", "Project_City_Name", "Project_District_Name")
FACT_COLUMNS = (
    "Project_Key", "Sector", "Date_Key", "Project_Name", "Sub_Project_Name", "Project_City_Name",
    "Project_District_Name", "Project_Status", "Grade", "NLA", "GFA", "Leased_Area", "Vacant_Area", "Avg_Gross_Rent",
    "New_Supply", "Leased_Area_End_Of_Q", "Total_Supply", "Leased_Rooms", "Occupancy", "Leased_Units", "Avg_Rent",
    "Total_Launched_Units", "Total_Sold_Units", "Available_Units", "Quarterly_Sales", "Primary_Price", "File_Name",
    "File_Date", "Import_Date",
)


def prepare_patches(patches: DataFrame, entries: DataFrame) -> DataFrame:
    """Patch profile cleaning, folding, strict city and district, and the period as int.  ``Sector`` is that of the
    file, which says what the patch may touch; the row's own cell becomes ``_key_sector``, part of its natural key."""
    x = cleaning.clean_cells(patches, zero_is_null=False, comma_free=PATCHABLE_MEASURES)
    x = cleaning.fold_columns(x, PATCH_FOLDED)
    x = x.withColumns({"_key_sector": expand_sector(F.col("Sector")), "Sector": file_sector(F.col("_file")), "File_Name": stem("_file")})
    x = strict_lookups(Dictionary(entries), x, PATCH_STRICT)
    return x.withColumn("_period", parse_int32(F.col("Date_Key")))


def keyed_patches(prepared: DataFrame, dim: DataFrame) -> DataFrame:
    return dimensions.attach_keys(prepared, natural_key_columns(sector="_key_sector"), known_members(dim), NK)


def orphans(keyed: DataFrame, current: DataFrame) -> DataFrame:
    """Patch rows whose (sector, key, period) has no current stored row, null key included."""
    stored = current.select(F.col("Sector").alias("_s"), F.col("Project_Key").alias("_k"),
                            F.col("Date_Key").alias("_d")).distinct()
    cond = (F.col("Sector") == F.col("_s")) & (F.col("Project_Key") == F.col("_k")) & (F.col("_period") == F.col("_d"))
    return keyed.join(stored, cond, "left_anti")


def patch_file_status(keyed: DataFrame, current: DataFrame, strict: bool = True) -> DataFrame:
    """Per patch file: orphans, repeated (key, period) pairs, strict misses and the verdict.
    Misses reject a file only when ``strict``."""
    orph = orphans(keyed, current).groupBy("File_Name").agg(F.count(F.lit(1)).alias("n_orphans"))
    rep = (keyed.groupBy("File_Name", "Project_Key", "_period").agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).groupBy("File_Name").agg(F.sum(F.col("_n") - 1).alias("n_repeated")))
    miss = keyed.filter(~reduce(lambda a, b: a & b, [F.col(f"{c}__ok") for c, _ in PATCH_STRICT]))
    miss = miss.groupBy("File_Name").agg(F.count(F.lit(1)).alias("n_missing"))
    files = keyed.select("File_Name").distinct()
    out = files.join(orph, "File_Name", "left").join(rep, "File_Name", "left").join(miss, "File_Name", "left")
    counts = ["n_orphans", "n_repeated", "n_missing"]
    out = out.select("File_Name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    ok = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts if strict or c != "n_missing"])
    return out.withColumn("status", F.when(ok, "accepted").otherwise("rejected"))


def apply_patches(current: DataFrame, accepted: DataFrame, run_ts: str) -> DataFrame:
    """Every current row of each stored file an accepted patch touches; a non-null patch value
    (zero included) wins over the stored one, and for each measure the last patch that names a
    value; all rows get ``Import_Date`` = ``run_ts``."""
    def last_value(measure: str):
        value = parse_double(F.col(measure))
        return F.max_by(value, F.when(value.isNotNull(), F.struct("_file", "_row"))).alias(measure)

    latest_patch = (accepted.groupBy("Sector", "Project_Key", "_period")
                    .agg(*map(last_value, PATCHABLE_MEASURES)))
    p = latest_patch.select(F.col("Sector").alias("_ps"), F.col("Project_Key").alias("_pk"),
                            F.col("_period").alias("_pd"), *[F.col(m).alias(f"_p_{m}") for m in PATCHABLE_MEASURES])
    hit = (F.col("Sector") == F.col("_ps")) & (F.col("Project_Key") == F.col("_pk")) & (F.col("Date_Key") == F.col("_pd"))
    touched = current.join(p, hit, "left_semi").select("File_Name").distinct()
    rows = current.join(touched, "File_Name", "left_semi").join(p, hit, "left")
    out = []
    for c in FACT_COLUMNS:
        if c in PATCHABLE_MEASURES:
            out.append(F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c))
        elif c == "Import_Date":
            out.append(F.lit(run_ts).cast("timestamp_ntz").alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def patch_scope(current: DataFrame, prepared: DataFrame) -> DataFrame:
    """Current rows of each patched sector whose city is among the patch cities and whose period
    is among the patch periods (two independent sets)."""
    cities = (prepared.filter(F.col("Project_City_Name").isNotNull())
              .select(F.col("Sector").alias("_cs"), match_key(F.col("Project_City_Name")).alias("_ck")).distinct())
    periods = (prepared.filter(F.col("_period").isNotNull())
               .select(F.col("Sector").alias("_ps"), F.col("_period").alias("_pd")).distinct())
    x = current.withColumn("_city_key", match_key(F.col("Project_City_Name")))
    x = x.join(cities, (F.col("Sector") == F.col("_cs")) & (F.col("_city_key") == F.col("_ck")), "left_semi")
    x = x.join(periods, (F.col("Sector") == F.col("_ps")) & (F.col("Date_Key") == F.col("_pd")), "left_semi")
    return x.select(*[c for c in FACT_COLUMNS if c != "Import_Date"])


class PatchBatch:
    """A batch of patch files against the current stored facts.  With ``strict``, a city or
    district without a dictionary entry rejects its file."""

    def __init__(self, patches: DataFrame, entries: DataFrame, facts: DataFrame, dim: DataFrame, strict: bool = True):
        self.prepared = prepare_patches(patches, entries)
        self.current = latest_version(facts)
        self.dim = dim
        self.strict = strict

    @cached_property
    def keyed(self) -> DataFrame:
        """Patch rows with their project key, stored once: every check and the application read them."""
        return staged(keyed_patches(self.prepared, self.dim), "patch-rows")

    def orphans(self) -> DataFrame:
        return orphans(self.keyed, self.current).select("_file", "_row", "Project_Key", F.col("_period").alias("Date_Key"))

    def publish(self, run: LoadRun) -> DataFrame:
        """Append the new version of every touched file to ``sector_facts``, the applied patch rows
        to ``patch_log`` and each patch file's violations and status to ``fact_patches_files``; the
        fact rows appended."""
        files = run.publish("fact_patches_files", patch_file_status(self.keyed, self.current, self.strict))
        accepted = self.keyed.join(files.filter("status = 'accepted'"), "File_Name", "left_semi")
        written = run.publish("sector_facts", apply_patches(self.current, accepted, run.run_ts))
        applied = accepted.select("_file", "_row", "File_Name", "Sector", "Project_Key", F.col("_period").alias("Date_Key"),
                                  *PATCHABLE_MEASURES)
        run.publish("patch_log", stamp(applied, run.run_ts))
        return written
