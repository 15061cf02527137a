"""Jobs over the park, tenant, product-mix and foreign-investment submissions, plus batch
routing, reports, dictionary upkeep and audit logging."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ascii_fold
from ..operators import cleaning
from ..operators.dictionaries import Dictionary, apply_dictionary_overrides as overrides, empty_override_sheet
from ..plans import datasets
from ..plans.corrections import PatchBatch
from ..plans.loading import MainSectorLoad
from ..plans.specs import PARK
from ..session import run_folder
from ..sources import manifest as manifests
from ..sources.file_names import stem
from ..sources.sinks import Warehouse, export_csv, read_csv_report, stamp
from ..sources.tables import read_table
from .checks import batch, source_totals
from .common import RUN_TS, new_run


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def source_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control counts of industrial-park files per file, city and period."""
    b = datasets.DatasetBatch(PARK, _t(spark, base_dir, "park_rows"), _t(spark, base_dir, "dictionary_entries"))
    return b.counts("City").select("File_Name", "City", F.col("Date_Key").cast("int"),
                                   F.col("Num_Record").cast("long"))


def load_industrial_park(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted park rows keyed to the park dimension (new parks registered)."""
    tables = [_t(spark, base_dir, n) for n in ("park_rows", "submission_files", "dictionary_entries", "park_dim")]
    return datasets.load_parks(new_run(spark, "load-parks", warehouse), *tables)


def load_tenants(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted tenant rows, keyless."""
    tables = [_t(spark, base_dir, n) for n in ("tenant_rows", "submission_files", "dictionary_entries")]
    return datasets.load_tenants(new_run(spark, "load-tenants", warehouse), *tables)


def load_product_mix(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted unit-type rows of existing projects."""
    tables = [_t(spark, base_dir, n) for n in ("mix_rows", "dictionary_entries", "project_dim")]
    return datasets.load_product_mix(new_run(spark, "load-product-mix", warehouse), *tables)


def load_fdi(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted foreign-investment rows with translated names."""
    tables = [_t(spark, base_dir, n) for n in ("fdi_rows", "dictionary_entries")]
    return datasets.load_fdi(new_run(spark, "load-fdi", warehouse), *tables)


def load_macro(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted macro indicators per city and period."""
    tables = [_t(spark, base_dir, n) for n in ("macro_rows", "dictionary_entries")]
    return datasets.load_macro(new_run(spark, "load-macro", warehouse), *tables)


def load_market_commentary(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Accepted market commentary images per city and period."""
    tables = [_t(spark, base_dir, n) for n in ("macro_rows", "dictionary_entries")]
    return datasets.load_commentary(new_run(spark, "load-commentary", warehouse), *tables)


def dictionary_translate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Investment industry and form translated through folded dictionaries."""
    return datasets.translate_fdi(_t(spark, base_dir, "fdi_rows"), _t(spark, base_dir, "dictionary_entries"))


def dictionary_passthrough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenant districts mapped through the dictionary, unmatched values kept, title-cased."""
    rows = cleaning.clean_cells(_t(spark, base_dir, "tenant_rows"), columns=["District"])
    rows = rows.withColumn("District", ascii_fold(F.col("District")))
    d = Dictionary(_t(spark, base_dir, "dictionary_entries"))
    return d.passthrough(rows, "District", "District").select("_file", "_row", "District")


def union_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Park and tenant submissions stacked by column name."""
    return datasets.union_by_name({"park": _t(spark, base_dir, "park_rows"), "tenant": _t(spark, base_dir, "tenant_rows")})


def apply_dictionary_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary with folded raw values and pending overrides applied, republished as a full
    refresh with an empty override sheet beside it."""
    entries = _t(spark, base_dir, "dictionary_entries")
    result = overrides(entries, RUN_TS)
    warehouse = Warehouse(spark, run_folder(spark, "dictionary"))
    batch = RUN_TS.replace(" ", "T").replace(":", "")
    warehouse.replace("dictionary_entries", result, batch)
    warehouse.append("dictionary_override_sheet", empty_override_sheet(entries), batch)
    return warehouse.read_current("dictionary_entries")


def export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected-file and duplicate reports written as CSV with a header; the rejected-file report
    as read back."""
    b = batch(spark, base_dir)
    folder = run_folder(spark, "reports")
    rejected = b.gate().filter(F.col("status") == "rejected")
    export_csv(rejected, f"{folder}/rejected_files")
    export_csv(b.duplicates().withColumn("File_Name", stem("_file")), f"{folder}/duplicates")
    back = read_csv_report(spark, f"{folder}/rejected_files")
    return back.select("File_Name", "n_duplicates", "n_missing", "status")


def append_audit_log(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Control totals of the submitted files stamped with the run time and appended to the log,
    which keeps those of earlier runs; the rows appended."""
    run = new_run(spark, "audit", warehouse)
    return run.publish("audit_log", stamp(source_totals(spark, base_dir), run.run_ts))


def load_mixed_batch(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Route every submitted file to its loader, write each target once, and report each file's
    status and rows loaded, as the targets hold them."""
    t = lambda n: _t(spark, base_dir, n)
    run = new_run(spark, "mixed-batch", warehouse)
    files, entries = t("submission_files"), t("dictionary_entries")
    written = {
        "sector_facts": MainSectorLoad(t("sector_rows"), files, entries, t("project_dim")).publish(run),
        "industrial_parks": datasets.load_parks(run, t("park_rows"), files, entries, t("park_dim")),
        "tenants": datasets.load_tenants(run, t("tenant_rows"), files, entries),
        "product_mix": datasets.load_product_mix(run, t("mix_rows"), entries, t("project_dim")),
        "fdi": datasets.load_fdi(run, t("fdi_rows"), entries),
    }
    # Corrections are a version of their own in the fact table, after the submitted one.
    patching = replace(run, batch_id=f"{run.batch_id}-patches")
    PatchBatch(t("fact_patches"), entries, t("sector_facts"), t("project_dim")).publish(patching)
    written["fact_patches"] = run.warehouse.read_batch("patch_log", patching.batch_id)
    run_of = lambda table: patching if table == "fact_patches" else run
    statuses = reduce(DataFrame.unionByName, [
        run.warehouse.read_batch(f"{table}_files", run_of(table).batch_id).select("File_Name", "status")
        .join(rows.groupBy("File_Name").agg(F.count(F.lit(1)).alias("rows_loaded")), "File_Name", "left")
        .withColumn("loader", F.lit(table)) for table, rows in written.items()])
    loader = F.when(F.col("target").isin(*written), F.col("target")).when(F.col("target").isNotNull(), "sector_facts")
    routed = manifests.route(files).withColumn("File_Name", stem("name")).withColumn("loader", loader)
    return routed.join(statuses, ["File_Name", "loader"], "left").select(
        "file_id", "name", "target", F.coalesce("status", F.lit("unrouted")).alias("status"),
        F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"))
