"""Loads write what they promise: accepted rows, new members, verdicts, reports and audit rows, read
back from the warehouse.  The submissions are made up for the tests."""

import datetime

import pytest

from tallyfold.jobs import datasets as dataset_jobs
from tallyfold.operators import cleaning
from tallyfold.plans import datasets
from tallyfold.plans.specs import FDI, PARK, PRODUCT_MIX, TENANT
from tallyfold.sources.sinks import LoadRun, Warehouse

RUN_TS = "2023-10-02 09:00:00"


@pytest.fixture
def run(spark, tmp_path):
    return LoadRun(Warehouse(spark, str(tmp_path)), RUN_TS, "first")


def sheet(spark, spec, *rows):
    """Submission rows of text cells: ``(_file, _row, {column: value})``."""
    columns = ["Date_Key", *[c for c in spec.text_columns + spec.double_columns]]
    schema = "_file string, _row long, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([(f, r, *[cells.get(c) for c in columns]) for f, r, cells in rows], schema)


@pytest.fixture
def entries(spark):
    rows = [("City", None, "ha noi", "Ha Noi"), ("District", None, "ba dinh", "Ba Dinh"), ("Status", None, "active", "Active"),
            ("Sub_Type", "IP", "park", "Park"), ("Developer", "IP", "no information", "No Information"),
            ("Nationality", None, "japan", "Japan"), ("Industry_Lv1", None, "steel", "Steel"),
            ("Project_Name", None, "nha may a", "Plant A")]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "entry_id long, domain string, sector string, raw_value string, cleaned_value string")


@pytest.fixture
def manifest(spark):
    times = [(name, datetime.datetime(2023, 4, 5, 6)) for name in ("IP_HN_20230331.xlsx", "TENANT_IP_HN_20230331.xlsx")]
    return spark.createDataFrame(times, "name string, modified_at timestamp_ntz")


PLACE = {"City": "Hà Nội", "District": "ba dinh", "Date_Key": "20230331"}


def verdicts(run, dataset):
    return {r.File_Name: r.status for r in run.warehouse.read(f"{dataset}_files").collect()}


def test_parks_are_registered_once_and_appended(spark, run, entries, manifest):
    good = PLACE | {"Status": "active", "Project_Sub_Type": "park", "PROJECT_Land_Area": "1,200.5"}
    rows = sheet(spark, PARK, ("IP_HN_20230331.xlsx", 1, good | {"Sub_Project_Name": "known park"}),
                 ("IP_HN_20230331.xlsx", 2, good | {"Sub_Project_Name": "new park"}),
                 ("IP_XX_20230331.xlsx", 1, good | {"Sub_Project_Name": "lost park", "City": "nowhere"}))
    dim = spark.createDataFrame([(7, "Known Park", "Ba Dinh", "Ha Noi", "Park")],
                                "Project_Key long, Sub_Project_Name string, District string, City string, Project_Sub_Type string")
    out = datasets.load_parks(run, rows, manifest, entries, dim).orderBy("Project_Key").collect()
    assert [(r.Project_Key, r.Sub_Project_Name, r.PROJECT_Land_Area, r.Date_Key) for r in out] == [
        (7, "Known Park", 1200.5, 20230331), (8, "New Park", 1200.5, 20230331)]
    assert verdicts(run, "industrial_parks") == {"IP_HN_20230331": "accepted", "IP_XX_20230331": "rejected"}
    log = run.warehouse.read("audit_log").collect()
    assert [(r.File_Name, r.Project_City_Name, r.Num_Record) for r in log] == [("IP_HN_20230331", "Ha Noi", 2)]
    again = LoadRun(run.warehouse, RUN_TS, "second")
    assert datasets.load_parks(again, rows, manifest, entries, dim).count() == 2
    assert run.warehouse.read("park_dim").count() == 1


def test_tenants_with_a_repeated_name_reject_their_file_only(spark, run, entries, manifest):
    tenant = PLACE | {"Sub_Project_Name": "park", "Tenant_Name_VN": "công ty a", "Acquired_Area": "10"}
    rows = sheet(spark, TENANT, ("TENANT_IP_HN_20230331.xlsx", 1, tenant),
                 ("TENANT_IP_HN_20230331.xlsx", 2, tenant | {"Sub_Project_Name": "other park"}),
                 ("TENANT_IP_XX_20230331.xlsx", 1, tenant), ("TENANT_IP_XX_20230331.xlsx", 2, tenant))
    out = datasets.load_tenants(run, rows, manifest, entries).collect()
    assert [(r.Tenant_Name_VN, r.Acquired_Area, r.File_Date) for r in out] == [("Cong Ty A", 10.0, datetime.date(2023, 4, 5))] * 2
    assert verdicts(run, "tenants") == {"TENANT_IP_HN_20230331": "accepted", "TENANT_IP_XX_20230331": "rejected"}


def test_product_mix_rows_never_multiply_and_unknown_projects_are_listed(spark, run, entries):
    unit = {"Sector": "VLTH", "Project_City_Name": "ha noi", "Project_District_Name": "ba dinh", "Date_Key": "20230331",
            "Sub_Project_Name": "villa one", "Rent": "3"}
    name = "PM_VLTH_HN_20230331.xlsx"
    rows = sheet(spark, PRODUCT_MIX, (name, 1, unit | {"Product_Code": "A"}),
                 (name, 1, unit | {"Product_Code": "A", "Sub_Project_Name": "villa two"}),
                 ("PM_VLTH_XX_20230331.xlsx", 1, unit | {"Sub_Project_Name": "villa nine"}))
    dim = spark.createDataFrame([(1, "VLTH", "Villa One"), (2, "VLTH", "Villa Two")],
                                "Project_Key long, Sector string, Sub_Project_Name string")
    dim = dim.selectExpr("*", "'Ba Dinh' AS Project_District_Name", "'Ha Noi' AS Project_City_Name", "'x' AS Project_Grade")
    out = datasets.load_product_mix(run, rows, entries, dim).orderBy("Project_Key").collect()
    assert [(r.Project_Key, r.Sub_Project_Name, r.Rent) for r in out] == [(1, "Villa One", 3.0), (2, "Villa Two", 3.0)]
    unknown = run.warehouse.read("product_mix_unknown_projects").collect()
    assert [(r.File_Name, r.Sub_Project_Name) for r in unknown] == [("PM_VLTH_XX_20230331", "Villa Nine")]


def test_investments_are_translated_and_typed(spark, run, entries):
    row = PLACE | {"Project_Name": "nhà máy a", "Investor_Nationality": "japan", "Industry_Lv1": "steel",
                   "Registered_FDI": "1,000", "District": "ba dinh"}
    rows = sheet(spark, FDI, ("FDI_HN_20230331.xlsx", 1, row), ("FDI_HN_20230331.xlsx", 2, row | {"Project_Name": "other"}),
                 ("FDI_XX_20230331.xlsx", 1, row | {"Industry_Lv1": "unheard of"}))
    rows = rows.selectExpr("*", "'2023-01-02' AS Registered_Date", "CAST(NULL AS string) AS Additional_FDI_Date")
    out = datasets.load_fdi(run, rows, entries).orderBy("Project_Name_Eng").collect()
    assert [(r.Project_Name_Eng, r.Registered_FDI, r.Registered_Date) for r in out] == [
        (None, 1000.0, datetime.date(2023, 1, 2)), ("Plant A", 1000.0, datetime.date(2023, 1, 2))]
    missing = run.warehouse.read("fdi_missing_values").collect()
    assert [(r.File_Name, r.Flag, r.Missing_Values) for r in missing] == [("FDI_XX_20230331", "Industry_Lv1", "unheard of")]


def test_the_audit_log_keeps_every_run(spark, run, sf0001):
    one = dataset_jobs.append_audit_log(spark, sf0001, run.warehouse).count()
    assert dataset_jobs.append_audit_log(spark, sf0001, run.warehouse).count() == one > 0
    assert run.warehouse.read("audit_log").count() == 2 * one


def test_a_second_refresh_under_one_batch_id_is_what_readers_see(spark, run):
    for value in (5, 3):
        run.warehouse.replace("numbers", spark.createDataFrame([(value,)], "n int"), "same")
    assert [r.n for r in run.warehouse.read_current("numbers").collect()] == [3]


def test_old_apartment_headers_move_together(spark):
    old = spark.createDataFrame([(1, 2, 3)], "Area_NFA_Max int, Area_GFA_Max int, CFA_Primary_Price int")
    new = cleaning.rename_legacy_columns(old, cleaning.APARTMENT_LEGACY_RENAMES, trigger_prefix="Area_GFA")
    assert new.first().asDict() == {"Area_NSA_Max": 1, "Area_NFA_Max": 2, "NFA_Primary_Price": 3}
