"""Indicators, commentary and dictionary checks of keyless sheets, on rows made up for the tests."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyfold.functions import audit_number, audit_total
from tallyfold.operators import audit
from tallyfold.plans import datasets
from tallyfold.plans.corrections import keyed_patches, prepare_patches
from tallyfold.plans.specs import INFRASTRUCTURE, PATCHABLE_MEASURES
from tallyfold.sources.sinks import LoadRun, Warehouse

COLUMNS = ["Date_Key", "City", "District", "Indicator", "Attribute_lv1", "Attribute_lv2", "Indicator_Unit", "Source", "Input_Date", "value", "Commentary_Image"]


def macro_rows(spark, rows):
    schema = "_file string, _row long, " + ", ".join(f"{c} string" for c in COLUMNS)
    return spark.createDataFrame([(r["file"], i, *(r.get(c) for c in COLUMNS)) for i, r in enumerate(rows, 2)], schema)


def entries(spark, **domains):
    rows = [(i, d, None, v, v, None, None) for i, (d, v) in enumerate((d, v) for d, values in domains.items() for v in values)]
    return spark.createDataFrame(rows, "entry_id long, domain string, sector string, raw_value string, cleaned_value string, "
                                       "update_value string, last_update timestamp")


def test_commentary_keeps_links_and_rejects_unknown_cities(spark, tmp_path):
    rows = macro_rows(spark, [
        {"file": "commentary_A-1_20230331.xlsx", "Date_Key": "20221231", "City": "HERE", "Commentary_Image": " https://x.example/Ảnh-1.PNG\n"},
        {"file": "commentary_A-1_20230331.xlsx", "City": "here", "Commentary_Image": "N/A"},
        {"file": "commentary_A-1_20230331.xlsx"},
        {"file": "COMMENTARY_B-1_20230331.xlsx", "City": "Nowhere", "Commentary_Image": "x"},
        {"file": "MACRO_A_20230331.xlsx", "City": "Here", "Indicator": "Exports", "value": "1"}])
    warehouse = Warehouse(spark, str(tmp_path))
    out = datasets.load_commentary(LoadRun(warehouse, "2023-10-02 09:00:00", "one"), rows, entries(spark, City=["Here"]))
    assert sorted((tuple(r)[:4] for r in out.collect()), key=str) == sorted([
        (20230331, "Here", "https://x.example/Ảnh-1.PNG", "commentary_A-1_20230331"), (20230331, "Here", None, "commentary_A-1_20230331")], key=str)
    assert warehouse.read("market_commentary_missing_values").first().Missing_Values == "nowhere"


def test_indicators_are_checked_once_the_dictionary_keeps_them(spark, tmp_path):
    rows = macro_rows(spark, [{"file": f"MACRO_{n}_20230331.xlsx", "Date_Key": "20230331", "City": "Here", "Indicator": n, "value": "1"}
                              for n in ("Exports", "Weather")])
    load = lambda name, known: {r.Indicator for r in datasets.load_macro(
        LoadRun(Warehouse(spark, str(tmp_path / name)), "2023-10-02 09:00:00", "one"), rows, known).collect()}
    assert load("without", entries(spark, City=["Here"])) == {"Exports", "Weather"}
    assert load("with", entries(spark, City=["Here"], Indicator=["Exports"])) == {"Exports"}


def test_infrastructure_levels_are_checked(spark, tmp_path):
    rows = spark.createDataFrame(
        [(f"INFRA_{n}_20230331.xlsx", 2, "20230331", "Bridge", "Here", "North", None, one, two, "https://X") for n, (one, two) in
         enumerate([("Road", "Bridge"), ("Road", "Boat"), ("Air", "Bridge")])],
        "_file string, _row long, Date_Key string, " + ", ".join(f"{c} string" for c in INFRASTRUCTURE.text_columns))
    known = entries(spark, City=["Here"], District=["North"], Infrastructure_Level_1=["Road"], Infrastructure_Level_2=["Bridge"])
    out = datasets.load_keyless(LoadRun(Warehouse(spark, str(tmp_path)), "2023-10-02 09:00:00", "one"), INFRASTRUCTURE, rows, known)
    assert [(r.File_Name, r.Source_Link) for r in out.collect()] == [("INFRA_0_20230331", "https://X")]


def test_totals_lose_no_value(spark):
    numbers = lambda *values: spark.createDataFrame([(v,) for v in values], "v double")
    assert numbers(3.7, None, -0.2, float("nan")).agg(audit_total(F.col("v"))).first()[0] == 3
    assert [r[0] for r in numbers(-3.7, None).select(audit_number(F.col("v"))).collect()] == [-3, 0]
    for values in [(1e31, 5.0), (9e18, 9e18)]:
        with pytest.raises(PySparkException, match="beyond the range"):
            numbers(*values).agg(audit_total(F.col("v"))).collect()


def test_coverage_of_a_domain_with_nulls_only(spark):
    rows = spark.createDataFrame([(None, False)], "City__key string, City__ok boolean")
    assert tuple(audit.dictionary_coverage(rows, [("City", "City")]).first()) == ("City", 0, 0, 1, None)


def test_a_patch_row_names_its_project_by_its_own_sector(spark):
    dim = spark.createDataFrame([(7, "OFFICE", "Tower", "North", "Here", None, "A")],
                                "Project_Key long, Sector string, Sub_Project_Name string, Project_District_Name string, "
                                "Project_City_Name string, Project_Type string, Project_Grade string")
    patches = spark.createDataFrame([("UPDATE_OFFICE_1.xlsx", i, s, "Tower", "North", "Here", None, "A", "20230331") for i, s in enumerate(["office\n", None, "HOTEL"])],
                                    "_file string, _row long, Sector string, Sub_Project_Name string, Project_District_Name string, Project_City_Name string, "
                                    "Sub_Project_Type string, Grade string, Date_Key string")
    patches = patches.withColumns({m: F.lit(None).cast("string") for m in PATCHABLE_MEASURES})
    keyed = keyed_patches(prepare_patches(patches, entries(spark, City=["Here"], District=["North"])), dim)
    assert {r._row: (r.Sector, r.Project_Key) for r in keyed.collect()} == {0: ("OFFICE", 7), 1: ("OFFICE", None), 2: ("OFFICE", None)}
