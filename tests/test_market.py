"""Market and park jobs on small rows made up for the tests."""

import pytest
from tallyfold.operators import market, parks
from tallyfold.plans.specs import PRICE_MEASURE


def snapshot(spark, *rows):
    """Office projects ``(key, date key, city, rent)``."""
    prices = [f"CAST(NULL AS double) AS {c}" for c in set(PRICE_MEASURE.values()) - {"Avg_Gross_Rent"}]
    frame = spark.createDataFrame(list(rows), "Project_Key long, Date_Key int, Project_City_Name string, Avg_Gross_Rent double")
    return frame.selectExpr("*", "'OFFICE' AS Sector", "concat('P', Project_Key) AS Sub_Project_Name", *prices)


def test_entering_and_leaving_projects_do_not_move_the_trend(spark):
    out = market.price_trend(snapshot(
        spark, (1, 20221231, "A", 10.0), (2, 20221231, "A", 90.0), (1, 20230131, "A", 99.0), (1, 20230331, None, 11.0),
        (3, 20230331, None, 500.0), (4, 20230331, None, None)))
    rows = {(r.Project_City_Name, r.Year, r.Quarter): r for r in out.collect()}
    now = rows[None, 2023, "Q1"]
    assert (now.n_projects, now.avg_price, now.n_matched) == (2, 255.5, 1)
    assert now.like_for_like == pytest.approx(1.1)
    before = rows["A", 2022, "Q4"]
    assert (before.n_projects, before.n_matched, before.like_for_like) == (2, 0, None)


def test_a_project_is_listed_each_time_it_drops_out_of_a_reporting_market(spark):
    steady = [(1, d, "A", 1.0) for d in (20220331, 20220630, 20220930, 20221231)]
    out = market.dropped_projects(snapshot(spark, *steady, (2, 20220331, "A", 1.0), (2, 20220930, "A", 1.0),
                                           (3, 20220331, "B", 1.0)))
    assert sorted((r.Project_Key, r.Year, r.Quarter) for r in out.collect()) == [(2, 2022, "Q2"), (2, 2022, "Q4")]


def test_revisions_pass_over_versions_without_the_project(spark):
    facts = spark.createDataFrame(
        [(1, "f", 1, 20230331, 1, 10.0, None), (2, "f", 1, 20230331, 3, 12.0, None), (3, "f", 1, 20230331, 4, 12.0, 5.0),
         (4, "f", 2, 20230331, 2, 7.0, 7.0), (5, "f", 1, 20230331, 4, 12.0, 6.0)],
        "Surrogate_ID long, File_Name string, Project_Key long, Date_Key int, Import_Date int, NLA double, GFA double")
    out = market.measure_revisions(facts, ["NLA", "GFA"])
    assert sorted((r.Import_Date, r.measure, r.old_value, r.new_value) for r in out.collect()) == [
        (3, "NLA", 10.0, 12.0), (4, "GFA", None, 6.0)]


def test_competitors_across_the_date_line_and_at_the_pole(spark):
    projects = spark.createDataFrame(
        [(1, "OFFICE", 1.0, 0.0, 179.99), (2, "OFFICE", 2.0, 0.0, -179.99), (3, "OFFICE", None, 0.0, -179.99),
         (4, "RETAIL", 8.0, 0.0, 179.99), (5, "HOTEL", 3.0, 89.99, 0.0), (6, "HOTEL", 4.0, 89.99, 180.0),
         (7, "HOTEL", 5.0, 89.9, 90.0)],
        "Project_Key long, Sector string, supply double, Latitude double, Longtitude double")
    out = market.competing_supply(projects, 5.0)
    assert sorted((r.Project_Key, r.n_competitors, r.competing_supply) for r in out.collect()) == [
        (1, 2, 2.0), (2, 2, 1.0), (3, 2, 3.0), (4, 0, 0.0), (5, 1, 4.0), (6, 1, 3.0), (7, 0, 0.0)]


@pytest.fixture
def entries(spark):
    rows = [(1, "City", "ha noi", "Ha Noi"), (2, "Nationality", "Nhật Bản", "Nippon"), (3, "Nationality", "nhat ban", "Japan"),
            (4, "Industry_Lv1", "thép", "Steel")]
    return spark.createDataFrame(rows, "entry_id long, domain string, raw_value string, cleaned_value string").selectExpr(
        "*", "CAST(NULL AS string) AS sector")


def test_investment_flows_count_rows_read_twice_once(spark, entries):
    first = ("f", 1, "20230331", " Hà Nội", "NHẬT BẢN", "thep ", "1,000", None)
    rows = spark.createDataFrame(
        [first, first, ("f", 2, "20230101", "ha noi", "nhat ban", "Thép", "5", "N/A"), ("f", 3, None, None, None, None, None, None),
         ("f", 4, "20230231", "elsewhere", None, "thep", "TBC", "2")],
        "_file string, _row long, Date_Key string, City string, Investor_Nationality string, Industry_Lv1 string, "
        "Registered_FDI string, Additional_FDI string")
    out = {tuple(r) for r in parks.investment_flows(rows, entries).collect()}
    assert out == {(2023, "Q1", "Ha Noi", "Japan", "Steel", 2, 1005.0, None), (None, None, None, None, "Steel", 1, None, 2.0)}


def test_park_counts_compare_files_on_both_sides(spark, entries):
    rows = spark.createDataFrame(
        [("both.xlsx", 1, "ha noi", "20230331", "a"), ("both.xlsx", 1, "ha noi", "20230331", "a"),
         ("both.xlsx", 2, "ha noi", "20230331", "N/A"), ("new.xlsx", 1, "ha noi", "20230331", "a")],
        "_file string, _row long, City string, Date_Key string, Sub_Project_Name string")
    facts = spark.createDataFrame(
        [("both", "Ha Noi", 20230331, 2), ("both", "Ha Noi", 20230331, 2), ("both", None, 20230331, 2), ("both", "Ha Noi", 20230331, 1),
         ("old", "Ha Noi", 20230331, 1)], "File_Name string, City string, Date_Key int, Import_Date int")
    out = parks.reconcile_counts(parks.submitted_counts(rows, entries), rows, facts)
    assert {tuple(r) for r in out.collect()} == {("both", "Ha Noi", 20230331, 2, 2, "match"), ("both", None, 20230331, 0, 1, "differs")}
