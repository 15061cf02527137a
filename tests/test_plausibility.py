"""Review lists, developer shares and news coverage on small rows made up for the tests, against plain Python."""

import random

import pytest

from tallyfold.operators.market import developer_share


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_shares_of_developers_add_up(spark):
    rows = [(1, 20230131, 5.0), (1, 20230331, 10.0), (2, 20230331, 20.0), (3, 20230331, 10.0), (4, 20230331, None), (5, 20230630, 0.0)]
    snapshot = spark.createDataFrame(rows, "Project_Key long, Date_Key int, NLA double").selectExpr(
        "*", "'OFFICE' AS Sector", "CAST(NULL AS string) AS Project_City_Name", "1D AS Total_Supply", "1D AS Total_Launched_Units")
    dim = spark.createDataFrame([(1, "Acme"), (2, " ACME "), (3, "no information"), (5, "Acme")], "Project_Key long, Developer string")
    got = {(r.Quarter, r.Developer): (r.n_projects, r.supply, r.share) for r in developer_share(snapshot, dim).collect()}
    assert got == {("Q1", "acme"): (2, 30.0, 0.75), ("Q1", None): (1, 10.0, 0.25), ("Q2", "acme"): (1, 0.0, None)}
