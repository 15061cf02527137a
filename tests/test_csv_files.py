"""The splittable CSV reader against decoding each file whole."""

import random

import pytest
from pyspark.sql import functions as F

from tallyfold.sources.csv_files import ends_with_line, read_csv_files

COLUMNS = ["City", "Name", "Absent", "Note"]


@pytest.fixture
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_that_leave_a_cell_open(spark):
    lines = {"a,b": True, 'a,"b': False, '"a""",b': True, '5",b': True, 'x;",";': False, '"a" b,c': False, "a\rb": False, '"a",b\r': True,
             "": True, '"' + 'x""' * 50_000 + '"': True}
    df = spark.createDataFrame([(k,) for k in lines], "line string")
    got = {r[0]: r[1] for r in df.select("line", ends_with_line(F.col("line"), ",")).collect()}
    assert got == lines
