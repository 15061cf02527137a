"""Cell builders on small, hand-made rows, odd ones included."""

import datetime
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyfold import functions as fx


def apply(spark, builder, values, out_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {out_type}")
    return [r[0] for r in df.orderBy("i").select(builder(F.col("v"))).collect()]


def test_squish(spark):
    values = ["a \tb\n", "  ", None, "x  y", " lead", "keep"]
    assert apply(spark, fx.squish, values) == ["a b", None, None, "x y", "lead", "keep"]


def test_strip_ws_removes_exactly_unicode_white_space(spark):
    values = [f"{chr(cp)}a{chr(cp)}b{chr(cp)}" for cp in range(1, 0xD800)]
    expected = apply(spark, lambda c: F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""), values)
    assert apply(spark, fx.strip_ws, values) == expected


def test_title_case_examples(spark):
    values = ["o'neil 2nd-floor a/b", "ßau", "Q7ZK", None, "", "áb"]
    assert apply(spark, fx.title_case, values) == ["O'Neil 2Nd-Floor A/B", "Ssau", "Q7Zk", None, "", "ÁB"]


# Latin letters up to Latin Extended-B, plus the Vietnamese letters of Latin Extended Additional.
# U+019B is left out: its upper-case partner was added in Unicode 16, and Python and the JVM
# here ship different Unicode versions, so their case tables disagree on it alone.
latin = st.text(alphabet=st.one_of(
    st.characters(min_codepoint=0x20, max_codepoint=0x24F, blacklist_categories=("Cs",), blacklist_characters="\u019b"),
    st.characters(min_codepoint=0x1EA0, max_codepoint=0x1EF9)), max_size=30)


def title_rule(text):
    """The rule itself: cased means an upper, lower or title-case letter; a cased letter after a
    non-cased character takes its full title form, other cased letters their lower form."""
    out, previous_cased = [], False
    for ch in text:
        cased = unicodedata.category(ch) in ("Lu", "Ll", "Lt")
        out.append((ch.lower() if previous_cased else ch.title()) if cased else ch)
        previous_cased = cased
    return "".join(out)


@settings(max_examples=80, deadline=None)
@given(st.lists(latin, min_size=1, max_size=20))
def test_title_case_follows_the_rule_on_latin_text(spark, texts):
    assert apply(spark, fx.title_case, texts) == [title_rule(t) for t in texts]


@settings(max_examples=40, deadline=None)
@given(st.lists(latin.filter(lambda t: "\u00aa" not in t and "\u00ba" not in t), min_size=1, max_size=20))
def test_title_case_equals_python_title_without_ordinal_indicators(spark, texts):
    # Python also counts the ordinal indicators U+00AA and U+00BA as cased; the rule does not.
    assert apply(spark, fx.title_case, texts) == [t.title() for t in texts]


def test_title_case_is_idempotent(spark):
    values = ["mcDONALD's 3rd", "đà nẵng"]
    once = apply(spark, fx.title_case, values)
    assert apply(spark, fx.title_case, once) == once


def test_ascii_fold_composed_and_decomposed(spark):
    composed = "Đà Nẵng"
    decomposed = unicodedata.normalize("NFD", composed)
    out = apply(spark, fx.ascii_fold, [composed, decomposed, None, "中文", "Kiểm tra"])
    assert out == ["Da Nang", "Da Nang", None, "中文", "Kiem tra"]


def test_match_key(spark):
    assert apply(spark, fx.match_key, ["  Bac VAN\t", "  ", None]) == ["bac van", "", None]


def test_null_tokens(spark):
    values = ["n/a", "#DIV/0!", "$-", "FALSE", " NULL ", "NA", "Na", "nan", "N/A units", "0", None]
    assert apply(spark, fx.null_tokens, values) == [None, None, None, None, None, None, "Na", None, "N/A units", "0", None]


def test_parse_double(spark):
    values = ["1,234.5", "1e3", "12d", "nan", "5%", "inf", "0", " 7 ", "-.5", "1_000", "0x1p3", None, "1e999"]
    assert apply(spark, fx.parse_double, values) == [1234.5, 1000.0, None, None, None, None, 0.0, 7.0, -0.5,
                                                     None, None, None, None]


def test_parse_int(spark):
    values = ["2018.0", "1,234", "3.7", "1e3", "N/A", "", None, "99999999999999999999", "-5"]
    assert apply(spark, fx.parse_int, values) == [2018, 1234, None, None, None, None, None, None, -5]


def test_strip_decimal_zero(spark):
    values = ["12.0", "-3.0", "12.00", "12.5", "1,234.0", " 12.0", "12.0\n", None]
    assert apply(spark, fx.strip_decimal_zero, values) == ["12", "-3", "12.00", "12.5", "1,234.0", " 12.0", "12.0\n", None]


def test_date_keys(spark):
    values = ["20230331", "20230231", " 20221231 ", "2023033", None]
    assert apply(spark, fx.date_key, values) == [20230331, None, 20221231, None, None]


def test_iso_dates(spark):
    values = ["2022-11-30", "2022-11-30 00:00:00", "20/10/2022", "2023-02-31", "", None]
    assert apply(spark, fx.parse_iso_date, values) == [datetime.date(2022, 11, 30), datetime.date(2022, 11, 30),
                                                       None, None, None, None]


def test_news_time(spark):
    values = ["Cập nhật: 06/09/2022 11:09 (GMT+7)", "31/02/2022 10:00", "no time", None]
    assert apply(spark, fx.news_time, values) == [datetime.datetime(2022, 9, 6, 11, 9), None, None, None]


def test_audit_number(spark):
    df = spark.createDataFrame([(3.7,), (-3.7,), (None,)], "v double")
    assert [r[0] for r in df.select(fx.audit_number(F.col("v"))).collect()] == [3, -3, 0]


@pytest.mark.parametrize("values,expected", [([0.7, 0.3], 1), ([0.1] * 10, 1), ([-0.7, -0.3], -1)])
def test_exact_sums_do_not_depend_on_float_error(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert df.agg(fx.audit_total(F.col("v"))).collect()[0][0] == expected


def test_clean_cells_equals_cell_by_cell_profile(spark, sf0001):
    from tallyfold.operators.cleaning import clean_cell, clean_cells
    from tallyfold.sources.tables import read_table
    cols = ["Sector", "Date_Key", "Project_Name", "Project_City_Name", "Grade", "NLA", "Primary_Price", "Remark"]
    rows = read_table(spark, sf0001, "sector_rows", columns=["_file", "_row", *cols])
    for zero in (True, False):
        fast = clean_cells(rows, zero_is_null=zero, comma_free=("NLA",))
        slow = rows.select("_file", "_row", *[clean_cell(F.col(c), zero, c == "NLA").alias(c) for c in cols])
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_fold_sql_equals_fold_column(spark, sf0001):
    from tallyfold.operators.cleaning import fold_columns
    from tallyfold.sources.tables import read_table
    rows = read_table(spark, sf0001, "sector_rows", columns=["_file", "_row", "Project_District_Name"])
    a = fold_columns(rows, ["Project_District_Name"])
    b = rows.select("_file", "_row", fx.ascii_fold(F.col("Project_District_Name")).alias("Project_District_Name"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_of_cleaning_does_not_grow_with_the_columns(spark):
    from tallyfold.operators.cleaning import clean_cells, parse_doubles

    def patterns(n):
        rows = spark.createDataFrame([], ", ".join(f"c{i} string" for i in range(n)))
        plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (clean_cells(rows), parse_doubles(rows, rows.columns))]
        return [plan.count("regexp_replace") for plan in plans]

    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation,"
                   "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation")
    try:
        few, many = patterns(2), patterns(40)
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert few == many and min(few) > 0
