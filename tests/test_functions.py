"""Column helpers on small made-up values, including odd ones."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from climalake.functions import (
    blank_to_null,
    file_year,
    fixed_width_fields,
    parse_compact_date,
    parse_int64,
    rounded_mean,
    strip_ws,
)
from climalake.functions.numbers import rounded_quotient, sum_in_parts


def test_compact_dates_are_strict(spark):
    vals = ["20200101", "20200230", "20201301", "2020-01-15", "", " 20200101", "2020011",
            "20240229", "19000101", None]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [r[0] for r in df.select(parse_compact_date("d")).collect()]
    assert got == [dt.date(2020, 1, 1), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), dt.date(1900, 1, 1), None]


def test_int64_parsing(spark):
    vals = ["12", " -7 ", "12.5", "NaN", "", "-9999", "+3", "9223372036854775807",
            "9223372036854775808", "007", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_int64("v")).collect()]
    assert got == [12, -7, None, None, None, -9999, None, 9223372036854775807, None, 7, None]


def test_file_year(spark):
    df = spark.createDataFrame([("2020.csv",), ("1999_20240101.csv",), ("x.csv",)], "f string")
    assert [r[0] for r in df.select(file_year("f")).collect()] == [2020, 1999, None]


def test_rounded_mean_half_away_from_zero(spark):
    # Means of tenths that land exactly on a half hundredth.
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (3, None), (4, 5)],
                               "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v", 10).alias("m")).collect()}
    # (1 + 2) / 2 / 10 = 0.15 -> 0.15; check a .xx5 case separately below.
    assert got[1] == decimal.Decimal("0.15")
    assert got[2] == decimal.Decimal("-0.15")
    assert got[3] is None
    assert got[4] == decimal.Decimal("0.50")
    df2 = spark.createDataFrame([(1, 1), (1, 0), (1, 0), (1, 0)], "g int, v int")
    # 1 / 4 / 10 = 0.025 -> 0.03 (half away from zero)
    assert df2.groupBy("g").agg(rounded_mean("v", 10).alias("m")).first().m == \
        decimal.Decimal("0.03")
    df3 = spark.createDataFrame([(1, -1), (1, 0), (1, 0), (1, 0)], "g int, v int")
    assert df3.groupBy("g").agg(rounded_mean("v", 10).alias("m")).first().m == \
        decimal.Decimal("-0.03")


def test_rounded_mean_of_fractional_values(spark):
    df = spark.createDataFrame([(1, 12.5), (1, 13.0)], "g int, v double")
    m = df.groupBy("g").agg(rounded_mean("v", 10, parts=10_000).alias("m")).first().m
    assert m == decimal.Decimal("1.28")  # 1.275 -> 1.28


def test_strip_and_blank(spark):
    # Made-up padded field values: tabs, carriage returns, spaces.
    df = spark.createDataFrame([("\t a b \r",), ("   ",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(blank_to_null(strip_ws("s"))).collect()]
    assert got == ["a b", None, None, None]


def test_fixed_width_short_lines(spark):
    df = spark.createDataFrame([("AB  name here",), ("CD",), ("EF\tX",)], "line string")
    got = [tuple(r) for r in df.select(*fixed_width_fields("line", ["c", "n"], [1, 4]))
           .collect()]
    assert got == [("AB", "name here"), ("CD", None), ("EF", "X")]


def test_a_value_that_ends_in_a_line_break_is_no_integer(spark):
    rows = [("12",), (" 12 ",), ("12\n",), ("12\r",), ("12\r\n",), ("\n12",), ("-9999",)]
    got = spark.createDataFrame(rows, "v string").select(parse_int64("v").alias("v")).collect()
    assert [r.v for r in got] == [12, 12, None, None, None, None, -9999]


def test_sum_in_parts_is_exact_for_any_size(spark):
    rows = [(0.25,), (-10_000.5,), (9e18,), (None,)]
    total = spark.createDataFrame(rows, "v double").agg(sum_in_parts("v", 4).alias("s")).first().s
    assert total == 1 - 40_002 + 4 * 9 * 10 ** 18


def test_compact_dates_need_no_pattern_parser(spark, capsys):
    # A parser with a date pattern takes most of the time of reading raw rows.
    df = spark.createDataFrame([("20200101\n",), ("00010101",), ("99991231",)], "d string").select(
        parse_compact_date("d").alias("d"))
    assert [r.d for r in df.collect()] == [None, dt.date(1, 1, 1), dt.date(9999, 12, 31)]
    df.explain()
    assert "yyyyMMdd" not in capsys.readouterr().out


def test_quotients_are_exact_on_both_sides_of_the_64_bit_bound(spark):
    rows = [(5, 1000), (-5, 1000), (20 * 10**15, 10**12), (20 * 10**15 + 1, 10**12), (7, 0), (None, 3)]
    df = spark.createDataFrame([(None if t is None else decimal.Decimal(t), n) for t, n in rows],
                               "t decimal(38,0), n bigint")
    column = rounded_quotient(F.col("t"), F.col("n"), 1)
    got = [None if r[0] is None else str(r[0]) for r in df.select(column).collect()]
    assert got == ["0.01", "-0.01", "20000.00", "20000.00", None, None]
    # Ordinary totals are divided as integers.
    assert " div " in df.select(column).columns[0]
