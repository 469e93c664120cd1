"""Reading rules for numbers and dates in the all-text feeds."""

import datetime as dt
import math

from pyspark.sql import functions as F

from martforge.functions.money import exact, rev
from martforge.functions.ordering import desc_text
from martforge.functions.parsing import date_text, int_text, number_text, utc_date


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_text(spark):
    values = ["12", " 7 ", "+5", "-3", "2.5", ".5", "-0.7", "12.", "x", "1e2", "1,000",
              "", None, "2147483647", "2147483648", "-2147483648", "99999999999999999999",
              "\t4\n"]
    got = _one(spark, int_text, values)
    assert got == [12, 7, 5, -3, 2, 0, 0, 12, None, None, None, None, None, 2147483647,
                   None, -2147483648, None, 4]


def test_number_text(spark):
    values = ["12.50", " 3 ", "1e2", "-4.5", "NaN", "nan", "Infinity", "-INFINITY", "inf",
              "1d", "0x1p3", "1,299.00", "$12.50", "n/a", None, ".5"]
    got = _one(spark, number_text, values)
    assert got[:4] == [12.5, 3.0, 100.0, -4.5]
    assert math.isnan(got[4]) and math.isnan(got[5])
    assert got[6] == float("inf") and got[7] == float("-inf")
    assert got[8:15] == [None] * 7
    assert got[15] == 0.5


def test_date_text(spark):
    values = ["2026-03-14", " 2026-03-14", "2026-03-14T10:00:00", "2026-03-14 10:00",
              "2026/03/14", "14-03-2026", "2026-02-30", "2026-3-14", None, "2026-03-14x"]
    got = _one(spark, date_text, values)
    d = dt.date(2026, 3, 14)
    assert got == [d, d, d, d, None, None, None, None, None, None]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("select timestamp'2026-03-01 02:00:00 UTC' as t")
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_desc_text_reverses_code_point_order(spark):
    values = ["a", "ab", "b", "", "é", "Z", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.orderBy(desc_text("v")).collect()]
    assert got == sorted(values, key=lambda s: [ord(c) for c in s], reverse=True)


def test_exact_money_ignores_non_finite(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),), (float("inf"),), (None,)],
                               "x double")
    assert df.agg(rev("x")).first()[0] == 0.3
    assert [r[0] for r in df.select(exact("x").isNull()).collect()] == [
        False, False, True, True, True]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,)], "x double")
    got = [r["r"] for r in df.groupBy("x").agg(rev("x").alias("r")).orderBy("x").collect()]
    assert got == [-0.13, 0.13]
