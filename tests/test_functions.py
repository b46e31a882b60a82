"""Scalar column expressions on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from keelson.functions import (
    dollars,
    mean_dollars,
    money_label,
    month_name_of_number,
    pad,
    parse_iso_date,
    percent,
    percent_label,
    round_half_even,
    rounded_ratio,
    weekday_name,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_rounding_is_exact_and_half_away_from_zero(spark):
    cases = [((1, 32), Decimal("3.13")), ((1, 8), Decimal("12.50")), ((1, 3), Decimal("33.33")),
             ((2, 3), Decimal("66.67")), ((1, 1), Decimal("100.00")), ((0, 5), Decimal("0.00"))]
    for (a, b), want in cases:
        assert one(spark, percent(F.col("a"), F.col("b")), "a long, b long", (a, b)) == want
    assert one(spark, percent(F.col("a"), F.col("b")), "a long, b long", (1, 0)) is None
    assert one(spark, rounded_ratio(F.col("a"), F.col("b"), 0), "a long, b long", (-5, 2)) == -3
    assert one(spark, rounded_ratio(F.col("a"), F.col("b"), 0), "a long, b long", (5, 2)) == 3
    assert one(spark, mean_dollars(F.col("a"), F.col("b")), "a long, b long", (10001, 2)) == \
        Decimal("50.01")
    assert one(spark, dollars(F.col("a")), "a int", (123456,)) == Decimal("1234.56")


def test_banker_rounding(spark):
    got = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (0.49,)], "p double") \
        .select(round_half_even(F.col("p")).alias("r")).collect()
    assert [r.r for r in got] == [0.0, 2.0, 2.0, 0.0]


def test_padding_and_labels(spark):
    assert one(spark, pad(F.col("s"), 7), "s string", ("12",)) == "     12"
    assert one(spark, pad(F.col("s"), 3), "s string", ("123456",)) == "123456"
    assert one(spark, pad(F.col("s"), 5), "s string", (None,)) == "     "
    assert one(spark, pad(F.col("s"), 3, " bid(s)"), "s string", ("7",)) == "  7 bid(s)"
    assert one(spark, pad(percent_label(F.col("d")), 10), "d decimal(7,2)",
               (Decimal("100.00"),)) == "  100.00 %"
    assert one(spark, pad(money_label(F.col("d")), 10), "d decimal(14,2)",
               (Decimal("12345.60"),)) == " $12345.60"
    assert one(spark, money_label(F.col("d")), "d decimal(14,2)", (None,)) is None


def test_strict_date_parsing(spark):
    texts = ["2014-03-02", "2014-02-30", "2014-1-7", "20140115", "03/05/2014", "",
             "2014-03-02\n", " 2014-03-02", "2014-13-01"]
    got = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select(parse_iso_date(F.col("t")).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2014, 3, 2)] + [None] * (len(texts) - 1)


def test_names(spark):
    assert one(spark, month_name_of_number(F.col("m")), "m int", (9,)) == "September"
    assert one(spark, month_name_of_number(F.col("m")), "m int", (13,)) is None
    assert one(spark, weekday_name(F.col("d")), "d date", (dt.date(2014, 3, 2),)) == "Sunday"


def test_rounding_does_not_overflow_on_huge_sums(spark):
    big = 9_000_000_000_000_000_000
    got = one(spark, mean_dollars(F.col("a").cast("decimal(38,0)"), F.col("b")),
              "a string, b long", (str(big), 3_000_000_000_000_000))
    assert got == Decimal("30.00")
