"""Hand-made edge cases of the marketplace reports. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from keelson.operators.constraints import accept_unique, violations
from keelson.plans.marketplace import formatted, reports
from keelson.sources import read_csv, schemas, write_csv

D = dt.date
JOBS = "user_id string, job_id string, posted_date date, booked_date date, area string"
BIDS = "job_id string, provider_id string, price_cents int, hours double, bid_type string"


def jobs(spark, rows):
    return spark.createDataFrame(rows, JOBS)


def test_months_ignore_the_year(spark):
    df = jobs(spark, [("u1", "j1", D(2015, 12, 1), D(2015, 12, 3), "A"),
                      ("u1", "j2", D(2016, 1, 1), D(2016, 1, 2), "A")])
    by_month = {r.month_num: r for r in reports.new_vs_repeat(df).collect()}
    assert set(by_month) == {1}
    assert (by_month[1].new_customers, by_month[1].repeat_customers) == (1, None)
    ym = {(r.year, r.month_num): (r.new_customers, r.repeat_customers)
          for r in reports.new_vs_repeat_year_month(df).collect()}
    assert ym == {(2015, 12): (1, 0), (2016, 1): (0, 1)}


def test_monthly_report_needs_postings_and_bookings(spark):
    df = jobs(spark, [("u1", "j1", D(2015, 2, 1), None, "A"),
                      ("u1", "j2", D(2015, 3, 30), D(2015, 4, 2), "A"),
                      ("u2", "j3", D(2015, 4, 5), D(2015, 4, 6), "A")])
    rows = [tuple(r) for r in reports.monthly_posted_booked(df).collect()]
    assert rows == [("April", 4, 1, 2), ("Total", None, 1, 2)]
    empty = [tuple(r) for r in reports.monthly_posted_booked(jobs(spark, [])).collect()]
    assert empty == [("Total", None, None, None)]


def test_booking_conversion_gaps_and_missing_posting(spark):
    df = jobs(spark, [("u", "a", D(2015, 5, 10), D(2015, 5, 9), "A"),
                      ("u", "b", D(2015, 5, 10), D(2015, 5, 10), "A"),
                      ("u", "c", D(2015, 5, 10), D(2015, 5, 15), "A"),
                      ("u", "d", D(2015, 5, 10), D(2015, 5, 16), "A"),
                      ("u", "e", D(2015, 6, 1), D(2015, 6, 20), "A"),
                      ("u", "f", None, D(2015, 5, 1), "A")])
    rows = [tuple(r) for r in reports.booking_conversion(df).collect()]
    assert rows == [("May", 5, 4, 4, Decimal("100.00"), 3, Decimal("75.00"))]


def test_null_group_loses_bookings_and_zero_is_null(spark):
    df = jobs(spark, [("u", "a", D(2015, 1, 1), D(2015, 1, 2), None),
                      ("u", "b", D(2015, 1, 1), None, None),
                      ("u", "c", D(2015, 1, 1), None, "Never"),
                      ("u", "d", D(2015, 1, 1), D(2015, 1, 2), "Good")])
    got = {(r.area, r.is_total): (r.posted, r.booked, r.booking_rate)
           for r in reports.booking_rate(df, "area").collect()}
    assert got[(None, False)] == (2, None, None)
    assert got[("Never", False)] == (1, None, None)
    assert got[("Good", False)] == (1, 1, Decimal("100.00"))
    assert got[(None, True)] == (4, 1, Decimal("25.00"))
    matched = {(r.area, r.is_total): r.booked
               for r in reports.booking_rate(df, "area", match_null_group=True).collect()}
    assert matched[(None, False)] == 1 and matched[(None, True)] == 2


def test_channel_join_drops_users_without_a_row(spark):
    df = jobs(spark, [("u1", "a", D(2015, 1, 1), D(2015, 1, 2), "A"),
                      ("u2", "b", D(2015, 1, 1), D(2015, 1, 2), "A"),
                      ("u3", "c", D(2015, 1, 1), D(2015, 1, 2), "A")])
    cats = spark.createDataFrame([("u1", "Radio"), ("u2", None)], "user_id string, channel string")
    got = {(r.channel, r.is_total): (r.posted, r.booked)
           for r in reports.booking_rate_by_channel(df, cats).collect()}
    assert got == {("Radio", False): (1, 1), (None, False): (1, None), (None, True): (2, 1)}


def test_single_booking_counts_job_rows(spark):
    df = jobs(spark, [("u1", "a", D(2015, 1, 1), D(2015, 1, 5), "A"),
                      ("u1", "b", D(2015, 1, 1), D(2015, 1, 5), "A"),
                      ("u2", "c", D(2015, 1, 1), D(2015, 1, 5), "A"),
                      ("u2", "d", D(2015, 1, 1), None, "A"),
                      ("u3", "e", D(2015, 1, 1), D(2015, 1, 5), "A"),
                      ("u3", "f", D(2015, 1, 1), D(2015, 1, 6), "A")])
    assert reports.single_booking_jobs(df).first()[0] == 3
    assert reports.exact_single_booking_users(df).first()[0] == 1
    assert formatted.single_booking_formatted(jobs(spark, [])).first()[0] == " " * 12 + "0"


def test_bid_reports_ties_nulls_and_repeats(spark):
    bids = spark.createDataFrame([
        ("j1", "p1", 5000, 1.0, "fixed"), ("j1", "p2", 5000, 1.0, "fixed"),
        ("j1", "p3", 2500, 1.0, "fixed"), ("j2", "p1", 1000, 1.0, "hourly"),
        ("j2", "p1", 1000, 1.0, "hourly"), ("j3", "p4", None, 1.0, "fixed"),
        (None, "p5", 700, 1.0, "fixed")], BIDS)
    top = sorted(tuple(r) for r in reports.top_bids(bids).collect())
    assert top == [("j1", Decimal("50.00"), "p1"), ("j1", Decimal("50.00"), "p2"),
                   ("j2", Decimal("10.00"), "p1"), ("j2", Decimal("10.00"), "p1")]
    stats = {r.job_id: (r.num_bids, r.avg_payment) for r in reports.bid_stats(bids).collect()}
    assert stats == {"j1": (3, Decimal("41.67")), "j2": (2, Decimal("10.00")),
                     "j3": (1, None), None: (0, Decimal("7.00"))}
    hist = [tuple(r) for r in reports.bid_histogram(bids).collect()]
    assert hist == [(0, 0), (1, 1), (2, 1), (3, 1)]
    labels = [tuple(r) for r in formatted.bid_histogram_formatted(bids).collect()]
    assert labels[1] == (2, "  1 bid(s)", "    1")


def test_rates_round_half_away_and_labels_are_never_cut(spark):
    rows = [("u", f"j{i}", D(2015, 3, 1), D(2015, 3, 2) if i == 0 else None, "A")
            for i in range(32)]
    out = formatted.booking_conversion_formatted(jobs(spark, rows)).first()
    assert out.pct_booked == "  3.13 %" and out.pct_booked_5day == "      3.13 %"
    many = [("u", f"k{i}", D(2015, 3, 1), D(2015, 3, 2), "A") for i in range(12345)]
    wide = formatted.booking_conversion_formatted(jobs(spark, many)).first()
    assert wide.posted == "12345" and wide.month == "    March"


def test_acceptance_and_violations(spark):
    raw = jobs(spark, [("u", "a", D(2015, 1, 1), None, "A"), ("u", "a", D(2015, 1, 1), None, "A"),
                       ("u", "b", D(2015, 1, 1), None, "A"), ("u", "b", D(2015, 1, 1), None, "B"),
                       (None, "c", D(2015, 1, 1), None, "A"), ("u", None, D(2015, 1, 1), None, "A"),
                       ("u", "d", None, None, None)])
    ok, bad = accept_unique(raw, "job_id", ["user_id"])
    assert sorted(r.job_id for r in ok.collect()) == ["a", "d"]
    assert sorted((r.job_id or "", r.rule) for r in bad.collect()) == sorted(
        [("b", "duplicate_key"), ("b", "duplicate_key"), ("c", "not_null"), ("", "null_key")])
    v = {(r.column_name, r.rule): r.violations
         for r in violations(raw, "jobs", "job_id", ["user_id"]).collect()}
    assert v == {("user_id", "not_null"): 1, ("job_id", "null_key"): 1,
                 ("job_id", "duplicate_key"): 2}


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark, scratch):
    # Made-up text with a comma, doubled quotes and padding.
    df = spark.createDataFrame([("  x", 'He said "hi", then left', None),
                                ("y  ", "plain", 3)], "a string, b string, c int")
    path = write_csv(df, os.path.join(scratch, "out"), order_by=["a"], single_file=True)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    inferred = read_csv(spark, path)
    assert inferred.columns == ["a", "b", "c"]


def test_declared_schema_reads_ids_as_text(spark, scratch):
    df = spark.createDataFrame([("000123", "a")], "user_id string, channel string")
    path = write_csv(df, os.path.join(scratch, "cats"), single_file=True)
    back = read_csv(spark, path, schemas.CATEGORIES).first()
    assert back.user_id == "000123"


def test_quarantine_matches_violation_counts(spark, data_root):
    from collections import Counter

    from keelson.plans.marketplace import queries as mq
    folder = os.path.join(data_root, "odd")
    rules = Counter((r.table_name, r.rule) for r in mq.quarantined(spark, folder).collect())
    v = {(r.table_name, r.rule): r.violations for r in mq.violations(spark, folder).collect()}
    assert rules[("jobs", "null_key")] == v[("jobs", "null_key")]
    raw = spark.read.parquet(os.path.join(folder, "jobs.parquet"))
    assert rules[("jobs", "not_null")] == raw.where("user_id is null and job_id is not null").count()
    clean = raw.where("user_id is not null and job_id is not null")
    versions = clean.distinct().groupBy("job_id").count().where("count > 1")
    assert rules[("jobs", "duplicate_key")] == clean.join(versions, "job_id", "left_semi").count()


def test_period_and_exact_user_options(spark):
    df = jobs(spark, [("u1", "j1", D(2015, 12, 1), D(2015, 12, 3), "A"),
                      ("u1", "j2", D(2016, 1, 1), D(2016, 1, 2), "A")])
    assert reports.new_vs_repeat(df, period="year_month").columns == \
        reports.new_vs_repeat_year_month(df).columns
    assert reports.monthly_posted_booked(df, period="year_month").count() == 3
    assert reports.single_booking_jobs(df, exact_users=True).first()[0] == 0


def test_acceptance_with_a_hot_key(spark):
    # Made-up skewed table: one key holds most rows as copies, another has many versions.
    from pyspark.sql import functions as F
    copies = spark.range(30000).select(F.lit("u").alias("user_id"), F.lit("hot").alias("job_id"),
                                       F.lit(None).cast("date").alias("posted_date"),
                                       F.lit(None).cast("date").alias("booked_date"),
                                       F.lit("A").alias("area"))
    versions = spark.range(20000).select(F.lit("u").alias("user_id"), F.lit("busy").alias("job_id"),
                                         F.lit(None).cast("date").alias("posted_date"),
                                         F.lit(None).cast("date").alias("booked_date"),
                                         F.col("id").cast("string").alias("area"))
    others = spark.range(500).select(F.lit("v").alias("user_id"),
                                     F.concat(F.lit("j"), F.col("id").cast("string")).alias("job_id"),
                                     F.lit(None).cast("date").alias("posted_date"),
                                     F.lit(None).cast("date").alias("booked_date"),
                                     F.lit("B").alias("area"))
    raw = copies.unionByName(versions).unionByName(others).repartition(8)
    ok, bad = accept_unique(raw, "job_id", ["user_id"])
    got = {r.job_id for r in ok.collect()}
    assert "hot" in got and "busy" not in got and len(got) == 501
    assert bad.where("job_id = 'busy'").count() == 20000
