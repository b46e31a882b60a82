"""Marketplace queries against their DuckDB statements on random dirty tables (made up here)."""

import datetime as dt
import os
import random
import tempfile

import pytest

from helpers import assert_same
from keelson.plans import statement
from keelson.plans.marketplace import queries as q
from keelson.plans.marketplace import reports

CASES = [
    (q.violations, "constraint_violations"),
    (q.monthly_posted_booked_year_month, "monthly_posted_booked_year_month"),
    (q.new_vs_repeat_year_month, "new_vs_repeat_year_month"),
    (q.booking_conversion, "booking_conversion"),
    (q.booking_conversion_formatted, "booking_conversion_formatted"),
    (q.exact_single_booking_users, "exact_single_booking_users"), (q.bid_stats, "bid_stats"),
    (q.bid_histogram, "bid_histogram"),
    (q.bid_histogram_formatted, "bid_histogram_formatted"),
]


def _tables(spark, seed, folder):
    rng = random.Random(seed)
    users = [f"u{i}" for i in range(rng.randint(0, 8))] + [None]
    areas = ["Plumbing", "plumbing", " Plumbing", "Tutoring", None, "x" * 210]
    jobs = []
    for i in range(rng.randint(0, 60)):
        posted = rng.choice([None, dt.date(2015, 1, 1) + dt.timedelta(days=rng.randint(0, 700))])
        base = posted or dt.date(2016, 6, 1)
        booked = rng.choice([None, base + dt.timedelta(days=rng.randint(-3, 9))])
        row = (rng.choice(users), rng.choice([f"j{i}", f"j{i}", None]), posted, booked,
               rng.choice(areas))
        jobs.append(row)
        if rng.random() < 0.15:
            jobs.append(row)
        if rng.random() < 0.1:
            jobs.append(row[:3] + (None, row[4]))
    cats = [(u, rng.choice(["Radio", "radio", "Radio ", None])) for u in users if u and rng.random() < 0.8]
    cats += [c for c in cats if rng.random() < 0.2]
    if users[0] is not None and rng.random() < 0.5:
        cats.append((users[0], "Email"))
    bids = [(rng.choice([f"j{rng.randint(0, 20)}", None]), f"p{rng.randint(0, 3)}",
             rng.choice([None, 0, 500, 1000, 1500, 1500]), 1.0, "fixed")
            for _ in range(rng.randint(0, 80))]
    spark.createDataFrame(jobs, "user_id string, job_id string, posted_date date, "
                                "booked_date date, area string").write.parquet(f"{folder}/jobs.parquet")
    spark.createDataFrame(cats, "user_id string, channel string").write.parquet(
        f"{folder}/categories.parquet")
    spark.createDataFrame(bids, "job_id string, provider_id string, price_cents int, hours double, "
                                "bid_type string").write.parquet(f"{folder}/bids.parquet")


@pytest.mark.parametrize("seed", range(6))
def test_random_tables_match_statements(spark, seed):
    folder = tempfile.mkdtemp(prefix=f"keelson-random-{seed}-")
    _tables(spark, seed, folder)
    for query, sql in CASES:
        assert_same(query(spark, folder), folder, statement("marketplace", sql))
    for query in (q.load, q.report_export, q.monthly_bookers_approx, q.quarantined,
                  q.bid_stats_formatted, q.top_bid_formatted, q.single_booking_users_formatted):
        assert query(spark, folder).collect() is not None
    assert os.path.isdir(folder)


def test_empty_tables_match_statements(spark):
    folder = tempfile.mkdtemp(prefix="keelson-empty-")
    spark.createDataFrame([], "user_id string, job_id string, posted_date date, booked_date date, "
                              "area string").write.parquet(f"{folder}/jobs.parquet")
    spark.createDataFrame([], "user_id string, channel string").write.parquet(
        f"{folder}/categories.parquet")
    spark.createDataFrame([], "job_id string, provider_id string, price_cents int, hours double, "
                              "bid_type string").write.parquet(f"{folder}/bids.parquet")
    for query, sql in CASES:
        assert_same(query(spark, folder), folder, statement("marketplace", sql))


def test_approximate_bookers(spark):
    rows = spark.range(50_000).selectExpr("cast(id as string) user_id", "date'2016-02-03' booked_date")
    few = spark.range(45).selectExpr("cast(id % 15 as string) user_id", "date'2016-01-03' booked_date")
    got = {r.month_num: tuple(r)[1:] for r in reports.monthly_bookers_approx(rows.union(few)).collect()}
    assert got[1] == (45, 15)
    assert got[2][0] == 50_000 and abs(got[2][1] - 50_000) < 2_500
