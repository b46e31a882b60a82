"""Plan shape checks and laws that hold on any input. Generated rows are made up for the tests."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.plans.experiment import models
from keelson.plans.experiment import queries as geo
from keelson.plans.marketplace import queries as market
from keelson.plans.marketplace import reports
from keelson.plans.marketplace.load import accepted_jobs
from keelson.plans.outcome import queries as outcome

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
LAZY_QUERIES = [
    market.monthly_posted_booked, market.new_vs_repeat, market.booking_conversion,
    market.rate_by_area, market.rate_by_channel, market.single_booking_users, market.bid_stats,
    market.top_bid, market.bid_histogram, market.violations, geo.geo_panel, geo.pre_post_means,
    geo.arm_contrast, geo.calendar_features, outcome.level_counts,
    outcome.head, outcome.info,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_udf_or_cartesian_product(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = market.top_bid(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(job_id), IsNotNull(price_cents)]" in plan
    assert "ReadSchema: struct<job_id:string,provider_id:string,price_cents:int>" in plan
    assert "WindowGroupLimit" in plan


def test_reports_do_not_change_under_repartitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    jobs = accepted_jobs(spark, folder)
    a = sorted(map(tuple, reports.booking_rate(jobs, "area").collect()), key=str)
    b = sorted(map(tuple, reports.booking_rate(jobs.repartition(13), "area").collect()), key=str)
    assert a == b


day = st.dates(min_value=dt.date(2015, 1, 1), max_value=dt.date(2016, 12, 31))
job_rows = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "u4"]),
                              st.one_of(st.none(), day),
                              st.one_of(st.none(), st.integers(-3, 20)),
                              st.sampled_from([None, "A", "B"])), min_size=0, max_size=25)


def _jobs(spark, rows):
    out = []
    for i, (u, posted, gap, area) in enumerate(rows):
        booked = None if gap is None else (posted or dt.date(2016, 1, 1)) + dt.timedelta(days=gap)
        out.append((u, f"j{i}", posted, booked, area))
    return spark.createDataFrame(
        out, "user_id string, job_id string, posted_date date, booked_date date, area string")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=job_rows)
def test_report_laws(spark, rows):
    jobs = _jobs(spark, rows)
    bookers = {}
    for r in jobs.where("booked_date is not null").collect():
        bookers.setdefault(r.booked_date.month, set()).add(r.user_id)
    for r in reports.new_vs_repeat(jobs).collect():
        assert r.new_customers + (r.repeat_customers or 0) == len(bookers[r.month_num])
    for r in reports.booking_conversion(jobs).collect():
        assert r.booked_5day <= r.booked <= r.posted
    total = [r for r in reports.booking_rate(jobs, "area", match_null_group=True).collect()
             if r.is_total][0]
    n_booked = sum(1 for r in rows if r[2] is not None)
    assert (total.booked or 0) == n_booked
    single = reports.single_booking_jobs(jobs).first()[0]
    exact = reports.exact_single_booking_users(jobs).first()[0]
    assert exact <= single


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([None, "a", "b", "c", "d"]),
                               st.one_of(st.none(), st.integers(0, 5))), max_size=30))
def test_histogram_sums_to_bids_with_a_job(spark, rows):
    bids = spark.createDataFrame([(j, "p", None if c is None else c * 500, 1.0, "fixed")
                                  for j, c in rows],
                                 "job_id string, provider_id string, price_cents int, "
                                 "hours double, bid_type string")
    hist = reports.bid_histogram(bids).collect()
    assert sum(r.bid_count * r.num_jobs for r in hist) == sum(1 for j, _ in rows if j)
    stats = reports.bid_stats(bids).collect()
    from_stats = {}
    for r in stats:
        if r.job_id is not None:
            from_stats[r.num_bids] = from_stats.get(r.num_bids, 0) + 1
    assert {r.bid_count: r.num_jobs for r in hist if r.bid_count > 0} == from_stats


def test_planted_roas_is_recovered(spark):
    # Made-up panel: 400 cities x 90 days, sales rise by exactly 3 per ad dollar in test cities.
    grid = spark.range(400 * 90).select((F.col("id") / 90).cast("long").alias("gma"),
                                        (F.col("id") % 90).alias("d"))
    size = 50 + F.col("gma") % 37
    arm = (F.col("gma") % 2).cast("int")
    date = F.date_add(F.lit("2014-01-01").cast("date"), F.col("d").cast("int"))
    cost = F.when((arm == 1) & (F.col("d") >= 60), size / 2 + F.col("d") % 5).otherwise(0.0)
    noise = (F.col("gma") * 31 + F.col("d") * 17) % 11 - 5
    panel = (grid
             .select(F.col("gma"), date.alias("date"), arm.alias("gma_group"),
                     F.lit(1).cast("long").alias("ad_clicks"), cost.alias("cost_clicks"),
                     (10 * size + 3 * cost + noise).cast("double").alias("sales")))
    row = {r.term: r for r in models.roas(panel).collect()}["cost_test"]
    assert row.estimate == pytest.approx(3.0, abs=0.05)
    assert row.ci_low < 3.0 < row.ci_high


@pytest.mark.parametrize("query", [market.monthly_posted_booked, market.new_vs_repeat,
                                   market.booking_conversion, market.rate_by_area,
                                   market.rate_by_channel],
                         ids=lambda q: q.__name__)
def test_reports_scan_jobs_once(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    assert final.count("jobs.parquet") == 1
