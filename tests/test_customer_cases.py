"""Customer and provider analyses on a small made-up marketplace, with results worked out by hand."""

import datetime as dt

import pytest

from keelson.plans.marketplace import customers
from keelson.sources import schemas


def day(month, d):
    return dt.date(2020, month, d)


@pytest.fixture(scope="module")
def jobs(spark):
    return spark.createDataFrame(
        [("u1", "a", day(1, 1), day(1, 3), "Art"), ("u1", "b", day(1, 5), day(3, 5), "Art"),
         ("u2", "c", day(1, 1), None, "Art"), ("u3", "d", day(2, 1), day(2, 1), "Zoo")], schemas.JOBS)


@pytest.fixture(scope="module")
def bids(spark):
    prices = [("a", "p", 1000), ("a", "q", 2000), ("a", "p", 1700), ("c", "p", None), ("c", "q", 500), (None, "q", 200),
              ("d", "p", 300)]
    return spark.createDataFrame([(*row, None, None) for row in prices], schemas.BIDS)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_channel_funnel(spark, jobs, bids):
    users = spark.createDataFrame([("u1", "web"), ("u2", "web"), ("u3", None), ("u4", "web")], schemas.CATEGORIES)
    assert found(customers.channel_funnel(users, jobs, bids)) == {("web", 3, 2, 2, 1, 1), (None, 1, 1, 1, 1, 0)}


def test_customer_retention(jobs):
    assert found(customers.customer_retention(jobs)) == {
        (day(1, 1), 0, 1, 1, 1.0), (day(1, 1), 1, 1, 0, 0.0), (day(1, 1), 2, 1, 1, 1.0),
        (day(2, 1), 0, 1, 1, 1.0), (day(2, 1), 1, 1, 0, 0.0)}


def test_provider_scorecard(jobs, bids):
    assert found(customers.provider_scorecard(bids, jobs)) == {("p", 4, 10, 3, 2, 1, 1, 0), ("q", 3, 9, 2, 1, 1, 0, 1)}


def test_time_to_booking(jobs):
    got = sorted(tuple(r) for r in customers.time_to_booking(jobs).collect())
    assert [r[:4] for r in got] == [("Art", 2, 3, 1), ("Art", 60, 2, 1), ("Zoo", 0, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([1 / 3, 2 / 3, 1])


def test_area_activity(jobs):
    assert found(customers.area_activity(jobs)) == {("Art", 1, 2, 3, 1), ("Art", 3, 2, None, 1), ("Zoo", 2, 1, 1, 1)}
