"""Price guide, provider suggestions and the intake of arriving bids, on small made-up tables."""

import numpy as np
import pytest

from keelson.operators.profile import group_quantiles
from keelson.plans.marketplace import guides, intake
from keelson.sources import schemas

NAN = float("nan")


def test_group_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {("a", 1): rng.integers(0, 50, 2000) / 4, ("a", None): rng.random(301), (None, 1): np.array([7.0]),
              ("b", 2): np.repeat(1.5, 40)}
    rows = [(*key, float(v)) for key, values in groups.items() for v in values] + [("a", 1, None), ("none", 0, None)]
    got = {(r.k, r.j): r for r in group_quantiles(
        spark.createDataFrame(rows, "k string, j int, v double"), ["k", "j"], "v", (0, 0.1, 0.5, 1)).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key].n == len(values)
        assert got[key].quantiles == pytest.approx(np.quantile(values, [0, 0.1, 0.5, 1]))


def test_price_guide(spark):
    jobs = spark.createDataFrame([("j1", "Art"), ("j2", None)], "job_id string, area string")
    bids = spark.createDataFrame(
        [("j1", "p", 1000, 2.0, "Fixed"), ("j1", "p", 1000, 2.0, "fixed"), ("j1", "q", 4000, NAN, "FIXED"),
         ("j1", "q", None, 1.0, "fixed"), ("j2", "q", 0, 0.0, None), ("gone", "q", 5, 1.0, None)], schemas.BIDS)
    got = {tuple(r) for r in guides.price_guide(bids, jobs).collect()}
    assert got == {("Art", "fixed", 3, 10.0, 10.0, 25.0, 2, 5.0, 5.0, 5.0),
                   (None, None, 1, 0.0, 0.0, 0.0, 0, None, None, None)}


def test_suggestions_pass_over_very_many_bidders(spark):
    """The open job ``busy`` has bids of the 150 best providers but one, ``calm`` has none."""
    names = [f"p{i:03}" for i in range(160)]
    jobs = [(f"done{k}", "Art", True) for k in range(2)] + [
        ("busy", "Art", False), ("calm", "Art", False), ("all", "Art", False), ("new", "Zoo", False), ("no", None, False)]
    jobs = spark.createDataFrame(jobs, "job_id string, area string, booked boolean").selectExpr(
        "job_id", "area", "IF(booked, DATE '2020-01-01', NULL) AS booked_date")
    bids = ([("done0", p) for p in names] + [("done1", p) for p in names[80:]] * 2
            + [("busy", p) for p in names[80:] + names[:70] if p != "p100"] + [("all", p) for p in names[:158]]
            + [(None, "p000"), ("calm", None), ("calm", "stranger")])
    got = guides.provider_suggestions(jobs, spark.createDataFrame(bids, "job_id string, provider_id string"))
    assert {tuple(r) for r in got.collect()} == {
        ("busy", 1, "p100", 2), ("busy", 2, "p070", 1), ("busy", 3, "p071", 1), ("all", 1, "p158", 2),
        ("all", 2, "p159", 2), ("calm", 1, "p080", 2), ("calm", 2, "p081", 2), ("calm", 3, "p082", 2)}


def test_bids_arrive_in_parts_and_repeat(spark, scratch):
    jobs = spark.createDataFrame([("j1", "Art"), ("j2", None)], "job_id string, area string")
    first = [("j1", "p", 100, NAN, "fixed"), ("j1", "p", 100, NAN, "fixed"), ("j2", "p", 0, -0.0, None), (None,) * 5]
    later = [("j1", "p", 100, NAN, "fixed"), ("j2", "p", 0, 0.0, None), ("j1", "p", None, 1.0, "Fixed"),
             ("J1", "p", None, 1.0, "fixed"), (None,) * 5]

    def arrive(rows):
        spark.createDataFrame(rows, schemas.BIDS).repartition(2).write.mode("append").parquet(f"{scratch}/bids.parquet")
        found = intake.take_in_bids(spark, f"{scratch}/bids*.parquet", jobs, f"{scratch}/taken", files_at_once=1)
        return sorted(((r.job_id, r.area, r.price_cents, r.problem) for r in found.collect()), key=str)

    start = [("j1", "Art", 100, None), ("j2", None, 0, None), (None, None, None, "no_job_id")]
    assert arrive(first) == start
    assert arrive(later) == sorted([*start, ("j1", "Art", None, "no_price"), ("J1", None, None, "job_not_loaded")], key=str)
    assert arrive(later) == arrive(first)
