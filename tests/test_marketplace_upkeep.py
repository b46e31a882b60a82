"""Key acceptance, reloads, label spellings and the booking forecast, on small made-up tables."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import multiset, rows_of
from keelson.operators.constraints import accept_unique, accept_unique_in_two_passes
from keelson.operators.features import one_hot
from keelson.plans.marketplace import forecast, labels, queries
from keelson.plans.marketplace.history import reload_jobs
from keelson.plans.marketplace.load import raw_jobs


@pytest.mark.parametrize("small", [0, 1_000_000])
def test_two_passes_accept_and_reject_the_same_rows(spark, data_root, small):
    jobs = raw_jobs(spark, os.path.join(data_root, "odd"))
    want = accept_unique(jobs, "job_id", ["user_id"])
    got = accept_unique_in_two_passes(jobs, "job_id", ["user_id"], small)
    for a, b in zip(got, want):
        assert a.columns == b.columns and multiset(rows_of(a)) == multiset(rows_of(b)) and b.count()


def test_reloads_log_changes_and_remove_old_files(spark, scratch):
    kind = "job_id string, booked_date date"
    day = dt.date(2020, 1, 1)
    loads = [[("a", None), ("b", day)], [("a", day), ("b", day), ("c", None)], [("c", day)], [("c", None), ("d", day)]]
    exports = [(day + dt.timedelta(i), spark.createDataFrame(rows, kind)) for i, rows in enumerate(loads)]
    log = reload_jobs(exports, scratch, name="reloaded").orderBy("export_date")
    assert [tuple(r)[1:] for r in log.collect()] == [
        (2, 1, 2, 1, False), (3, 2, 1, 1, True), (1, 1, 0, 1, True), (2, 1, 1, 1, True)]
    assert len([d for d in os.listdir(scratch) if d.startswith("reloaded")]) == 3
    assert {r.job_id for r in spark.table("reloaded").collect()} == {"c", "d"}


def test_spellings_and_areas_booked_together(spark):
    day = dt.date(2020, 1, 1)
    rows = [("u1", " Art", day), ("u1", "art", day), ("u1", "Zoo", day), ("u2", "Art", day), ("u2", None, day),
            ("u3", "Zoo", day), ("u3", "Art ", day), ("u4", "Pub", day), ("u4", "Art", None), ("u5", "\u00a0Art", None)]
    jobs = spark.createDataFrame(rows, "user_id string, area string, booked_date date")
    assert {(r.spelling, r.standard, r.num_rows) for r in labels.spellings(jobs, "area").collect()} == {
        (" Art", "Art", 1), ("art", "Art", 1), ("Art", "Art", 2), ("Art ", "Art", 1), ("Zoo", "Zoo", 2),
        ("Pub", "Pub", 1), ("\u00a0Art", "\u00a0Art", 1)}
    got = {tuple(r) for r in labels.areas_booked_together(jobs).collect()}
    assert got == {("Art", "Zoo", 3, 2, 2 / 3, 2 / 3 / (2 / 4)), ("Zoo", "Art", 2, 2, 1.0, 1 / (3 / 4))}


def test_levels_are_learned_from_the_training_rows(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "x string")
    columns = one_hot(F.col("x"), baseline="a", prefix="x_", df=train)
    scored = spark.createDataFrame([("a",), ("b",), ("new",), (None,)], "x string").select(
        *[c.alias(n) for n, c in columns.items()])
    assert scored.columns == ["x_b"] and [r[0] for r in scored.collect()] == [0, 1, 0, 0]


def test_forecast_of_unknown_levels_and_without_training(spark, data_root):
    kind = "job_id string, area string, channel string, weekday string, booked_5day int"
    train = spark.createDataFrame([("a", "x", "c", "Monday", 1), ("b", "y", None, "Monday", 0)] * 20, kind)
    new = spark.createDataFrame([("n", "new", None, None, 0), ("x", "x", "c", "Monday", 1)], kind)
    effects = forecast.learn_effects(train)
    base = effects.where("factor IS NULL").first().effect
    got = {r.job_id: r.probability for r in forecast.score(new, effects).collect()}
    assert got["n"] == pytest.approx(1 / (1 + math.exp(-base))) and got["x"] > 0.8
    assert {r.probability for r in forecast.score(new, forecast.learn_effects(train.limit(0))).collect()} == {0.5}
    scored = queries.booking_forecast(spark, os.path.join(data_root, "sf0.01"))
    seen = scored.agg(F.count("probability"), F.avg("probability"), F.avg("booked_5day")).first()
    assert seen[0] > 100 and abs(seen[1] - seen[2]) < 0.1
