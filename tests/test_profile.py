"""Exact and approximate quantiles, column profiles and feature helpers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators import profile
from keelson.operators.features import bin_label
from keelson.plans.outcome.passengers import AGE_EDGES, AGE_LABELS


def test_interpolated_quartiles_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = profile.describe(df, ["v"]).first()
    assert (r.q25, r.median, r.q75) == (1.75, 2.5, 4.75)
    assert r.std == pytest.approx(np.std([1, 2, 3, 10], ddof=1))


def test_refinement_path_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 800)])
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,), (float("nan"),)], "v double")
    values = profile.long_values(df, ["v"])
    n = len(vals)
    ranks = {0, 1, n // 3, n // 2, n - 2, n - 1}
    got = profile.exact_order_statistics(values, {"v": ranks})
    srt = np.sort(vals)
    for k in ranks:
        assert got[("v", k)] == srt[k]


def test_single_value_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None)], "a double, b double")
    rows = {r.column_name: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert rows["a"].median == 5.0 and rows["a"].std == 0.0
    assert rows["b"]["count"] == 0 and rows["b"].mean is None and rows["b"].median is None


def test_approx_quartiles_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    r = profile.describe_approx(df, ["v"]).first()
    for prob, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
        below, above = np.sum(vals < q), np.sum(vals > q)
        assert below <= (prob + 0.01) * len(vals)
        assert above <= (1 - prob + 0.01) * len(vals)


def test_age_bins_on_edges(spark):
    # Made-up ages on each bin edge, a fraction, a NULL and a NaN.
    ages = [0.42, 14.99, 15.0, 29.5, 30.0, 40.0, 50.0, 59.9, 60.0, 80.0, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = [r.b for r in df.select(bin_label(F.col("age"), AGE_EDGES, AGE_LABELS).alias("b")).collect()]
    assert got == ["Child", "Child", "Twenties", "Twenties", "Thirties", "Forties", "Fifties",
                   "Fifties", "Seniors", "Seniors", None, None]


def test_info_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, 1.0, None)], "id bigint, v double, s string")
    rows = {r.column_name: r for r in profile.info(df).collect()}
    assert rows["v"].non_missing == 1 and rows["s"].non_missing == 1
    assert rows["id"].data_type == "bigint" and rows["id"].row_count == 2
    assert [r.position for r in profile.info(df).collect()] == [1, 2, 3]


def test_infinite_values_are_ranked(spark):
    vals = [float("-inf"), 1.0, 2.0, float("inf"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    values = profile.long_values(df, ["v"])
    got = profile.exact_order_statistics(values, {"v": {0, 2, 4}})
    assert (got[("v", 0)], got[("v", 2)], got[("v", 4)]) == (float("-inf"), 2.0, float("inf"))
    small = profile.exact_order_statistics(values, {"v": {0, 4}})
    assert (small[("v", 0)], small[("v", 4)]) == (float("-inf"), float("inf"))


def test_few_values_are_counted_one_by_one(spark):
    df = spark.range(40000).selectExpr("cast((id * 7919) % 40000 as double) v")
    values = profile.long_values(df, ["v"])
    marks = [40.0 * k for k in range(profile.MARKS + 1)]
    ranges = {"v": profile.brackets({9999, 10000, 30000}, 40000, marks)}
    assert len(ranges["v"]) == 2
    counted = profile.counted_within(values, ranges)
    assert counted.count() < 400 and counted.agg(F.sum("n")).first()[0] == 40000
    r = profile.describe(df, ["v"]).first()
    assert (r.q25, r.median, r.q75) == (9999.75, 19999.5, 29999.25)


def test_a_wrong_sketch_still_gives_exact_values(spark):
    values = profile.long_values(spark.range(1000).selectExpr("cast(id as double) v"), ["v"])
    wrong = {"v": {"count": 1000, "marks": [5000.0] * (profile.MARKS + 1)}}
    assert profile.exact_order_statistics(values, {"v": {3, 500}}, wrong) == {("v", 3): 3.0, ("v", 500): 500.0}
