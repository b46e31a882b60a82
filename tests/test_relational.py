"""Relational helpers and feature columns on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators import profile, relational
from keelson.operators.features import interaction, month_dummies, one_hot, weekday_dummies


def test_merge_all_full_outer_coalesces_keys(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    b = spark.createDataFrame([(2, 20.0), (3, 30.0)], "k int, b double")
    c = spark.createDataFrame([(3, True), (4, False)], "k int, c boolean")
    rows = sorted(tuple(r) for r in relational.merge_all([a, b, c], ["k"]).collect())
    assert rows == [(1, "x", None, None), (2, "y", 20.0, None), (3, None, 30.0, True),
                    (4, None, None, False)]


def test_split_attach_means_and_histogram(spark):
    df = spark.createDataFrame([(1, 0, 10.0), (2, 1, 20.0), (3, 1, None), (4, 1, 40.0)],
                               "id int, arm int, v double")
    control, test = relational.split_arms(df, "arm")
    assert control.columns == ["id", "v"] and test.count() == 3
    means = {r.arm: r.v for r in relational.group_means(df, ["arm"], ["v"]).collect()}
    assert means == {0: 10.0, 1: 30.0}
    extra = spark.createDataFrame([(4, "d"), (1, "a")], "id int, tag string")
    tags = {r.id: r.tag for r in relational.attach(df, extra, "id").collect()}
    assert tags == {1: "a", 2: None, 3: None, 4: "d"}
    hist = {r.size: r.groups for r in relational.size_histogram(df, "arm").collect()}
    assert hist == {1: 1, 3: 1}


def test_period_label_and_calendar_dummies(spark):
    df = spark.createDataFrame([(dt.date(2014, 3, 1),), (dt.date(2014, 3, 2),), (None,)], "d date")
    labels = [r.p for r in df.select(relational.label_period(F.col("d"), "2014-03-02")
                                     .alias("p")).collect()]
    assert labels == ["pre", "test", None]
    cols = {**month_dummies(F.col("d")), **weekday_dummies(F.col("d"))}
    row = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert row.march == 1 and row.january == 0 and row.saturday == 1 and row.monday == 0


def test_one_hot_baseline_and_unseen_level(spark):
    df = spark.createDataFrame([("C",), ("Q",), ("Z",), (None,)], "port string")
    cols = one_hot(F.col("port"), ["C", "Q", "S"], baseline="Q", prefix="embarked_")
    assert list(cols) == ["embarked_c", "embarked_s"]
    rows = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert rows == [(1, 0), (0, 0), (0, 0), (0, 0)]
    both = df.select(interaction(F.col("port") == "C", F.lit(True)).alias("i")).collect()
    assert [r.i for r in both] == [1, 0, 0, 0]


def test_crosstab_and_value_counts(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 1), ("b", 1), (None, 0)], "x string, y int")
    wide = [tuple(r) for r in profile.crosstab(df.where("x is not null"), "x", "y", [0, 1]).collect()]
    assert wide == [("a", 1, 1), ("b", None, 2)]
    counts = [tuple(r) for r in profile.value_counts(df, "x").collect()]
    assert counts == [("a", 2), ("b", 2)]
    assert profile.missing_cells(df).first()[0] == 1


def test_dotted_source_names_become_snake_case(spark):
    from keelson.sources import conform, schemas
    # Made-up rows with the dotted column names of an R export.
    df = spark.createDataFrame([(7, "2014-01-01", 3, 1.5)],
                               "gma int, date string, `ad.clicks` int, `cost.clicks` double")
    out = conform(df, schemas.AD_SPEND)
    assert out.columns == ["gma", "date", "ad_clicks", "cost_clicks"]
    assert [f.dataType.simpleString() for f in out.schema] == ["bigint", "string", "bigint", "double"]
    assert tuple(out.first()) == (7, "2014-01-01", 3, 1.5)


def test_read_table_requires_declared_columns(spark, scratch):
    import os

    import pytest

    from keelson.sources import read_table, schemas
    # Made-up table lacking the declared column `channel`.
    spark.createDataFrame([("a",)], "user_id string").write.parquet(
        os.path.join(scratch, "categories.parquet"))
    with pytest.raises(ValueError, match="channel"):
        read_table(spark, scratch, "categories", schemas.CATEGORIES)


def test_positions_follow_the_order_across_partitions(spark):
    import random

    rng = random.Random(5)
    rows = [(i, rng.randint(0, 50), rng.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, score int, tag string").repartition(7)
    order = [F.col("score").desc(), F.col("tag").asc_nulls_last(), F.col("id").asc()]
    got = relational.with_position(df, order, partitions=6).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert [r.position for r in got] == list(range(1, 3001))
    assert [r.id for r in got] == [r[0] for r in want]
    empty = spark.createDataFrame([], "id int")
    assert relational.with_position(empty, [F.col("id")]).count() == 0


def test_positions_are_in_order_without_a_global_sort(spark):
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"))
    out = relational.with_position(df, [F.col("k")], partitions=5).sortWithinPartitions("position")
    rows = out.collect()
    assert [r.position for r in rows] == list(range(1, 2001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_bounded_numbering_matches_distributed(spark):
    df = spark.createDataFrame([(m, 13 - m) for m in range(1, 13)], "m int, v int")
    a = {r.m: r.position for r in relational.with_short_position(df, [F.col("v")]).collect()}
    b = {r.m: r.position for r in relational.with_position(df, [F.col("v")]).collect()}
    assert a == b == {m: 13 - m for m in range(1, 13)}


def test_numbering_has_no_gaps_with_a_column_outside_the_order(spark):
    df = spark.range(600_000).select(F.xxhash64("id").alias("k"), F.rand(3).alias("other"))
    r = relational.with_position(df, [F.col("k")], partitions=8).agg(
        F.count_distinct("position").alias("n"), F.min("position"), F.max("position")).first()
    assert tuple(r) == (600_000, 1, 600_000)


def test_design_vector_for_mllib(spark):
    from keelson.operators.features import design_vector
    df = spark.createDataFrame([(1, 0, 1.0), (0, 1, None), (1, 1, 2.0)], "y int, a int, b double")
    rows = design_vector(df, ["a", "b"]).select("features").collect()
    assert [list(r.features) for r in rows] == [[0.0, 1.0], [1.0, 2.0]]


def test_outer_merge_with_heavy_keys_equals_the_plain_join(spark):
    left = [(k, f"l{i}") for i, k in enumerate([None] * 40 + [1] * 60 + [2] * 50 + list(range(3, 30)))]
    right = [(k, f"r{i}") for i, k in enumerate([None] * 30 + [1] * 2 + [5] * 45 + list(range(20, 50)))]
    l, r = spark.createDataFrame(left, "k int, a string"), spark.createDataFrame(right, "k int, b string")
    want = [(k, a, b) for k, a in left for j, b in right if j == k]
    want += [(k, a, None) for k, a in left if k not in {j for j, _ in right}]
    want += [(k, None, b) for k, b in right if k not in {j for j, _ in left}]
    for most in (None, 10, 44):
        got = relational.merge_outer(l, r, ["k"], most=most)
        assert got.columns == ["k", "a", "b"]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_half_of_all_rows_under_one_key_are_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), F.col("id").alias("a"))
        other = spark.createDataFrame([(None, 1), (2, 2)], "k long, b int")
        got = relational.merge_outer(rows, other, ["k"], most=500)
        tasks = got.where("k IS NULL").groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
