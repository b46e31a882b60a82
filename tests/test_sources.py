"""CSV exports and loads, types found from values, and stored tables found by name."""

import os

import pytest
from pyspark.sql import functions as F

from keelson.plans.experiment import queries as experiment
from keelson.plans.marketplace import queries as marketplace
from keelson.plans.outcome import queries as outcome
from keelson.session import fresh_folder
from keelson.sources import export_csv, load_csv, read_csv, replace_table, schemas


def test_csv_keeps_every_text(spark, scratch):
    # Made-up texts with all that CSV writes in a special way.
    texts = ["", None, " both ends ", "a,b", 'say "so"', '"', "two\nlines", "dos\r\nlines", "lone\rreturn",
             "back\\slash", "#", "\\N", "null", "Zoë", "tab\t", "'", ",", "\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    path = export_csv(df.repartition(3), os.path.join(scratch, "texts"))
    back = read_csv(spark, path, df.schema, multi_line=True)
    assert {r.id: r.text for r in back.collect()} == dict(enumerate(texts))


def test_types_follow_from_all_values(spark, scratch):
    df = spark.createDataFrame(
        [("1", "1", "2014-01-01", "5", None, "99999999999999999999", "007", "1e3"),
         (None, "2.5", "2014-01-02", "x", None, "1", "-3", "2")],
        "whole string, mixed string, day string, text string, none string, wide string, zeros string, power string")
    path = export_csv(df.coalesce(1), os.path.join(scratch, "columns"))
    assert dict(read_csv(spark, path).dtypes) == {
        "whole": "bigint", "mixed": "double", "day": "string", "text": "string", "none": "string",
        "wide": "string", "zeros": "bigint", "power": "double"}


def test_large_file_is_read_by_several_tasks(spark, scratch):
    path = export_csv(spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h"))
                      .coalesce(1), os.path.join(scratch, "large"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        df = read_csv(spark, path, spark.range(0).withColumn("h", F.lit("")).schema)
        assert df.rdd.getNumPartitions() > 4 and df.count() == 400_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_broken_row_stops_a_typed_load(spark, scratch):
    path = export_csv(spark.createDataFrame([("x", "1")], "gma string, gma_group string"),
                      os.path.join(scratch, "broken"))
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, path, schemas.GEO_ASSIGNMENT).collect()


def test_broken_records_are_set_aside_whole(spark, scratch):
    # Made-up records; the header is the first line of the file.
    path = os.path.join(scratch, "bids.csv")
    lines = ['job_id,provider_id,price_cents,hours,bid_type', 'j1,p1,500,1.5,fixed', ',p2,,NaN,"a, ""b""\nc"',
             'j3,p3,n/a,unknown,fixed', 'j4,p4,700,2', '"j,5",p5,7.5,3,""', 'j6,p6,99999999999,1e2,x', 'j7,p7,1,2,x,more',
             'j8', 'j9,p9, 12,+1.,']
    with open(path, "w") as file:
        file.write("\n".join(lines).replace("\\n", "\n") + "\n")
    sound, broken = load_csv(spark, path, schemas.BIDS, fresh_folder(scratch, "load"), multi_line=True)
    assert sound.schema == schemas.BIDS
    assert sorted(str(tuple(r)) for r in sound.collect()) == [
        "('j1', 'p1', 500, 1.5, 'fixed')", "(None, 'p2', None, nan, 'a, \"b\"\\nc')"]
    got = {(r.job_id, r.column_name, r.bad_text) for r in broken.select("job_id", F.inline("csv_problems")).collect()}
    assert got == {("j3", "price_cents", "n/a"), ("j3", "hours", "unknown"), ("j4", "bid_type", None),
                   ("j,5", "price_cents", "7.5"), ("j6", "price_cents", "99999999999"), ("j7", None, lines[7]),
                   *(("j8", c, None) for c in ("provider_id", "price_cents", "hours", "bid_type")),
                   ("j9", "price_cents", " 12")}
    assert {r.csv_fields[1] for r in broken.where("job_id = 'j3'").collect()} == {"p3"}
    with pytest.raises(ValueError, match="malformed"):
        read_csv(spark, path, schemas.BIDS, multi_line=True)


def test_later_session_finds_the_latest_load(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = marketplace.table_catalog(spark, folder).collect()
    assert marketplace.table_catalog(spark, folder).collect() == first and len(first) == 12
    later = spark.newSession()
    assert later.table("jobs").count() == marketplace.load(spark, folder).count() == first[0].num_rows


def test_managed_table_is_not_replaced(spark, scratch):
    name = fresh_folder("", "kept").strip("/").replace("-", "_")
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        replace_table(spark.range(1), name, scratch)
    assert spark.table(name).count() == 3


def test_loads_store_rejects_and_checks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    experiment.geo_panel(spark, folder)
    rejects = experiment.rejects(spark, folder).collect()
    assert rejects and sorted(spark.table("geo_date_rejects").collect()) == sorted(rejects)
    outcome.load(spark, folder)
    assert sorted(spark.table("passenger_checks").collect()) == sorted(outcome.checks(spark, folder).collect())
    assert spark.table("passenger_test").count() > 0
