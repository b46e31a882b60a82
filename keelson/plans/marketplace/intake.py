"""Bids taken in as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources import schemas

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def mark_bids(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each distinct bid once, with the ``area`` of its job and the first ``problem`` that it has.

    ``bids`` may be a stream. Bids equal in all columns are one; NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    hours = (F.col("hours") + F.lit(0.0)).cast("string")
    once = bids.withColumn("same_hours", hours).dropDuplicates(
        ["job_id", "provider_id", "price_cents", "same_hours", "bid_type"])
    known = jobs.select(F.col("job_id").alias("known_id"), "area")
    problem = (F.when(F.col("job_id").isNull(), "no_job_id").when(F.col("known_id").isNull(), "job_not_loaded")
               .when(F.col("price_cents").isNull(), "no_price"))
    return once.join(known, F.col("job_id") == F.col("known_id"), "left").select(
        *schemas.BIDS.names, "area", problem.alias("problem"))


def take_in_bids(spark: SparkSession, arrivals: str, jobs: DataFrame, target: str,
                 files_at_once: int = 1000) -> DataFrame:
    """Take in all bid files that match ``arrivals`` and were not yet taken in; returns all bids so far.

    ``target`` holds the marked bids and the progress made. A run that stops is gone on with by the next one with the
    same ``target``: no bid is lost or repeated, however late its repeat comes. What tells repeats apart grows with the
    distinct bids, so it is kept on the executors' disks with a copy in ``target``.
    """
    marked = mark_bids(spark.readStream.schema(schemas.BIDS).option("maxFilesPerTrigger", files_at_once)
                       .parquet(arrivals), jobs)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ON_DISK)
    try:
        run = (marked.writeStream.format("parquet").option("path", f"{target}/bids")
               .option("checkpointLocation", f"{target}/progress").trigger(availableNow=True).start())
    finally:
        spark.conf.set(_STORE, before)
    run.awaitTermination()
    return spark.read.schema(marked.schema).parquet(f"{target}/bids")
