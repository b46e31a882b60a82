"""Loading one export of the jobs after another, with a log of what each load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources import LoadHistory

LOG = ("export_date date, num_jobs bigint, num_booked bigint, new_jobs bigint, newly_booked bigint, "
       "readable boolean")


def reload_jobs(exports: list[tuple], root: str, keep: int = 2, name: str = "jobs") -> DataFrame:
    """Replace the stored table ``name`` by each of ``exports`` (date, accepted jobs) in turn; returns the log.

    A job is new when the load before lacks its job_id, and newly booked when it has a booking there was none of in
    the load before. The ``keep`` loads before the last stay readable, the files of older ones are removed.
    """
    spark = exports[0][1].sparkSession
    history, rows, before = LoadHistory(spark, name, root, keep), [], None
    for day, export in exports:
        jobs = history.replace(export).select("job_id", "booked_date")
        if before is None:
            before = jobs.limit(0)
        earlier = before.select(F.col("job_id").alias("earlier_id"), F.col("booked_date").alias("earlier_booking"))
        counts = jobs.join(earlier, F.col("job_id") == F.col("earlier_id"), "left").agg(
            F.count(F.lit(1)), F.count("booked_date"), F.count_if(F.col("earlier_id").isNull()),
            F.count_if(F.col("booked_date").isNotNull() & F.col("earlier_booking").isNull())).first()
        rows.append((day, *counts))
        before = jobs
    return spark.createDataFrame([(*row, there) for row, there in zip(rows, history.readable())], LOG)
