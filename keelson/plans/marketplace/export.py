"""The reporting job: load, run the nine reports, write each as a headed, ordered CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.marketplace import formatted, reports
from keelson.plans.marketplace.load import load_marketplace
from keelson.session import fresh_folder, run_together, saved
from keelson.sources import write_csv


def _display(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(src).alias(header) for src, header in columns.items()])


def report_tables(jobs: DataFrame, bids: DataFrame, categories: DataFrame) -> dict:
    """The nine reports under their display headers, keyed by report name.

    Values are ``(frame, small)``. Each frame carries an ``_order`` column giving the report
    order; ``small`` reports (bounded by months, channels or bins) are written as one file. The
    area report grows with free-text areas and, like the per-job reports, is written as ordered
    part files. The jobs are summed up by user once, for all three reports about users.
    """
    users = saved(reports.per_user(jobs))
    q1 = reports.monthly_posted_booked(jobs).withColumn(
        "_order", F.coalesce(F.col("month_num"), F.lit(13)))
    q2 = reports.new_vs_repeat(jobs, users=users).withColumn("_order", F.col("month_num"))
    q3 = formatted.booking_conversion_formatted(jobs).withColumnRenamed("position", "_order")
    q4 = formatted.rate_by_area_formatted(jobs).withColumnRenamed("position", "_order")
    q5 = formatted.rate_by_channel_formatted(jobs, categories, users).withColumnRenamed("position", "_order")
    q6 = formatted.single_booking_formatted(jobs, users).withColumn("_order", F.lit(1))
    q7 = (reports.bid_stats_with_mean(bids)
          .withColumn("_order", -F.coalesce(F.col("mean_price"), F.lit(float("inf"))))
          .withColumn("avg_payment", formatted.pad(formatted.money_label(F.col("avg_payment")), 10)))
    q8 = formatted.top_bid_formatted(bids).withColumn("_order", F.col("job_id"))
    q9 = formatted.bid_histogram_formatted(bids).withColumnRenamed("position", "_order")
    layouts = {
        "monthly_posted_booked": (q1, {"month": "Month", "jobs_posted": "Jobs Posted",
                                       "jobs_booked": "Jobs Booked"}, True),
        "new_vs_repeat": (q2, {"month": "Month", "new_customers": "New customers",
                               "repeat_customers": "Repeat customers"}, True),
        "booking_conversion": (q3, {"month": "Month", "posted": "Posted", "booked": "Booked",
                                    "pct_booked": "% Booked", "booked_5day": "Booked (5-day)",
                                    "pct_booked_5day": "% Booked (5-day)"}, True),
        "rate_by_area": (q4, {"job_area": "Job Area", "posted_jobs": "Posted Jobs",
                              "booked_jobs": "Booked Jobs", "booking_rate": "Booking Rate"},
                         False),
        "rate_by_channel": (q5, {"user_category": "User Category", "posted_jobs": "Posted Jobs",
                                 "booked_jobs": "Booked Jobs", "booking_rate": "Booking Rate"},
                            True),
        "single_booking_users": (q6, {"users_booking_only_1_job": "Users booking only 1 job"},
                                 True),
        "bid_stats": (q7, {"job_id": "Job ID", "num_bids": "Num bids",
                           "avg_payment": "Avg. Payment"}, False),
        "top_bid": (q8, {"job_id": "Job ID", "max_bid": "Max Bid",
                         "provider_id": "Provider ID"}, False),
        "bid_histogram": (q9, {"bid_bin": "Bid bin number", "num_jobs": "Num. Jobs"}, True),
    }
    out = {}
    for name, (df, cols, small) in layouts.items():
        out[name] = (_display(df, {**cols, "_order": "_order"}), small)
    return out


def export_reports(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the inputs into fresh tables under ``root``, then write the nine CSV reports.

    Returns one row per report with the folder it was written to.
    """
    tables = load_marketplace(spark, folder, root)
    out_dir = fresh_folder(root, "marketplace-reports")
    tasks = {}
    for name, (df, small) in report_tables(tables.jobs, tables.bids, tables.categories).items():
        sorted_df = df.orderBy("_order").drop("_order")
        tasks[name] = (lambda d=sorted_df, p=f"{out_dir}/{name}", s=small:
                       write_csv(d, p, single_file=s))
    written = run_together(tasks)
    return spark.createDataFrame(list(written.items()), "report string, path string")
