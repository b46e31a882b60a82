"""Display text of the marketplace reports: right-aligned columns and labels.

Widths are minimums: longer values are kept whole. NULL prints as spaces of the column width.
There are no thousands separators. Position columns are numbered by distributed range
partitioning, so a report with very many groups (free-text areas) never passes through one
task; per-job reports keep their order without numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import money_label, pad, percent_label
from keelson.operators.relational import with_position, with_short_position
from keelson.plans.marketplace import reports


def booking_conversion_formatted(jobs: DataFrame) -> DataFrame:
    """Month in 9, counts in 4 and 8, rates as 'x.xx %' in 8 and 12 characters, numbered by month."""
    r = with_short_position(reports.booking_conversion(jobs), [F.col("month_num")])
    return (r.select("position",
                     pad(F.col("month"), 9).alias("month"),
                     pad(F.col("posted"), 4).alias("posted"),
                     pad(F.col("booked"), 4).alias("booked"),
                     pad(percent_label(F.col("pct_booked")), 8).alias("pct_booked"),
                     pad(F.col("booked_5day"), 8).alias("booked_5day"),
                     pad(percent_label(F.col("pct_booked_5day")), 12).alias("pct_booked_5day"))
            .orderBy("position"))


def _rate_formatted(report: DataFrame, by: str, label: str) -> DataFrame:
    """Rate-report display: label (or right-aligned 'Total'), counts in 7, rate label in 10."""
    order = [F.col("is_total").asc(), F.col("booking_rate").desc_nulls_last(),
             F.col("posted").asc_nulls_last(), F.col("booked").asc_nulls_last(),
             F.col(by).asc_nulls_last()]
    r = with_position(report, order)
    name = F.when(F.col("is_total"), pad(F.lit("Total"), 24)).otherwise(F.col(by))
    return (r.select("position", name.alias(label),
                     pad(F.col("posted"), 7).alias("posted_jobs"),
                     pad(F.col("booked"), 7).alias("booked_jobs"),
                     pad(percent_label(F.col("booking_rate")), 10).alias("booking_rate"))
            .sortWithinPartitions("position"))


def rate_by_area_formatted(jobs: DataFrame) -> DataFrame:
    """The area report as display text, numbered in report order."""
    return _rate_formatted(reports.booking_rate(jobs, "area"), "area", "job_area")


def rate_by_channel_formatted(jobs: DataFrame, categories: DataFrame,
                              users: DataFrame | None = None) -> DataFrame:
    """The channel report as display text, numbered in report order."""
    return _rate_formatted(reports.booking_rate_by_channel(jobs, categories, users=users), "channel",
                           "user_category")


def single_booking_formatted(jobs: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """The single-booking figure right-aligned in 13 characters."""
    return reports.single_booking_jobs(jobs, users=users).select(
        pad(F.col("single_booking_jobs"), 13).alias("users_booking_only_1_job"))


def bid_stats_formatted(bids: DataFrame) -> DataFrame:
    """Bid count and '$' average in 10 characters per job, highest unrounded mean first."""
    return (reports.bid_stats_with_mean(bids)
            .orderBy(F.col("mean_price").desc_nulls_first())
            .select("job_id", "num_bids",
                    pad(money_label(F.col("avg_payment")), 10).alias("avg_payment")))


def top_bid_formatted(bids: DataFrame) -> DataFrame:
    """Top bids with the price as a '$' label in 10 characters, by job ID."""
    return reports.top_bids(bids).select(
        "job_id", pad(money_label(F.col("max_bid")), 10).alias("max_bid"), "provider_id")


def bid_histogram_formatted(bids: DataFrame) -> DataFrame:
    """Histogram bins as '  3 bid(s)' and counts in 5 characters, numbered by bid count."""
    # N bids make at most sqrt(2 N) different counts.
    r = with_short_position(reports.bid_histogram(bids), [F.col("bid_count")])
    return (r.select("position", pad(F.col("bid_count"), 3, " bid(s)").alias("bid_bin"),
                     pad(F.col("num_jobs"), 5).alias("num_jobs"))
            .sortWithinPartitions("position"))
