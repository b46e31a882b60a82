"""Marketplace jobs as functions of ``(spark, folder)``, reading the raw input tables.

Report queries read jobs and categories as a load would accept them, planned lazily from the
raw tables; the load job itself writes the accepted tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.marketplace import customers, forecast, formatted, guides, intake, labels, reports
from keelson.plans.marketplace.export import export_reports
from keelson.plans.marketplace.load import (
    accepted_categories,
    accepted_jobs,
    constraint_violations,
    load_marketplace,
    quarantine,
    raw_bids,
    raw_categories,
    raw_jobs,
    stored_columns,
)
from keelson.session import saved, storage_root
from keelson.sources import replace_table


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and store the three tables; return the accepted jobs as stored."""
    return load_marketplace(spark, folder, storage_root(spark)).jobs


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a load would set aside, with the broken rule and the row as JSON."""
    return quarantine(spark, folder)


def violations(spark: SparkSession, folder: str) -> DataFrame:
    """The load gate: NOT NULL and key violations of raw jobs and categories."""
    return constraint_violations(raw_jobs(spark, folder), raw_categories(spark, folder))


def monthly_posted_booked(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs posted and booked per calendar month (year ignored), with a total."""
    return reports.monthly_posted_booked(accepted_jobs(spark, folder))


def monthly_posted_booked_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs posted and booked per calendar year and month, with a total."""
    return reports.monthly_posted_booked_year_month(accepted_jobs(spark, folder))


def new_vs_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """New and repeat booking customers per calendar month (year ignored)."""
    return reports.new_vs_repeat(accepted_jobs(spark, folder))


def new_vs_repeat_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """New and repeat booking customers per calendar year and month."""
    return reports.new_vs_repeat_year_month(accepted_jobs(spark, folder))


def booking_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Posted, booked and booked-within-five-days jobs and rates per posting month."""
    return reports.booking_conversion(accepted_jobs(spark, folder))


def booking_conversion_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion report as right-aligned display text."""
    return formatted.booking_conversion_formatted(accepted_jobs(spark, folder))


def rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rate per job area; the NULL area keeps postings but loses bookings."""
    return reports.booking_rate(accepted_jobs(spark, folder), "area")


def rate_by_area_matched_null(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rate per job area, the NULL area keeping its bookings."""
    return reports.booking_rate(accepted_jobs(spark, folder), "area", match_null_group=True)


def rate_by_area_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The area report as right-aligned display text."""
    return formatted.rate_by_area_formatted(accepted_jobs(spark, folder))


def rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rate per acquisition channel of users with a channel row."""
    return reports.booking_rate_by_channel(accepted_jobs(spark, folder),
                                           accepted_categories(spark, folder))


def rate_by_channel_matched_null(spark: SparkSession, folder: str) -> DataFrame:
    """Booking rate per channel, the NULL channel keeping its bookings."""
    return reports.booking_rate_by_channel(accepted_jobs(spark, folder),
                                           accepted_categories(spark, folder),
                                           match_null_group=True)


def rate_by_channel_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The channel report as right-aligned display text."""
    return formatted.rate_by_channel_formatted(accepted_jobs(spark, folder),
                                               accepted_categories(spark, folder))


def single_booking_users(spark: SparkSession, folder: str) -> DataFrame:
    """Booked jobs of users who booked on one distinct date only."""
    return reports.single_booking_jobs(accepted_jobs(spark, folder))


def single_booking_users_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The single-booking figure as its display text."""
    return formatted.single_booking_formatted(accepted_jobs(spark, folder))


def exact_single_booking_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with exactly one booked job."""
    return reports.exact_single_booking_users(accepted_jobs(spark, folder))


def bid_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Bid count and exact average price in dollars per job."""
    return reports.bid_stats(raw_bids(spark, folder))


def bid_stats_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Bid statistics with dollar labels, highest average first."""
    return formatted.bid_stats_formatted(raw_bids(spark, folder))


def top_bid(spark: SparkSession, folder: str) -> DataFrame:
    """Highest bid per job with its provider, every tied row kept."""
    return reports.top_bids(raw_bids(spark, folder))


def top_bid_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Top bids with dollar labels."""
    return formatted.top_bid_formatted(raw_bids(spark, folder))


def bid_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of jobs with 1, 2, 3 ... bids."""
    return reports.bid_histogram(raw_bids(spark, folder))


def bid_histogram_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """The bid histogram as display labels."""
    return formatted.bid_histogram_formatted(raw_bids(spark, folder))


def monthly_bookers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and sketch-estimated distinct bookers per calendar month."""
    return reports.monthly_bookers_approx(accepted_jobs(spark, folder))


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole reporting job, writing under the session's shared storage folder."""
    return export_reports(spark, folder, storage_root(spark))


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables, then list their columns as a session that loaded nothing itself finds them."""
    load_marketplace(spark, folder, storage_root(spark))
    return stored_columns(spark)


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users per channel from sign-up to repeat booking."""
    return customers.channel_funnel(accepted_categories(spark, folder), accepted_jobs(spark, folder),
                                    raw_bids(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of first-time bookers and how many book in each later month."""
    return customers.customer_retention(accepted_jobs(spark, folder))


def provider_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's bids, bookings of the jobs bid on, and place among rival prices."""
    return customers.provider_scorecard(raw_bids(spark, folder), accepted_jobs(spark, folder))


def time_to_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Share of jobs booked within any number of days, per area."""
    return customers.time_to_booking(accepted_jobs(spark, folder))


def area_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Users, posted and booked jobs per area and calendar month."""
    return customers.area_activity(accepted_jobs(spark, folder))


def clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of areas and channels with their standard; stores ``clean_jobs`` and ``clean_categories``."""
    out = []
    for name, df, column in (("jobs", accepted_jobs(spark, folder), "area"),
                             ("categories", accepted_categories(spark, folder), "channel")):
        df = saved(df)
        found = saved(labels.spellings(df, column))
        replace_table(labels.cleaned(df, column, found), f"clean_{name}", storage_root(spark))
        out.append(found.select(F.lit(name).alias("table_name"), "spelling", "standard", "num_rows"))
    return out[0].unionByName(out[1])


def areas_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of areas that the same customers book."""
    return labels.areas_booked_together(accepted_jobs(spark, folder))


def booking_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a booking within five days for jobs posted since July 2016, learned from those before.

    Jobs of the last five days of June stay out: their outcome was not yet known. The effects that were learned are
    stored as ``booking_effects``.
    """
    jobs = saved(forecast.with_outcome(accepted_jobs(spark, folder), accepted_categories(spark, folder)))
    effects = replace_table(forecast.learn_effects(jobs.where("posted_date <= DATE '2016-06-25'")),
                            "booking_effects", storage_root(spark))
    return forecast.score(jobs.where("posted_date > DATE '2016-06-30'"), effects)


def _jobs_with_standard_areas(spark: SparkSession, folder: str) -> DataFrame:
    jobs = saved(accepted_jobs(spark, folder))
    return saved(labels.cleaned(jobs, "area", saved(labels.spellings(jobs, "area"))))


def price_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Usual prices and prices per hour of each area and type of bid."""
    return guides.price_guide(raw_bids(spark, folder), _jobs_with_standard_areas(spark, folder))


def provider_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The three providers most worth inviting to each open job."""
    return guides.provider_suggestions(_jobs_with_standard_areas(spark, folder), raw_bids(spark, folder))


def bid_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Every bid that arrived in the folder so far, once, with the area of its job and its problem.

    A later run takes in only files that are new since the last one, or goes on where that one stopped.
    """
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return intake.take_in_bids(spark, f"{folder.rstrip('/')}/bids*.parquet", saved(accepted_jobs(spark, folder)),
                               f"{storage_root(spark)}/bid-intake-{name}")
