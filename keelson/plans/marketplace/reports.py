"""Marketplace KPI reports over accepted jobs, categories and raw bids.

Each report is one lazy Spark plan built around a single conditional aggregate over one scan.
The report rules that a join-back formulation would imply (months that need both a posting and
a booking, NULL instead of 0, the NULL group losing its bookings) are explicit filters here.

Months ignore the year by default: January 2015 and January 2016 are one group, and a user's
"earlier month" is a smaller month number. The ``*_year_month`` variants give the calendar
reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import (
    days_between,
    mean_dollars,
    month_name_of_number,
    percent,
    dollars,
    year_month,
)
from keelson.operators.relational import append_total


def _count(cond: Column | None = None) -> Column:
    return (F.count(F.lit(1)) if cond is None else F.count_if(cond)).cast("long")


def per_user(jobs: DataFrame) -> DataFrame:
    """One row per user: jobs posted and booked, months booked in (a bit for each), first and last booking date.

    The reports about users need no more of the jobs, so a run of several stores this once and passes it to them as
    ``users``. All figures have a fixed width and are combined in every map task, however many jobs an account has.
    """
    booked = F.col("booked_date")
    return jobs.groupBy("user_id").agg(
        _count().alias("posted"), _count(booked.isNotNull()).alias("booked"),
        F.bit_or(F.pow(F.lit(2), F.month(booked)).cast("int")).alias("booked_months"),
        F.min(booked).alias("first_booked"), F.max(booked).alias("last_booked"))


def _booking_users(jobs: DataFrame) -> DataFrame:
    return per_user(jobs.where(F.col("booked_date").isNotNull()))


# Q1 ----------------------------------------------------------------------------------------

def _posting_and_booking_events(jobs: DataFrame, period) -> DataFrame:
    """One row per non-NULL date of a job: its period, and whether it is a posting or a booking."""
    ev = F.explode(F.array(
        F.struct(period(F.col("posted_date")).alias("p"), F.lit(1).alias("is_post")),
        F.struct(period(F.col("booked_date")).alias("p"), F.lit(0).alias("is_post")),
    ))
    return jobs.select(ev.alias("e")).select("e.*").where(F.col("p").isNotNull())


def monthly_posted_booked(jobs: DataFrame, period: str = "month") -> DataFrame:
    """Jobs posted per posting month and booked per booking month, with a ``Total`` row.

    A month is listed only when it has both a posting and a booking; the total covers the
    listed months only (NULL sums when none is listed). ``period="year_month"`` gives the
    calendar reading of ``monthly_posted_booked_year_month``.
    """
    if period == "year_month":
        return monthly_posted_booked_year_month(jobs)
    per = (_posting_and_booking_events(jobs, F.month)
           .groupBy("p")
           .agg(_count(F.col("is_post") == 1).alias("jobs_posted"),
                _count(F.col("is_post") == 0).alias("jobs_booked"))
           .where((F.col("jobs_posted") >= 1) & (F.col("jobs_booked") >= 1)))
    detail = per.select(month_name_of_number(F.col("p")).alias("month"),
                        F.col("p").cast("int").alias("month_num"),
                        "jobs_posted", "jobs_booked")
    out = append_total(detail, ["jobs_posted", "jobs_booked"],
                       {"month": F.lit("Total"), "month_num": F.lit(None)})
    return out.orderBy(F.col("month_num").asc_nulls_last())


def monthly_posted_booked_year_month(jobs: DataFrame) -> DataFrame:
    """Jobs posted and booked per calendar (year, month); every month with either; total row."""
    per = (_posting_and_booking_events(jobs, year_month)
           .groupBy("p")
           .agg(_count(F.col("is_post") == 1).alias("jobs_posted"),
                _count(F.col("is_post") == 0).alias("jobs_booked")))
    detail = per.select((F.col("p") / 100).cast("int").alias("year"),
                        (F.col("p") % 100).cast("int").alias("month_num"),
                        F.lit(False).alias("is_total"), "jobs_posted", "jobs_booked")
    total = detail.agg(F.coalesce(F.sum("jobs_posted"), F.lit(0)).cast("long").alias("jobs_posted"),
                       F.coalesce(F.sum("jobs_booked"), F.lit(0)).cast("long").alias("jobs_booked"))
    total = total.select(F.lit(None).cast("int").alias("year"),
                         F.lit(None).cast("int").alias("month_num"),
                         F.lit(True).alias("is_total"), "jobs_posted", "jobs_booked")
    return detail.unionByName(total).orderBy("is_total", "year", "month_num")


# Q2 ----------------------------------------------------------------------------------------

def _new_vs_repeat(jobs: DataFrame, period) -> DataFrame:
    """Per period: distinct users whose first booking period it is, and distinct returning users.

    Each user's booked periods are gathered as a set (at most one entry per period, so bounded
    however many jobs a heavy account books) with partial aggregation before the shuffle.
    """
    per_user = (jobs.where(F.col("booked_date").isNotNull())
                .groupBy("user_id")
                .agg(F.collect_set(period(F.col("booked_date"))).alias("ps")))
    flagged = per_user.select(F.explode("ps").alias("p"), F.array_min("ps").alias("first"))
    return flagged.groupBy("p").agg(_count(F.col("p") == F.col("first")).alias("new_customers"),
                                    _count(F.col("p") != F.col("first")).alias("repeat_customers"))


def new_vs_repeat(jobs: DataFrame, period: str = "month", users: DataFrame | None = None) -> DataFrame:
    """Distinct new and repeat booking customers per calendar month (year ignored).

    ``period="year_month"`` gives the calendar reading of ``new_vs_repeat_year_month``.

    A user is new in the smallest month number they booked in, repeat in their other months.
    Months with no new customer are dropped and a zero repeat count is NULL.

    Each user's booked months fold into a 12-bit mask (``bit_or``), a fixed-width hash aggregate
    combined in every map task; one global aggregate then counts, per month, the users whose
    lowest set bit is that month (new) and the others with that bit set (repeat).
    """
    if period == "year_month":
        return new_vs_repeat_year_month(jobs)
    users = users or _booking_users(jobs)
    mask = F.col("booked_months")
    counts = []
    for m in range(1, 13):
        booked = F.shiftright(mask, m).bitwiseAND(F.lit(1)) == 1
        first = booked & (mask.bitwiseAND(F.lit((1 << m) - 1)) == 0)
        counts += [_count(first).alias(f"new_{m}"), _count(booked & ~first).alias(f"rep_{m}")]
    totals = users.agg(*counts)
    months = F.explode(F.array(*[
        F.struct(F.lit(m).alias("month_num"), F.col(f"new_{m}").alias("new_customers"),
                 F.col(f"rep_{m}").alias("repeat_customers")) for m in range(1, 13)]))
    per = (totals.select(months.alias("r")).select("r.*")
           .where(F.col("new_customers") >= 1))
    return (per.select(month_name_of_number(F.col("month_num")).alias("month"),
                       F.col("month_num").cast("int").alias("month_num"),
                       "new_customers",
                       F.when(F.col("repeat_customers") > 0, F.col("repeat_customers"))
                        .alias("repeat_customers"))
            .orderBy("month_num"))


def new_vs_repeat_year_month(jobs: DataFrame) -> DataFrame:
    """New and repeat booking customers per calendar (year, month); zero counts stay 0."""
    per = _new_vs_repeat(jobs, year_month)
    return (per.select((F.col("p") / 100).cast("int").alias("year"),
                       (F.col("p") % 100).cast("int").alias("month_num"),
                       "new_customers", "repeat_customers")
            .orderBy("year", "month_num"))


# Q3 ----------------------------------------------------------------------------------------

def booking_conversion(jobs: DataFrame, within_days: int = 5) -> DataFrame:
    """Per posting month: posted, booked, booked within ``within_days`` days and both rates.

    The day test is inclusive and admits bookings dated before the posting. Months without a
    quick booking are dropped; jobs without a posting date are left out.
    """
    gap = days_between(F.col("posted_date"), F.col("booked_date"))
    per = (jobs.where(F.col("posted_date").isNotNull())
           .groupBy(F.month("posted_date").alias("p"))
           .agg(_count().alias("posted"),
                _count(F.col("booked_date").isNotNull()).alias("booked"),
                _count(F.col("booked_date").isNotNull() & (gap <= within_days)).alias("booked_5day"))
           .where(F.col("booked_5day") >= 1))
    return (per.select(month_name_of_number(F.col("p")).alias("month"),
                       F.col("p").cast("int").alias("month_num"),
                       "posted", "booked",
                       percent(F.col("booked"), F.col("posted")).alias("pct_booked"),
                       "booked_5day",
                       percent(F.col("booked_5day"), F.col("posted")).alias("pct_booked_5day"))
            .orderBy("month_num"))


# Q4 / Q5 -----------------------------------------------------------------------------------

def _rate_report(per: DataFrame, by: str, match_null_group: bool) -> DataFrame:
    """Shared tail of the booking-rate reports: NULL rules, decimal rate, total row, order."""
    booked_ok = F.col("_booked") > 0
    if not match_null_group:
        booked_ok = booked_ok & F.col(by).isNotNull()
    detail = per.select(F.col(by), F.lit(False).alias("is_total"),
                        F.col("_posted").cast("long").alias("posted"),
                        F.when(booked_ok, F.col("_booked")).cast("long").alias("booked"))
    total = detail.agg(F.sum("posted").alias("posted"), F.sum("booked").alias("booked"))
    total = total.select(F.lit(None).cast("string").alias(by), F.lit(True).alias("is_total"),
                         F.col("posted").cast("long"), F.col("booked").cast("long"))
    out = detail.unionByName(total)
    out = out.withColumn("booking_rate", percent(F.col("booked"), F.col("posted")))
    return out.orderBy(F.col("is_total").asc(), F.col("booking_rate").desc_nulls_last(),
                       F.col("posted").asc_nulls_last(), F.col("booked").asc_nulls_last(),
                       F.col(by).asc_nulls_last())


def booking_rate(jobs: DataFrame, by: str = "area", match_null_group: bool = False) -> DataFrame:
    """Posted jobs, booked jobs and booking rate per value of ``by`` (exact text), with a total.

    By default the NULL group keeps its postings but loses its bookings, and a group with no
    bookings shows NULL; ``match_null_group=True`` counts the NULL group's bookings too.
    """
    per = jobs.groupBy(by).agg(_count().alias("_posted"),
                               _count(F.col("booked_date").isNotNull()).alias("_booked"))
    return _rate_report(per, by, match_null_group).select(
        by, "is_total", "posted", "booked", "booking_rate")


def booking_rate_by_channel(jobs: DataFrame, categories: DataFrame,
                            match_null_group: bool = False, users: DataFrame | None = None) -> DataFrame:
    """Booking rate per acquisition channel; jobs of users without a channel row drop out.

    Jobs are first reduced to one row per user (map-side partial aggregation absorbs heavy
    accounts), so the join with ``categories`` is between two user-keyed tables.
    """
    matched = (users or per_user(jobs)).join(categories.select("user_id", "channel"), "user_id", "inner")
    per = matched.groupBy("channel").agg(F.sum("posted").alias("_posted"),
                                         F.sum("booked").alias("_booked"))
    return _rate_report(per, "channel", match_null_group).select(
        "channel", "is_total", "posted", "booked", "booking_rate")


# Q6 ----------------------------------------------------------------------------------------

def single_booking_jobs(jobs: DataFrame, exact_users: bool = False, users: DataFrame | None = None) -> DataFrame:
    """Booked jobs whose user booked on one distinct date only (counts job rows, not users).

    ``exact_users=True`` counts users with exactly one booked job instead.
    """
    if exact_users:
        return exact_single_booking_users(jobs)
    one_date = F.col("first_booked") == F.col("last_booked")
    return (users or _booking_users(jobs)).agg(
        F.coalesce(F.sum(F.when(one_date, F.col("booked"))), F.lit(0)).cast("long").alias("single_booking_jobs"))


def exact_single_booking_users(jobs: DataFrame) -> DataFrame:
    """Users with exactly one booked job."""
    return _booking_users(jobs).agg(_count(F.col("booked") == 1).alias("single_booking_users"))


# Q7 - Q9 -----------------------------------------------------------------------------------

def bid_stats_with_mean(bids: DataFrame) -> DataFrame:
    """Per job ID (NULL is one group): bid count, exact average price, and the unrounded mean.

    The count is of non-NULL job IDs, so the NULL group shows 0; NULL prices count as bids but
    stay out of the average.
    """
    per = bids.groupBy("job_id").agg(
        F.count("job_id").cast("long").alias("num_bids"),
        F.sum(F.col("price_cents").cast("decimal(20,0)")).alias("_cents"),
        F.count("price_cents").alias("_priced"))
    return per.select(
        "job_id", "num_bids",
        mean_dollars(F.col("_cents"), F.col("_priced"), 14).alias("avg_payment"),
        (F.col("_cents").cast("double") / F.col("_priced") / 100.0).alias("mean_price"))


def bid_stats(bids: DataFrame) -> DataFrame:
    """Number of bids and average payment in dollars per job, highest unrounded mean first."""
    return (bid_stats_with_mean(bids)
            .orderBy(F.col("mean_price").desc_nulls_first())
            .select("job_id", "num_bids", "avg_payment"))


def top_bids(bids: DataFrame) -> DataFrame:
    """Highest bid per job and the provider who made it, every tied row kept, by job ID.

    ``rank() == 1`` lets Spark insert a partial group limit before the shuffle, so each map
    task forwards only its top-priced rows per job.
    """
    valid = bids.where(F.col("job_id").isNotNull() & F.col("price_cents").isNotNull())
    w = Window.partitionBy("job_id").orderBy(F.col("price_cents").desc())
    top = valid.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    return (top.select("job_id", dollars(F.col("price_cents"), 12).alias("max_bid"),
                       "provider_id")
            .orderBy("job_id"))


def bid_histogram(bids: DataFrame) -> DataFrame:
    """Number of jobs with 1, 2, 3 ... bids; empty bins and bid-less jobs are absent.

    Bids with a NULL job ID form a group of count 0 holding no job, hence a ``(0, 0)`` row.
    """
    per_job = bids.groupBy("job_id").agg(F.count("job_id").cast("long").alias("bid_count"))
    return (per_job.groupBy("bid_count")
            .agg(F.count("job_id").cast("long").alias("num_jobs"))
            .orderBy("bid_count"))


# Approximate --------------------------------------------------------------------------------

def monthly_bookers_approx(jobs: DataFrame, log_size: int = 14) -> DataFrame:
    """Bookings and distinct booking customers per calendar month, for very large tables.

    Distinct users come from a theta sketch in one pass with bounded state. Months with fewer than
    about ``2 ** log_size`` customers are counted exactly, larger ones within about one percent.
    """
    booked = jobs.where(F.col("booked_date").isNotNull() & F.col("user_id").isNotNull())
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_size))
    return (booked.groupBy(F.month("booked_date").cast("int").alias("month_num"))
            .agg(_count().alias("num_bookings"), users.cast("long").alias("distinct_bookers"))
            .orderBy("month_num"))
