"""Customer and provider analyses: funnel, retention, bidding record, time to booking, area activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import mean_dollars
from keelson.operators.relational import merge_natural


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def channel_funnel(categories: DataFrame, jobs: DataFrame, bids: DataFrame) -> DataFrame:
    """Distinct users per acquisition channel who signed up, posted, got bids, booked and booked again.

    A repeat booker has bookings in two or more months. Jobs and bids are reduced to one row for each job
    and then each user before they meet the channels.
    """
    bid_on = (bids.where(F.col("job_id").isNotNull()).select("job_id").distinct()
              .withColumn("got_bid", F.lit(True)))
    month = _month_index(F.col("booked_date"))
    users = (jobs.join(bid_on, "job_id", "left").groupBy("user_id").agg(
        F.lit(True).alias("posted"), F.max("got_bid").alias("got_bids"),
        F.min(month).alias("first_month"), F.max(month).alias("last_month")))
    return (categories.join(users, "user_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"), F.count("posted").alias("posted"),
        F.count("got_bids").alias("got_bids"), F.count("first_month").alias("booked"),
        F.count_if(F.col("last_month") > F.col("first_month")).alias("repeat_booked")))


def customer_retention(jobs: DataFrame) -> DataFrame:
    """Share of each monthly cohort of first-time bookers who book again in every later month.

    A cohort has one row for each month up to the latest booked one. A customer's months are collected in
    one row, at most one entry for each calendar month; all tables after that have one row for each pair of months.
    """
    months = (jobs.where(F.col("booked_date").isNotNull()).groupBy("user_id")
              .agg(F.collect_set(_month_index(F.col("booked_date"))).alias("months")))
    cohort = F.array_min("months")
    counts = (months.select(cohort.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n")))
    cohorts = counts.groupBy("cohort").agg(
        F.max(F.when(F.col("month") == F.col("cohort"), F.col("n"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"),
        F.max("month").alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))
    rows = cohorts.withColumn("latest", latest).select(
        "*", F.explode(F.sequence("cohort", "latest")).alias("month"))
    customers = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return rows.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
        .alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_size",
        customers.alias("customers"), (customers / F.col("cohort_size")).alias("share"))


def provider_scorecard(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per provider: bids, average bid, jobs bid on and booked, and how often cheapest or dearest among rivals.

    Bids are first reduced to one row for each provider and job. The figures of a job come back by a join,
    which can be split where one job has very many bidders.
    """
    pairs = bids.groupBy("provider_id", "job_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("price_cents").alias("priced"),
        F.sum(F.col("price_cents").cast("long")).alias("cents"),
        F.min("price_cents").alias("low"), F.max("price_cents").alias("high"))
    prices = (pairs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count("low").alias("bidders"), F.min("low").alias("job_low"), F.max("high").alias("job_high")))
    booked = (jobs.where(F.col("booked_date").isNotNull())
              .select("job_id", F.lit(True).alias("booked")))
    contested = (F.col("priced") > 0) & (F.col("bidders") > 1)
    return (pairs.join(prices.join(booked, "job_id", "left"), "job_id", "left")
            .groupBy("provider_id").agg(
                F.sum("n").alias("num_bids"),
                mean_dollars(F.sum("cents"), F.sum("priced")).alias("avg_bid"),
                F.count("job_id").alias("jobs_bid"), F.count("booked").alias("jobs_booked"),
                F.count_if(contested).alias("contested_jobs"),
                F.count_if(contested & (F.col("low") == F.col("job_low"))).alias("lowest_jobs"),
                F.count_if(contested & (F.col("high") == F.col("job_high"))).alias("highest_jobs")))


def time_to_booking(jobs: DataFrame) -> DataFrame:
    """Kaplan-Meier share of jobs booked within any number of days, per area.

    An unbooked job counts as open from its posting to the latest date of the data. Jobs are counted per area
    and day before the running figures, so an area has at most one row for each day there.
    """
    posted = jobs.where(F.col("posted_date").isNotNull())
    end = posted.agg(F.max(F.greatest("posted_date", "booked_date"))).scalar()
    gap = F.datediff(F.coalesce("booked_date", end), "posted_date")
    days = (posted.groupBy("area", F.greatest(gap, F.lit(0)).alias("days"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("booked_date").alias("booked")))
    later = Window.partitionBy("area").orderBy(F.col("days").desc())
    until = Window.partitionBy("area").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    still_open = F.product(1 - F.col("booked") / F.col("at_risk")).over(until)
    return (days.withColumn("at_risk", F.sum("n").over(later))
            .withColumn("share_booked", 1 - still_open).where(F.col("booked") > 0)
            .select("area", "days", "at_risk", "booked", "share_booked"))


def area_activity(jobs: DataFrame) -> DataFrame:
    """Users, posted and booked jobs per area and calendar month, merged on whatever columns the tables share."""
    customers = jobs.select("area", "user_id").distinct().groupBy("area").agg(
        F.count(F.lit(1)).alias("num_users"))
    postings = jobs.groupBy("area", F.month("posted_date").alias("month_num")).agg(
        F.count(F.lit(1)).alias("posted"))
    bookings = (jobs.where(F.col("booked_date").isNotNull())
                .groupBy("area", F.month("booked_date").alias("month_num"))
                .agg(F.count(F.lit(1)).alias("booked")))
    return merge_natural(customers, merge_natural(postings, bookings)).select(
        "area", "month_num", "num_users", "posted", "booked")
