"""What to know before a booking: usual prices of an area, and providers worth inviting to an open job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.profile import group_quantiles
from keelson.operators.relational import with_position
from keelson.session import saved

#: Ranks that are looked at together when free ones are searched.
_BLOCK = 64


def price_guide(bids: DataFrame, jobs: DataFrame) -> DataFrame:
    """Quartiles of the prices bid, and of the price per hour, for each job area and type of bid.

    Counts bids with a price on one of ``jobs``, repeated ones each time. The price per hour is known for those with
    hours above 0. NULL areas and types are groups of their own.
    """
    price = F.col("price_cents") / 100
    timed = (F.col("hours") > 0) & ~F.isnan("hours")
    values = (bids.where("price_cents IS NOT NULL").join(jobs.select("job_id", "area"), "job_id")
              .select("area", F.lower("bid_type").alias("bid_type"), F.inline(F.array(
                  F.struct(F.lit("price").alias("measure"), price.alias("value")),
                  F.struct(F.lit("hourly").alias("measure"), F.when(timed, price / F.col("hours")).alias("value"))))))
    found = group_quantiles(values, ["area", "bid_type", "measure"], "value")

    def of(measure: str, column: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, column))

    def quartiles(measure: str) -> list:
        return [of(measure, F.col("quantiles")[i]).alias(f"{measure}_{name}")
                for i, name in enumerate(("q25", "median", "q75"))]

    return found.groupBy("area", "bid_type").agg(
        of("price", F.col("n")).alias("num_bids"), *quartiles("price"),
        F.coalesce(of("hourly", F.col("n")), F.lit(0).cast("long")).alias("num_timed"), *quartiles("hourly"))


def provider_suggestions(jobs: DataFrame, bids: DataFrame, count: int = 3) -> DataFrame:
    """For each open job the ``count`` providers with most experience in its area that have not bid on it.

    Experience is the number of booked jobs of the area on which the provider bid. Providers are ranked once in each
    area. A job then needs only the lowest ranks that none of its own bidders has, which are found from these bidders'
    ranks alone: jobs and providers of an area are never paired.
    """
    placed = jobs.where("area IS NOT NULL").select("job_id", "area", F.col("booked_date").isNull().alias("open"))
    offers = saved(bids.where("job_id IS NOT NULL AND provider_id IS NOT NULL").select("job_id", "provider_id")
                   .distinct().join(placed, "job_id"))
    experience = (offers.where("NOT open").groupBy("area", "provider_id")
                  .agg(F.count(F.lit(1)).alias("experience")))
    numbered = with_position(experience, [F.col("area"), F.desc("experience"), F.col("provider_id")])
    first = numbered.groupBy("area").agg(F.min("position").alias("first"))
    ranked = saved(numbered.join(first, "area").select(
        "area", "provider_id", "experience", (F.col("position") - F.col("first")).alias("rank")))

    block = F.floor(F.col("rank") / _BLOCK).cast("int")
    no_rank = F.lit(None).cast("int").alias("rank")
    # The block after one with bidders is looked at too, as is the first: one of them has no bidder at all.
    taken = (offers.where("open").join(ranked, ["area", "provider_id"]).select("job_id", "area", F.inline(F.array(
        F.struct(block.alias("block"), F.col("rank")), F.struct((block + 1).alias("block"), no_rank)))))
    start = placed.where("open").select("job_id", "area", F.lit(0).alias("block"), no_rank)
    whole = F.sequence(F.col("block") * _BLOCK, F.col("block") * _BLOCK + (_BLOCK - 1))
    free = (taken.unionByName(start).groupBy("job_id", "area", "block").agg(F.collect_set("rank").alias("ranks"))
            .select("job_id", "area", F.explode(F.slice(F.array_except(whole, "ranks"), 1, count)).alias("rank")))
    place = F.row_number().over(Window.partitionBy("job_id").orderBy("rank"))
    return (free.withColumn("place", place).where(F.col("place") <= count).join(ranked, ["area", "rank"])
            .select("job_id", "place", "provider_id", "experience"))
