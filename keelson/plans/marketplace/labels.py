"""One standard spelling for each job area and acquisition channel, and reports that need it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spellings(df: DataFrame, column: str) -> DataFrame:
    """Every ``spelling`` of ``column`` with its rows and its ``standard`` spelling.

    Spellings that differ only in case and in spaces at the ends are one label. Its standard is the spelling, without
    those spaces, that most rows have; of equally frequent ones the first by code point. NULL has none.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling"))
              .agg(F.count(F.lit(1)).alias("num_rows")).withColumn("trimmed", F.trim("spelling")))
    same = Window.partitionBy(F.lower("trimmed"))
    rows = F.sum("num_rows").over(Window.partitionBy("trimmed"))
    best = F.first("trimmed").over(same.orderBy(F.desc("rows"), "trimmed"))
    return counts.withColumn("rows", rows).select("spelling", best.alias("standard"), "num_rows")


def cleaned(df: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """``df`` with the standard spellings of ``column``, as ``spellings`` found them."""
    standard = found.select(F.col("spelling").alias(column), "standard")
    return df.join(standard, column, "left").select(
        *[F.col("standard").alias(c) if c == column else F.col(c) for c in df.columns])


def areas_booked_together(jobs: DataFrame) -> DataFrame:
    """For each pair of areas how many customers booked both, against what chance would give.

    ``share`` is the part of the area's customers who booked the other one too; ``lift`` divides it by the part of all
    customers who did. Each customer is first reduced to the areas booked.
    """
    booked = jobs.where("booked_date IS NOT NULL AND area IS NOT NULL")
    booked = cleaned(booked, "area", spellings(jobs, "area")).groupBy("user_id").agg(
        F.collect_set("area").alias("areas"))
    pairs = (booked.select("areas", F.explode("areas").alias("area"))
             .select("area", F.explode("areas").alias("other_area"))
             .groupBy("area", "other_area").agg(F.count(F.lit(1)).alias("both_booked")))
    alone = pairs.where("area = other_area").select("area", F.col("both_booked").alias("customers"))
    others = alone.select(F.col("area").alias("other_area"), F.col("customers").alias("others"))
    share, everyone = F.col("both_booked") / F.col("customers"), booked.agg(F.count(F.lit(1))).scalar()
    return (pairs.where("area <> other_area").join(alone, "area").join(others, "other_area")
            .select("area", "other_area", "customers", "both_booked", share.alias("share"),
                    (share / (F.col("others") / everyone)).alias("lift")))
