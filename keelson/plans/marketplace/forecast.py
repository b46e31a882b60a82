"""Forecast which new jobs will be booked soon, from what became of earlier ones like them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import days_between, weekday_name
from keelson.operators.features import indicator, learn_levels
from keelson.operators.logistic import fit_levels

FACTORS = ("area", "channel", "weekday")
EFFECTS = "factor string, level string, effect double"


def with_outcome(jobs: DataFrame, categories: DataFrame, days: int = 5) -> DataFrame:
    """Posted jobs with their user's channel, their weekday, and whether they were booked within ``days``."""
    soon = days_between(F.col("posted_date"), F.col("booked_date")) <= days
    return jobs.where("posted_date IS NOT NULL").join(categories, "user_id", "left").select(
        "job_id", "posted_date", "area", "channel", weekday_name(F.col("posted_date")).alias("weekday"),
        indicator(soon).alias("booked_5day"))


def learn_effects(train: DataFrame, c: float = 1.0) -> DataFrame:
    """The penalised logistic fit of ``booked_5day`` on one indicator for each level in the training jobs.

    Returns its effects, one row for each level and one without a level for the intercept; store them to score later jobs
    without training again. The driver sees one count for each combination of levels that occurs.
    """
    spark = train.sparkSession
    levels = learn_levels(train, {f: F.col(f) for f in FACTORS})
    names = [(f, level) for f in FACTORS for level in levels[f]]
    code = {name: i for i, name in enumerate(names)}
    patterns = train.groupBy(*FACTORS).agg(F.count(F.lit(1)).alias("n"), F.sum("booked_5day").alias("s")).collect()
    if not patterns:
        return spark.createDataFrame([(None, None, 0.0)], EFFECTS)
    codes = np.array([[code.get((f, r[f]), len(names)) for f in FACTORS] for r in patterns])
    effects = fit_levels(codes, np.array([r.n for r in patterns], float), np.array([r.s for r in patterns], float),
                         len(names), 1.0 / c)
    return spark.createDataFrame([(*name, float(b)) for name, b in zip([(None, None), *names], effects)], EFFECTS)


def score(jobs: DataFrame, effects: DataFrame) -> DataFrame:
    """Probability of a booking for each of ``jobs``; missing and unknown levels have no effect."""
    base = effects.where("factor IS NULL").first().effect
    total, out = F.lit(base), jobs
    for factor in FACTORS:
        own = effects.where(F.col("factor") == factor).select(
            F.col("level").alias(factor), F.col("effect").alias(f"{factor}_effect"))
        out = out.join(own, factor, "left")
        total = total + F.coalesce(f"{factor}_effect", F.lit(0.0))
    return out.select("job_id", (1 / (1 + F.exp(-total))).alias("probability"), "booked_5day")
