"""Data checks and derived tables over the experiment panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import month_name, month_name_of_number, weekday_name
from keelson.operators.relational import label_period, present
from keelson.plans.experiment.panel import CUTOFF

_FLOATING = ("cost_clicks", "sales")
WEEKDAY_TERMS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


def missing_cells(panel: DataFrame) -> DataFrame:
    """Panel rows and missing cells over the six panel columns (NaN is missing)."""
    def miss(c):
        m = F.col(c).isNull()
        return (m | F.isnan(c)) if c in _FLOATING else m
    cells = reduce(lambda a, b: a + b, [miss(c).cast("long") for c in panel.columns])
    return panel.agg(F.count(F.lit(1)).cast("long").alias("panel_rows"),
                     F.coalesce(F.sum(cells), F.lit(0)).cast("long").alias("missing_cells"))


def date_summary(panel: DataFrame) -> DataFrame:
    """Panel rows per date, to confirm every city reports on every day."""
    return (panel.where(F.col("date").isNotNull())
            .groupBy("date").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
            .orderBy("date"))


def spend_vs_sales_points(panel: DataFrame) -> DataFrame:
    """City-days with paid clicks: cost against sales, as they are."""
    return panel.where(F.col("ad_clicks") > 0).select("gma", "date", "cost_clicks", "sales")


def spend_sales_correlation(panel: DataFrame) -> DataFrame:
    """Pearson correlation of daily cost and sales over city-days with paid clicks.

    Computed as the sample covariance over the root of the product of the sample variances,
    with a NULL-on-zero division: NULL for fewer than two points or a constant side, and no
    division error under ANSI mode.
    """
    pts = present(panel.where(F.col("ad_clicks") > 0), ["cost_clicks", "sales"], _FLOATING)
    moments = pts.agg(F.count(F.lit(1)).cast("long").alias("num_points"),
                      F.covar_samp("cost_clicks", "sales").alias("_cov"),
                      F.var_samp("cost_clicks").alias("_vx"), F.var_samp("sales").alias("_vy"))
    r = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return moments.select(
        "num_points",
        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def negative_sales(panel: DataFrame) -> DataFrame:
    """City-days with negative sales, for review; the rows stay in the data."""
    return panel.where(F.col("sales") < 0).select("gma", "date", "sales")


def calendar_features(panel: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Month and weekday indicators and the pre/test period label, per dated panel row."""
    d = F.col("date")
    month_flags = [(F.month(d) == m).cast("int").alias(name)
                   for m, name in [(1, "january"), (2, "february"), (3, "march")]]
    day_flags = [(F.dayofweek(d) == i + 2).cast("int").alias(name)
                 for i, name in enumerate(WEEKDAY_TERMS)]
    return (panel.where(d.isNotNull())
            .select("gma", "date", "sales", month_name(d).alias("month_name"),
                    weekday_name(d).alias("weekday_name"), *month_flags, *day_flags,
                    label_period(d, cutoff).alias("period")))


def arm_contrast(panel: DataFrame) -> DataFrame:
    """Mean daily sales per calendar month in each arm and the test-minus-control difference."""
    rows = present(panel, ["gma_group", "date", "sales"], _FLOATING)
    per = rows.groupBy(F.month("date").alias("m")).agg(
        F.avg(F.when(F.col("gma_group") == 0, F.col("sales"))).alias("control_mean"),
        F.avg(F.when(F.col("gma_group") == 1, F.col("sales"))).alias("test_mean"))
    return (per.select(month_name_of_number(F.col("m")).alias("month"),
                       F.col("m").cast("int").alias("month_num"), "control_mean", "test_mean",
                       (F.col("test_mean") - F.col("control_mean")).alias("difference"))
            .orderBy("month_num"))


def pre_post_means(panel: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Per city: mean pre-period sales, mean test-period sales and mean test-period cost."""
    rows = present(panel, ["date", "sales", "cost_clicks"], _FLOATING)
    pre = F.col("date") < F.lit(cutoff).cast("date")
    return (rows.groupBy("gma").agg(
                F.avg(F.when(pre, F.col("sales"))).alias("sales_pre"),
                F.avg(F.when(~pre, F.col("sales"))).alias("sales_test"),
                F.avg(F.when(~pre, F.col("cost_clicks"))).alias("cost_test")))
