"""Geo experiment jobs as functions of ``(spark, folder)``, reading the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.experiment import checks, models
from keelson.plans.experiment.panel import build_panel, date_rejects, panel, parse_dates, read_inputs
from keelson.plans.experiment.study import run_study
from keelson.session import storage_root
from keelson.sources import replace_table


def geo_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The city-day panel; rows with unparseable dates are counted in the table ``geo_date_rejects``."""
    root = storage_root(spark)
    inputs = parse_dates(read_inputs(spark, folder), root)
    replace_table(date_rejects(inputs), "geo_date_rejects", root)
    return build_panel(inputs)


def rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per unparseable date text in each daily input."""
    return date_rejects(read_inputs(spark, folder))


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows and missing cells, the check for unmatched cities and days."""
    return checks.missing_cells(panel(spark, folder))


def date_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows per date, the coverage check."""
    return checks.date_summary(panel(spark, folder))


def spend_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily cost and sales on days with paid clicks."""
    return checks.spend_sales_correlation(panel(spark, folder))


def spend_vs_sales_points(spark: SparkSession, folder: str) -> DataFrame:
    """The cost and sales points of days with paid clicks."""
    return checks.spend_vs_sales_points(panel(spark, folder))


def negative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """City-days with negative sales, for review."""
    return checks.negative_sales(panel(spark, folder))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month and weekday indicators and the period label per city-day."""
    return checks.calendar_features(panel(spark, folder))


def arm_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily sales per month in each arm and their difference."""
    return checks.arm_contrast(panel(spark, folder))


def pre_post_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: mean pre-period sales, mean test sales and test cost."""
    return checks.pre_post_means(panel(spark, folder))


def month_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per arm, sales on February and March indicators (January baseline)."""
    return models.month_effects(panel(spark, folder))


def weekday_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Test cities in March: sales on weekday indicators (Sunday baseline)."""
    return models.weekday_effects(panel(spark, folder))


def roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return on ad spend with its 99% interval and fit statistics."""
    return models.roas(panel(spark, folder))


def placebo_roas(spark: SparkSession, folder: str) -> DataFrame:
    """The ROAS fit moved before the test, where it should find nothing."""
    return models.placebo_roas(panel(spark, folder))


def incremental_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales added by the ads over their cost, with a 99% interval."""
    return models.incremental_sales(panel(spark, folder))


def lift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Added sales per test city for each day, and the total since the test began."""
    return models.lift_by_day(panel(spark, folder))


def significant_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of the month, weekday and ROAS fits significant at 5% and 1%."""
    return models.experiment_significance(panel(spark, folder))


def study_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole experiment job: store the panel, run the checks and fits, report the figures."""
    return run_study(spark, folder, storage_root(spark))
