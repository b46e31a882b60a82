"""Outcome-model jobs as functions of ``(spark, folder)``, reading the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from keelson.plans.outcome import passengers as p
from keelson.plans.outcome.validation import cross_validate
from keelson.session import run_together, storage_root
from keelson.sources import replace_table


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers as loaded (NaN as NULL).

    The id and label checks are run and stored as the table ``passenger_checks``, and the
    unlabelled passengers, kept for scoring, as ``passenger_test``.
    """
    train, test = p.load_train(spark, folder), p.load_test(spark, folder)
    root = storage_root(spark)
    run_together({
        "checks": lambda: replace_table(p.passenger_checks(train, test), "passenger_checks", root),
        "test": lambda: replace_table(test, "passenger_test", root)})
    return train


def checks(spark: SparkSession, folder: str) -> DataFrame:
    """Id and label checks of the labelled and unlabelled passengers."""
    return p.passenger_checks(p.load_train(spark, folder), p.load_test(spark, folder))


def head(spark: SparkSession, folder: str) -> DataFrame:
    """The five labelled passengers with the smallest ids."""
    return p.head(p.raw_train(spark, folder))


def info(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: position, type and non-missing count, with the row count."""
    return p.info(p.raw_train(spark, folder))


def describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact interpolated quartiles per column."""
    return p.describe(p.raw_train(spark, folder))


def describe_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric summary with sketch quartiles, for very large tables."""
    return p.describe_approx(p.raw_train(spark, folder))


def missing_cabin_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers without a cabin per ticket class."""
    return p.missing_cabin_by_class(p.raw_train(spark, folder))


def cabin_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per cabin type, most frequent first."""
    return p.cabin_type_counts(p.raw_train(spark, folder))


def level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per level of each attribute and outcome."""
    return p.level_counts(p.raw_train(spark, folder))


def survival_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Survival share per level of each attribute with a Wilson interval."""
    return p.survival_rates(p.raw_train(spark, folder))
