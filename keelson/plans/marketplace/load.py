"""Loading the marketplace inputs under declared schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.constraints import (
    accept_unique,
    accept_unique_in_two_passes,
    require_clean,
    violations,
)
from keelson.session import run_together
from keelson.sources import read_table, replace_table
from keelson.sources import schemas


def raw_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw job postings under the declared schema, constraints not yet applied."""
    return read_table(spark, folder, "jobs", schemas.JOBS)


def raw_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bids under the declared schema (no key: every row counts)."""
    return read_table(spark, folder, "bids", schemas.BIDS)


def raw_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Raw acquisition-channel rows under the declared schema."""
    return read_table(spark, folder, "categories", schemas.CATEGORIES)


def accept_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted jobs (unique job ID, a user) and the quarantined rows with their rule."""
    return accept_unique(jobs, schemas.JOBS_KEY, schemas.JOBS_NOT_NULL)


def accept_categories(categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted channel rows (unique user ID) and the quarantined rows with their rule."""
    return accept_unique(categories, schemas.CATEGORIES_KEY)


def accepted_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs a load would accept, as a lazy plan over the raw input."""
    return accept_jobs(raw_jobs(spark, folder))[0]


def accepted_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The channel rows a load would accept, as a lazy plan over the raw input."""
    return accept_categories(raw_categories(spark, folder))[0]


def constraint_violations(jobs: DataFrame, categories: DataFrame) -> DataFrame:
    """The load gate: NOT NULL and key violations of raw jobs and categories (five rows)."""
    return (violations(jobs, "jobs", schemas.JOBS_KEY, schemas.JOBS_NOT_NULL)
            .unionByName(violations(categories, "categories", schemas.CATEGORIES_KEY)))


def quarantine_rows(jobs_bad: DataFrame, cats_bad: DataFrame) -> DataFrame:
    """Rejected rows of both tables: table, key, broken rule and the whole row as JSON."""
    def tagged(df: DataFrame, table: str, key: str) -> DataFrame:
        return df.selectExpr(f"'{table}' AS table_name", f"{key} AS key", "rule",
                             "to_json(struct(*)) AS row_json")
    return tagged(jobs_bad, "jobs", "job_id").unionByName(tagged(cats_bad, "categories", "user_id"))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a load sets aside, as a lazy plan over the raw inputs."""
    return quarantine_rows(accept_jobs(raw_jobs(spark, folder))[1],
                           accept_categories(raw_categories(spark, folder))[1])


@dataclass
class MarketplaceTables:
    """The stored tables of one load."""
    jobs: DataFrame
    bids: DataFrame
    categories: DataFrame
    quarantine: DataFrame


def load_marketplace(spark: SparkSession, folder: str, root: str,
                     strict: bool = False) -> MarketplaceTables:
    """Load jobs, bids and categories, quarantine violators and replace the stored tables.

    Each table is written to a fresh folder under ``root`` and the catalog names ``jobs``,
    ``bids``, ``categories`` and ``quarantine`` are pointed at the new files, so a rerun on the
    same input gives the same tables. Bids have no key: every row is accepted. With
    ``strict=True`` the constraint gate runs first and any violation fails the load before
    anything is written.
    """
    if strict:
        require_clean(constraint_violations(raw_jobs(spark, folder), raw_categories(spark, folder)))
    jobs_ok, jobs_bad = accept_unique_in_two_passes(
        raw_jobs(spark, folder), schemas.JOBS_KEY, schemas.JOBS_NOT_NULL)
    cats_ok, cats_bad = accept_unique_in_two_passes(raw_categories(spark, folder), schemas.CATEGORIES_KEY)
    frames = {"jobs": jobs_ok, "bids": raw_bids(spark, folder), "categories": cats_ok,
              "quarantine": quarantine_rows(jobs_bad, cats_bad)}
    stored = run_together({name: (lambda df=df, name=name: replace_table(df, name, root))
                           for name, df in frames.items()})
    return MarketplaceTables(**stored)


def stored_columns(spark: SparkSession, names=("jobs", "bids", "categories")) -> DataFrame:
    """Columns of the stored tables, found by name alone: position, type, rows and values that are not NULL."""
    def listed(name: str) -> DataFrame:
        table = spark.table(f"{spark.catalog.currentDatabase()}.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("num_rows"),
                           *[F.count(c).alias(f"c{i}") for i, c in enumerate(table.columns)])
        entries = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"),
                            F.lit(field.name).alias("column_name"),
                            F.lit(field.dataType.simpleString()).alias("data_type"), "num_rows",
                            F.col(f"c{i}").alias("non_null")) for i, field in enumerate(table.schema)]
        return counts.select(F.inline(F.array(*entries)))
    return reduce(DataFrame.unionByName, [listed(name) for name in names])
