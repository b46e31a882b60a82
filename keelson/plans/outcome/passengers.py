"""Passenger records: loading under a declared schema, checks, and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import initial
from keelson.operators import profile
from keelson.operators.features import all_zero, bin_label
from keelson.sources import read_table
from keelson.sources import schemas

AGE_EDGES = [15, 30, 40, 50, 60]
AGE_LABELS = ["Child", "Twenties", "Thirties", "Forties", "Fifties", "Seniors"]
NUMERIC_COLUMNS = ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]


def raw_train(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers under the declared schema, values as stored (NaN kept)."""
    return read_table(spark, folder, "passenger_train", schemas.PASSENGER_TRAIN)


def raw_test(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled passengers under the declared schema, values as stored (NaN kept)."""
    return read_table(spark, folder, "passenger_test", schemas.PASSENGER_TEST)


def nan_to_null(df: DataFrame, cols=("age", "fare")) -> DataFrame:
    """NaN in the floating columns becomes NULL: both mean 'missing'."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols if c in df.columns})


def load_train(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled passengers with NaN ages and fares as NULL."""
    return nan_to_null(raw_train(spark, folder))


def load_test(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled passengers with NaN ages and fares as NULL."""
    return nan_to_null(raw_test(spark, folder))


def passenger_checks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Id and label checks before modelling: one row per check with its violation count.

    Ids must be present, unique within each table and not shared between the tables; labels
    must be 0 or 1. Shared ids are found with a join on the id, a shuffle of one column.
    """
    def ids(df: DataFrame, name: str) -> DataFrame:
        per = df.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"))
        return per.agg(
            F.coalesce(F.sum(F.when(F.col("passenger_id").isNull(), F.col("n"))), F.lit(0))
            .cast("long").alias("null_id"),
            F.count_if(F.col("passenger_id").isNotNull() & (F.col("n") > 1)).cast("long")
            .alias("duplicate_id")
        ).select(F.explode(F.array(
            F.struct(F.lit(name).alias("table_name"), F.lit("null_id").alias("check"),
                     F.col("null_id").alias("violations")),
            F.struct(F.lit(name).alias("table_name"), F.lit("duplicate_id").alias("check"),
                     F.col("duplicate_id").alias("violations")))).alias("r")).select("r.*")
    shared = (train.select("passenger_id").where(F.col("passenger_id").isNotNull()).distinct()
              .join(test.select("passenger_id").distinct(), "passenger_id")
              .agg(F.count(F.lit(1)).cast("long").alias("violations"))
              .select(F.lit("both").alias("table_name"), F.lit("shared_id").alias("check"),
                      "violations"))
    labels = (train.agg(F.count_if(~F.col("survived").isin(0, 1) | F.col("survived").isNull())
                        .cast("long").alias("violations"))
              .select(F.lit("passenger_train").alias("table_name"),
                      F.lit("label_not_0_1").alias("check"), "violations"))
    out = ids(train, "passenger_train").unionByName(ids(test, "passenger_test"))
    out = out.unionByName(shared).unionByName(labels)
    return out.withColumn("passed", F.col("violations") == 0)


def head(train: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` passengers with the smallest ids (a top-k, not a sort of the table)."""
    return train.orderBy("passenger_id").limit(n)


def info(train: DataFrame) -> DataFrame:
    """Position, type and non-missing count per column, with the row count."""
    return profile.info(train)


def describe(train: DataFrame) -> DataFrame:
    """Numeric summary of the passenger columns with exact interpolated quartiles."""
    return profile.describe(train, NUMERIC_COLUMNS)


def describe_approx(train: DataFrame) -> DataFrame:
    """Numeric summary of the passenger columns with sketch quartiles."""
    return profile.describe_approx(train, NUMERIC_COLUMNS)


def missing_cabin_by_class(train: DataFrame) -> DataFrame:
    """Passengers without a cabin per ticket class."""
    return profile.missing_by(train, "cabin", "pclass")


def cabin_type_counts(train: DataFrame) -> DataFrame:
    """Passengers per cabin type (first character of a non-empty cabin), most frequent first."""
    with_cabin = train.where(F.length("cabin") > 0)
    return profile.value_counts(with_cabin, F.substring("cabin", 1, 1), "num_rows", "cabin_type")


def age_bin(age: Column) -> Column:
    """Age band by exclusive upper bounds 15, 30, 40, 50, 60; NULL or NaN gives NULL."""
    return bin_label(age, AGE_EDGES, AGE_LABELS)


def _attributes() -> dict:
    return {
        "pclass": F.col("pclass"),
        "sex": F.col("sex"),
        "embarked": F.col("embarked"),
        "alone": all_zero(["sibsp", "parch"]),
        "cabin_type": initial(F.col("cabin")),
        "age_bin": age_bin(F.col("age")),
    }


def level_counts(train: DataFrame) -> DataFrame:
    """Passengers per level of each explanatory attribute and outcome (the count-chart tables)."""
    return profile.level_counts(train, _attributes(), "survived")


WILSON_Z = 1.959964


def survival_rates(train: DataFrame, z: float = WILSON_Z) -> DataFrame:
    """Survival share per level of each attribute, with a Wilson score interval.

    One pass: the attribute levels of each row are stacked and aggregated per (attribute,
    level); a missing value is the NULL level.
    """
    counts = level_counts(train).groupBy("attribute", "level").agg(
        F.sum("num_rows").cast("long").alias("num_rows"),
        F.sum(F.when(F.col("survived") == 1, F.col("num_rows")).otherwise(0)).cast("long")
        .alias("survivors"))
    n, k = F.col("num_rows").cast("double"), F.col("survivors").cast("double")
    rate = k / n
    denom = 1 + z * z / n
    centre = (rate + z * z / (2 * n)) / denom
    half = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / denom
    return counts.select("attribute", "level", "num_rows", "survivors",
                         rate.alias("survival_rate"), (centre - half).alias("ci_low"),
                         (centre + half).alias("ci_high"))
