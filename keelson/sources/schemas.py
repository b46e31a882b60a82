"""Declared schemas of the inputs.

Identifiers are text (24 hex characters) and are never inferred as numbers. Constraints that
Spark's readers do not enforce (not-null, primary key) are listed beside each schema and checked
by ``keelson.operators.constraints``.
"""

from __future__ import annotations

from pyspark.sql import types as T

JOBS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("posted_date", T.DateType()),
    T.StructField("booked_date", T.DateType()),
    T.StructField("area", T.StringType()),
])
JOBS_NOT_NULL = ["user_id"]
JOBS_KEY = "job_id"

BIDS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("price_cents", T.IntegerType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("bid_type", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("channel", T.StringType()),
])
CATEGORIES_KEY = "user_id"

GEO_ASSIGNMENT = T.StructType([
    T.StructField("gma", T.LongType()),
    T.StructField("gma_group", T.IntegerType()),
])

AD_SPEND = T.StructType([
    T.StructField("gma", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("ad_clicks", T.LongType()),
    T.StructField("cost_clicks", T.DoubleType()),
])

GMA_SALES = T.StructType([
    T.StructField("gma", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("sales", T.DoubleType()),
])

_PASSENGER_FIELDS = [
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
]
PASSENGER_TRAIN = T.StructType(_PASSENGER_FIELDS)
PASSENGER_TEST = T.StructType([f for f in _PASSENGER_FIELDS if f.name != "survived"])

BY_NAME = {
    "jobs": JOBS,
    "bids": BIDS,
    "categories": CATEGORIES,
    "geo_assignment": GEO_ASSIGNMENT,
    "ad_spend": AD_SPEND,
    "gma_sales": GMA_SALES,
    "passenger_train": PASSENGER_TRAIN,
    "passenger_test": PASSENGER_TEST,
}
