"""The city-day panel of a geo ad experiment: spend, arm assignment and sales merged.

The ``YYYY-MM-DD`` date text of the daily tables is parsed, rows whose date does not parse are set aside as
rejects, and the others are reduced to distinct rows. Jobs that store the panel parse each table once and write both
parts. The two daily tables are full-outer matched on (city, day). The arm table is matched on city with a left join, which the optimizer may turn
into a broadcast when the table is small, plus the assigned cities with no daily row at all;
together these equal a full outer match without shuffling the daily panel a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_iso_date
from keelson.operators.relational import merge_all, merge_outer
from keelson.session import fresh_folder
from keelson.sources import read_table, store_divided
from keelson.sources import schemas

PANEL_COLUMNS = ["gma", "date", "gma_group", "ad_clicks", "cost_clicks", "sales"]
CUTOFF = "2014-03-02"


@dataclass
class ExperimentInputs:
    """The three daily experiment inputs under their declared schemas."""
    ad_spend: DataFrame
    assignment: DataFrame
    sales: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> ExperimentInputs:
    """The three experiment tables under their declared, snake-case schemas."""
    return ExperimentInputs(
        ad_spend=read_table(spark, folder, "ad_spend", schemas.AD_SPEND),
        assignment=read_table(spark, folder, "geo_assignment", schemas.GEO_ASSIGNMENT),
        sales=read_table(spark, folder, "gma_sales", schemas.GMA_SALES),
    )


@dataclass
class DailyRows:
    """A daily table with ``date`` as a date, and its rows without a valid one, whose text is ``date_text``."""
    valid: DataFrame
    rejected: DataFrame


@dataclass
class ParsedInputs:
    """The experiment inputs after the dates of both daily tables were parsed."""
    ad_spend: DailyRows
    assignment: DataFrame
    sales: DailyRows


def parse_dates(inputs: ExperimentInputs, root: str | None = None) -> ParsedInputs:
    """Parse the date text of both daily tables.

    With ``root`` each table is read and parsed once and written below it, valid and rejected rows apart; all that
    follows reads that copy. Otherwise both parts are plans over the raw input.
    """
    def parsed(df: DataFrame, name: str) -> DailyRows:
        day = parse_iso_date(F.col("date"))
        rows = df.withColumn("date_text", F.when(day.isNull(), F.col("date"))).withColumn("date", day)
        bad = F.col("date").isNull()
        if root is None:
            valid, rejected = rows.where(~bad), rows.where(bad)
        else:
            valid, rejected = store_divided(rows, bad, "rejected", fresh_folder(root, name))
        return DailyRows(valid.drop("date_text"), rejected)
    return ParsedInputs(parsed(inputs.ad_spend, "ad-spend"), inputs.assignment, parsed(inputs.sales, "gma-sales"))


def _parsed(inputs: ExperimentInputs | ParsedInputs) -> ParsedInputs:
    return inputs if isinstance(inputs, ParsedInputs) else parse_dates(inputs)


def date_rejects(inputs: ExperimentInputs | ParsedInputs) -> DataFrame:
    """Raw rows per unparseable date text, per daily input (repeated rows counted each time)."""
    def rejects(rows: DailyRows, name: str) -> DataFrame:
        return (rows.rejected.groupBy("date_text").agg(F.count(F.lit(1)).cast("long").alias("num_rows"))
                .select(F.lit(name).alias("table_name"), "date_text", "num_rows"))
    inputs = _parsed(inputs)
    return rejects(inputs.ad_spend, "ad_spend").unionByName(rejects(inputs.sales, "gma_sales"))


def build_panel(inputs: ExperimentInputs | ParsedInputs) -> DataFrame:
    """One row per matched (city, day) combination of spend and sales, with the city's arm.

    A (city, day) present in one daily table only has NULLs for the other's columns; a city
    without an arm has a NULL ``gma_group``; an assigned city without daily rows gives one row
    with a NULL date. Two different rows for one (city, day) in a daily table pair up.

    The distinct combines copies in each map task, so a row copied many times never reaches one task. From stored
    inputs, a (city, day) with very many different rows is also spread over several tasks.
    """
    merge = merge_outer if isinstance(inputs, ParsedInputs) else lambda a, b, on: merge_all([a, b], on)
    inputs = _parsed(inputs)
    spend, sales = inputs.ad_spend.valid, inputs.sales.valid
    arms = inputs.assignment.distinct()
    daily = merge(spend.distinct(), sales.distinct(), ["gma", "date"])
    matched = daily.join(arms, "gma", "left")
    cities = spend.select("gma").unionByName(sales.select("gma")).distinct()
    unmatched = (arms.join(cities, "gma", "left_anti")
                 .select("gma", F.lit(None).cast("date").alias("date"), "gma_group",
                         F.lit(None).cast("long").alias("ad_clicks"),
                         F.lit(None).cast("double").alias("cost_clicks"),
                         F.lit(None).cast("double").alias("sales")))
    return matched.select(*PANEL_COLUMNS).unionByName(unmatched)


def panel(spark: SparkSession, folder: str) -> DataFrame:
    """The city-day panel built from the three input tables in ``folder``."""
    return build_panel(read_inputs(spark, folder))
