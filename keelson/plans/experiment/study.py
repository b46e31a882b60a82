"""The whole geo experiment job: merge, check, fit, report the ROAS with its interval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.experiment import checks, models
from keelson.plans.experiment.panel import build_panel, date_rejects, parse_dates, read_inputs
from keelson.session import run_together
from keelson.sources import replace_table


def run_study(spark: SparkSession, folder: str, root: str, level: float = 0.99) -> DataFrame:
    """Run the experiment end to end and return its headline figures, one row per figure.

    The merged panel is written once as a table under ``root`` (cutting the lineage of the
    three joins); every check and fit reads that table, and they are submitted together so
    their Spark jobs overlap.
    """
    inputs = parse_dates(read_inputs(spark, folder), root)
    panel = replace_table(build_panel(inputs), "geo_panel", root)
    got = run_together({
        "rejects": lambda: date_rejects(inputs).agg(
            F.coalesce(F.sum("num_rows"), F.lit(0))).first()[0],
        "cells": lambda: checks.missing_cells(panel).first(),
        "dates": lambda: checks.date_summary(panel).agg(
            F.count(F.lit(1)), F.min("date"), F.max("date")).first(),
        "corr": lambda: checks.spend_sales_correlation(panel).first(),
        "negatives": lambda: checks.negative_sales(panel).count(),
        "contrast": lambda: {r.month_num: r.difference
                             for r in checks.arm_contrast(panel).collect()},
        "month": lambda: models.month_effects(panel).collect(),
        "weekday": lambda: models.weekday_effects(panel).collect(),
        "roas": lambda: {r.term: r for r in models.roas(panel, level=level).collect()},
    })
    rejects, cells, dates, corr = got["rejects"], got["cells"], got["dates"], got["corr"]
    negatives, contrast, month, weekday = (got["negatives"], got["contrast"], got["month"],
                                           got["weekday"])
    cost = got["roas"]["cost_test"]
    figures = [
        ("panel_rows", float(cells.panel_rows)),
        ("missing_cells", float(cells.missing_cells)),
        ("rejected_date_rows", float(rejects)),
        ("distinct_dates", float(dates[0])),
        ("spend_sales_correlation", corr.correlation),
        ("negative_sales_rows", float(negatives)),
        ("march_test_minus_control", contrast.get(3)),
        ("month_terms_significant_05",
         float(sum(1 for r in month if r.p_value is not None and r.p_value <= 0.05))),
        ("weekday_terms_significant_05",
         float(sum(1 for r in weekday if r.p_value is not None and r.p_value <= 0.05))),
        ("roas", cost.estimate),
        ("roas_std_error", cost.std_error),
        ("roas_r_squared", cost.r_squared),
        ("roas_ci_low", cost.ci_low),
        ("roas_ci_high", cost.ci_high),
        ("roas_p_value", cost.p_value),
        ("n_cities", float(cost.n_cities) if cost.n_cities is not None else None),
    ]
    return spark.createDataFrame(figures, "figure string, value double")
