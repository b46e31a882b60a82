"""Scalar column expressions. All are built-in Spark expressions, so they stay in codegen."""

from keelson.functions.dates import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    days_between,
    month_name,
    month_name_of_number,
    month_number,
    parse_iso_date,
    weekday_name,
    year_month,
)
from keelson.functions.numeric import (
    dollars,
    floor_div,
    mean_dollars,
    missing,
    percent,
    round_half_even,
    rounded_ratio,
)
from keelson.functions.text import initial, money_label, pad, percent_label

__all__ = [
    "MONTH_NAMES", "WEEKDAY_NAMES", "days_between", "month_name", "month_name_of_number",
    "month_number", "parse_iso_date", "weekday_name", "year_month", "dollars", "floor_div",
    "mean_dollars", "missing", "percent", "round_half_even", "rounded_ratio", "initial",
    "money_label", "pad", "percent_label",
]
