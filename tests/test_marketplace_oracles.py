"""Marketplace queries against their DuckDB statements, at two scales and on the odd tables."""

import os

import pytest

from helpers import assert_same
from keelson.plans import statement
from keelson.plans.marketplace import queries as q

CASES = [
    (q.violations, "constraint_violations"),
    (q.monthly_posted_booked_year_month, "monthly_posted_booked_year_month"),
    (q.new_vs_repeat_year_month, "new_vs_repeat_year_month"),
    (q.booking_conversion, "booking_conversion"),
    (q.booking_conversion_formatted, "booking_conversion_formatted"),
    (q.exact_single_booking_users, "exact_single_booking_users"),
    (q.clean_labels, "clean_labels"),
    (q.bid_stats, "bid_stats"),
    (q.bid_stats_formatted, "bid_stats_formatted"),
    (q.bid_histogram, "bid_histogram"),
    (q.bid_histogram_formatted, "bid_histogram_formatted"),
    (q.channel_funnel, "channel_funnel"),
    (q.customer_retention, "customer_retention"),
    (q.provider_scorecard, "provider_scorecard"),
    (q.time_to_booking, "time_to_booking"),
    (q.area_activity, "area_activity"),
    (q.price_guide, "price_guide"),
    (q.provider_suggestions, "provider_suggestions"),
    (q.bid_intake, "bid_intake"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_statement(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same(query(spark, folder), folder, statement("marketplace", sql))
