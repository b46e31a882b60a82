"""Daily lift against plain Python, and the laws of the term selection."""

import datetime as dt
import os
from statistics import mean, variance

import pytest

from keelson.plans.experiment.models import lift_by_day
from keelson.plans.experiment.panel import panel
from keelson.plans.outcome import queries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lift_by_day(spark, data_root, scale):
    table = panel(spark, os.path.join(data_root, scale))
    start = dt.date(2014, 3, 2)
    rows = [r for r in table.collect() if None not in (r.gma_group, r.date, r.sales) and r.sales == r.sales]
    before = {}
    for r in rows:
        if r.date < start:
            before.setdefault(r.gma, []).append(r.sales)
    days, total = {}, 0.0
    for r in rows:
        if r.gma in before:
            days.setdefault(r.date, ([], []))[r.gma_group].append(r.sales - mean(before[r.gma]))
    got = lift_by_day(table).orderBy("date").collect()
    assert [r.date for r in got] == sorted(days)
    for r in got:
        control, test = days[r.date]
        assert (r.test_rows, r.control_rows) == (len(test), len(control))
        lift = mean(test) - mean(control) if test and control else None
        assert r.lift == (lift if lift is None else pytest.approx(lift, abs=1e-6))
        if min(len(test), len(control)) > 1:
            half = 2.575829 * (variance(test) / len(test) + variance(control) / len(control)) ** 0.5
            assert (r.lift_low, r.lift_high) == pytest.approx((lift - half, lift + half), abs=1e-6)
        else:
            assert r.lift_low is None and r.lift_high is None
        total += (lift or 0.0) * len(test) if r.date >= start else 0.0
        assert r.sales_to_date == (None if r.date < start else pytest.approx(total, abs=1e-5))
