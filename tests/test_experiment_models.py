"""Experiment fits against closed forms and NumPy least squares; distribution functions."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from keelson.operators import distributions as dist
from keelson.operators.linear import fit_ols
from keelson.plans.experiment import checks, models
from keelson.plans.experiment.panel import panel


def test_t_quantile_published_value():
    assert dist.t_quantile(0.995, 9997) == pytest.approx(2.576321, abs=1e-6)
    assert dist.t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert dist.t_quantile(0.025, 10) == pytest.approx(-2.228139, abs=1e-6)


def test_tail_probabilities():
    assert dist.t_two_sided_p(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert dist.t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert dist.normal_two_sided_p(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert dist.chi2_upper_p(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert dist.chi2_upper_p(30.5779, 15) == pytest.approx(0.01, abs=1e-5)


def _numpy_ols(x, y):
    x1 = np.column_stack([np.ones(len(y)), x])
    beta, *_ = np.linalg.lstsq(x1, y, rcond=None)
    resid = y - x1 @ beta
    df = len(y) - x1.shape[1]
    s2 = resid @ resid / df
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x1.T @ x1)))
    return beta, se


@pytest.fixture(scope="module")
def geo(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return panel(spark, folder).cache()


def test_month_effects_are_differences_of_means(geo):
    coefs = {(r.gma_group, r.term): r for r in models.month_effects(geo).collect()}
    pdf = geo.where("gma_group is not null and date is not null and sales is not null "
                    "and not isnan(sales)").toPandas()
    pdf["m"] = [d.month for d in pdf["date"]]
    for arm in (0, 1):
        a = pdf[pdf.gma_group == arm]
        base = a[~a.m.isin([2, 3])].sales.mean()
        assert coefs[(arm, "intercept")].estimate == pytest.approx(base, rel=1e-9)
        for term, m in (("february", 2), ("march", 3)):
            diff = a[a.m == m].sales.mean() - base
            assert coefs[(arm, term)].estimate == pytest.approx(diff, rel=1e-7, abs=1e-7)
        x = np.column_stack([(a.m == 2).astype(float), (a.m == 3).astype(float)])
        beta, se = _numpy_ols(x, a.sales.to_numpy())
        got = [coefs[(arm, t)].std_error for t in ("intercept", "february", "march")]
        assert got == pytest.approx(list(se), rel=1e-6)
        assert coefs[(arm, "intercept")].n_obs == len(a)


def test_weekday_effects_match_numpy(geo):
    coefs = {r.term: r for r in models.weekday_effects(geo).collect()}
    pdf = geo.where("gma_group = 1 and month(date) = 3 and sales is not null "
                    "and not isnan(sales)").toPandas()
    dow = np.array([d.isoweekday() for d in pdf["date"]])
    x = np.column_stack([(dow == i).astype(float) for i in range(1, 7)])
    beta, se = _numpy_ols(x, pdf.sales.to_numpy())
    terms = ["intercept", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]
    assert [coefs[t].estimate for t in terms] == pytest.approx(list(beta), rel=1e-7)
    assert [coefs[t].std_error for t in terms] == pytest.approx(list(se), rel=1e-6)


def test_roas_matches_numpy_and_interval(geo):
    rows = {r.term: r for r in models.roas(geo).collect()}
    means = checks.pre_post_means(geo).dropna().toPandas()
    x = means[["sales_pre", "cost_test"]].to_numpy()
    y = means.sales_test.to_numpy()
    beta, se = _numpy_ols(x, y)
    terms = ["intercept", "sales_pre", "cost_test"]
    assert [rows[t].estimate for t in terms] == pytest.approx(list(beta), rel=1e-6)
    assert [rows[t].std_error for t in terms] == pytest.approx(list(se), rel=1e-5)
    q = dist.t_quantile(0.995, len(y) - 3)
    c = rows["cost_test"]
    assert c.ci_low == pytest.approx(c.estimate - q * c.std_error, rel=1e-9)
    assert c.ci_high == pytest.approx(c.estimate + q * c.std_error, rel=1e-9)
    assert c.n_cities == len(y)
    resid = y - np.column_stack([np.ones(len(y)), x]) @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert c.r_squared == pytest.approx(r2, rel=1e-6)
    assert 2.0 < c.estimate < 4.0


def test_constant_column_gets_null_statistics(spark):
    # Made-up rows: the indicator b never varies, so it cannot be estimated.
    df = spark.createDataFrame([(1.0, 0.0, 0.0), (2.0, 1.0, 0.0), (4.0, 1.0, 0.0), (3.0, 0.0, 0.0)],
                               "y double, a double, b double")
    fit = fit_ols(df, "y", ["a", "b"])[0]
    assert fit.estimate[2] is None and fit.std_error[2] is None
    assert fit.estimate[0] == pytest.approx(2.0)
    assert fit.estimate[1] == pytest.approx(1.0)
    assert fit.df_resid == 2


def test_rows_with_nan_are_left_out(spark):
    # Made-up rows: one NaN response and one NULL regressor.
    df = spark.createDataFrame([(1.0, 0.0), (3.0, 1.0), (float("nan"), 1.0), (5.0, None), (2.0, 0.0)],
                               "y double, x double")
    fit = fit_ols(df, "y", ["x"])[0]
    assert fit.n_obs == 3
    assert fit.estimate[1] == pytest.approx(1.5)
    assert not math.isnan(fit.estimate[0])


def test_weekday_without_rows_and_month_without_rows(spark):
    # Made-up test-arm panel for March 2014 with every Friday missing, and no March at all
    # for the control arm.
    import datetime as dt
    rows = []
    for d in range(1, 32):
        day = dt.date(2014, 3, d)
        if day.isoweekday() != 5:
            rows.append((1, day, 1, 0, 0.0, 100.0 + day.isoweekday() + d % 3))
    for d in range(1, 29):
        rows.append((2, dt.date(2014, 1, d), 0, 0, 0.0, 50.0 + d % 4))
        rows.append((2, dt.date(2014, 2, d), 0, 0, 0.0, 60.0 + d % 5))
    panel = spark.createDataFrame(rows, "gma bigint, date date, gma_group int, ad_clicks bigint, "
                                        "cost_clicks double, sales double")
    week = {r.term: r for r in models.weekday_effects(panel).collect()}
    assert week["friday"].estimate is None and week["friday"].p_value is None
    assert week["monday"].estimate is not None
    month = {(r.gma_group, r.term): r for r in models.month_effects(panel).collect()}
    assert month[(0, "march")].estimate is None
    assert month[(0, "february")].estimate == pytest.approx(
        np.mean([60.0 + d % 5 for d in range(1, 29)]) - np.mean([50.0 + d % 4 for d in range(1, 29)]))


def test_dependent_term_leaves_the_fit(spark):
    # Made-up rows: b is exactly twice a.
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 4.0), (2.5, 3.0, 6.0), (4.0, 4.0, 8.0)],
                               "y double, a double, b double")
    fit, alone = fit_ols(df, "y", ["a", "b"])[0], fit_ols(df, "y", ["a"])[0]
    assert fit.estimate == alone.estimate + [None] and fit.std_error == alone.std_error + [None]
    assert fit_ols(df, "y", ["a", "b"], all_terms=True)[0].estimate == [None] * 3


def test_absent_baseline_leaves_out_the_last_term_alone(spark):
    # Made-up sales of one test city: no January, and no Sunday in March.
    days = [dt.date(2014, 2, 20) + dt.timedelta(k) for k in range(35)]
    rows = [(1, d, 1, 0, 0.0, 100.0 + 7 * k % 31) for k, d in enumerate(days) if d.weekday() != 6]
    panel = spark.createDataFrame(rows, "gma long, date date, gma_group int, ad_clicks long, cost_clicks double, sales double")
    sales = np.array([r[5] for r in rows])
    february = np.array([r[1].month == 2 for r in rows])
    got = {r.term: r.estimate for r in models.month_effects(panel).collect()}
    assert got.pop("march") is None
    assert list(got.values()) == pytest.approx(
        [sales[~february].mean(), sales[february].mean() - sales[~february].mean()])
    march = {w: sales[[r[1].month == 3 and r[1].weekday() == w for r in rows]].mean() for w in range(6)}
    got = [r.estimate for r in models.weekday_effects(panel).collect()]
    assert got == [pytest.approx(march[5]), *(pytest.approx(march[w] - march[5]) for w in range(5)), None]


def test_fit_keeps_precision_beside_a_large_offset(spark):
    from keelson.operators.linear import fit_ols
    df = spark.createDataFrame([(1e7 + i, 5.0 + 3.0 * i + (-1) ** i) for i in range(10)], "x double, y double")
    fit = fit_ols(df, "y", ["x"])[0]
    assert abs(fit.estimate[1] - 2.9393939394) < 1e-6
    constant = df.selectExpr("x", "1.5 as c", "y")
    assert fit_ols(constant, "y", ["x", "c"])[0].estimate[2] is None
    assert fit_ols(constant, "y", ["x", "c"], all_terms=True)[0].estimate == [None] * 3


def test_placebo_fit_against_numpy(spark, data_root):
    import os

    import numpy as np
    from keelson.plans.experiment import queries as q
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["sample"], r.term): r for r in q.placebo_roas(spark, folder).collect()}
    assert len(got) == 9
    rows = q.geo_panel(spark, folder).dropna(subset=["date", "sales", "cost_clicks"]).toPandas()
    rows["date"] = rows["date"].astype(str)
    for sample, part in (("all", rows), ("test", rows[rows.gma_group == 1])):
        early = part[part.date <= "2014-01-30"].groupby("gma").sales.mean()
        late = part[(part.date > "2014-01-30") & (part.date < "2014-03-02")].groupby("gma").sales.mean()
        cost = part[part.date >= "2014-03-02"].groupby("gma").cost_clicks.mean()
        both = early.to_frame("x").join(late.rename("y"), how="inner").join(cost.rename("c"), how="inner")
        x = np.column_stack([np.ones(len(both)), both.x, both.c])
        beta = np.linalg.lstsq(x, both.y, rcond=None)[0]
        fitted = [got[sample, t] for t in ("intercept", "sales_before", "cost_placebo")]
        assert np.allclose([r.estimate for r in fitted], beta, rtol=1e-6, atol=1e-6)
        assert fitted[0].n_cities == len(both)


def test_terms_on_either_side_of_both_levels(spark):
    from keelson.plans.experiment.models import significant_terms
    values = [("m", "a", 0.05), ("m", "b", 0.0501), ("m", "c", 0.01), ("m", "d", 0.0101), ("m", "e", None)]
    got = significant_terms(spark.createDataFrame(values, "model string, term string, p_value double")).collect()
    assert [(r.keep_05, r.keep_01) for r in got] == [
        (True, False), (False, False), (True, True), (True, False), (None, None)]
