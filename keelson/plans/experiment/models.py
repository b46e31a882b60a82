"""Experiment models: seasonality checks and return on ad spend (ROAS).

Each fit is one distributed aggregate of cross-products (``keelson.operators.linear``); the
coefficient tables are built on the driver from a few numbers and returned as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.linear import fit_ols, fit_ols_cells
from keelson.operators.relational import present
from keelson.plans.experiment.checks import WEEKDAY_TERMS, pre_post_means
from keelson.plans.experiment.panel import CUTOFF

COEF_SCHEMA = ("term string, estimate double, std_error double, t_value double, "
               "p_value double, n_obs bigint")
ROAS_SCHEMA = ("term string, estimate double, std_error double, t_value double, "
               "p_value double, ci_low double, ci_high double, n_cities bigint, "
               "residual_se double, r_squared double, adj_r_squared double, f_stat double")


def _coef_rows(fit, prefix=()):
    return [(*prefix, t, fit.estimate[i], fit.std_error[i], fit.t_value[i], fit.p_value[i],
             fit.n_obs) for i, t in enumerate(fit.terms)]


def sales_cells(panel: DataFrame) -> list:
    """Rows, mean and variance of daily sales per arm, calendar month and weekday: at most 84 rows an arm."""
    return (present(panel, ["gma_group", "date", "sales"], ("sales",))
            .groupBy("gma_group", F.month("date").alias("month"), F.dayofweek("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("sales").alias("mean"),
                 F.var_pop("sales").alias("variance")).collect())


def month_effects(panel: DataFrame, cells: list | None = None) -> DataFrame:
    """Per arm: sales on February and March indicators; other months are the baseline."""
    cells, out = sales_cells(panel) if cells is None else cells, []
    for arm in sorted({c.gma_group for c in cells}):
        design = [(c.n, (c.month == 2, c.month == 3), c.mean, c.variance)
                  for c in cells if c.gma_group == arm]
        out += _coef_rows(fit_ols_cells(["intercept", "february", "march"], design), (arm,))
    return panel.sparkSession.createDataFrame(out, "gma_group int, " + COEF_SCHEMA)


def weekday_effects(panel: DataFrame, arm: int = 1, month: int = 3,
                    cells: list | None = None) -> DataFrame:
    """Sales on Monday..Saturday indicators (Sunday baseline) for one arm in one calendar month."""
    terms = ["intercept"] + WEEKDAY_TERMS
    design = [(c.n, tuple(c.day == i + 2 for i in range(len(WEEKDAY_TERMS))), c.mean, c.variance)
              for c in (sales_cells(panel) if cells is None else cells)
              if (c.gma_group, c.month) == (arm, month)]
    out = (_coef_rows(fit_ols_cells(terms, design)) if design
           else [(t, None, None, None, None, 0) for t in terms])
    return panel.sparkSession.createDataFrame(out, COEF_SCHEMA)


def roas(panel: DataFrame, cutoff: str = CUTOFF, level: float = 0.99) -> DataFrame:
    """ROAS: the ad-cost coefficient of city test sales on pre-period sales and test cost.

    Fitted over per-city means of all cities with all three means; the interval is Student t at
    ``level``. The cost coefficient is sales dollars per ad dollar.
    """
    means = pre_post_means(panel, cutoff)
    fits = fit_ols(means, "sales_test", ["sales_pre", "cost_test"], all_terms=True)
    terms = ["intercept", "sales_pre", "cost_test"]
    if not fits:
        out = [(t, None, None, None, None, None, None, 0, None, None, None, None) for t in terms]
    else:
        fit = fits[0]
        lo, hi = fit.interval(level)
        out = [(t, fit.estimate[i], fit.std_error[i], fit.t_value[i], fit.p_value[i], lo[i],
                hi[i], fit.n_obs, fit.residual_se, fit.r_squared, fit.adj_r_squared, fit.f_stat)
               for i, t in enumerate(terms)]
    return panel.sparkSession.createDataFrame(out, ROAS_SCHEMA)


def significant_terms(coefs: DataFrame, alpha_loose: float = 0.05,
                      alpha_strict: float = 0.01) -> DataFrame:
    """Mark terms significant at two levels; NULL marks where the p-value is NULL."""
    p = F.col("p_value")
    return coefs.select(*[c for c in coefs.columns if c in ("model", "term")], "p_value",
                        F.when(p.isNotNull(), p <= alpha_loose).alias("keep_05"),
                        F.when(p.isNotNull(), p <= alpha_strict).alias("keep_01"))


def experiment_significance(panel: DataFrame) -> DataFrame:
    """Significance marks across the month, weekday and ROAS fits.

    The month and weekday fits share one aggregate; the ROAS fit reads the panel once more.
    """
    cells = sales_cells(panel)
    month = month_effects(panel, cells).select(
        F.when(F.col("gma_group") == 0, "month_control").otherwise("month_test").alias("model"),
        "term", "p_value")
    weekday = weekday_effects(panel, cells=cells).select(F.lit("weekday_test_march").alias("model"),
                                                         "term", "p_value")
    ro = roas(panel).select(F.lit("roas").alias("model"), "term", "p_value")
    return significant_terms(month.unionByName(weekday).unionByName(ro))


def placebo_roas(panel: DataFrame, cutoff: str = CUTOFF, days: int = 30,
                 level: float = 0.99) -> DataFrame:
    """The ROAS fit moved to the ``days`` before the test, where its ad cost can have had no effect.

    Sales of that window are regressed on earlier sales and on the test's ad cost, over all cities and within
    each arm. An estimate far from zero shows that the method itself makes one. Samples of fewer than four
    cities and singular designs have NULL statistics.
    """
    start, end = F.date_sub(F.lit(cutoff).cast("date"), days), F.lit(cutoff).cast("date")
    day, arm = F.col("date"), F.col("gma_group")
    samples = F.array_compact(F.array(F.lit("all"), F.when(arm == 0, "control"), F.when(arm == 1, "test")))
    means = (present(panel, ["date", "sales", "cost_clicks"], ("sales", "cost_clicks"))
             .withColumn("sample", F.explode(samples)).groupBy("sample", "gma").agg(
                 F.avg(F.when(day < start, F.col("sales"))).alias("sales_before"),
                 F.avg(F.when((day >= start) & (day < end), F.col("sales"))).alias("sales_after"),
                 F.avg(F.when(day >= end, F.col("cost_clicks"))).alias("cost_placebo")))
    fits = {fit.group[0]: fit for fit in fit_ols(means, "sales_after", ["sales_before", "cost_placebo"],
                                                 group_by=["sample"], all_terms=True)}
    out = []
    for sample in ("all", "control", "test"):
        fit = fits.get(sample)
        cities = fit.n_obs if fit else 0
        low, high = fit.interval(level) if fit else ([], [])
        for i, term in enumerate(["intercept", "sales_before", "cost_placebo"]):
            found = ((fit.estimate[i], fit.std_error[i], fit.t_value[i], fit.p_value[i], low[i], high[i])
                     if cities > 3 else (None,) * 6)
            out.append((sample, term, *found, cities))
    return panel.sparkSession.createDataFrame(
        out, "sample string, term string, estimate double, std_error double, t_value double, "
             "p_value double, ci_low double, ci_high double, n_cities bigint")


#: Normal quantile of a two-sided 99% interval.
Z99 = 2.575829


def incremental_sales(panel: DataFrame, cutoff: str = CUTOFF, z: float = Z99) -> DataFrame:
    """Sales that the ads added in the test cities, over the ad spend there, with an interval.

    The lift is the mean change of daily sales of test cities less that of control cities; cities need days
    both before and in the test. What an empty arm or a spend of zero leaves undefined is NULL.
    """
    rows = present(panel, ["gma_group", "date", "sales", "cost_clicks"], ("sales", "cost_clicks"))
    tested = F.col("date") >= F.lit(cutoff).cast("date")
    cities = rows.groupBy("gma", "gma_group").agg(
        (F.avg(F.when(tested, F.col("sales"))) - F.avg(F.when(~tested, F.col("sales")))).alias("change"),
        F.sum(F.when(tested, F.col("cost_clicks"))).alias("cost"), F.count_if(tested).alias("days")
    ).where(F.col("change").isNotNull())

    def of(arm: int, column: str):
        return F.when(F.col("gma_group") == arm, F.col(column))

    error = F.sqrt(F.try_divide("v1", "test_cities") + F.try_divide("v0", "control_cities"))
    found = cities.agg(
        F.count(of(1, "change")).alias("test_cities"), F.count(of(0, "change")).alias("control_cities"),
        (F.avg(of(1, "change")) - F.avg(of(0, "change"))).alias("lift"),
        F.var_samp(of(1, "change")).alias("v1"), F.var_samp(of(0, "change")).alias("v0"),
        F.sum(of(1, "days")).alias("days"), F.coalesce(F.sum(of(1, "cost")), F.lit(0.0)).alias("ad_spend"))
    found = found.withColumn("margin", z * error)
    total, lift, margin = F.col("days"), F.col("lift"), F.col("margin")
    return found.select(
        "test_cities", "control_cities", "lift", (lift * total).alias("incremental_sales"), "ad_spend",
        F.try_divide(lift * total, "ad_spend").alias("roas"),
        F.try_divide((lift - margin) * total, "ad_spend").alias("roas_low"),
        F.try_divide((lift + margin) * total, "ad_spend").alias("roas_high"))


def lift_by_day(panel: DataFrame, cutoff: str = CUTOFF, z: float = 2.575829) -> DataFrame:
    """Added sales per test city on each day, with a 99% interval, and the total since the test began.

    A city's change is its sales minus its own mean before ``cutoff``; cities without sales before it are left out. The
    lift is the mean change of test cities minus that of control cities. Days before the test show whether the arms moved
    alike. Without rows in both arms a day has no lift, which adds nothing to the total.
    """
    rows = panel.where(F.col("gma_group").isNotNull() & F.col("date").isNotNull() & F.col("sales").isNotNull()
                       & ~F.isnan("sales")).select("gma", "gma_group", "date", "sales")
    start = F.lit(cutoff).cast("date")
    before = rows.where(F.col("date") < start).groupBy("gma").agg(F.avg("sales").alias("usual"))
    change = F.col("sales") - F.col("usual")

    def arm(value: int, name: str) -> list:
        own = F.when(F.col("gma_group") == value, change)
        return [F.count(own).alias(f"{name}_rows"), F.avg(own).alias(f"{name}_mean"), F.var_samp(own).alias(f"{name}_var")]

    days = rows.join(before, "gma").groupBy("date").agg(*arm(1, "test"), *arm(0, "control"))
    lift = F.col("test_mean") - F.col("control_mean")
    half = z * F.sqrt(F.col("test_var") / F.col("test_rows") + F.col("control_var") / F.col("control_rows"))
    half = F.when((F.col("test_rows") > 1) & (F.col("control_rows") > 1), half)
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    added = F.when(F.col("date") >= start, F.coalesce(lift * F.col("test_rows"), F.lit(0.0)))
    return days.select("date", "test_rows", "control_rows", lift.alias("lift"), (lift - half).alias("lift_low"),
                       (lift + half).alias("lift_high"), F.sum(added).over(so_far).alias("sales_to_date"))
