"""Hand-made edge cases of the experiment panel and its derived tables (made-up rows)."""

import datetime as dt

from keelson.plans.experiment import checks
from keelson.plans.experiment.panel import ExperimentInputs, build_panel, date_rejects

SPEND = "gma bigint, date string, ad_clicks bigint, cost_clicks double"
SALES = "gma bigint, date string, sales double"
ARMS = "gma bigint, gma_group int"


def _inputs(spark, spend, sales, arms):
    return ExperimentInputs(spark.createDataFrame(spend, SPEND), spark.createDataFrame(arms, ARMS),
                            spark.createDataFrame(sales, SALES))


def test_panel_matching_and_rejects(spark):
    spend = [(1, "2014-03-01", 0, 0.0), (1, "2014-03-02", 5, 2.5), (1, "2014-03-02", 5, 2.5),
             (2, "2014-01-05", 0, 0.0), (1, "2014-02-30", 0, 0.0), (1, "03/05/2014", 0, 0.0)]
    sales = [(1, "2014-03-01", 100.0), (1, "2014-03-02", 120.0), (3, "2014-01-05", -4.0),
             (3, "", 1.0)]
    arms = [(1, 1), (1, 1), (4, 0)]
    inputs = _inputs(spark, spend, sales, arms)
    panel = build_panel(inputs)
    rows = sorted((tuple(r) for r in panel.collect()), key=str)
    assert rows == sorted([
        (1, dt.date(2014, 3, 1), 1, 0, 0.0, 100.0),
        (1, dt.date(2014, 3, 2), 1, 5, 2.5, 120.0),
        (2, dt.date(2014, 1, 5), None, 0, 0.0, None),
        (3, dt.date(2014, 1, 5), None, None, None, -4.0),
        (4, None, 0, None, None, None)], key=str)
    rejects = sorted(tuple(r) for r in date_rejects(inputs).collect())
    assert rejects == [("ad_spend", "03/05/2014", 1), ("ad_spend", "2014-02-30", 1),
                       ("gma_sales", "", 1)]
    cells = checks.missing_cells(panel).first()
    assert (cells.panel_rows, cells.missing_cells) == (5, 2 + 3 + 4)
    assert [tuple(r) for r in checks.negative_sales(panel).collect()] == [
        (3, dt.date(2014, 1, 5), -4.0)]


def test_first_of_march_is_pre_period_but_march(spark):
    spend = [(1, "2014-03-01", 0, 0.0), (1, "2014-03-02", 5, 2.5), (2, "2014-03-05", 5, 3.0)]
    sales = [(1, "2014-03-01", 100.0), (1, "2014-03-02", 120.0), (2, "2014-03-05", 90.0)]
    panel = build_panel(_inputs(spark, spend, sales, [(1, 1), (2, 1)]))
    feats = {r.date.day: r for r in checks.calendar_features(panel).collect()}
    assert feats[1].period == "pre" and feats[1].march == 1 and feats[1].saturday == 1
    assert feats[2].period == "test" and feats[2].weekday_name == "Sunday"
    means = {r.gma: tuple(r)[1:] for r in checks.pre_post_means(panel).collect()}
    assert means == {1: (100.0, 120.0, 2.5), 2: (None, 90.0, 3.0)}


def test_rows_missing_cost_stay_out_of_city_means(spark):
    spend = [(1, "2014-01-10", 0, None), (1, "2014-01-11", 0, 0.0), (1, "2014-03-10", 2, 1.0)]
    sales = [(1, "2014-01-10", 500.0), (1, "2014-01-11", 100.0), (1, "2014-03-10", 130.0)]
    panel = build_panel(_inputs(spark, spend, sales, [(1, 1)]))
    assert [tuple(r) for r in checks.pre_post_means(panel).collect()] == [(1, 100.0, 130.0, 1.0)]
    corr = checks.spend_sales_correlation(panel).first()
    assert corr.num_points == 1 and corr.correlation is None
    contrast = {r.month_num: r for r in checks.arm_contrast(panel).collect()}
    assert contrast[1].control_mean is None and contrast[1].test_mean == 300.0
    assert contrast[1].difference is None


def test_csv_inputs_with_dotted_headers(spark, scratch):
    import os

    from keelson.sources import conform, read_csv, schemas
    # Made-up CSV exports with dotted column names and one malformed date.
    spend_csv = os.path.join(scratch, "adSpend.csv")
    with open(spend_csv, "w") as f:
        f.write("gma,date,ad.clicks,cost.clicks\n1,2014-03-01,0,0\n1,2014-03-02,4,2.5\n2,03/05/2014,1,1\n")
    sales_csv = os.path.join(scratch, "salesData.csv")
    with open(sales_csv, "w") as f:
        f.write("gma,date,sales\n1,2014-03-01,100.5\n1,2014-03-02,130\n")
    arms_csv = os.path.join(scratch, "gmaAssignment.csv")
    with open(arms_csv, "w") as f:
        f.write("gma,gma.group\n1,1\n2,0\n")
    inputs = ExperimentInputs(conform(read_csv(spark, spend_csv), schemas.AD_SPEND),
                              conform(read_csv(spark, arms_csv), schemas.GEO_ASSIGNMENT),
                              conform(read_csv(spark, sales_csv), schemas.GMA_SALES))
    rows = sorted((tuple(r) for r in build_panel(inputs).collect()), key=str)
    assert rows == sorted([(1, dt.date(2014, 3, 1), 1, 0, 0.0, 100.5),
                           (1, dt.date(2014, 3, 2), 1, 4, 2.5, 130.0),
                           (2, None, 0, None, None, None)], key=str)
    assert [tuple(r) for r in date_rejects(inputs).collect()] == [("ad_spend", "03/05/2014", 1)]
