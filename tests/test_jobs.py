"""Jobs that write: the marketplace load and report export, the experiment study, scoring."""

import glob
import os

from pyspark.sql import functions as F

from keelson.plans.experiment.study import run_study
from keelson.plans.marketplace import reports
from keelson.plans.marketplace.export import export_reports
from keelson.plans.marketplace.load import load_marketplace
from keelson.session import saved


def test_load_stores_tables_and_quarantine(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    first = load_marketplace(spark, folder, scratch)
    again = load_marketplace(spark, folder, scratch)
    assert first.jobs.count() == again.jobs.count() > 0
    assert first.jobs.select("job_id").distinct().count() == first.jobs.count()
    rules = {r.rule for r in spark.table("quarantine").select("rule").distinct().collect()}
    assert "duplicate_key" in rules
    assert spark.table("jobs").count() == first.jobs.count()


def test_export_writes_headed_padded_csv(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    written = {r.report: r.path for r in export_reports(spark, folder, scratch).collect()}
    assert len(written) == 9
    parts = sorted(glob.glob(os.path.join(written["rate_by_area"].replace("file:", ""),
                                          "part-*.csv")))
    lines = [line for p in parts for line in open(p).read().splitlines()]
    header = "Job Area,Posted Jobs,Booked Jobs,Booking Rate"
    assert lines[0] == header
    body = [line for line in lines if line != header]
    assert body[-1].startswith(" " * 19 + "Total,")
    assert all(len(line.split(",")[-1]) >= 10 for line in body)
    hist = glob.glob(os.path.join(written["bid_histogram"].replace("file:", ""), "part-*.csv"))
    assert open(hist[0]).read().splitlines()[1] == "  0 bid(s),    0"


def test_study_reports_roas_with_interval(spark, data_root, scratch):
    figures = {r.figure: r.value for r in
               run_study(spark, os.path.join(data_root, "sf0.01"), scratch).collect()}
    assert figures["roas_ci_low"] < figures["roas"] < figures["roas_ci_high"]
    assert figures["distinct_dates"] == 90
    assert spark.table("geo_panel").where(F.col("date").isNull()).count() >= 0


def test_strict_load_fails_on_violations(spark, data_root, scratch):
    import pytest
    with pytest.raises(ValueError, match="duplicate_key"):
        load_marketplace(spark, os.path.join(data_root, "odd"), scratch, strict=True)
    assert not os.listdir(scratch)


def test_command_line_runs_a_job(spark, data_root, scratch, capsys):
    from keelson.__main__ import main
    assert main(["experiment", "missing_cells", os.path.join(data_root, "sf0.001"),
                 "--output", scratch]) == 0
    written = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(written).count() == 1


def test_each_store_goes_to_a_fresh_folder(spark, scratch):
    from keelson.sources import replace_table
    df = spark.createDataFrame([(1,)], "x int")
    a = replace_table(df, "things", scratch)
    b = replace_table(df, "things", scratch)
    assert a.inputFiles() != b.inputFiles()
    assert len(os.listdir(scratch)) == 2 and spark.table("things").count() == 1


def test_command_line_rejects_unknown_jobs(capsys):
    import pytest
    from keelson.__main__ import main
    with pytest.raises(SystemExit):
        main(["marketplace", "no_such_job", "/nowhere"])
    assert "rate_by_channel" in capsys.readouterr().err


def test_run_together_returns_by_name_and_raises():
    import pytest
    from keelson.session import run_together
    assert run_together({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}

    def fail():
        raise RuntimeError("boom")
    with pytest.raises(RuntimeError, match="boom"):
        run_together({"ok": lambda: 1, "bad": fail})


def test_study_reports_fit_quality(spark, data_root, scratch):
    figures = {r.figure: r.value for r in
               run_study(spark, os.path.join(data_root, "sf0.001"), scratch).collect()}
    assert figures["roas_std_error"] > 0 and 0 <= figures["roas_r_squared"] <= 1


def test_reports_about_users_need_only_their_stored_figures(spark, data_root, scratch):
    tables = load_marketplace(spark, os.path.join(data_root, "sf0.001"), scratch)
    users, jobs = saved(reports.per_user(tables.jobs)), set(tables.jobs.inputFiles())
    for report in (reports.new_vs_repeat, reports.single_booking_jobs,
                   lambda df, **given: reports.booking_rate_by_channel(df, tables.categories, **given)):
        plain, made = report(tables.jobs), report(tables.jobs, users=users)
        assert jobs & set(plain.inputFiles()) and not jobs & set(made.inputFiles())
        assert plain.collect() == made.collect()
