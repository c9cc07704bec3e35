"""Period metrics on made-up rows: where their figures are read from, and long period lists."""

import datetime as dt
import os

from ledgerline import jobs
from ledgerline.functions.calendar import periods_frame
from ledgerline.plans import metrics

D = dt.date


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_data_windows_come_from_file_statistics(spark, sf001, workdir):
    plan = plan_of(jobs.data_windows(spark, sf001))
    assert "PushedAggregation: [MIN(week_ending), MAX(week_ending)]" in plan and "PushedAggregation: [MIN(po_date), MAX(po_date)]" in plan
    days = {"some": [D(2024, 1, 2), None, D(2023, 5, 6), D(2023, 5, 6)], "nulls": [None, None], "none": [], "all": [D(2020, 2, 29)]}
    for name, values in days.items():
        spark.createDataFrame([(v,) for v in values], "day date").repartition(3).write.parquet(os.path.join(workdir, name))
    got = metrics.data_windows(spark, {n: os.path.join(workdir, n) for n in days}, [(n, "day") for n in days])
    assert {tuple(r) for r in got.collect()} == {("some.day", D(2023, 5, 6), D(2024, 1, 2), 3), ("nulls.day", None, None, 0), ("none.day", None, None, 0), ("all.day", D(2020, 2, 29), D(2020, 2, 29), 1)}


def test_distribution_over_more_periods_than_one_word_of_bits(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(130)]
    periods = periods_frame(spark, [(str(d), d, d) for d in days])
    log = spark.createDataFrame([("A", "S1", days[3], days[70]), ("A", "S1", days[100], None), ("B", "S1", days[64], None)],
                                "sku string, store_id string, authorized_date date, deauthorized_date date")
    scans = spark.createDataFrame([("A", "S1", days[65]), ("A", "S1", days[65]), ("B", "S1", days[129]), ("C", "S1", days[65])], "sku string, store_id string, week_ending date")
    got = {r.period: tuple(r)[1:] for r in metrics.distribution_metrics(log, scans, periods).collect()}
    assert len(got) == 130 and got[str(days[0])] == (0, 0, 0, 0, 0, None)
    assert got[str(days[65])] == (0, 0, 2, 2, 1, 50.0) and got[str(days[70])] == (0, 1, 1, 2, 2, 0.0)
    assert got[str(days[100])] == (1, 0, 2, 2, 2, 0.0) and got[str(days[129])] == (0, 0, 2, 2, 1, 50.0)


def test_distribution_rows_are_dealt_by_pair_before_they_are_grouped(spark, sf001):
    log, scans = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("distribution_log", "scan_data"))
    plan = plan_of(metrics.distribution_metrics(log, scans, periods_frame(spark)))
    assert "Aggregate" not in plan.split("Exchange hashpartitioning(sku")[-1]  # a hash table of all pairs of a task
