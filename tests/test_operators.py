"""Operators and column helpers on small rows built here, including odd rows (nulls,
exact repeats, ties, restatements)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.calendar import reporting_windows
from ledgerline.functions.numeric import clamp, ratio
from ledgerline.operators.ranges import asof_backward, by_period
from ledgerline.operators.versions import current_scans, distinct_events, latest_version
from ledgerline.plans import analyses

D = dt.date
TS = dt.datetime


def test_current_scans_keeps_latest_version_and_null_dollars(spark):
    rows = [
        ("A", "S1", D(2024, 1, 6), 5, Decimal("10.00"), TS(2024, 1, 8)),
        ("A", "S1", D(2024, 1, 6), 7, None, TS(2024, 2, 1)),          # restated later, dollars missing
        ("A", "S1", D(2024, 1, 6), 7, None, TS(2024, 2, 1)),          # exact repeat
        ("A", "S2", D(2024, 1, 6), -2, Decimal("-4.00"), TS(2024, 1, 9)),  # a return
    ]
    df = spark.createDataFrame(rows, "sku string, store_id string, week_ending date, units_sold int, "
                                     "dollars_sold decimal(10,2), received_at timestamp_ntz")
    got = {(r.store_id): (r.units_sold, r.dollars_sold, r.received_at) for r in current_scans(df).collect()}
    assert got == {"S1": (7, None, TS(2024, 2, 1)), "S2": (-2, Decimal("-4.00"), TS(2024, 1, 9))}


def test_latest_version_counts_distinct_versions(spark):
    df = spark.createDataFrame([("k", 1, 1), ("k", 2, 2), ("k", 2, 2)], "key string, v int, ts int")
    r = latest_version(df, ["key"], "ts", ["v"], count_versions="versions").first()
    assert (r.v, r.ts, r.versions) == (2, 2, 2)


def test_distinct_events_drops_redeliveries(spark):
    df = spark.createDataFrame([("e1", 1), ("e1", 1), ("e2", 3)], "event_id string, amount int")
    assert distinct_events(df, ["amount"]).count() == 2


def test_ratio_rounds_half_up_once_and_guards_the_base(spark):
    df = spark.createDataFrame([(1234496, 10000000), (1, 0), (5, None), (1, 8)], "n long, d long")
    got = [r[0] for r in df.select(ratio("n", "d", 4)).collect()]
    assert got == [0.1234, None, None, 0.125]
    zero = [r[0] for r in df.select(ratio("n", "d", 4, when_no_base=0.0)).collect()]
    assert zero[1] == 0.0


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,), (50.0,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 10, 20)).collect()] == [None, 10.0, 20.0]


def test_by_period_handles_overlapping_periods(spark):
    periods = spark.createDataFrame([("a", D(2024, 1, 1), D(2024, 1, 31)), ("b", D(2024, 1, 15), D(2024, 2, 15))],
                                    "period string, start_date date, end_date date")
    days = spark.createDataFrame([(D(2024, 1, 20), 1), (D(2024, 2, 1), 2), (D(2024, 3, 1), 4)], "day date, v int")
    got = {r.period: r.v for r in by_period(days, "day", periods).groupBy("period").agg(F.sum("v").alias("v")).collect()}
    assert got == {"a": 1, "b": 3}


def test_asof_backward_matches_brute_force(spark):
    history = [("A", D(2024, 1, 1), "h1"), ("A", D(2024, 3, 1), "h2"), ("B", D(2024, 2, 1), "h3")]
    events = [("A", D(2023, 12, 31)), ("A", D(2024, 1, 1)), ("A", D(2024, 2, 28)), ("A", D(2024, 5, 1)),
              ("B", D(2024, 1, 5)), ("B", D(2024, 2, 1)), ("C", D(2024, 2, 1))]
    h = spark.createDataFrame(history, "k string, hd date, tag string")
    e = spark.createDataFrame(events, "k string, ed date")

    def brute(k, d):
        cands = [x for x in history if x[0] == k and x[1] <= d]
        return max(cands, key=lambda x: x[1])[2] if cands else None

    for bucket in (False, True):
        got = {(r.k, r.ed): r.tag for r in asof_backward(e, h, ["k"], "ed", "hd", how="left",
                                                          bucket_months=bucket).collect()}
        assert got == {(k, d): brute(k, d) for k, d in events}


def test_reporting_windows_clamp_short_months():
    w = dict((n, (s, e)) for n, s, e in reporting_windows(D(2024, 5, 31)))
    assert w["t3m"] == (D(2024, 3, 1), D(2024, 5, 31))
    assert w["fy"] == (D(2024, 4, 1), D(2025, 3, 31))
    assert dict((n, (s, e)) for n, s, e in reporting_windows(D(2024, 2, 10)))["fy"][0] == D(2023, 4, 1)


def test_upsert_rows_modes(spark):
    from ledgerline.sources.maintenance import upsert_rows
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, n int, s string")
    changes = spark.createDataFrame([("b", 20, None), ("c", 30, "w"), (None, 99, "q")], "k string, n int, s string")

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(upsert_rows(target, changes, ["k"], mode="update")) == rows(
        spark.createDataFrame([("a", 1, "x"), ("b", 20, None), (None, 3, "z")], "k string, n int, s string"))
    assert rows(upsert_rows(target, changes, ["k"], ["n"], mode="update")) == rows(
        spark.createDataFrame([("a", 1, "x"), ("b", 20, "y"), (None, 3, "z")], "k string, n int, s string"))
    # A null key never matches, so it is inserted as a new row.
    assert rows(upsert_rows(target, changes, ["k"], mode="insert_missing")) == rows(
        spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z"), ("c", 30, "w"), (None, 99, "q")],
                              "k string, n int, s string"))
    assert rows(upsert_rows(target, changes.select("k", "n"), ["k"])) == rows(
        spark.createDataFrame([("a", 1, "x"), ("b", 20, "y"), (None, 3, "z"), ("c", 30, None), (None, 99, None)],
                              "k string, n int, s string"))


def _below_first_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(sku")[-1]


def test_scans_are_dealt_by_key_before_they_are_grouped(spark, sf001):
    scans = spark.read.parquet(f"{sf001}/scan_data.parquet")
    for grouped in (current_scans(scans), analyses.approx_velocity_quantiles(scans)):
        assert "Aggregate" not in _below_first_shuffle(grouped)  # a hash table of all rows of a task


def test_current_scans_stay_as_they_are(spark, sf001):
    current = current_scans(spark.read.parquet(f"{sf001}/scan_data.parquet")).drop("received_at").localCheckpoint()
    again = current_scans(current)
    assert "Aggregate" not in again._jdf.queryExecution().executedPlan().toString()
    assert again.columns == current.columns and again.exceptAll(current).isEmpty() and again.count() == current.count()
