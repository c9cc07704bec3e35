"""Working capital and metric releases on made-up rows."""

import datetime as dt
import os

import pytest

from ledgerline import jobs
from ledgerline.functions.calendar import periods_frame
from ledgerline.plans import capital, release

D = dt.date


def test_working_capital_of_made_up_rows(spark):
    lots = spark.createDataFrame([("L1", "A", 100, [(D(2024, 1, 6), 80), (D(2024, 1, 13), 40)]), ("L2", "B", 50, [(D(2024, 1, 6), 10)]), ("L3", "C", 9, [])],
                                 "lot_id string, sku string, lot_units bigint, balances array<struct<balance_date: date, units: bigint>>")
    costs = spark.createDataFrame([("S1", "A", D(2024, 1, 1), 31, 1.0, 1.0, 0.5, 0.0, 0.5, None)],
                                  "supplier_id string, sku string, month date, units_basis bigint, standard_cost double, ingredient_cost double, packaging_cost double, conversion_cost double, freight_cost double, overhead_cost double")
    invoices = spark.createDataFrame([(D(2024, 1, 5), D(2024, 1, 15)), (D(2024, 1, 5), D(2024, 2, 4)), (D(2024, 1, 9), None)], "invoice_date date, paid_date date")
    partners = spark.createDataFrame([("R1", "retailer"), ("D1", "distributor")], "partner_id string, channel_type string")
    orders = spark.createDataFrame([("R1", D(2024, 1, 11), 100.0), ("R1", D(2024, 1, 21), 300.0), ("D1", D(2024, 1, 1), 9e9), ("R1", D(2024, 3, 1), 5.0)],
                                   "partner_id string, po_date date, total_value double")
    # Two payments on the first and last day that count for January, one that comes a day late for it.
    payments = spark.createDataFrame([("R1", D(2024, 1, 26)), ("R1", D(2024, 2, 25)), ("R1", D(2024, 2, 26)), ("D1", D(2024, 2, 1))], "partner_id string, received_date date")
    periods = periods_frame(spark, [("jan", D(2024, 1, 1), D(2024, 1, 31)), ("none", D(2020, 1, 1), D(2020, 1, 31))])
    got = {(r.period, r.basis): r.value for r in capital.working_capital_metrics(lots, costs, invoices, orders, partners, payments, periods).collect()}
    stock = (80 * 2 + 40 * 2) / 2  # B has no cost
    dso = (100 * (15 + 45) + 300 * (5 + 35)) / 800
    expected = {"avg_inventory_value": stock, "dio_days": stock / 62 * 31, "dso_days": dso, "dpo_days": 20.0, "ccc_days": stock / 2 + dso - 20}
    assert {b: got["jan", b] for b in expected} == pytest.approx(expected)
    assert {got["none", b] for b in expected} == {0.0} and len(got) == 10


def test_second_release_reports_its_changes(spark, workdir):
    frame = lambda rows: spark.createDataFrame(rows, "metric string, basis string, period string, value double")
    first = [("m", "same", "p", 1.0), ("m", "noise", "p", 0.1 + 0.2), ("m", "moved", "p", 2.0), ("m", "gone", "p", 3.0), ("m", "null", "p", None), ("m", "filled", "p", None)]
    second = [("m", "same", "p", 1.0), ("m", "noise", "p", 0.3), ("m", "moved", "p", 2.5), ("m", "new", "p", 4.0), ("m", "null", "p", None), ("m", "filled", "p", 0.0)]
    target = os.path.join(workdir, "figures")
    assert release.publish_release(spark, frame(first), target) == 1
    assert release.release_changes(spark, target).count() == 0
    assert release.publish_release(spark, frame(second), target) == 2
    changes = {tuple(r)[1:] for r in release.release_changes(spark, target).collect()}
    assert changes == {("moved", "p", 2.0, 2.5, "changed"), ("gone", "p", 3.0, None, "vanished"), ("new", "p", None, 4.0, "appeared"), ("filled", "p", None, 0.0, "changed")}
    assert {tuple(r) for r in release.read_release(spark, target, 1).collect()} == set(first)
    assert {tuple(r) for r in release.read_release(spark, target).collect()} == set(second)
    assert release.publish_release(spark, frame(first), target) == 3 and release.releases(spark, target) == [1, 2, 3]


def test_release_of_all_metrics(spark, sf001):
    rows = jobs.metric_release(spark, sf001).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows) == 6 * (9 + 6 + 8 + 3 + 5 + 6) + 5
    again = jobs.metric_release(spark, sf001)
    assert {tuple(r)[:3] for r in again.collect()} == {tuple(r)[:3] for r in rows}
    target = os.path.dirname(again.inputFiles()[0].rsplit("/release=", 1)[0] + "/x")
    assert release.releases(spark, target) == [1, 2] and release.release_changes(spark, target).count() == 0
