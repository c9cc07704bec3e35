"""Exposure rules, evidence tiers and stock signals with values worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import checks, evidence

D = dt.date
LINES = "array<struct<sku: string, units_ordered: int, units_shipped: int, units_received: int, shortfall_reason: string, discrepancy_reason: string>>"


@pytest.fixture(scope="module")
def orders(spark):
    price = Decimal("10.00")
    lines = [("A", 100, price, price * 100), ("B", 20, price, price * 20)]
    rows = [("O1", "R1", D(2024, 1, 1), D(2024, 1, 10), 120, Decimal("1200.00"), lines), ("O2", "D1", D(2024, 1, 1), None, 120, Decimal("1200.00"), lines)]
    return spark.createDataFrame(rows, "order_id string, partner_id string, po_date date, requested_ship_date date, total_units int, total_value decimal(12,2), "
                                       "lines array<struct<sku: string, units_ordered: int, unit_price: decimal(8,2), line_total: decimal(10,2)>>")


@pytest.fixture(scope="module")
def partners(spark):
    return spark.createDataFrame([("R1", "retailer", True), ("D1", "distributor", False)], "partner_id string, channel_type string, auto_deduct boolean")


@pytest.fixture(scope="module")
def shipments(spark):
    # S1: two short lines of A, late, and damaged units of B.  S2: nothing amiss but its delivery date.
    rows = [("S1", "O1", D(2024, 1, 12), D(2024, 1, 20), True, True, [("A", 50, 10, 10, "carrier", None), ("A", 50, 49, 49, "carrier", None), ("B", 20, 20, 15, None, "carrier_damage")]),
            ("S2", "O2", D(2024, 1, 3), D(2024, 1, 14), None, None, [("A", 100, 100, None, None, None)])]
    return spark.createDataFrame(rows, f"shipment_id string, order_id string, ship_date date, delivery_date date, asn_sent boolean, asn_sent_late boolean, lines {LINES}")


def test_evidence_tier_is_the_weakest_factor(spark, shipments, orders, partners):
    deductions = spark.createDataFrame([("X1", "R1", "O1", D(2024, 2, 1)), ("X2", "D1", "O2", D(2024, 2, 1)), ("X3", "R1", "O9", D(2024, 2, 1))],
                                       "deduction_id string, partner_id string, order_id string, deduction_date date")
    disputes = spark.createDataFrame([("P1", "X1", D(2024, 2, 5), "strong", "won", 1), ("P2", "X2", D(2024, 2, 5), "strong", "won", 1), ("P3", "X3", D(2024, 5, 1), "moderate", "lost", 1)],
                                     "dispute_id string, deduction_id string, filed_date date, evidence_quality string, outcome string, updated_at int")
    whole = ("1", "1", *[Decimal(1)] * 5)
    catalogue = spark.createDataFrame([("A", *whole), ("B", None, None, *[None] * 5)],
                                      "sku string, gtin14 string, upc string, unit_weight_lbs decimal(8,4), case_weight_lbs decimal(8,4), case_length_in decimal(8,2), case_width_in decimal(8,2), case_height_in decimal(8,2)")
    got = {r.dispute_id: (r.derived_tier, r.matches_stated) for r in evidence.evidence_tiers(disputes, deductions, shipments, catalogue, orders, partners).collect()}
    # P1: the ship notice came late.  P2: distributors need none.  P3: filed after 90 days.
    assert got == {"P1": ("moderate", False), "P2": ("strong", True), "P3": ("weak", False)}


def test_metric_parts_that_do_not_add_up(spark):
    values = spark.createDataFrame([("total", "p", 100.0), ("a", "p", 60.0), ("b", "p", 39.0), ("c", "p", 30.0), ("three", "p", 297.0)], "basis string, period string, value double")
    relations = [("close", "total", ["a", "b"], 1.0, "p"), ("off", "total", ["a", "c"], 1.0, "p"), ("part", "total", ["a", "z"], 1.0, "p"), ("year", "total", ["three"], 3.0, "p"), ("none", "z", ["a"], 1.0, "p")]
    got = {r.name: r.status for r in checks.check_metric_consistency(values, spark.createDataFrame(relations, checks.RELATION_SCHEMA)).collect()}
    assert got == {"close": "pass", "off": "fail", "part": "missing", "year": "pass", "none": "missing"}
