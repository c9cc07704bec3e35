"""Receivables, deduction links and codes, listing data and fine risk on small made-up rows."""

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import claims, listing, risk

D = dt.date
ORDERS = "order_id string, partner_id string, po_date date, total_value decimal(12,2)"
PAYMENTS = "partner_id string, received_date date, gross_amount decimal(12,2)"


def test_payments_clear_the_oldest_orders_first(spark):
    orders = spark.createDataFrame([
        ("a", "P1", D(2024, 1, 1), Decimal(100)), ("c", "P1", D(2024, 2, 1), Decimal(70)), ("b", "P1", D(2024, 2, 1), Decimal(50)),
        ("later", "P1", D(2025, 1, 1), Decimal(9)), ("free", "P1", D(2023, 1, 1), Decimal(0)),
        ("d", "P2", D(2024, 1, 1), Decimal(10)), ("e", "P3", D(2024, 1, 1), Decimal(10))], ORDERS)
    payments = spark.createDataFrame([("P1", D(2024, 3, 1), Decimal(150)), ("P1", D(2024, 3, 2), Decimal(-30)), ("P1", D(2025, 3, 1), Decimal(999)),
                                      ("P2", D(2024, 3, 1), Decimal(-5)), ("P3", D(2024, 3, 1), Decimal(11))], PAYMENTS)
    partners = spark.createDataFrame([("P1", 30)], "partner_id string, payment_terms_days int")
    got = {r.order_id: (r.open_amount, r.due_date, r.days_overdue) for r in claims.open_receivables(orders, payments, partners, D(2024, 3, 12)).collect()}
    assert got == {"b": (Decimal(30), D(2024, 3, 2), 10), "c": (Decimal(70), D(2024, 3, 2), 10), "d": (Decimal(10), None, None)}


def test_memo_names_an_order_only_as_a_whole(spark):
    orders = spark.createDataFrame([("RO-1", "P"), ("RO-12", "P"), ("ro/7 b", "P"), ("##", "P"), (" ", "P"), ("RO-3", "Q")], "order_id string, partner_id string")
    memos = ["inv ro-12.", "RO-1 and RO-1, RO-12", "xRO-1 RO-1- éRO-1", "see RO/7 B!", "see RO/7 Bé", "a ## b", "RO-3", "", None, "word " * 50_000 + "RO-1"]
    rows = [(str(i), "P", "damaged", Decimal(1), None, memo) for i, memo in enumerate(memos)] + [("linked", "P", "damaged", Decimal(1), "RO-1", "RO-1")]
    deductions = spark.createDataFrame(rows, "deduction_id string, partner_id string, deduction_type string, amount decimal(10,2), order_id string, memo string")
    got = {r.deduction_id: (r.candidates, r.order_id) for r in claims.deduction_order_links(deductions, orders).collect()}
    assert got == {"0": (1, "RO-12"), "1": (2, None), "2": (0, None), "3": (1, "ro/7 b"), "4": (0, None), "5": (1, "##"),
                   "6": (0, None), "7": (0, None), "8": (0, None), "9": (1, "RO-1")}


def test_deduction_codes_against_the_retailers_list(spark):
    deductions = spark.createDataFrame(
        [(n, p, kind, code, Decimal(1), D(2024, 1, 1), deadline) for n, p, kind, code, deadline in [
            ("listed", "R", "damaged", " dmg ", None), ("misfiled", "R", "slotting", "DMG", None), ("unlisted", "R", "damaged", "X", D(2024, 5, 1)),
            ("missing", "R", "damaged", " ", None), ("distributor", "S", "damaged", None, None)]],
        "deduction_id string, partner_id string, deduction_type string, deduction_code string, amount decimal(10,2), deduction_date date, dispute_deadline date")
    partners = spark.createDataFrame([("R", "retailer", 10, True), ("S", "distributor", None, False)], "partner_id string, channel_type string, dispute_window_days int, auto_deduct boolean")
    codes = spark.createDataFrame([("R", "DMG", "damaged"), ("R", "dmg", "spoilage")], "partner_id string, code string, deduction_type string")
    rules = spark.createDataFrame([("R", "damaged", 30, "photo")], "partner_id string, deduction_type string, dispute_window_days int, required_evidence string")
    got = {r.deduction_id: r for r in claims.deduction_crosswalk(deductions, partners, codes, rules).collect()}
    assert set(got) == {"listed", "misfiled", "unlisted", "missing"} and all(r.code_status == name for name, r in got.items())
    assert got["misfiled"].listed_types == ["damaged", "spoilage"] and got["misfiled"].dispute_by == D(2024, 1, 11)
    assert got["listed"].dispute_by == D(2024, 1, 31) and got["listed"].required_evidence == "photo" and got["unlisted"].dispute_by == D(2024, 5, 1)


def test_listing_needs_every_required_field(spark):
    products = spark.createDataFrame([("A", "1", 5), ("B", " \t", None)], "sku string, upc string, pack int")
    partners = spark.createDataFrame([("R1", "One ", "retailer"), ("R2", "Two", "retailer"), ("S", "Third", "distributor")], "partner_id string, partner_name string, channel_type string")
    stores = spark.createDataFrame([("s1", "R1"), ("s2", "R1")], "store_id string, retailer_id string")
    week, t = D(2024, 1, 6), dt.datetime
    scans = spark.createDataFrame([("A", "s1", week, Decimal(5), t(2024, 1, 7)), ("A", "s1", week, Decimal(7), t(2024, 1, 9)), ("A", "s2", week, None, t(2024, 1, 7))],
                                  "sku string, store_id string, week_ending date, dollars_sold decimal(10,2), received_at timestamp_ntz")
    asked = spark.createDataFrame([("R1", "upc"), ("R1", "upc"), ("R1", "pack"), ("R1", "UPC"), ("S", "upc")], "partner_id string, field string")
    required = listing.retailer_requirements(asked, partners)
    assert {(r.partner_name, r.field) for r in required.collect()} == {("One ", "upc"), ("One ", "pack"), ("One ", "UPC")}
    got = {(r.partner_id, r.sku): (r.required_fields, r.missing_fields, r.ready, r.dollars) for r in listing.item_setup_readiness(products, partners, stores, scans, required).collect()}
    assert got == {("R1", "A"): (3, ["UPC"], False, Decimal(7)), ("R1", "B"): (3, ["UPC", "pack", "upc"], False, Decimal(0)),
                   ("R2", "A"): (0, [], True, Decimal(0)), ("R2", "B"): (0, [], True, Decimal(0))}


def test_fines_for_data_that_was_on_file_are_contested(spark):
    size = (1.0, 1.0, 1.0)
    products = spark.createDataFrame([("A", None, None, None, *size, "2024-01-15"), ("A", "00000000000017", "0000000000017", 1.0, *size, "03/10/2024"), ("B", None, None, 1.0, *size, None)],
                                     "sku string, gtin14 string, upc string, case_weight_lbs double, case_length_in double, case_width_in double, case_height_in double, last_updated string")
    cases = [("A", 1, "upc"), ("A", 3, "upc"), ("A", 3, None), ("A", 1, "case_dims"), ("B", 5, "gtin14"), ("B", 5, "case_weight"), ("gone", 5, "upc")]
    fines = spark.createDataFrame([(i, "P", sku, D(2024, month, 1), Decimal(1), field) for i, (sku, month, field) in enumerate(cases)],
                                  "chargeback_id long, partner_id string, sku string, month date, amount decimal(10,2), triggered_by_field string")
    got = {r.chargeback_id: (r.on_file, r.contest, r.still_open) for r in listing.data_fine_audit(fines, products).collect()}
    assert got == {0: (False, False, False), 1: (True, True, False), 3: (True, True, False), 4: (None, False, True), 5: (None, False, False), 6: (None, False, True)}


def _loss(rows):
    return -sum(math.log(p if fined else 1 - p) for p, fined in rows) / len(rows)


def test_fine_risk_beats_the_usual_rate_and_ignores_later_fines(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    orders, shipments, fines = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("purchase_orders", "shipments", "chargebacks"))
    cases = risk.fulfilment_cases(orders, shipments).where("month < '2024-07-01'")
    usual = fines.where("month < '2024-07-01'").select(*risk.CASE).distinct().join(cases, risk.CASE, "left_semi").count() / cases.count()
    got = {(r.partner_id, r.sku, r.month): (r.probability, r.fined) for r in jobs.chargeback_risk(spark, path).collect()}
    assert all(0 < p < 1 for p, _ in got.values())
    assert _loss(got.values()) < 0.97 * _loss([(usual, fined) for _, fined in got.values()])
    without = risk.chargeback_risk(orders, shipments, fines.where("month < '2024-07-01'")).collect()
    assert len(without) == len(got) and not any(r.fined for r in without)
    assert all(abs(r.probability - got[r.partner_id, r.sku, r.month][0]) < 1e-6 for r in without)


def test_fine_risk_without_earlier_fines(spark):
    line = "array(named_struct('sku', sku, 'units_ordered', 5, 'units_shipped', 4))"
    orders = spark.createDataFrame([("o", "P", "A", D(2024, 8, 3)), ("n", "P", None, D(2024, 8, 3))], "order_id string, partner_id string, sku string, po_date date").select(
        "order_id", "partner_id", "po_date", F.col("po_date").alias("requested_ship_date"), F.expr(line).alias("lines"))
    shipments = orders.select("order_id", F.col("po_date").alias("ship_date"), "lines")
    fines = spark.createDataFrame([("P", "A", D(2024, 8, 1))] * 2, "partner_id string, sku string, month date")
    assert [tuple(r) for r in risk.chargeback_risk(orders, shipments, fines).collect()] == [("P", "A", D(2024, 8, 1), 0.5, True)]


def test_fine_risk_in_a_session_with_observed_queries(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    rows = jobs.chargeback_risk(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert rows and all(0 < r.probability < 1 for r in rows)
