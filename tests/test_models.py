"""Models on small hand-built inputs: worked examples, brute-force twins and invariants."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import helpers
from ledgerline.plans import analyses, checks, lots, marts, supply
from ledgerline.sources import maintenance

D = dt.date
TS = dt.datetime
SCAN = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
        "received_at timestamp_ntz")


def test_quarterly_sppd_worked_example(spark):
    rows = [("A", "S1", D(2024, 1, 6), 40, Decimal("1"), TS(2024, 1, 8)),
            ("A", "S2", D(2024, 1, 6), 30, Decimal("1"), TS(2024, 1, 8)),
            ("A", "S1", D(2024, 1, 13), 70, Decimal("1"), TS(2024, 1, 15))]
    r = marts.quarterly_sppd(spark.createDataFrame(rows, SCAN)).first()
    assert (r.units, r.stores, r.days, r.sppd) == (140, 2, 14, 5.0)


def test_partner_fill_rate_sums_split_shipments(spark):
    partners = spark.createDataFrame([("P1", "retailer"), ("P2", "distributor")], "partner_id string, channel_type string")
    orders = spark.createDataFrame([("O1", "P1", 100, Decimal("500.00")), ("O2", "P1", 50, Decimal("10.00"))],
                                   "order_id string, partner_id string, total_units int, total_value decimal(12,2)")
    ships = spark.createDataFrame([("O1", 60), ("O1", 40)], "order_id string, units_shipped int")
    rem = spark.createDataFrame([("P1", Decimal("400"), Decimal("350"), Decimal("20"), Decimal("5"), Decimal("1"))],
                                "partner_id string, gross_amount decimal(12,2), net_amount decimal(12,2), "
                                "trade_allowance decimal(12,2), chargebacks_applied decimal(12,2), timing_residual decimal(12,2)")
    ded = spark.createDataFrame([("D1", "P1", Decimal("30"))], "deduction_id string, partner_id string, amount decimal(10,2)")
    # A dispute delivered twice and then closed: only the closing version counts.
    disp = spark.createDataFrame([("X1", "D1", "pending", None, TS(2024, 1, 1)), ("X1", "D1", "pending", None, TS(2024, 1, 1)),
                                  ("X1", "D1", "won", Decimal("12.50"), TS(2024, 2, 1))],
                                 "dispute_id string, deduction_id string, outcome string, recovered_amount decimal(10,2), "
                                 "updated_at timestamp_ntz")
    cb = spark.createDataFrame([("P1", Decimal("7"))], "partner_id string, amount decimal(10,2)")
    out = {r.partner_id: r for r in marts.partner_reconciliation(partners, orders, ships, rem, ded, disp, cb).collect()}
    p1, p2 = out["P1"], out["P2"]
    assert p1.fill_rate == 1.0 and p1.unshipped == 1 and p1.n_orders == 2
    assert p1.recovered_won == Decimal("12.50") and p1.recovered_partial == 0
    assert p1.unexplained == Decimal("510.00") - 350 - 30 - 7 - 20
    assert p2.n_orders == 0 and p2.fill_rate is None and p2.order_value == 0


def _simulate_lots(lots, demand):
    """Week-by-week first-expiry-first draw, the definition the closed form must equal."""
    stock, out = [], {}
    for week, d in demand:
        stock += [[lot, units] for lot, w, units in lots if w == week]
        stock.sort(key=lambda x: x[0])
        need = d
        for s in stock:
            take = min(s[1], need)
            s[1] -= take
            need -= take
        out[week] = ({lot: units for lot, units in stock}, need)
    return out


def test_scan_merge_is_order_and_batch_independent(spark):
    rows = [("A", "S1", D(2024, 1, 6), 5, Decimal("10"), TS(2024, 1, 8)),
            ("A", "S1", D(2024, 1, 6), 6, None, TS(2024, 3, 1)),
            ("A", "S1", D(2024, 1, 6), 4, Decimal("8"), TS(2024, 2, 1)),
            ("B", "S1", D(2024, 1, 6), 1, Decimal("1"), TS(2024, 1, 9)),
            ("B", "S1", D(2024, 1, 6), 1, Decimal("1"), TS(2024, 1, 9))]

    def run(batches):
        cur = None
        for b in batches:
            cur = maintenance.merge_scan_batch(cur, spark.createDataFrame(b, SCAN))
        return sorted((*r[:6], len(r.seen)) for r in cur.collect())

    one = run([rows])
    assert one == run([[rows[1]], [rows[0], rows[2]], rows[3:]])
    assert one == run([rows[2:], rows[:2], rows[:2]])          # late batch and a replay
    a = [r for r in one if r[0] == "A"][0]
    assert (a[3], a[4], a[6]) == (6, None, 3)


def test_scan_merge_sorts_rows_once(spark):
    rows = [("A", "S1", D(2024, 1, 6), 5, Decimal("10"), None), ("A", "S1", D(2024, 1, 6), 6, None, TS(2024, 1, 8)),
            ("B", "S1", D(2024, 1, 6), 7, Decimal("7"), None), (None, "S1", None, 1, None, TS(2024, 1, 9)),
            (None, "S1", None, 1, None, TS(2024, 1, 9)), (None, "S1", None, 2, Decimal("2"), TS(2024, 1, 2))]
    merged = maintenance.merge_scan_batch(None, spark.createDataFrame(rows, SCAN))
    # A row without an arrival time keeps its key, but counts as no version; null keys are keys.
    assert {(*r[:6], tuple(r.seen)) for r in merged.collect()} == {
        ("A", "S1", D(2024, 1, 6), 6, None, TS(2024, 1, 8), (TS(2024, 1, 8),)),
        ("B", "S1", D(2024, 1, 6), None, None, None, ()),
        (None, "S1", None, 1, None, TS(2024, 1, 9), (TS(2024, 1, 2), TS(2024, 1, 9)))}
    plan = merged.sortWithinPartitions("week_month")._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Sort ["), plan.count("Exchange"), plan.count("Aggregate")) == (1, 1, 0)


def test_scan_arrival_audit_shuffles_scans_once(spark):
    w = D(2024, 1, 6)
    rows = [("A", "S1", w, 5, None, TS(2024, 1, 8)), ("A", "S1", w, 5, None, TS(2024, 1, 8)),   # a copy
            ("A", "S1", w, 6, None, TS(2024, 1, 20)), ("A", "S1", w, 7, None, TS(2024, 2, 5)),  # restated twice
            ("B", "S1", w, 1, Decimal("1"), TS(2024, 1, 8)), ("B", "S1", w, 1, None, TS(2024, 1, 8)),
            ("C", "S1", w, 1, None, None), ("C", "S1", w, 1, None, TS(2024, 1, 9)),             # one known arrival
            (None, "S2", None, 1, None, TS(2024, 1, 8)), (None, "S2", None, 1, None, TS(2024, 1, 9)),
            ("A", "S9", w, 1, None, None), ("A", None, w, 1, None, TS(2024, 1, 8))]
    stores = spark.createDataFrame([("S1", "R1"), ("S2", "R1"), (None, "R2")], "store_id string, retailer_id string")
    got = analyses.scan_arrival_audit(spark.createDataFrame(rows, SCAN), stores)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sku") == 1
    assert {tuple(r) for r in got.collect()} == {("R1", w, 7, 1, 2, 30), ("R1", None, 2, 1, 0, None), (None, w, 2, 0, 0, 2)}


def test_fingerprint_laws(spark):
    base = [("x", 1), ("y", None), ("z ", 2)]
    schema = "a string, b int"

    def fp(rows, parts=1):
        return analyses.table_fingerprint({"t": spark.createDataFrame(rows, schema).repartition(parts)}).first()

    ref = fp(base)
    assert fp(list(reversed(base)), 3).fingerprint == ref.fingerprint
    assert fp(base + [("x", 1)]).fingerprint != ref.fingerprint
    assert fp([("x", 1), ("y", 0), ("z ", 2)]).fingerprint != ref.fingerprint
    assert fp([("x", 1), ("y", None), ("z", 2)]).fingerprint != ref.fingerprint
    assert fp([("", 1), ("y", None), ("z ", 2)]).fingerprint != fp([(None, 1), ("y", None), ("z ", 2)]).fingerprint
    assert ref.rows == 3


def test_retired_term_scan_matches_brute_force(spark):
    # Made-up documents for the test.
    docs = [("d1", "srcA", "Intro\nThis is CONFIDENTIAL text.\n\nconfidential again\nStraße"),
            ("d2", "srcB", "nothing here\nconfidential"),
            ("d3", "skip", "confidential"),
            ("d4", "srcA", "x" * 50 + "confidential")]
    df = spark.createDataFrame(docs, "doc_id string, source string, text string")
    terms = (("confidential", "srcB/*"), ("strasse", None))
    got = sorted(tuple(r) for r in analyses.retired_term_scan(df, terms, exclusions=("skip/*",), max_bytes=60).collect())
    want = [("d1", 2, "confidential", "This is CONFIDENTIAL text."), ("d1", 4, "confidential", "confidential again"),
            ("d1", 5, "strasse", "Straße")]
    assert got == want
    with pytest.raises(ValueError):
        analyses.retired_term_scan(df, ())


def test_web_sessions_split_on_thirty_day_gaps(spark):
    ev = [("e1", "order_created", TS(2024, 1, 1), " A@x.com", Decimal("10")),
          ("e2", "order_created", TS(2024, 1, 20), "a@x.com", Decimal("5")),
          ("e2", "order_created", TS(2024, 1, 20), "a@x.com", Decimal("5")),
          ("e3", "order_created", TS(2024, 3, 1), "a@X.com ", Decimal("7")),
          ("e4", "order_created", TS(2024, 3, 1), None, Decimal("1"))]
    df = spark.createDataFrame(ev, "event_id string, event_type string, occurred_at timestamp_ntz, email string, "
                                   "amount decimal(10,2)")
    got = sorted((r.customer, r.session, r.orders, r.value) for r in analyses.web_customer_sessions(df).collect())
    assert got == [("a@x.com", 1, 2, Decimal("15.00")), ("a@x.com", 2, 1, Decimal("7.00"))]


def _brute_sessions(rows, gap):
    """Sessions by walking each customer's orders in time order."""
    seen, by_customer = set(), {}
    for eid, etype, ts, email, amount in rows:
        if etype != "order_created" or email is None or eid in seen:
            continue
        seen.add(eid)
        by_customer.setdefault(email.strip().lower(), []).append((ts, amount))
    out = []
    for c, orders in by_customer.items():
        orders.sort()
        n, prev, acc = 0, None, None
        for ts, amount in orders:
            if prev is None or ts - prev > gap:
                if acc:
                    out.append(acc)
                n += 1
                acc = [c, n, ts, ts, 0, Decimal("0")]
            acc[3], acc[4], acc[5] = ts, acc[4] + 1, acc[5] + amount
            prev = ts
        out.append(acc)
    return sorted(tuple(a) for a in out)


def test_web_sessions_match_brute_force_with_a_hot_customer(spark):
    rnd = random.Random(7)
    base = TS(2024, 1, 1)
    rows = []
    # One customer holds most orders, many on the same day; gaps of exactly 30 days and of
    # 30 days plus a second sit on both sides of the boundary.
    for i in range(400):
        rows.append((f"h{i}", "order_created", base + dt.timedelta(days=rnd.choice([0, 0, 0, 1, 45, 90]),
                                                                    seconds=rnd.randrange(86400)),
                     "Hot@x.com", Decimal(rnd.randrange(1, 999)) / 100))
    rows += [("b1", "order_created", base, "b@x.com", Decimal("1")),
             ("b2", "order_created", base + dt.timedelta(days=30), "b@x.com", Decimal("2")),
             ("b3", "order_created", base + dt.timedelta(days=60, seconds=1), "B@x.com", Decimal("3")),
             ("b3", "order_created", base + dt.timedelta(days=60, seconds=1), "B@x.com", Decimal("3")),
             ("c1", "order_created", base, None, Decimal("4")),
             ("c2", "refund_issued", base, "b@x.com", Decimal("5"))]
    for i in range(200):
        rows.append((f"r{i}", "order_created", base + dt.timedelta(days=rnd.randrange(400), hours=rnd.randrange(24)),
                     f"u{rnd.randrange(20)}@x.com", Decimal(rnd.randrange(1, 999)) / 100))
    df = spark.createDataFrame(rows, "event_id string, event_type string, occurred_at timestamp_ntz, email string, "
                                     "amount decimal(10,2)")
    got = sorted((r.customer, r.session, r.first_order, r.last_order, r.orders, r.value)
                 for r in analyses.web_customer_sessions(df).collect())
    assert got == _brute_sessions(rows, dt.timedelta(days=30))
    assert [g[1] for g in got if g[0] == "b@x.com"] == [1, 2]


def test_approx_counts_exact_when_small_and_close_when_large(spark):
    emails = [(f"e{i}", "order_created", TS(2024, 1 + (i % 2), 3), f"c{i % 5000}@x") for i in range(20000)]
    ev = spark.createDataFrame(emails, "event_id string, event_type string, occurred_at timestamp_ntz, email string")
    scans = spark.createDataFrame([("A", f"S{i}", D(2024, 1, 6), 1, None, TS(2024, 1, 8)) for i in range(37)], SCAN)
    got = {r.month: r for r in analyses.approx_monthly_customers(ev, scans).collect()}
    assert got[D(2024, 1, 1)].stores == 37
    assert abs(got[D(2024, 1, 1)].customers - 2500) <= 0.05 * 2500


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1, 1001))
    random.Random(3).shuffle(vals)
    scans = spark.createDataFrame([("A", f"S{i}", D(2024, 1, 6), v, None, TS(2024, 1, 8)) for i, v in enumerate(vals)],
                                  SCAN)
    r = analyses.approx_velocity_quantiles(scans).first()
    assert r.rows == 1000
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
        assert abs(v - q * 1000) <= 0.01 * 1000 + 1


def test_quality_suite_counts_failures(spark):
    t = {"a": spark.createDataFrame([("1", "x"), ("1", None), (None, "y")], "id string, v string"),
         "b": spark.createDataFrame([("1",), ("2",), ("2",), (None,)], "a_id string")}
    cs = [checks.Check("a_id_unique", "a", "unique", ("id",)), checks.Check("a_v_not_null", "a", "not_null", ("v",)),
          checks.Check("a_v_accepted", "a", "accepted", ("v",), ("x",)),
          checks.Check("b_ref", "b", "references", ("a_id",), ("a", "id"))]
    got = {r.check_name: (r.failures, r.passed) for r in checks.data_quality_suite(t, cs).collect()}
    assert got == {"a_id_unique": (1, False), "a_v_not_null": (1, False), "a_v_accepted": (1, False),
                   "b_ref": (1, False)}
    with pytest.raises(checks.QualityGateError):
        checks.assert_quality(checks.data_quality_suite(t, cs))


def test_line_total_tolerance(spark):
    po = spark.createDataFrame(
        [("O1", "P", D(2024, 1, 1), [("A", 2, Decimal("1.00"), Decimal("2.01")), ("B", 1, Decimal("1.00"), Decimal("1.02")),
                                     ("C", None, Decimal("1.00"), Decimal("9.00"))])],
        "order_id string, partner_id string, po_date date, lines array<struct<sku:string, units_ordered:int, "
        "unit_price:decimal(8,2), line_total:decimal(10,2)>>")
    ev = spark.createDataFrame([], "event_id string, event_type string, order_id string, occurred_at timestamp_ntz, "
                                   "email string, amount decimal(10,2), fulfillment_cost decimal(10,2), "
                                   "lines array<struct<sku:string, quantity:int, unit_price:decimal(8,2), "
                                   "line_total:decimal(10,2)>>")
    got = [(r.sku, r.difference) for r in checks.check_line_totals(po, ev).collect()]
    assert got == [("B", Decimal("0.02"))]


def test_forecast_beats_zero_on_held_out_weeks(spark, sf001):
    scans = spark.read.parquet(f"{sf001}/scan_data.parquet")
    r = analyses.forecast_backtest(scans).first()
    assert r.cells > 0 and r.rmse < r.zero_rmse and r.sku_week_wape < 1.0


def test_lot_balance_check_flags_oversize_and_growth(spark):
    # Out of order, as balances may come.
    made_up = [("L1", "A", 100, [(D(2024, 1, 20), 70), (D(2024, 1, 6), 100), (D(2024, 1, 13), 60), (D(2024, 1, 27), 70)]),
               ("L2", "A", 50, [(D(2024, 1, 6), 51)]), ("L3", "B", 5, []), ("L4", "B", 8, [(D(2024, 1, 6), 8), (D(2024, 1, 13), 9)])]
    frame = spark.createDataFrame(made_up, "lot_id string, sku string, lot_units bigint, balances array<struct<balance_date: date, units: bigint>>")
    got = sorted((r.lot_id, r.balance_date, r.units, r.previous_units, r.exceeds_lot, r.increased) for r in lots.lot_balance_check(frame).collect())
    assert got == [("L1", D(2024, 1, 20), 70, 60, False, True), ("L2", D(2024, 1, 6), 51, None, True, False), ("L4", D(2024, 1, 13), 9, 8, True, True)]


def test_stock_positions_count_lots_on_their_way(spark):
    made_up = [("L1", "A", 100, D(2024, 1, 4), D(2024, 1, 20), [(D(2024, 1, 20), 90)]), ("L2", "A", 7, D(2024, 1, 19), D(2024, 1, 20), [(D(2024, 1, 20), 7)])]
    frame = spark.createDataFrame(made_up, "lot_id string, sku string, lot_units bigint, produced_date date, received_week date, balances array<struct<balance_date: date, units: bigint>>")
    demand = spark.createDataFrame([("A", D(2024, 1, 6) + dt.timedelta(days=7 * i), 10 * i) for i in range(3)], "sku string, week_ending date, demand bigint")
    got = sorted((r.snapshot_date, r.on_hand, r.in_transit, round(r.demand_per_day * 7, 6)) for r in lots.inventory_snapshots(frame, demand).collect())
    assert got == [(D(2024, 1, 6), 0, 100, 0.0), (D(2024, 1, 13), 0, 100, 5.0), (D(2024, 1, 20), 97, 0, 10.0)]


def test_costing_tables_are_replaced_whole(spark, sf001, workdir):
    from ledgerline.sources.tables import RawTables
    t, con = RawTables(spark, sf001), helpers.duck(sf001)
    for costs in (t.monthly_costs.limit(5), t.monthly_costs):
        lots.costing_build(spark, t.product_master, costs, t.production_lots, t.supplier_invoices, f"{workdir}/costing").collect()
    for name, sql in (("unit_costs", supply.SKU_COST_ROLLUP_SQL), ("stock_value", lots.STOCK_AT_COST_SQL), ("invoice_terms", supply.SUPPLIER_INVOICE_TERMS_SQL)):
        helpers.assert_same(helpers.rows_of_spark(spark.read.parquet(f"{workdir}/costing/{name}")), helpers.rows_of_duck(con, sql), label=name)


def test_cost_rollup_invoice_terms_and_cogs_match(spark):
    from ledgerline.plans import supply
    c = [Decimal(x) for x in ("0.50", "0.20", "0.40", "0.10")]
    costs = spark.createDataFrame([("S1", "A", D(2024, 1, 1), 100, Decimal("1.00"), *c, None),
                                   ("S1", "B", D(2024, 1, 1), 100, Decimal("2.00"), *[Decimal(0)] * 4, None),
                                   ("S2", "B", D(2024, 1, 1), 300, Decimal("3.00"), *[Decimal(0)] * 4, None),
                                   ("S1", "C", D(2024, 1, 1), 0, Decimal("2.00"), *c, None),
                                   ("S2", "C", D(2024, 1, 1), 0, Decimal("3.00"), *c, None)],
                                  "supplier_id string, sku string, month date, units_basis bigint, standard_cost decimal(10,4), "
                                  "ingredient_cost decimal(10,4), packaging_cost decimal(10,4), conversion_cost decimal(10,4), "
                                  "freight_cost decimal(10,4), overhead_cost decimal(10,4)")
    got = {r.sku: r for r in supply.sku_cost_rollup(costs).collect()}
    a = got["A"]
    assert (a.manufactured, a.loaded_standard, a.loaded_actual) == pytest.approx((1.1, 1.1, 1.2))
    assert a.price_variance == Decimal("10.0000")
    assert (got["B"].standard, got["B"].units, got["C"].standard) == (2.75, 400, 2.5)
    inv = spark.createDataFrame([("I1", "S1", D(2024, 1, 2), D(2024, 2, 1), D(2024, 2, 5), Decimal("100"), None,
                                  Decimal("10"), Decimal("4")),
                                 ("I2", "S1", D(2024, 1, 9), D(2024, 2, 8), None, Decimal("5"), Decimal("1"), None, None)],
                                "invoice_id string, supplier_id string, invoice_date date, due_date date, paid_date date, "
                                "goods_amount decimal(14,2), freight_surcharge decimal(14,2), moq_fee decimal(14,2), "
                                "short_ship_credit decimal(14,2)")
    terms = {r.invoice_id: r for r in supply.supplier_invoice_terms(inv).collect()}
    assert (terms["I1"].invoice_amount, terms["I1"].days_vs_terms) == (Decimal("106.00"), 4)
    assert terms["I2"].invoice_amount == Decimal("6.00") and terms["I2"].days_vs_terms is None
    # 112 invoiced against 110 of cost of goods is within 2%; within 1% it is not.
    only = costs.where("sku = 'A'")
    row = supply.invoice_cogs_check(inv, only).first()
    assert (row.invoiced, row.manufactured, row.passed) == (Decimal("112.00"), Decimal("110.0000"), True)
    assert row.gap == pytest.approx(2 / 110)
    assert not supply.invoice_cogs_check(inv, only, tolerance=0.01).first().passed
    empty = supply.invoice_cogs_check(inv.limit(0), costs.limit(0)).first()
    assert (empty.invoiced, empty.manufactured, empty.gap, empty.passed) == (0, 0, None, True)


def test_billbacks_outside_every_promotion(spark):
    from ledgerline.plans import reports
    partners = spark.createDataFrame([("R1", "retailer"), ("R2", "retailer"), ("D1", "distributor")], "partner_id string, channel_type string")
    promotions = spark.createDataFrame([("R1", D(2024, 3, 3), D(2024, 3, 9)), ("R1", D(2024, 5, 9), D(2024, 5, 1))],
                                       "partner_id string, start_date date, end_date date")
    rows = [("first day", "R1", D(2024, 3, 3)), ("last day", "R1", D(2024, 3, 9)), ("day after", "R1", D(2024, 3, 10)),
            ("reversed dates", "R1", D(2024, 5, 5)), ("no promotions", "R2", D(2024, 3, 5)), ("distributor", "D1", D(2024, 3, 5))]
    bills = spark.createDataFrame([(i, p, "O", d, Decimal(1), "promo_billback") for i, p, d in rows],
                                  "deduction_id string, partner_id string, order_id string, deduction_date date, amount decimal(10,2), deduction_type string")
    got = {r.deduction_id for r in reports.ghost_promotions(bills, promotions, partners).collect()}
    assert got == {"day after", "reversed dates", "no promotions"}


def test_orders_count_as_on_time_in_full_only_if_every_shipment_does(spark):
    from ledgerline.plans import worklists
    partners = spark.createDataFrame([("R1", "retailer")], "partner_id string, channel_type string")
    due = D(2024, 3, 10)
    orders = spark.createDataFrame([(o, "R1", due, 10) for o in ("good", "split late", "short", "not received", "unshipped")],
                                   "order_id string, partner_id string, requested_ship_date date, total_units int")
    in_time, late = (D(2024, 3, 11), D(2024, 3, 14)), (D(2024, 3, 12), D(2024, 3, 15))
    shipments = spark.createDataFrame([("good", *in_time, 10, [(10,)]), ("split late", *in_time, 5, [(5,)]), ("split late", *late, 5, [(5,)]),
                                       ("short", *in_time, 9, [(9,)]), ("not received", *in_time, 10, [(None,)])],
                                      "order_id string, ship_date date, delivery_date date, units_shipped int, lines array<struct<units_received: int>>")
    got = {r.partner_id: r for r in worklists.otif_scorecard(orders, partners, shipments).collect()}
    assert got["R1"][1:] == got["ALL"][1:] and got["R1"].orders == 5
    assert (got["R1"].internal_otif, got["R1"].scored_otif, got["R1"].gap_points) == pytest.approx((0.4, 0.2, 20))


def test_upserted_table_tells_what_changed(spark, tmp_path):
    from ledgerline.sources import maintenance
    stored = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, amount int, note string")
    changes = spark.createDataFrame([("b", 3, "ignored"), ("c", 4, "z")], "id string, amount int, note string")
    first = maintenance.upsert_table(stored, changes, ["id"], str(tmp_path / "first"), ["amount"])
    assert {tuple(r) for r in first.collect()} == {("a", 1, "x", "unchanged"), ("b", 3, "y", "updated"), ("c", 4, "z", "inserted")}
    again = maintenance.upsert_table(first.drop("action"), changes, ["id"], str(tmp_path / "again"), ["amount"])
    assert {tuple(r)[:3] for r in again.collect()} == {tuple(r)[:3] for r in first.collect()}
    added = maintenance.upsert_table(stored, changes, ["id"], str(tmp_path / "added"), mode="insert_missing")
    assert {tuple(r) for r in added.collect()} == {("a", 1, "x", "unchanged"), ("b", 2, "y", "unchanged"), ("c", 4, "z", "inserted")}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_row_rules_and_composite_references_match_sql(spark, data):
    import os

    import helpers
    from ledgerline.sources.tables import RawTables
    path = os.path.join(os.environ["TEST_DATA_DIR"], data)
    custom = (
        checks.Check("net_within_gross", "remittances", "rule", ("net_amount",), "net_amount <= gross_amount"),
        checks.Check("delivered_after_ship", "shipments", "rule", ("delivery_date",), "delivery_date >= ship_date"),
        checks.Check("scanned_pairs_authorized", "scan_data", "references", ("sku", "store_id"),
                     ("distribution_log", ("sku", "store_id"))),
        checks.Check("store_retailer_known", "stores", "references", ("retailer_id",), ("trade_partners", "partner_id")),
    )
    got = helpers.rows_of_spark(checks.data_quality_suite(RawTables(spark, path).all(), custom))
    want = helpers.rows_of_duck(helpers.duck(path), checks.quality_suite_sql(custom))
    helpers.assert_same(got, want, label="custom checks")
    viol = checks.check_violations(RawTables(spark, path).all(), custom[2])
    assert viol.count() == dict((r[0], r[3]) for r in got)["scanned_pairs_authorized"]


def test_store_dimension_and_margin_ladder_edge_rows(spark):
    from ledgerline.plans import dimensions, metrics
    stores = spark.createDataFrame([("S1", "R1", "C", "West", "CA", "low"), ("S2", "R9", "C", None, None, None)],
                                   "store_id string, retailer_id string, chain_name string, region string, "
                                   "state string, volume_tier string")
    partners = spark.createDataFrame([("R1", "Retailer One")], "partner_id string, partner_name string")
    assert [tuple(r) for r in dimensions.dim_stores(stores, partners).collect()] == [
        ("S1", "R1", "Retailer One", "C", "West", "CA", "low")]
    zero = spark.createDataFrame([("retailer", Decimal("0"), Decimal("0"), Decimal("0"))],
                                 "channel string, gross decimal(22,2), cogs decimal(22,2), contribution decimal(22,2)")
    freight = spark.createDataFrame([("A", 10, 0.5), ("B", 0, None), ("C", 5, None)],
                                    "sku string, units bigint, freight_per_unit double")
    overhead = spark.createDataFrame([("A", 0.25)], "sku string, overhead_per_unit double")
    pm = spark.createDataFrame([("A", Decimal("1.00"), Decimal("1.50"), Decimal("4.00")),
                                ("B", Decimal("1.00"), Decimal("1.50"), Decimal("2.00")),
                                ("C", Decimal("1.00"), Decimal("1.50"), Decimal("0.00"))],
                               "sku string, cogs_per_unit decimal(8,2), landed_cost_per_unit decimal(8,2), "
                               "wholesale_price decimal(8,2)")
    got = {r.basis: r.value for r in metrics.margin_ladder(zero, freight, overhead, pm).collect()}
    # Zero gross gives null shares; only SKU A has units and a price: 100 x (1 - 1.75 / 4).
    assert got["gross_at_standard_pct"] is None and got["gross_at_landed_pct"] is None
    assert got["sku_loaded_min_pct"] == got["sku_loaded_max_pct"] == Decimal("56.25")


def test_loaded_contribution_quantity_basis(spark):
    from ledgerline.plans import dimensions
    lines = [{"sku": "A", "units_ordered": 2, "unit_price": Decimal("5.00"), "line_total": Decimal("10.00")}]
    po = spark.createDataFrame([("O1", "R1", D(2024, 1, 2), lines)],
                               "order_id string, partner_id string, po_date date, lines array<struct<sku:string, "
                               "units_ordered:int, unit_price:decimal(10,2), line_total:decimal(12,2)>>")
    partners = spark.createDataFrame([("R1", "retailer")], "partner_id string, channel_type string")
    pm = spark.createDataFrame([("A", Decimal("1.50"), 6)], "sku string, cogs_per_unit decimal(8,2), case_pack_qty int")
    cb = spark.createDataFrame([], "partner_id string, sku string, amount decimal(10,2)")
    ded = spark.createDataFrame([], "partner_id string, order_id string, amount decimal(10,2)")
    units = dimensions.sku_loaded_contribution(po, partners, pm, cb, ded).first()
    cases = dimensions.sku_loaded_contribution(po, partners, pm, cb, ded, quantity_basis="cases").first()
    assert (units.cogs, units.contribution) == (3.0, 7.0)
    assert (cases.cogs, cases.contribution) == (18.0, -8.0)
    with pytest.raises(ValueError):
        dimensions.sku_loaded_contribution(po, partners, pm, cb, ded, quantity_basis="pallets")
