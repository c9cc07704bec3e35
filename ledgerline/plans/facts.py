"""Fact tables: orders, shipments, receipts, remittances, authorizations, web orders.

Line-level facts are flattened from the nested lists inside the scan stage; header-level
facts summarise the lists with higher-order functions, so neither needs a shuffle for the
lines themselves.  Child ledgers (shipments, deductions, disputes, scans) are aggregated to
the parent key before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio
from ledgerline.operators.versions import current_scans, distinct_events
from ledgerline.plans.conform import dispute_totals_by_deduction, dtc_order_economics, web_orders
from ledgerline.plans.reference_sql import (CURRENT_DISPUTES_CTE, CURRENT_SCANS_CTE, EVENTS_CTE,
                                            SHIPMENT_LINES_CTE, WEB_ORDERS_CTE)
from ledgerline.sources.staging import shipment_lines


def _distinct_sku_count(lines_col: str = "lines") -> F.Column:
    skus = F.filter(F.transform(lines_col, lambda x: x["sku"]), lambda s: s.isNotNull())
    return F.size(F.array_distinct(skus)).cast("int")


def _days_late(ship, requested) -> F.Column:
    late = F.datediff(ship, requested)
    return F.when(late > 0, late).otherwise(F.lit(0)).cast("int")


def order_fulfilment_facts(purchase_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per purchase order: line summary, shipments, first ship, last delivery, timeliness."""
    ship = shipments.groupBy("order_id").agg(
        F.count("*").alias("n_shipments"), F.sum("units_shipped").alias("units_shipped"),
        F.min("ship_date").alias("first_ship_date"), F.max("delivery_date").alias("last_delivery_date"))
    o = purchase_orders.select("order_id", "partner_id", "po_date", "requested_ship_date", "total_units",
                               F.size("lines").cast("int").alias("n_lines"),
                               _distinct_sku_count().alias("n_skus"))
    d = o.join(ship, "order_id", "left")
    units = F.coalesce("units_shipped", F.lit(0)).cast("bigint")
    return d.select(
        "order_id", "partner_id", "po_date", "requested_ship_date", "n_lines", "n_skus",
        F.coalesce("n_shipments", F.lit(0)).cast("bigint").alias("n_shipments"), units.alias("units_shipped"),
        "first_ship_date", "last_delivery_date",
        (F.col("first_ship_date") <= F.col("requested_ship_date")).alias("is_on_time"),
        F.coalesce(_days_late(F.col("first_ship_date"), F.col("requested_ship_date")), F.lit(0)).cast("int").alias("days_late"),
        ratio(units, "total_units", 4).alias("fill_rate"))


ORDER_FULFILMENT_FACTS_SQL = """
WITH s AS (SELECT order_id, count(*) n, sum(units_shipped) u, min(ship_date) f, max(delivery_date) l
           FROM shipments GROUP BY order_id)
SELECT o.order_id, o.partner_id, o.po_date, o.requested_ship_date, CAST(len(o.lines) AS INTEGER),
       CAST(len(list_distinct(list_filter([x.sku FOR x IN o.lines], lambda v: v IS NOT NULL))) AS INTEGER),
       COALESCE(s.n, 0), COALESCE(s.u, 0), s.f, s.l, s.f <= o.requested_ship_date,
       CAST(CASE WHEN s.f - o.requested_ship_date > 0 THEN s.f - o.requested_ship_date ELSE 0 END AS INTEGER),
       CASE WHEN o.total_units > 0 THEN round(CAST(COALESCE(s.u, 0) AS DECIMAL(28,8)) / o.total_units, 4) END
FROM purchase_orders o LEFT JOIN s USING (order_id)
"""


def shipment_facts(shipments: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per shipment of a known order: transit days, timeliness against the request, ASN flags."""
    o = purchase_orders.select("order_id", "partner_id", "po_date", "requested_ship_date")
    units_ordered = F.aggregate("lines", F.lit(0).cast("bigint"),
                                lambda acc, x: acc + F.coalesce(x["units_ordered"].cast("bigint"), F.lit(0).cast("bigint")))
    s = shipments.select("shipment_id", "order_id", "ship_date", "delivery_date", "units_shipped", "asn_sent",
                         "asn_sent_late", units_ordered.alias("units_ordered"),
                         F.size("lines").cast("int").alias("n_lines"))
    d = s.join(o, "order_id")
    return d.select(
        "shipment_id", "order_id", "partner_id", "po_date", "ship_date", "delivery_date",
        F.datediff("delivery_date", "ship_date").cast("int").alias("transit_days"),
        (F.col("ship_date") <= F.col("requested_ship_date")).alias("is_on_time"),
        F.coalesce(_days_late(F.col("ship_date"), F.col("requested_ship_date")), F.lit(0)).cast("int").alias("days_late"),
        "units_shipped", "units_ordered", "n_lines", "asn_sent", "asn_sent_late")


SHIPMENT_FACTS_SQL = """
SELECT s.shipment_id, s.order_id, o.partner_id, o.po_date, s.ship_date, s.delivery_date,
       CAST(s.delivery_date - s.ship_date AS INTEGER), s.ship_date <= o.requested_ship_date,
       CAST(CASE WHEN s.ship_date - o.requested_ship_date > 0 THEN s.ship_date - o.requested_ship_date ELSE 0 END AS INTEGER),
       s.units_shipped, CAST(COALESCE(list_sum([COALESCE(x.units_ordered, 0) FOR x IN s.lines]), 0) AS BIGINT),
       CAST(len(s.lines) AS INTEGER), s.asn_sent, s.asn_sent_late
FROM shipments s JOIN purchase_orders o USING (order_id)
"""


def shipment_line_shortfalls(shipments: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every shipped line of a known order with its shortfall (negative when over-shipped)."""
    lines = shipment_lines(shipments)
    d = lines.join(purchase_orders.select("order_id", "partner_id"), "order_id")
    short = (F.col("units_ordered") - F.col("units_shipped")).cast("int")
    return d.select("shipment_id", "line_number", "order_id", "partner_id", "sku", "units_ordered", "units_shipped",
                    short.alias("units_short"), (short > 0).alias("is_short"), "shortfall_reason")


SHIPMENT_LINE_SHORTFALLS_SQL = f"""
WITH {SHIPMENT_LINES_CTE}
SELECT l.shipment_id, l.line_number, l.order_id, o.partner_id, l.sku, l.units_ordered, l.units_shipped,
       l.units_ordered - l.units_shipped, l.units_ordered - l.units_shipped > 0, l.shortfall_reason
FROM shipment_lines l JOIN purchase_orders o USING (order_id)
"""


def receipt_discrepancies(shipments: DataFrame) -> DataFrame:
    """Ordered, shipped and received units per receipt line; only shortages are flagged."""
    lines = shipment_lines(shipments).filter(F.col("units_received").isNotNull())
    disc = (F.col("units_shipped") - F.col("units_received")).cast("int")
    return lines.select("shipment_id", "line_number", "sku", "units_ordered", "units_shipped", "units_received",
                        disc.alias("units_discrepant"), (disc > 0).alias("is_discrepant"), "discrepancy_reason")


RECEIPT_DISCREPANCIES_SQL = f"""
WITH {SHIPMENT_LINES_CTE}
SELECT shipment_id, line_number, sku, units_ordered, units_shipped, units_received,
       units_shipped - units_received, units_shipped - units_received > 0, discrepancy_reason
FROM shipment_lines WHERE units_received IS NOT NULL
"""


def remittance_facts(remittances: DataFrame, deductions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Per remittance: linked deductions, disputed ones and their recoveries, and the gap
    between stated and itemized deductions."""
    per_ded = (deductions.select("deduction_id", "remittance_id", "amount")
               .join(dispute_totals_by_deduction(disputes), "deduction_id", "left"))
    per_rem = per_ded.groupBy("remittance_id").agg(
        F.count("*").alias("n_deductions"), F.sum("amount").alias("itemized"),
        F.count_if(F.col("n_disputes") > 0).alias("n_disputed"), F.sum("recovered").alias("recovered"))
    d = remittances.join(per_rem, "remittance_id", "left")
    itemized = F.coalesce("itemized", F.lit(0)).cast("decimal(22,2)")
    return d.select(
        "remittance_id", "partner_id", "received_date", "gross_amount", "net_amount",
        (F.col("gross_amount") - F.col("net_amount")).cast("decimal(13,2)").alias("withheld"),
        F.coalesce("n_deductions", F.lit(0)).cast("bigint").alias("n_deductions"), itemized.alias("itemized"),
        F.coalesce("n_disputed", F.lit(0)).cast("bigint").alias("n_disputed"),
        F.coalesce("recovered", F.lit(0)).cast("decimal(22,2)").alias("recovered"),
        (F.col("total_deductions") - itemized).cast("decimal(22,2)").alias("unitemized"))


REMITTANCE_FACTS_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
dt AS (SELECT deduction_id, count(*) n, sum(COALESCE(recovered_amount, 0)) rec FROM current_disputes GROUP BY 1),
pr AS (SELECT remittance_id, count(*) nd, sum(amount) it, count(*) FILTER (WHERE dt.n > 0) ndis, sum(dt.rec) rec
       FROM deductions LEFT JOIN dt USING (deduction_id) GROUP BY 1)
SELECT r.remittance_id, r.partner_id, r.received_date, r.gross_amount, r.net_amount, r.gross_amount - r.net_amount,
       COALESCE(pr.nd, 0), CAST(COALESCE(pr.it, 0) AS DECIMAL(22,2)), COALESCE(pr.ndis, 0),
       CAST(COALESCE(pr.rec, 0) AS DECIMAL(22,2)), r.total_deductions - COALESCE(pr.it, 0)
FROM remittances r LEFT JOIN pr USING (remittance_id)
"""


def scan_facts(scan_data: DataFrame) -> DataFrame:
    """The weekly scan fact: one row per SKU, store and week with its current units and
    dollars (the latest received version; restatements replace earlier ones)."""
    return current_scans(scan_data).select("sku", "store_id", "week_ending", "units_sold", "dollars_sold")


SCAN_FACTS_SQL = f"""
WITH {CURRENT_SCANS_CTE}
SELECT sku, store_id, week_ending, units_sold, dollars_sold FROM current_scans
"""


def distribution_facts(distribution_log: DataFrame, stores: DataFrame, scan_data: DataFrame) -> DataFrame:
    """Per authorization row: active flag and the full current scan history of its pair.

    Scans are summarised per (sku, store) once and joined to every authorization of the
    pair, so two intervals of one pair carry the same figures.
    """
    hist = current_scans(scan_data, deal=False).groupBy("sku", "store_id").agg(
        F.count("*").alias("scan_weeks"), F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("dollars_sold").cast("decimal(22,2)").alias("dollars"),
        F.round(F.avg("units_sold"), 2).alias("mean_weekly_units"),
        F.min("week_ending").alias("first_week"), F.max("week_ending").alias("last_week"))
    d = (distribution_log.join(hist, ["sku", "store_id"], "left")
         .join(stores.select("store_id", "retailer_id"), "store_id", "left"))
    return d.select("sku", "store_id", "authorized_date", "deauthorized_date", "retailer_id",
                    F.col("deauthorized_date").isNull().alias("is_active"),
                    F.coalesce("scan_weeks", F.lit(0)).cast("bigint").alias("scan_weeks"),
                    "units", "dollars", "mean_weekly_units", "first_week", "last_week")


DISTRIBUTION_FACTS_SQL = f"""
WITH {CURRENT_SCANS_CTE},
h AS (SELECT sku, store_id, count(*) n, sum(units_sold) u, CAST(sum(dollars_sold) AS DECIMAL(22,2)) d,
             round(avg(units_sold), 2) m, min(week_ending) f, max(week_ending) l FROM current_scans GROUP BY 1, 2)
SELECT a.sku, a.store_id, a.authorized_date, a.deauthorized_date, s.retailer_id, a.deauthorized_date IS NULL,
       COALESCE(h.n, 0), h.u, h.d, h.m, h.f, h.l
FROM distribution_log a LEFT JOIN h USING (sku, store_id) LEFT JOIN stores s USING (store_id)
"""


def dtc_order_facts(storefront_events: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per web order: line and SKU counts, units and COGS of catalogued SKUs, gross profit."""
    orders = web_orders(storefront_events, extra_cols=("lines",))
    lines = (orders.select("order_id", F.explode("lines").alias("l"))
             .select("order_id", F.col("l.sku").alias("sku"), F.col("l.quantity").alias("quantity"))
             .join(product_master.select("sku", "cogs_per_unit"), "sku")
             .groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                      F.sum(F.col("quantity") * F.col("cogs_per_unit")).alias("cogs")))
    econ = dtc_order_economics(storefront_events).select("order_id", "net_revenue")
    d = (orders.select("order_id", F.col("occurred_at").alias("created_at"),
                       F.size("lines").cast("int").alias("n_lines"), _distinct_sku_count().alias("n_skus"))
         .join(lines, "order_id", "left").join(econ, "order_id", "left"))
    cogs = F.coalesce("cogs", F.lit(0)).cast("decimal(22,2)")
    return d.select("order_id", "created_at", "n_lines", "n_skus",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "net_revenue",
                    cogs.alias("cogs"), (F.col("net_revenue") - cogs).cast("decimal(22,2)").alias("gross_profit"))


DTC_ORDER_FACTS_SQL = f"""
WITH {EVENTS_CTE}, {WEB_ORDERS_CTE},
t AS (SELECT order_id,
        sum(CASE WHEN event_type = 'payment_captured' THEN COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0) END) fees,
        sum(CASE WHEN event_type IN ('refund_issued', 'chargeback_opened') THEN amount END) rev
      FROM events GROUP BY order_id),
l AS (SELECT order_id, sum(u.l.quantity) units, sum(u.l.quantity * p.cogs_per_unit) cogs
      FROM (SELECT order_id, UNNEST(lines) l FROM web_orders) u JOIN product_master p ON p.sku = u.l.sku GROUP BY 1),
n AS (SELECT o.order_id, o.occurred_at,
             CAST(o.amount - COALESCE(t.fees, 0) - COALESCE(o.fulfillment_cost, 0) - COALESCE(t.rev, 0) AS DECIMAL(20,2)) net,
             len(o.lines) nl, len(list_distinct(list_filter([x.sku FOR x IN o.lines], lambda v: v IS NOT NULL))) ns
      FROM web_orders o LEFT JOIN t USING (order_id))
SELECT n.order_id, n.occurred_at, CAST(nl AS INTEGER), CAST(ns AS INTEGER), COALESCE(l.units, 0), net,
       CAST(COALESCE(l.cogs, 0) AS DECIMAL(22,2)), CAST(net - COALESCE(l.cogs, 0) AS DECIMAL(22,2))
FROM n LEFT JOIN l USING (order_id)
"""


def dtc_payment_fees(storefront_events: DataFrame) -> DataFrame:
    """Per captured payment: amount, fees, net and processing fee rate."""
    p = distinct_events(storefront_events.filter(F.col("event_type") == "payment_captured"),
                        ["order_id", "occurred_at", "amount", "processing_fee", "platform_fee", "gateway"])
    net = (F.col("amount") - F.coalesce("processing_fee", F.lit(0)) - F.coalesce("platform_fee", F.lit(0)))
    return p.select("event_id", "order_id", "occurred_at", "amount", "processing_fee", "platform_fee",
                    net.cast("decimal(12,2)").alias("net_amount"),
                    ratio("processing_fee", "amount", 4, when_no_base=0.0).alias("fee_rate"), "gateway")


DTC_PAYMENT_FEES_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, order_id, occurred_at, amount, processing_fee, platform_fee,
       CAST(amount - COALESCE(processing_fee, 0) - COALESCE(platform_fee, 0) AS DECIMAL(12,2)),
       CASE WHEN amount > 0 THEN round(CAST(processing_fee AS DECIMAL(28,8)) / amount, 4) ELSE 0 END, gateway
FROM events WHERE event_type = 'payment_captured'
"""


def dtc_reversal_facts(storefront_events: DataFrame) -> DataFrame:
    """Refunds and chargebacks of known web orders: share of the order and days after it."""
    rev = distinct_events(storefront_events.filter(F.col("event_type").isin("refund_issued", "chargeback_opened")),
                          ["event_type", "order_id", "occurred_at", "amount", "reason"])
    orders = web_orders(storefront_events).select(
        "order_id", F.col("amount").alias("order_total"), F.col("occurred_at").alias("order_at"))
    d = rev.join(orders, "order_id")
    kind = F.when(F.col("event_type") == "refund_issued", "refund").otherwise("chargeback")
    return d.select("event_id", "order_id", kind.alias("kind"), "occurred_at", "amount", "order_total",
                    ratio("amount", "order_total", 4, when_no_base=0.0).alias("share"),
                    F.datediff(F.to_date("occurred_at"), F.to_date("order_at")).cast("int").alias("days_after"),
                    "reason")


DTC_REVERSAL_FACTS_SQL = f"""
WITH {EVENTS_CTE}, {WEB_ORDERS_CTE}
SELECT r.event_id, r.order_id, CASE WHEN r.event_type = 'refund_issued' THEN 'refund' ELSE 'chargeback' END,
       r.occurred_at, r.amount, o.amount,
       CASE WHEN o.amount > 0 THEN round(CAST(r.amount AS DECIMAL(28,8)) / o.amount, 4) ELSE 0 END,
       CAST(CAST(r.occurred_at AS DATE) - CAST(o.occurred_at AS DATE) AS INTEGER), r.reason
FROM events r JOIN web_orders o USING (order_id)
WHERE r.event_type IN ('refund_issued', 'chargeback_opened')
"""


def chargeback_facts(chargebacks: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Wholesale fines of known partners with name, channel and a YYYY-MM month label."""
    p = trade_partners.select("partner_id", "partner_name", F.col("channel_type").alias("channel"))
    d = chargebacks.join(p, "partner_id")
    return d.select("chargeback_id", "partner_id", "partner_name", "channel", "month",
                    F.date_format("month", "yyyy-MM").alias("month_label"), "reason", "sku", "amount",
                    "triggered_by_field")


CHARGEBACK_FACTS_SQL = """
SELECT c.chargeback_id, c.partner_id, p.partner_name, p.channel_type, c.month, strftime(c.month, '%Y-%m'),
       c.reason, c.sku, c.amount, c.triggered_by_field
FROM chargebacks c JOIN trade_partners p USING (partner_id)
"""


def promotion_facts(promotions: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Every price promotion at a retailer, with the retailer's name."""
    retailers = trade_partners.filter(F.col("channel_type") == "retailer").select("partner_id", "partner_name")
    return promotions.join(retailers, "partner_id").select(
        "promo_id", "partner_id", "partner_name", "sku", "start_date", "end_date", "discount_depth_pct", "promo_type", "promo_cost", "funding_mechanism")


PROMOTION_FACTS_SQL = """
SELECT promo_id, partner_id, partner_name, sku, start_date, end_date, discount_depth_pct, promo_type, promo_cost, funding_mechanism
FROM promotions JOIN trade_partners USING (partner_id) WHERE channel_type = 'retailer'
"""
