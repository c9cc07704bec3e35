"""Conformed tables shared by every downstream model.

* partner orders with channel tag and a line summary computed from the nested list
  (higher-order functions, no explode or shuffle);
* the deduction lifecycle as of a date;
* the SKU x partner price card;
* web-store order economics from the deduplicated webhook feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.operators.versions import current_disputes, distinct_events
from ledgerline.plans.reference_sql import CURRENT_DISPUTES_CTE, EVENTS_CTE, WEB_ORDERS_CTE


def partner_channels(trade_partners: DataFrame) -> DataFrame:
    return trade_partners.select("partner_id", F.col("channel_type").alias("channel"))


def partner_orders(purchase_orders: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """One row per purchase order with its channel and a summary of its line list."""
    skus = F.filter(F.transform("lines", lambda x: x["sku"]), lambda s: s.isNotNull())
    line_units = F.aggregate("lines", F.lit(0).cast("bigint"),
                             lambda acc, x: acc + F.coalesce(x["units_ordered"].cast("bigint"), F.lit(0).cast("bigint")))
    line_value = F.aggregate("lines", F.lit(0).cast("decimal(20,2)"),
                             lambda acc, x: (acc + F.coalesce(x["line_total"], F.lit(0))).cast("decimal(20,2)"))
    orders = purchase_orders.select(
        "order_id", "partner_id", "po_date", "requested_ship_date", "total_units", "total_value",
        F.size("lines").cast("int").alias("n_lines"),
        F.size(F.array_distinct(skus)).cast("int").alias("n_skus"),
        line_units.alias("line_units"), line_value.alias("line_value"))
    out = orders.join(partner_channels(trade_partners), "partner_id", "left")
    return out.select(
        "order_id", "partner_id", "channel", "po_date", "requested_ship_date", "total_units", "total_value",
        "n_lines", "n_skus", "line_units", "line_value",
        (F.col("total_value") - F.col("line_value")).cast("decimal(20,2)").alias("header_gap"))


PARTNER_ORDERS_SQL = """
SELECT o.order_id, o.partner_id, p.channel_type AS channel, o.po_date, o.requested_ship_date,
       o.total_units, o.total_value, CAST(len(o.lines) AS INTEGER) AS n_lines,
       CAST(len(list_distinct(list_filter([x.sku FOR x IN o.lines], lambda s: s IS NOT NULL))) AS INTEGER) AS n_skus,
       CAST(COALESCE(list_sum([COALESCE(x.units_ordered, 0) FOR x IN o.lines]), 0) AS BIGINT) AS line_units,
       CAST(COALESCE(list_sum([COALESCE(x.line_total, 0) FOR x IN o.lines]), 0) AS DECIMAL(20,2)) AS line_value,
       CAST(o.total_value - COALESCE(list_sum([COALESCE(x.line_total, 0) FOR x IN o.lines]), 0) AS DECIMAL(20,2)) AS header_gap
FROM purchase_orders o LEFT JOIN trade_partners p ON o.partner_id = p.partner_id
"""


def dispute_totals_by_deduction(disputes: DataFrame) -> DataFrame:
    """Per deduction: number of current disputes and their recovered amount (null as 0)."""
    cur = current_disputes(disputes, ["deduction_id", "recovered_amount"])
    return cur.groupBy("deduction_id").agg(
        F.count("*").cast("int").alias("n_disputes"),
        F.sum(F.coalesce("recovered_amount", F.lit(0))).cast("decimal(20,2)").alias("recovered"))


def deduction_lifecycle(deductions: DataFrame, disputes: DataFrame, trade_partners: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Status and net loss of every deduction as of ``as_of``.

    disputed when a current dispute exists; otherwise a retailer deduction past its
    dispute deadline is expired; everything else (including a null deadline and every
    distributor deduction) is open.
    """
    totals = dispute_totals_by_deduction(disputes)
    d = (deductions.join(totals, "deduction_id", "left")
         .join(partner_channels(trade_partners), "partner_id", "left"))
    n = F.coalesce("n_disputes", F.lit(0)).cast("int")
    recovered = F.coalesce("recovered", F.lit(0)).cast("decimal(20,2)")
    status = (F.when(n > 0, "disputed")
              .when((F.col("channel") == "retailer") & (F.col("dispute_deadline") < F.lit(as_of)), "expired")
              .otherwise("open"))
    return d.select(
        "deduction_id", "partner_id", "channel", "deduction_type", "amount", "deduction_date", "dispute_deadline",
        n.alias("n_disputes"), recovered.alias("recovered"),
        (F.col("amount") - recovered).cast("decimal(20,2)").alias("net_loss"),
        status.alias("status"), F.col("order_id").isNotNull().alias("is_linked"))


DEDUCTION_LIFECYCLE_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
totals AS (SELECT deduction_id, count(*) AS n, sum(COALESCE(recovered_amount, 0)) AS rec
           FROM current_disputes GROUP BY deduction_id)
SELECT d.deduction_id, d.partner_id, p.channel_type AS channel, d.deduction_type, d.amount, d.deduction_date,
       d.dispute_deadline, CAST(COALESCE(t.n, 0) AS INTEGER) AS n_disputes,
       CAST(COALESCE(t.rec, 0) AS DECIMAL(20,2)) AS recovered,
       CAST(d.amount - COALESCE(t.rec, 0) AS DECIMAL(20,2)) AS net_loss,
       CASE WHEN COALESCE(t.n, 0) > 0 THEN 'disputed'
            WHEN p.channel_type = 'retailer' AND d.dispute_deadline < DATE '{DEFAULT_AS_OF}' THEN 'expired'
            ELSE 'open' END AS status,
       d.order_id IS NOT NULL AS is_linked
FROM deductions d LEFT JOIN totals t USING (deduction_id) LEFT JOIN trade_partners p USING (partner_id)
"""


def partner_price_card(product_master: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Every SKU priced for every partner: price, trade rate, margin and net price.

    Both inputs are bounded dimensions (the catalogue and the partner list), so the
    all-pairs product is the model's grain, not a fact blow-up; the partner list is the
    broadcast side.
    """
    partners = trade_partners.select("partner_id", F.col("channel_type").alias("channel"), "trade_spend_pct")
    products = product_master.select("sku", F.col("wholesale_price").alias("price"), "cogs_per_unit")
    pairs = products.crossJoin(F.broadcast(partners))
    margin = (F.col("price") - F.col("cogs_per_unit")).cast("decimal(9,2)")
    margin_pct = F.when(F.col("price") > 0, F.round(F.try_divide(margin.cast("decimal(20,8)"), F.col("price")), 4)) \
        .otherwise(F.lit(0)).cast("decimal(10,4)")
    net_price = F.round(F.col("price") * (F.lit(1) - F.col("trade_spend_pct")), 2).cast("decimal(10,2)")
    return pairs.select("sku", "partner_id", "channel", "price", "trade_spend_pct",
                        margin.alias("margin"), margin_pct.alias("margin_pct"), net_price.alias("net_price"))


PARTNER_PRICE_CARD_SQL = """
SELECT p.sku, t.partner_id, t.channel_type AS channel, p.wholesale_price AS price, t.trade_spend_pct,
       CAST(p.wholesale_price - p.cogs_per_unit AS DECIMAL(9,2)) AS margin,
       CAST(CASE WHEN p.wholesale_price > 0
                 THEN round(CAST(p.wholesale_price - p.cogs_per_unit AS DECIMAL(20,8)) / p.wholesale_price, 4)
                 ELSE 0 END AS DECIMAL(10,4)) AS margin_pct,
       CAST(round(p.wholesale_price * (1 - t.trade_spend_pct), 2) AS DECIMAL(10,2)) AS net_price
FROM product_master p CROSS JOIN trade_partners t
"""


# --- web store -------------------------------------------------------------------------

ORDER_EVENT_COLS = ["event_id", "event_type", "order_id", "occurred_at", "email", "amount", "fulfillment_cost"]


def web_orders(storefront_events: DataFrame, extra_cols=()) -> DataFrame:
    """One row per web order: its earliest ``order_created`` event (ties by event_id)."""
    cols = ["event_id", "order_id", "occurred_at", "email", "amount", "fulfillment_cost", *extra_cols]
    created = distinct_events(storefront_events.filter(F.col("event_type") == "order_created"), cols)
    order_key = F.struct("occurred_at", "event_id")
    value_cols = [c for c in cols if c != "order_id"]
    return created.groupBy("order_id").agg(*[F.min_by(c, order_key).alias(c) for c in value_cols])


def web_order_event_totals(storefront_events: DataFrame) -> DataFrame:
    """Per web order: fees of captured payments, refunds and chargebacks (each event once)."""
    ev = distinct_events(storefront_events.filter(F.col("event_type").isin(
        "payment_captured", "refund_issued", "chargeback_opened")),
        ["event_type", "order_id", "amount", "processing_fee", "platform_fee"])
    et = F.col("event_type")
    return ev.groupBy("order_id").agg(
        F.sum(F.when(et == "payment_captured", F.coalesce("processing_fee", F.lit(0)))).alias("processing_fees"),
        F.sum(F.when(et == "payment_captured", F.coalesce("platform_fee", F.lit(0)))).alias("platform_fees"),
        F.sum(F.when(et == "refund_issued", F.col("amount"))).alias("refunds"),
        F.sum(F.when(et == "chargeback_opened", F.col("amount"))).alias("chargebacks"))


def dtc_order_economics(storefront_events: DataFrame) -> DataFrame:
    """Net revenue per web order after fees, fulfilment, refunds and chargebacks.

    Chargebacks count whatever their outcome.  Missing terms are 0.
    """
    orders = web_orders(storefront_events)
    totals = web_order_event_totals(storefront_events)
    d = orders.join(totals, "order_id", "left")

    def m(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)")

    out = d.select(
        "order_id", F.col("occurred_at").alias("created_at"),
        m("amount").alias("order_total"), m("processing_fees").alias("processing_fees"),
        m("platform_fees").alias("platform_fees"), m("fulfillment_cost").alias("fulfillment_cost"),
        m("refunds").alias("refunds"), m("chargebacks").alias("chargebacks"))
    net = (F.col("order_total") - F.col("processing_fees") - F.col("platform_fees") - F.col("fulfillment_cost")
           - F.col("refunds") - F.col("chargebacks")).cast("decimal(20,2)")
    return out.withColumn("net_revenue", net)


DTC_ORDER_ECONOMICS_SQL = f"""
WITH {EVENTS_CTE}, {WEB_ORDERS_CTE},
t AS (SELECT order_id,
        sum(CASE WHEN event_type = 'payment_captured' THEN COALESCE(processing_fee, 0) END) AS pf,
        sum(CASE WHEN event_type = 'payment_captured' THEN COALESCE(platform_fee, 0) END) AS plf,
        sum(CASE WHEN event_type = 'refund_issued' THEN amount END) AS rf,
        sum(CASE WHEN event_type = 'chargeback_opened' THEN amount END) AS cb
      FROM events GROUP BY order_id)
SELECT o.order_id, o.occurred_at AS created_at, CAST(o.amount AS DECIMAL(20,2)) AS order_total,
       CAST(COALESCE(t.pf, 0) AS DECIMAL(20,2)) AS processing_fees, CAST(COALESCE(t.plf, 0) AS DECIMAL(20,2)) AS platform_fees,
       CAST(COALESCE(o.fulfillment_cost, 0) AS DECIMAL(20,2)) AS fulfillment_cost,
       CAST(COALESCE(t.rf, 0) AS DECIMAL(20,2)) AS refunds, CAST(COALESCE(t.cb, 0) AS DECIMAL(20,2)) AS chargebacks,
       CAST(o.amount - COALESCE(t.pf, 0) - COALESCE(t.plf, 0) - COALESCE(o.fulfillment_cost, 0)
            - COALESCE(t.rf, 0) - COALESCE(t.cb, 0) AS DECIMAL(20,2)) AS net_revenue
FROM web_orders o LEFT JOIN t USING (order_id)
"""
