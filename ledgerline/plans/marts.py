"""Analysis marts: order-to-cash reconciliation, channel profit, store velocity.

Each ledger is aggregated to the output grain *before* it is joined, so joins never fan
out (an order with two shipments is summed per order first) and every shuffle carries
pre-combined rows.  Dimension sides (partners, catalogue) are left to Spark's size-checked
broadcast choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio
from ledgerline.operators.versions import current_disputes, current_scans, distinct_events
from ledgerline.plans.reference_sql import (CURRENT_DISPUTES_CTE, CURRENT_SCANS_CTE, EVENTS_CTE,
                                            ORDER_LINES_CTE)
from ledgerline.sources.staging import order_lines

D22 = "decimal(22,2)"


def _z(c, t=D22):
    return F.coalesce(F.col(c), F.lit(0)).cast(t)


def order_shipped_units(shipments: DataFrame) -> DataFrame:
    """Shipped units per order (split shipments summed, so later joins cannot repeat orders)."""
    return shipments.groupBy("order_id").agg(F.sum("units_shipped").alias("shipped_units"))


def partner_reconciliation(trade_partners: DataFrame, purchase_orders: DataFrame, shipments: DataFrame,
                           remittances: DataFrame, deductions: DataFrame, disputes: DataFrame,
                           chargebacks: DataFrame) -> DataFrame:
    """Where did the money go between order and cash, per trade partner.

    Totals five ledgers (orders, shipments, remittances, deductions with their current
    disputes, chargebacks) per partner and derives the gaps between them:
    order_gap = orders - remitted gross; unitemized = withheld - itemized;
    unexplained = orders - net - itemized - chargebacks - allowance; leakage = orders - net.
    """
    shipped = order_shipped_units(shipments)
    orders = (purchase_orders.select("order_id", "partner_id", "total_units", "total_value")
              .join(shipped, "order_id", "left")
              .groupBy("partner_id").agg(
                  F.count("*").alias("n_orders"),
                  F.sum("total_value").alias("order_value"),
                  F.count_if(F.col("shipped_units").isNull()).alias("unshipped"),
                  F.sum("shipped_units").alias("_shipped"),
                  F.sum(F.when(F.col("shipped_units").isNotNull(), F.col("total_units"))).alias("_ordered")))
    remits = remittances.groupBy("partner_id").agg(
        F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net"),
        F.sum("trade_allowance").alias("allowance"), F.sum("chargebacks_applied").alias("stated_chargebacks"),
        F.sum("timing_residual").alias("residual"))
    itemized = deductions.groupBy("partner_id").agg(F.sum("amount").alias("itemized"))
    fines = chargebacks.groupBy("partner_id").agg(F.sum("amount").alias("chargebacks"))
    cur = current_disputes(disputes, ["deduction_id", "outcome", "recovered_amount"])
    recov = (cur.join(deductions.select("deduction_id", "partner_id"), "deduction_id")
             .groupBy("partner_id").agg(
                 F.sum(F.when(F.col("outcome") == "won", F.col("recovered_amount"))).alias("recovered_won"),
                 F.sum(F.when(F.col("outcome") == "partial", F.col("recovered_amount"))).alias("recovered_partial")))
    p = trade_partners.select("partner_id", F.col("channel_type").alias("channel"))
    for side in (orders, remits, itemized, fines, recov):
        p = p.join(side, "partner_id", "left")
    money = ["order_value", "gross", "net", "allowance", "stated_chargebacks", "residual", "itemized",
             "chargebacks", "recovered_won", "recovered_partial"]
    out = p.select(
        "partner_id", "channel", _z("n_orders", "bigint").alias("n_orders"), _z("order_value").alias("order_value"),
        _z("unshipped", "bigint").alias("unshipped"),
        ratio("_shipped", "_ordered", 4).alias("fill_rate"),
        *[_z(c).alias(c) for c in money[1:]])
    c = F.col
    return out.select(
        *out.columns,
        (c("order_value") - c("gross")).cast(D22).alias("order_gap"),
        (c("gross") - c("net") - c("itemized")).cast(D22).alias("unitemized"),
        (c("order_value") - c("net") - c("itemized") - c("chargebacks") - c("allowance")).cast(D22).alias("unexplained"),
        (c("order_value") - c("net")).cast(D22).alias("leakage"))


PARTNER_RECONCILIATION_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
shipped AS (SELECT order_id, sum(units_shipped) AS su FROM shipments GROUP BY order_id),
o AS (SELECT po.partner_id, count(*) AS n_orders, sum(total_value) AS order_value,
             count(*) FILTER (WHERE s.su IS NULL) AS unshipped,
             sum(s.su) AS shp, sum(CASE WHEN s.su IS NOT NULL THEN total_units END) AS ordd
      FROM purchase_orders po LEFT JOIN shipped s USING (order_id) GROUP BY po.partner_id),
r AS (SELECT partner_id, sum(gross_amount) g, sum(net_amount) n, sum(trade_allowance) a,
             sum(chargebacks_applied) sc, sum(timing_residual) res FROM remittances GROUP BY partner_id),
d AS (SELECT partner_id, sum(amount) it FROM deductions GROUP BY partner_id),
c AS (SELECT partner_id, sum(amount) cb FROM chargebacks GROUP BY partner_id),
rc AS (SELECT d.partner_id, sum(CASE WHEN outcome = 'won' THEN recovered_amount END) w,
              sum(CASE WHEN outcome = 'partial' THEN recovered_amount END) pa
       FROM current_disputes x JOIN deductions d USING (deduction_id) GROUP BY d.partner_id),
j AS (
SELECT p.partner_id, p.channel_type AS channel, COALESCE(o.n_orders, 0) AS n_orders,
       CAST(COALESCE(o.order_value, 0) AS DECIMAL(22,2)) AS order_value, COALESCE(o.unshipped, 0) AS unshipped,
       CASE WHEN o.ordd > 0 THEN round(CAST(o.shp AS DECIMAL(28,8)) / o.ordd, 4) END AS fill_rate,
       CAST(COALESCE(r.g, 0) AS DECIMAL(22,2)) AS gross, CAST(COALESCE(r.n, 0) AS DECIMAL(22,2)) AS net,
       CAST(COALESCE(r.a, 0) AS DECIMAL(22,2)) AS allowance, CAST(COALESCE(r.sc, 0) AS DECIMAL(22,2)) AS stated_chargebacks,
       CAST(COALESCE(r.res, 0) AS DECIMAL(22,2)) AS residual, CAST(COALESCE(d.it, 0) AS DECIMAL(22,2)) AS itemized,
       CAST(COALESCE(c.cb, 0) AS DECIMAL(22,2)) AS chargebacks, CAST(COALESCE(rc.w, 0) AS DECIMAL(22,2)) AS recovered_won,
       CAST(COALESCE(rc.pa, 0) AS DECIMAL(22,2)) AS recovered_partial
FROM trade_partners p LEFT JOIN o USING (partner_id) LEFT JOIN r USING (partner_id) LEFT JOIN d USING (partner_id)
     LEFT JOIN c USING (partner_id) LEFT JOIN rc USING (partner_id))
SELECT *, order_value - gross AS order_gap, gross - net - itemized AS unitemized,
       order_value - net - itemized - chargebacks - allowance AS unexplained, order_value - net AS leakage
FROM j
"""


def dtc_reconciliation(storefront_events: DataFrame) -> DataFrame:
    """One-row web-store reconciliation of order totals against captured payments."""
    ev = distinct_events(storefront_events, ["event_type", "amount", "processing_fee", "platform_fee",
                                              "fulfillment_cost"])
    et = F.col("event_type")

    def s(cond, c):
        return F.coalesce(F.sum(F.when(cond, F.coalesce(c, F.lit(0)))), F.lit(0)).cast(D22)

    t = ev.agg(
        s(et == "order_created", F.col("amount")).alias("order_total"),
        s(et == "payment_captured", F.col("amount")).alias("payments"),
        s(F.lit(True), F.coalesce("processing_fee", F.lit(0)) + F.coalesce("platform_fee", F.lit(0))).alias("fees"),
        s(et == "order_created", F.col("fulfillment_cost")).alias("fulfilment"),
        s(et == "refund_issued", F.col("amount")).alias("refunds"),
        s(et == "chargeback_opened", F.col("amount")).alias("chargebacks"))
    c = F.col
    return t.select(
        "order_total", "payments", (c("order_total") - c("payments")).cast(D22).alias("order_vs_payments"),
        "fees", "fulfilment", "refunds", "chargebacks",
        (c("order_total") - c("fees") - c("fulfilment") - c("refunds") - c("chargebacks")).cast(D22).alias("net_from_orders"),
        (c("payments") - c("fees") - c("fulfilment") - c("refunds") - c("chargebacks")).cast(D22).alias("net_from_payments"))


DTC_RECONCILIATION_SQL = f"""
WITH {EVENTS_CTE},
t AS (SELECT
  CAST(COALESCE(sum(CASE WHEN event_type = 'order_created' THEN COALESCE(amount, 0) END), 0) AS DECIMAL(22,2)) AS order_total,
  CAST(COALESCE(sum(CASE WHEN event_type = 'payment_captured' THEN COALESCE(amount, 0) END), 0) AS DECIMAL(22,2)) AS payments,
  CAST(COALESCE(sum(COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0)), 0) AS DECIMAL(22,2)) AS fees,
  CAST(COALESCE(sum(CASE WHEN event_type = 'order_created' THEN COALESCE(fulfillment_cost, 0) END), 0) AS DECIMAL(22,2)) AS fulfilment,
  CAST(COALESCE(sum(CASE WHEN event_type = 'refund_issued' THEN COALESCE(amount, 0) END), 0) AS DECIMAL(22,2)) AS refunds,
  CAST(COALESCE(sum(CASE WHEN event_type = 'chargeback_opened' THEN COALESCE(amount, 0) END), 0) AS DECIMAL(22,2)) AS chargebacks
  FROM events)
SELECT order_total, payments, order_total - payments, fees, fulfilment, refunds, chargebacks,
       order_total - fees - fulfilment - refunds - chargebacks, payments - fees - fulfilment - refunds - chargebacks
FROM t
"""


def channel_contribution(purchase_orders: DataFrame, trade_partners: DataFrame, product_master: DataFrame,
                         deductions: DataFrame, disputes: DataFrame, chargebacks: DataFrame,
                         storefront_events: DataFrame) -> DataFrame:
    """Gross, net and contribution margin for the retailer, distributor and web-store channels.

    Every source is reduced to tagged amounts ``(channel, measure, amount)``; one union and
    one aggregation produce all three rows.  Trade allowance is excluded; web refunds count
    as deductions.
    """
    chan = trade_partners.select("partner_id", F.col("channel_type").alias("channel"))
    cogs = product_master.select("sku", "cogs_per_unit")

    def tag(df, measure, amount):
        return df.select("channel", F.lit(measure).alias("measure"), F.col(amount).cast("decimal(22,2)").alias("amount"))

    orders = purchase_orders.join(chan, "partner_id")
    ws_lines = (order_lines(purchase_orders).join(chan, "partner_id").join(cogs, "sku")
                .withColumn("c", F.col("units_ordered") * F.col("cogs_per_unit")))
    ded = deductions.select("deduction_id", "partner_id", "amount").join(chan, "partner_id")
    cur = current_disputes(disputes, ["deduction_id", "recovered_amount"])
    rec = cur.join(ded.select("deduction_id", "channel"), "deduction_id")
    fines = chargebacks.join(chan, "partner_id")
    ev = distinct_events(storefront_events, ["event_type", "amount", "processing_fee", "platform_fee",
                                              "fulfillment_cost"]).withColumn("channel", F.lit("dtc"))
    created = ev.filter(F.col("event_type") == "order_created")
    # Line lists are deduplicated on their own, for order events only.
    created_lines = distinct_events(storefront_events.filter(F.col("event_type") == "order_created"), ["lines"]) \
        .withColumn("channel", F.lit("dtc"))
    web_lines = (created_lines.select("channel", F.explode("lines").alias("l"))
                 .select("channel", F.col("l.sku").alias("sku"), F.col("l.quantity").alias("q"))
                 .join(cogs, "sku").withColumn("c", F.col("q") * F.col("cogs_per_unit")))
    et = F.col("event_type")
    ev = ev.withColumn("fee", F.coalesce("processing_fee", F.lit(0)) + F.coalesce("platform_fee", F.lit(0)))
    parts = [
        tag(orders, "gross", "total_value"), tag(ws_lines, "cogs", "c"), tag(ded, "deductions", "amount"),
        tag(rec, "recovered", "recovered_amount"), tag(fines, "chargebacks", "amount"),
        tag(created, "gross", "amount"), tag(web_lines, "cogs", "c"),
        tag(ev.filter(et == "refund_issued"), "deductions", "amount"),
        tag(ev.filter(et == "chargeback_opened"), "chargebacks", "amount"),
        tag(ev, "fees", "fee"), tag(created, "fulfilment", "fulfillment_cost"),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    measures = ["gross", "cogs", "deductions", "recovered", "chargebacks", "fees", "fulfilment"]
    agg = tagged.groupBy("channel").agg(*[
        F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m) for m in measures])
    spark = purchase_orders.sparkSession
    channels = spark.createDataFrame([("retailer",), ("distributor",), ("dtc",)], "channel string")
    out = F.broadcast(channels).join(agg, "channel", "left").select(
        "channel", *[F.coalesce(F.col(m), F.lit(0)).cast(D22).alias(m) for m in measures])
    c = F.col
    net = (c("gross") - c("deductions") + c("recovered") - c("chargebacks")).cast(D22)
    out = out.withColumn("net", net).withColumn(
        "contribution", (c("net") - c("cogs") - c("fulfilment") - c("fees")).cast(D22))
    total = out.agg(F.sum("gross").alias("all_gross"))
    return (out.crossJoin(F.broadcast(total))
            .withColumn("revenue_share", ratio("gross", "all_gross", 4))
            .select("channel", "gross", "cogs", "deductions", "recovered", "chargebacks", "fees", "fulfilment",
                    "net", "contribution", "revenue_share"))


CHANNEL_CONTRIBUTION_SQL = f"""
WITH {EVENTS_CTE}, {CURRENT_DISPUTES_CTE}, {ORDER_LINES_CTE},
tagged AS (
  SELECT p.channel_type ch, 'gross' m, total_value a FROM purchase_orders o JOIN trade_partners p USING (partner_id)
  UNION ALL SELECT p.channel_type, 'cogs', l.units_ordered * pm.cogs_per_unit
    FROM order_lines l JOIN trade_partners p USING (partner_id) JOIN product_master pm USING (sku)
  UNION ALL SELECT p.channel_type, 'deductions', d.amount FROM deductions d JOIN trade_partners p USING (partner_id)
  UNION ALL SELECT p.channel_type, 'recovered', x.recovered_amount
    FROM current_disputes x JOIN deductions d USING (deduction_id) JOIN trade_partners p USING (partner_id)
  UNION ALL SELECT p.channel_type, 'chargebacks', c.amount FROM chargebacks c JOIN trade_partners p USING (partner_id)
  UNION ALL SELECT 'dtc', 'gross', amount FROM events WHERE event_type = 'order_created'
  UNION ALL SELECT 'dtc', 'cogs', u.l.quantity * pm.cogs_per_unit
    FROM (SELECT UNNEST(lines) AS l FROM events WHERE event_type = 'order_created') u
    JOIN product_master pm ON pm.sku = u.l.sku
  UNION ALL SELECT 'dtc', 'deductions', amount FROM events WHERE event_type = 'refund_issued'
  UNION ALL SELECT 'dtc', 'chargebacks', amount FROM events WHERE event_type = 'chargeback_opened'
  UNION ALL SELECT 'dtc', 'fees', COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0) FROM events
  UNION ALL SELECT 'dtc', 'fulfilment', fulfillment_cost FROM events WHERE event_type = 'order_created'),
g AS (SELECT ch.channel,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'gross'), 0) AS DECIMAL(22,2)) gross,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'cogs'), 0) AS DECIMAL(22,2)) cogs,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'deductions'), 0) AS DECIMAL(22,2)) deductions,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'recovered'), 0) AS DECIMAL(22,2)) recovered,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'chargebacks'), 0) AS DECIMAL(22,2)) chargebacks,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'fees'), 0) AS DECIMAL(22,2)) fees,
        CAST(COALESCE(sum(a) FILTER (WHERE m = 'fulfilment'), 0) AS DECIMAL(22,2)) fulfilment
      FROM (VALUES ('retailer'), ('distributor'), ('dtc')) ch(channel) LEFT JOIN tagged t ON t.ch = ch.channel
      GROUP BY ch.channel)
SELECT channel, gross, cogs, deductions, recovered, chargebacks, fees, fulfilment,
       gross - deductions + recovered - chargebacks AS net,
       gross - deductions + recovered - chargebacks - cogs - fulfilment - fees AS contribution,
       round(CAST(gross AS DECIMAL(28,8)) / NULLIF(sum(gross) OVER (), 0), 4) AS revenue_share
FROM g
"""


def quarterly_sppd(scan_data: DataFrame) -> DataFrame:
    """Units per carrying store per day, per SKU and calendar quarter.

    days spans the first to the last week of the quarter across all SKUs, plus 7.
    """
    s = (current_scans(scan_data, ["units_sold"])
         .withColumn("year", F.year("week_ending")).withColumn("quarter", F.quarter("week_ending")))
    per_sku = s.groupBy("sku", "year", "quarter").agg(
        F.sum("units_sold").alias("units"), F.count_distinct("store_id").alias("stores"))
    span = s.groupBy("year", "quarter").agg(
        (F.datediff(F.max("week_ending"), F.min("week_ending")) + 7).cast("int").alias("days"))
    out = per_sku.join(span, ["year", "quarter"])
    return out.select("sku", "year", "quarter", "units", "stores", "days",
                      ratio(F.col("units"), F.col("stores") * F.col("days"), 4, positive_base=False).alias("sppd"))


QUARTERLY_SPPD_SQL = f"""
WITH {CURRENT_SCANS_CTE},
s AS (SELECT *, CAST(year(week_ending) AS INTEGER) y, CAST(quarter(week_ending) AS INTEGER) q FROM current_scans),
span AS (SELECT y, q, CAST(max(week_ending) - min(week_ending) + 7 AS INTEGER) AS nd FROM s GROUP BY y, q)
SELECT sku, y, q, sum(units_sold) units, count(DISTINCT store_id) stores, any_value(nd),
       round(CAST(sum(units_sold) AS DECIMAL(28,8)) / (count(DISTINCT store_id) * any_value(nd)), 4)
FROM s JOIN span USING (y, q) GROUP BY sku, y, q
"""


def sku_scan_totals(scan_data: DataFrame) -> DataFrame:
    """All-time current scan units, dollars, distinct stores and weeks per SKU."""
    s = current_scans(scan_data)
    return s.groupBy("sku").agg(
        F.sum("units_sold").cast("bigint").alias("units"), F.sum("dollars_sold").cast(D22).alias("dollars"),
        F.count_distinct("store_id").alias("stores"), F.count_distinct("week_ending").alias("weeks"))


SKU_SCAN_TOTALS_SQL = f"""
WITH {CURRENT_SCANS_CTE}
SELECT sku, sum(units_sold), CAST(sum(dollars_sold) AS DECIMAL(22,2)), count(DISTINCT store_id), count(DISTINCT week_ending)
FROM current_scans GROUP BY sku
"""
