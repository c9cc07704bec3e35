"""Lists that people work through, and scores they act on: shelves that stopped selling,
deductions worth disputing, delivery performance and what promotions brought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.operators.versions import current_disputes, current_scans
from ledgerline.plans.reference_sql import CURRENT_DISPUTES_CTE, CURRENT_SCANS_CTE
from ledgerline.session import materialize

BASELINE_DAYS = 56


def distribution_voids(distribution_log: DataFrame, stores: DataFrame, scan_data: DataFrame,
                       start: dt.date = dt.date(2024, 10, 1), end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Stores authorized to carry a SKU between ``start`` and ``end`` that never scanned it then.

    ``expected_units`` is what the SKU's other authorized stores sold on average.  Scans are
    reduced to one row per SKU and store before they meet the authorizations.
    """
    authorized = distribution_log.where(
        (F.col("authorized_date") <= end) & (F.col("deauthorized_date").isNull() | (F.col("deauthorized_date") >= start)))
    inside = F.col("week_ending") >= start
    sold = current_scans(scan_data.where(F.col("week_ending") <= end), ["units_sold"]).groupBy("sku", "store_id").agg(
        F.count_if(inside).alias("weeks"), F.sum(F.when(inside, F.col("units_sold"))).alias("units"),
        F.max(F.when(~inside, F.col("week_ending"))).alias("last_scan"))
    pairs = authorized.select("sku", "store_id").distinct().join(sold, ["sku", "store_id"], "left")
    pairs = materialize(pairs.withColumn("void", F.coalesce(F.col("weeks") == 0, F.lit(True))), "authorized-pairs")
    expected = pairs.where("not void").groupBy("sku").agg(F.avg("units").alias("expected_units"))
    retailers = stores.groupBy("store_id").agg(F.min("retailer_id").alias("retailer_id"))
    return (pairs.where("void").join(retailers, "store_id", "left").join(expected, "sku", "left")
            .select("sku", "store_id", "retailer_id", "last_scan", "expected_units"))


DISTRIBUTION_VOIDS_SQL = f"""
WITH {CURRENT_SCANS_CTE},
a AS (SELECT DISTINCT sku, store_id FROM distribution_log WHERE authorized_date <= DATE '2024-12-31'
      AND (deauthorized_date IS NULL OR deauthorized_date >= DATE '2024-10-01')),
t AS (SELECT sku, store_id, sum(units_sold) u FROM current_scans
      WHERE week_ending BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' GROUP BY 1, 2),
e AS (SELECT sku, avg(u) e FROM a JOIN t USING (sku, store_id) GROUP BY 1),
l AS (SELECT sku, store_id, max(week_ending) w FROM scan_data WHERE week_ending < DATE '2024-10-01' GROUP BY 1, 2),
s AS (SELECT store_id, min(retailer_id) r FROM stores GROUP BY 1)
SELECT a.sku, a.store_id, s.r, l.w, e.e
FROM a LEFT JOIN s ON s.store_id = a.store_id LEFT JOIN l ON l.sku = a.sku AND l.store_id = a.store_id
LEFT JOIN e ON e.sku = a.sku
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.sku = a.sku AND t.store_id = a.store_id)
"""


def deduction_recovery_worklist(deductions: DataFrame, disputes: DataFrame, trade_partners: DataFrame,
                                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Retailer deductions that nobody disputed yet and that still can be on ``as_of``.

    ``recovery_rate`` is the share that settled disputes of the same partner and deduction
    type brought back; without such disputes it is null.
    """
    settled = current_disputes(disputes, ["deduction_id", "outcome", "recovered_amount"]).where(
        ~F.col("outcome").eqNullSafe("pending"))
    disputed = deductions.select("deduction_id", "partner_id", "deduction_type", "amount").distinct()
    amount = F.sum("amount").cast("double")
    rates = (settled.join(disputed, "deduction_id").groupBy("partner_id", "deduction_type")
             .agg((F.sum(F.coalesce("recovered_amount", F.lit(0))).cast("double") / F.nullif(amount, F.lit(0.0))).alias("recovery_rate")))
    retailers = trade_partners.where("channel_type = 'retailer'").select("partner_id", "auto_deduct")
    open_ = (deductions.where(F.col("dispute_deadline").isNull() | (F.col("dispute_deadline") >= as_of))
             .join(retailers, "partner_id").join(disputes.select("deduction_id"), "deduction_id", "left_anti"))
    return open_.join(rates, ["partner_id", "deduction_type"], "left").select(
        "deduction_id", "partner_id", "deduction_type", "amount", "deduction_date", "dispute_deadline",
        F.datediff("dispute_deadline", F.lit(as_of)).alias("days_left"), "auto_deduct", "recovery_rate",
        (F.col("amount").cast("double") * F.col("recovery_rate")).alias("expected_recovery"))


DEDUCTION_RECOVERY_WORKLIST_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
r AS (SELECT partner_id, deduction_type, CAST(sum(COALESCE(recovered_amount, 0)) AS DOUBLE) / NULLIF(CAST(sum(amount) AS DOUBLE), 0) rate
      FROM current_disputes c JOIN (SELECT DISTINCT deduction_id, partner_id, deduction_type, amount FROM deductions) d USING (deduction_id)
      WHERE outcome IS DISTINCT FROM 'pending' GROUP BY 1, 2)
SELECT d.deduction_id, d.partner_id, d.deduction_type, d.amount, d.deduction_date, d.dispute_deadline,
       date_diff('day', DATE '{DEFAULT_AS_OF}', d.dispute_deadline), p.auto_deduct, r.rate, CAST(d.amount AS DOUBLE) * r.rate
FROM deductions d JOIN trade_partners p ON p.partner_id = d.partner_id AND p.channel_type = 'retailer'
LEFT JOIN r ON r.partner_id = d.partner_id AND r.deduction_type = d.deduction_type
WHERE (d.dispute_deadline IS NULL OR d.dispute_deadline >= DATE '{DEFAULT_AS_OF}')
  AND NOT EXISTS (SELECT 1 FROM disputes x WHERE x.deduction_id = d.deduction_id)
"""


def otif_scorecard(purchase_orders: DataFrame, trade_partners: DataFrame, shipments: DataFrame,
                   ship_days: int = 1, delivery_days: int = 4) -> DataFrame:
    """Share of retailer orders on time and in full, per partner and requested month.

    The supplier counts what left in time (``internal_otif``), the retailer what arrived and
    was received (``scored_otif``).  All shipments of an order must be in time; an order
    without shipments fails.  Partner ``ALL`` sums up each month.
    """
    received = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + F.coalesce(line["units_received"], F.lit(0)))
    shipped = shipments.groupBy("order_id").agg(
        F.max("ship_date").alias("shipped_on"), F.count_if(F.col("ship_date").isNull()).alias("unshipped"),
        F.max("delivery_date").alias("delivered_on"), F.count_if(F.col("delivery_date").isNull()).alias("undelivered"),
        F.sum("units_shipped").alias("units_shipped"), F.sum(received).alias("units_received"))
    retailers = trade_partners.where("channel_type = 'retailer'").select("partner_id")
    due = F.col("requested_ship_date")
    orders = purchase_orders.where(due.isNotNull()).join(retailers, "partner_id", "left_semi").join(shipped, "order_id", "left")
    left = (F.col("unshipped") == 0) & (F.col("shipped_on") <= F.date_add(due, ship_days)) & (F.col("units_shipped") >= F.col("total_units"))
    arrived = (F.col("undelivered") == 0) & (F.col("delivered_on") <= F.date_add(due, delivery_days)) & (F.col("units_received") >= F.col("total_units"))
    months = orders.groupBy("partner_id", F.trunc("requested_ship_date", "month").alias("month")).agg(
        F.count("*").alias("orders"), F.count_if(left).alias("left"), F.count_if(arrived).alias("arrived"))
    rows = months.withColumn("partner_id", F.explode(F.array("partner_id", F.lit("ALL"))))
    internal, scored = F.sum("left") / F.sum("orders"), F.sum("arrived") / F.sum("orders")
    return rows.groupBy("partner_id", "month").agg(
        F.sum("orders").alias("orders"), internal.alias("internal_otif"), scored.alias("scored_otif"),
        (100 * (internal - scored)).alias("gap_points"))


OTIF_SCORECARD_SQL = """
WITH s AS (
  SELECT order_id, ship_date, delivery_date, units_shipped,
         COALESCE(list_sum(list_transform(lines, lambda x: COALESCE(x.units_received, 0))), 0) r FROM shipments),
o AS (
  SELECT o.partner_id, date_trunc('month', o.requested_ship_date)::DATE m,
         COALESCE((SELECT bool_and(COALESCE(s.ship_date <= o.requested_ship_date + 1, false)) AND sum(s.units_shipped) >= o.total_units
                   FROM s WHERE s.order_id = o.order_id), false) a,
         COALESCE((SELECT bool_and(COALESCE(s.delivery_date <= o.requested_ship_date + 4, false)) AND sum(s.r) >= o.total_units
                   FROM s WHERE s.order_id = o.order_id), false) b
  FROM purchase_orders o
  WHERE o.requested_ship_date IS NOT NULL AND o.partner_id IN (SELECT partner_id FROM trade_partners WHERE channel_type = 'retailer')),
u AS (SELECT * FROM o UNION ALL SELECT 'ALL', m, a, b FROM o)
SELECT partner_id, m, count(*), avg(a::INT), avg(b::INT), 100 * (avg(a::INT) - avg(b::INT)) FROM u GROUP BY 1, 2
"""


def promotion_lift(promotions: DataFrame, stores: DataFrame, scan_data: DataFrame) -> DataFrame:
    """Units each promotion sold above the usual level of its SKU at that retailer.

    The usual level is that of the 56 days before; it is null where the scans don't reach back
    so far.  Scans are summed to one row per retailer, SKU and week first, and meet the
    promotions by month, so a SKU promoted often is not paired with its whole history.
    """
    partner = stores.select("store_id", F.col("retailer_id").alias("partner_id")).distinct()
    weekly = (current_scans(scan_data, ["units_sold"]).join(partner, "store_id")
              .groupBy("partner_id", "sku", "week_ending").agg(F.sum("units_sold").alias("sold"))
              .withColumn("month", F.trunc("week_ending", "month")))
    keys = ["promo_id", "partner_id", "sku", "start_date", "end_date", "promo_cost"]
    before = F.date_sub("start_date", BASELINE_DAYS)
    ran = promotions.where("end_date >= start_date").select(
        *keys, F.explode(F.sequence(F.trunc(before, "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    near = ran.join(weekly, ["partner_id", "sku", "month"], "left")
    week = F.col("week_ending")
    sums = near.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(week.between(F.col("start_date"), F.col("end_date")), F.col("sold"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when((week >= before) & (week < F.col("start_date")), F.col("sold"))), F.lit(0)).alias("earlier"))
    days = F.datediff("end_date", "start_date") + 1
    first = scan_data.agg(F.min("week_ending").alias("first_week"))
    return (sums.crossJoin(F.broadcast(first))
            .withColumn("baseline_units", F.when(F.col("first_week") <= before, F.col("earlier") * days / F.lit(float(BASELINE_DAYS))))
            .withColumn("incremental_units", F.col("units") - F.col("baseline_units"))
            .select(*keys, "units", "baseline_units", "incremental_units",
                    F.when(F.col("incremental_units") > 0, F.try_divide(F.col("promo_cost").cast("double"), F.col("incremental_units"))).alias("cost_per_unit")))


PROMOTION_LIFT_SQL = f"""
WITH {CURRENT_SCANS_CTE},
w AS (SELECT retailer_id p, sku, week_ending d, sum(units_sold) u
      FROM current_scans JOIN (SELECT DISTINCT store_id, retailer_id FROM stores) USING (store_id) GROUP BY 1, 2, 3),
x AS (SELECT DISTINCT promo_id, partner_id, sku, start_date, end_date, promo_cost FROM promotions WHERE end_date >= start_date),
s AS (SELECT x.*, COALESCE((SELECT sum(u) FROM w WHERE p = partner_id AND w.sku = x.sku AND d BETWEEN start_date AND end_date), 0) units,
             CASE WHEN (SELECT min(week_ending) FROM scan_data) <= start_date - 56 THEN
               COALESCE((SELECT sum(u) FROM w WHERE p = partner_id AND w.sku = x.sku AND d >= start_date - 56 AND d < start_date), 0)
               * (end_date - start_date + 1) / 56.0 END baseline FROM x)
SELECT promo_id, partner_id, sku, start_date, end_date, promo_cost, CAST(units AS BIGINT), CAST(baseline AS DOUBLE),
       CAST(units - baseline AS DOUBLE), CASE WHEN units - baseline > 0 THEN CAST(promo_cost AS DOUBLE) / CAST(units - baseline AS DOUBLE) END
FROM s
"""
