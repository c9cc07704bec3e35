"""Dimensions and product analytics: products, partners, the web channel, product lines,
shelf cost, cannibalization and loaded SKU contribution.

Reach counts (stores, retailers, partners) are exact distinct counts; Spark plans them as
a two-level aggregation keyed on (group, distinct value), so a hot SKU is spread over the
distinct values rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import ratio
from ledgerline.functions.text import norm_key
from ledgerline.operators.versions import current_scans, distinct_events
from ledgerline.plans.conform import partner_channels
from ledgerline.plans.reference_sql import CURRENT_SCANS_CTE, EVENTS_CTE, ORDER_LINES_CTE
from ledgerline.sources.staging import order_lines


def _outer_trim(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def open_authorizations(distribution_log: DataFrame) -> DataFrame:
    """Distinct (sku, store_id) pairs with an authorization that has not ended."""
    return distribution_log.filter(F.col("deauthorized_date").isNull()).select("sku", "store_id").distinct()


def dim_products(product_master: DataFrame, distribution_log: DataFrame, stores: DataFrame,
                 purchase_orders: DataFrame) -> DataFrame:
    """Product dimension with price card, margins and reach in stores and partners."""
    reach = (open_authorizations(distribution_log).join(stores.select("store_id", "retailer_id"), "store_id", "left")
             .groupBy("sku").agg(F.count_distinct("store_id").alias("open_stores"),
                                 F.count_distinct("retailer_id").alias("open_retailers")))
    ordering = (order_lines(purchase_orders).select("sku", "partner_id").distinct()
                .groupBy("sku").agg(F.count("partner_id").alias("ordering_partners")))
    p = product_master.join(reach, "sku", "left").join(ordering, "sku", "left")
    return p.select(
        "sku", _outer_trim("product_name").alias("product_name"), norm_key("product_line").alias("product_line"),
        "case_pack_qty", "msrp", "wholesale_price", "cogs_per_unit",
        (F.col("wholesale_price") - F.col("cogs_per_unit")).cast("decimal(9,2)").alias("wholesale_margin"),
        (F.col("msrp") - F.col("cogs_per_unit")).cast("decimal(9,2)").alias("dtc_margin"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("open_stores", "open_retailers", "ordering_partners")])


DIM_PRODUCTS_SQL = f"""
WITH {ORDER_LINES_CTE},
oa AS (SELECT DISTINCT sku, store_id FROM distribution_log WHERE deauthorized_date IS NULL),
r AS (SELECT sku, count(DISTINCT oa.store_id) os, count(DISTINCT s.retailer_id) orr
      FROM oa LEFT JOIN stores s USING (store_id) GROUP BY sku),
op AS (SELECT sku, count(DISTINCT partner_id) n FROM order_lines GROUP BY sku)
SELECT p.sku, regexp_replace(p.product_name, '^\\s+|\\s+$', '', 'g'), lower(trim(p.product_line)), p.case_pack_qty,
       p.msrp, p.wholesale_price, p.cogs_per_unit, CAST(p.wholesale_price - p.cogs_per_unit AS DECIMAL(9,2)),
       CAST(p.msrp - p.cogs_per_unit AS DECIMAL(9,2)), COALESCE(r.os, 0), COALESCE(r.orr, 0), COALESCE(op.n, 0)
FROM product_master p LEFT JOIN r USING (sku) LEFT JOIN op USING (sku)
"""


def dim_partners(trade_partners: DataFrame, stores: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Partner dimension with store count and order history summary."""
    n_stores = stores.groupBy(F.col("retailer_id").alias("partner_id")).agg(F.count("*").alias("n_stores"))
    orders = purchase_orders.groupBy("partner_id").agg(
        F.count("*").alias("n_orders"), F.sum("total_value").alias("order_value"),
        F.min("po_date").alias("first_order"), F.max("po_date").alias("last_order"))
    p = trade_partners.join(n_stores, "partner_id", "left").join(orders, "partner_id", "left")
    return p.select("partner_id", "partner_name", "channel_type", "payment_terms_days",
                    F.coalesce("n_stores", F.lit(0)).cast("bigint").alias("n_stores"),
                    F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
                    F.coalesce("order_value", F.lit(0)).cast("decimal(22,2)").alias("order_value"),
                    "first_order", "last_order")


DIM_PARTNERS_SQL = """
WITH s AS (SELECT retailer_id AS partner_id, count(*) n FROM stores GROUP BY 1),
o AS (SELECT partner_id, count(*) n, sum(total_value) v, min(po_date) f, max(po_date) l FROM purchase_orders GROUP BY 1)
SELECT p.partner_id, p.partner_name, p.channel_type, p.payment_terms_days, COALESCE(s.n, 0), COALESCE(o.n, 0),
       CAST(COALESCE(o.v, 0) AS DECIMAL(22,2)), o.f, o.l
FROM trade_partners p LEFT JOIN s USING (partner_id) LEFT JOIN o USING (partner_id)
"""


def dim_stores(stores: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Store dimension: each store with its retailer's name, chain, region, state and
    volume tier.  Stores of retailers missing from the partner table drop out."""
    retailers = trade_partners.select(F.col("partner_id").alias("retailer_id"), F.col("partner_name").alias("retailer"))
    return stores.join(retailers, "retailer_id").select("store_id", "retailer_id", "retailer", "chain_name", "region",
                                                         "state", "volume_tier")


DIM_STORES_SQL = """
SELECT s.store_id, s.retailer_id, p.partner_name, s.chain_name, s.region, s.state, s.volume_tier
FROM stores s JOIN trade_partners p ON p.partner_id = s.retailer_id
"""


def dtc_channel_summary(storefront_events: DataFrame) -> DataFrame:
    """One-row web-store summary; a global aggregate, so it has one row even when empty."""
    ev = distinct_events(storefront_events, ["event_type", "order_id", "occurred_at", "email", "amount"])
    et = F.col("event_type")
    created = et == "order_created"
    return ev.agg(
        F.count_distinct(F.when(created, F.col("order_id"))).alias("n_orders"),
        F.coalesce(F.sum(F.when(created, F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("order_value"),
        F.coalesce(F.sum(F.when(et == "refund_issued", F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("refunds"),
        F.coalesce(F.sum(F.when(et == "chargeback_opened", F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("chargebacks"),
        F.min(F.when(created, F.col("occurred_at"))).alias("first_order"),
        F.max(F.when(created, F.col("occurred_at"))).alias("last_order"),
        F.count_distinct(F.when(created, norm_key("email"))).alias("customers"))


DTC_CHANNEL_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT count(DISTINCT order_id) FILTER (WHERE event_type = 'order_created'),
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'order_created'), 0) AS DECIMAL(22,2)),
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'refund_issued'), 0) AS DECIMAL(22,2)),
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'chargeback_opened'), 0) AS DECIMAL(22,2)),
       min(occurred_at) FILTER (WHERE event_type = 'order_created'),
       max(occurred_at) FILTER (WHERE event_type = 'order_created'),
       count(DISTINCT lower(trim(email))) FILTER (WHERE event_type = 'order_created')
FROM events
"""


def category_benchmarks(scan_data: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per product line: scan reach and volume, and unweighted SKU means of cost, price, margin."""
    line = product_master.select("sku", norm_key("product_line").alias("product_line"))
    scans = (current_scans(scan_data).join(line, "sku")
             .groupBy("product_line").agg(
                 F.count_distinct("sku").alias("scan_skus"), F.count_distinct("store_id").alias("scan_stores"),
                 F.sum("units_sold").cast("bigint").alias("units"), F.sum("dollars_sold").cast("decimal(22,2)").alias("dollars"),
                 F.avg("units_sold").alias("mean_units")))
    margin = F.col("msrp") - F.col("cogs_per_unit")
    skus = (product_master.withColumn("product_line", norm_key("product_line")).groupBy("product_line").agg(
        F.round(F.avg("cogs_per_unit"), 2).cast("double").alias("mean_cogs"),
        F.round(F.avg("msrp"), 2).cast("double").alias("mean_msrp"),
        F.round(F.avg(margin), 2).cast("double").alias("mean_margin"),
        F.round(F.avg(F.try_divide(margin.cast("decimal(20,8)"), F.col("msrp"))), 4).cast("double").alias("mean_margin_pct")))
    d = skus.join(scans, "product_line", "left")
    return d.select("product_line",
                    F.coalesce("scan_skus", F.lit(0)).cast("bigint").alias("scan_skus"),
                    F.coalesce("scan_stores", F.lit(0)).cast("bigint").alias("scan_stores"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), "dollars", "mean_units",
                    "mean_cogs", "mean_msrp", "mean_margin", "mean_margin_pct")


CATEGORY_BENCHMARKS_SQL = f"""
WITH {CURRENT_SCANS_CTE},
l AS (SELECT sku, lower(trim(product_line)) pl, msrp, cogs_per_unit FROM product_master),
s AS (SELECT l.pl, count(DISTINCT c.sku) ns, count(DISTINCT store_id) nst, sum(units_sold) u,
             CAST(sum(dollars_sold) AS DECIMAL(22,2)) d, avg(units_sold) mu
      FROM current_scans c JOIN l USING (sku) GROUP BY l.pl),
k AS (SELECT pl, round(avg(cogs_per_unit), 2) mc, round(avg(msrp), 2) mm, round(avg(msrp - cogs_per_unit), 2) mg,
             round(avg(CASE WHEN msrp <> 0 THEN CAST(msrp - cogs_per_unit AS DECIMAL(20,8)) / msrp END), 4) mp
      FROM l GROUP BY pl)
SELECT k.pl, COALESCE(s.ns, 0), COALESCE(s.nst, 0), COALESCE(s.u, 0), s.d, s.mu, mc, mm, mg, mp
FROM k LEFT JOIN s USING (pl)
"""


def shelf_space_cost(product_master: DataFrame, distribution_log: DataFrame, per_store: float = 400) -> DataFrame:
    """Shelf presence cost per SKU: ``per_store`` times the stores with an open authorization."""
    n = open_authorizations(distribution_log).groupBy("sku").agg(F.count("*").alias("open_stores"))
    d = product_master.select("sku").join(n, "sku", "left")
    stores = F.coalesce("open_stores", F.lit(0)).cast("bigint")
    return d.select("sku", stores.alias("open_stores"),
                    (F.lit(per_store).cast("decimal(18,2)") * stores).cast("decimal(20,2)").alias("shelf_cost"))


SHELF_SPACE_COST_SQL = """
WITH n AS (SELECT sku, count(DISTINCT store_id) c FROM distribution_log WHERE deauthorized_date IS NULL GROUP BY sku)
SELECT p.sku, COALESCE(n.c, 0), CAST(400 * COALESCE(n.c, 0) AS DECIMAL(20,2))
FROM product_master p LEFT JOIN n USING (sku)
"""


def cannibalization_delta(distribution_log: DataFrame, product_master: DataFrame, scan_data: DataFrame) -> DataFrame:
    """Velocity of a SKU in stores shared with a same-line sibling versus stores where it is alone.

    The sibling test is a count of open SKUs per (store, product line), joined back to each
    pair, instead of a self-join of authorizations.
    """
    line = product_master.select("sku", norm_key("product_line").alias("product_line"))
    pairs = open_authorizations(distribution_log).join(line, "sku", "left")
    per_store_line = (pairs.filter(F.col("product_line").isNotNull())
                      .groupBy("store_id", "product_line").agg(F.count("*").alias("line_skus")))
    pairs = (pairs.join(per_store_line, ["store_id", "product_line"], "left")
             .withColumn("shared", F.coalesce(F.col("line_skus") > 1, F.lit(False))))
    velocity = current_scans(scan_data, ["units_sold"]).groupBy("sku", "store_id").agg(
        F.avg("units_sold").alias("store_velocity"))
    d = pairs.join(velocity, ["sku", "store_id"], "left")
    per_sku = d.groupBy("sku", "product_line").agg(
        F.count_if(~F.col("shared")).alias("solo_stores"), F.count_if(F.col("shared")).alias("shared_stores"),
        F.avg(F.when(~F.col("shared"), F.col("store_velocity"))).alias("solo_velocity"),
        F.avg(F.when(F.col("shared"), F.col("store_velocity"))).alias("shared_velocity"))
    solo, shared = F.col("solo_velocity"), F.col("shared_velocity")
    delta = (F.when(solo.isNull() | (solo <= 0), F.lit(None))
             .when(shared.isNull(), F.lit(0.0))
             .otherwise(F.round((shared - solo) / solo, 4)))
    return per_sku.select("sku", "product_line", "solo_stores", "shared_stores", "solo_velocity",
                          "shared_velocity", delta.cast("double").alias("delta"))


CANNIBALIZATION_DELTA_SQL = f"""
WITH {CURRENT_SCANS_CTE},
oa AS (SELECT DISTINCT sku, store_id FROM distribution_log WHERE deauthorized_date IS NULL),
pl AS (SELECT oa.sku, oa.store_id, lower(trim(p.product_line)) line FROM oa LEFT JOIN product_master p USING (sku)),
cls AS (SELECT a.sku, a.store_id, a.line,
               EXISTS (SELECT 1 FROM pl b WHERE b.store_id = a.store_id AND b.line = a.line AND b.sku <> a.sku) shared
        FROM pl a),
v AS (SELECT sku, store_id, avg(units_sold) vel FROM current_scans GROUP BY 1, 2),
g AS (SELECT c.sku, c.line, count(*) FILTER (WHERE NOT shared) so, count(*) FILTER (WHERE shared) sh,
             avg(v.vel) FILTER (WHERE NOT shared) sv, avg(v.vel) FILTER (WHERE shared) hv
      FROM cls c LEFT JOIN v USING (sku, store_id) GROUP BY c.sku, c.line)
SELECT sku, line, so, sh, sv, hv,
       CASE WHEN sv IS NULL OR sv <= 0 THEN NULL WHEN hv IS NULL THEN 0 ELSE round((hv - sv) / sv, 4) END
FROM g
"""


def sku_loaded_contribution(purchase_orders: DataFrame, trade_partners: DataFrame, product_master: DataFrame,
                            chargebacks: DataFrame, deductions: DataFrame, quantity_basis: str = "units") -> DataFrame:
    """Retail contribution per SKU after COGS, chargebacks and order deductions prorated to lines.

    A deduction on a retailer order is split over that order's lines by line_total share;
    unlinked deductions and orders with no positive line value are not allocated.  Order
    lines are priced per unit, so COGS is units x COGS per unit; ``quantity_basis="cases"``
    instead reads the ordered quantity as cases and multiplies by the case pack, for
    comparison with figures computed that way.
    """
    if quantity_basis not in ("units", "cases"):
        raise ValueError(f"unknown quantity basis {quantity_basis!r}")
    retail = partner_channels(trade_partners).filter(F.col("channel") == "retailer").select("partner_id")
    lines = order_lines(purchase_orders).join(retail, "partner_id", "left_semi") \
        .select("order_id", "sku", "units_ordered", "line_total")
    order_value = lines.groupBy("order_id").agg(F.sum("line_total").alias("order_value")) \
        .filter(F.col("order_value") > 0)
    ded = (deductions.join(retail, "partner_id", "left_semi").filter(F.col("order_id").isNotNull())
           .groupBy("order_id").agg(F.sum("amount").alias("deducted")))
    alloc = (lines.join(ded.join(order_value, "order_id"), "order_id")
             .select("sku", (F.col("deducted").cast("double") * F.col("line_total").cast("double")
                             / F.col("order_value").cast("double")).alias("allocated"))
             .groupBy("sku").agg(F.sum("allocated").alias("allocated_deductions")))
    fines = (chargebacks.join(retail, "partner_id", "left_semi").groupBy("sku")
             .agg(F.sum("amount").cast("double").alias("chargebacks")))
    per_sku = (lines.groupBy("sku").agg(F.sum("units_ordered").cast("bigint").alias("units"),
                                        F.sum("line_total").alias("revenue"))
               .join(product_master.select("sku", "cogs_per_unit", "case_pack_qty"), "sku", "left"))
    d = per_sku.join(fines, "sku", "left").join(alloc, "sku", "left")
    revenue = F.col("revenue").cast("double")
    pack = F.col("case_pack_qty") if quantity_basis == "cases" else F.lit(1)
    cogs = (F.col("units") * pack * F.col("cogs_per_unit")).cast("double")
    d = d.select("sku", "units", revenue.alias("revenue"), cogs.alias("cogs"),
                 F.coalesce("chargebacks", F.lit(0.0)).alias("chargebacks"),
                 F.coalesce("allocated_deductions", F.lit(0.0)).alias("allocated_deductions"))
    contribution = F.col("revenue") - F.col("cogs") - F.col("chargebacks") - F.col("allocated_deductions")
    d = d.withColumn("contribution", contribution)
    return d.select("*",
                    F.when(F.col("units") > 0, F.round(F.col("contribution") / F.col("units"), 4)).alias("per_unit"),
                    F.when(F.col("revenue") > 0, F.round(F.col("contribution") / F.col("revenue"), 4)).alias("margin"))


SKU_LOADED_CONTRIBUTION_SQL = f"""
WITH {ORDER_LINES_CTE},
rp AS (SELECT partner_id FROM trade_partners WHERE channel_type = 'retailer'),
l AS (SELECT order_id, sku, units_ordered, line_total FROM order_lines WHERE partner_id IN (SELECT partner_id FROM rp)),
ov AS (SELECT order_id, sum(line_total) v FROM l GROUP BY 1 HAVING sum(line_total) > 0),
dd AS (SELECT order_id, sum(amount) a FROM deductions WHERE partner_id IN (SELECT partner_id FROM rp)
       AND order_id IS NOT NULL GROUP BY 1),
al AS (SELECT l.sku, sum(CAST(dd.a AS DOUBLE) * CAST(l.line_total AS DOUBLE) / CAST(ov.v AS DOUBLE)) a
       FROM l JOIN dd USING (order_id) JOIN ov USING (order_id) GROUP BY 1),
cb AS (SELECT sku, sum(amount) a FROM chargebacks WHERE partner_id IN (SELECT partner_id FROM rp) GROUP BY 1),
s AS (SELECT sku, sum(units_ordered) u, sum(line_total) r FROM l GROUP BY 1),
x AS (SELECT s.sku, s.u, CAST(s.r AS DOUBLE) r, CAST(s.u * p.cogs_per_unit AS DOUBLE) c,
             COALESCE(CAST(cb.a AS DOUBLE), 0) cb, COALESCE(al.a, 0) al
      FROM s LEFT JOIN product_master p USING (sku) LEFT JOIN cb USING (sku) LEFT JOIN al USING (sku))
SELECT sku, u, r, c, cb, al, r - c - cb - al,
       CASE WHEN u > 0 THEN round((r - c - cb - al) / u, 4) END, CASE WHEN r > 0 THEN round((r - c - cb - al) / r, 4) END
FROM x
"""
