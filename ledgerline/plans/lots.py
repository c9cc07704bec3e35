"""Production lots: what is left of them week by week, what it is worth, and whether it can be right.

A lot carries its weekly balances in one row, so comparing a balance with the lot's size or
with the balance before it needs no join and no shuffle.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.supply import SKU_COST_ROLLUP_SQL, invoice_cogs_check, sku_cost_rollup, supplier_invoice_terms
from ledgerline.sources import folders


def lot_balances(production_lots: DataFrame) -> DataFrame:
    """One row per balance of a lot, with the units of its previous balance (null for the first)."""
    held = F.array_sort("balances")  # by date
    before = lambda i: F.when(i > 0, F.get(held, i - 1)["units"])
    rows = F.transform(held, lambda b, i: F.struct(b["balance_date"].alias("balance_date"), b["units"].alias("units"), before(i).alias("previous_units")))
    return production_lots.select("lot_id", "sku", "lot_units", F.inline(rows))


def lot_balance_check(production_lots: DataFrame) -> DataFrame:
    """Balances that cannot be right: above the lot's size, or above the balance before.

    Stock of a lot only ever goes down.  One row per such balance, flagged exceeds_lot,
    increased or both.
    """
    flagged = lot_balances(production_lots).withColumns({
        "exceeds_lot": F.coalesce(F.col("units") > F.col("lot_units"), F.lit(False)),
        "increased": F.coalesce(F.col("units") > F.col("previous_units"), F.lit(False))})
    return flagged.filter(F.col("exceeds_lot") | F.col("increased"))


LOT_BALANCE_CHECK_SQL = """
WITH b AS (SELECT lot_id, sku, lot_units, UNNEST(balances, recursive := true) FROM production_lots),
p AS (SELECT *, lag(units) OVER (PARTITION BY lot_id ORDER BY balance_date) previous_units FROM b),
f AS (SELECT *, COALESCE(units > lot_units, false) x, COALESCE(units > previous_units, false) i FROM p)
SELECT lot_id, sku, lot_units, balance_date, units, previous_units, x, i FROM f WHERE x OR i
"""


def stock_at_cost(production_lots: DataFrame, monthly_costs: DataFrame) -> DataFrame:
    """Units on hand per SKU and week and their value at standard and loaded actual cost.

    A month without costs for the SKU values its stock at 0.
    """
    on_hand = lot_balances(production_lots).groupBy("sku", "balance_date").agg(F.sum("units").alias("units"))
    costs = sku_cost_rollup(monthly_costs).select("sku", "month", "standard", "loaded_actual")
    valued = on_hand.withColumn("month", F.trunc("balance_date", "month")).join(costs, ["sku", "month"], "left")
    value = lambda cost: F.coalesce(F.col("units") * F.col(cost), F.lit(0.0))
    return valued.select("sku", "balance_date", "units", value("standard").alias("value_at_standard"), value("loaded_actual").alias("value_at_actual"))


def stock_positions(production_lots: DataFrame, demand: DataFrame) -> DataFrame:
    """Per SKU and week of ``demand`` (sku, week_ending, demand): units on hand and on their way.

    A lot is on its way from the day it is made until the week it is received.
    """
    on_hand = lot_balances(production_lots).groupBy("sku", F.col("balance_date").alias("week_ending")).agg(F.sum("units").alias("on_hand"))
    last = F.date_sub("received_week", 7)
    weeks = F.when(last >= F.col("produced_date"), F.sequence(last, "produced_date", F.expr("INTERVAL -7 DAYS")))
    coming = production_lots.select("sku", "lot_units", F.explode(weeks).alias("week_ending")).groupBy("sku", "week_ending").agg(F.sum("lot_units").alias("in_transit"))
    both = demand.join(on_hand, ["sku", "week_ending"], "left").join(coming, ["sku", "week_ending"], "left")
    return both.fillna(0, ["on_hand", "in_transit"])


def inventory_snapshots(production_lots: DataFrame, demand: DataFrame) -> DataFrame:
    """Stock positions with the mean daily demand of the last four weeks, for valuation."""
    recent = Window.partitionBy("sku").orderBy("week_ending").rowsBetween(-3, 0)
    return stock_positions(production_lots, demand).select(
        F.col("week_ending").alias("snapshot_date"), "sku", "on_hand", "in_transit", (F.avg("demand").over(recent) / 7).alias("demand_per_day"))


def costing_build(spark: SparkSession, product_master: DataFrame, monthly_costs: DataFrame, production_lots: DataFrame, supplier_invoices: DataFrame,
                  target: str, tolerance: float = 0.02) -> DataFrame:
    """Rebuild the costing tables below ``target`` and check what they are made of.

    Writes unit_costs (per SKU and month), stock_value (per SKU and week) and invoice_terms
    (per supplier invoice), each replaced whole, all three at once.  Returns one row per
    check: SKUs missing from the catalogue, balances above their lot or above the balance
    before, and invoices that don't add up to the goods made within ``tolerance``.  A failed
    check is reported and doesn't stop the build.
    """
    run, base = uuid.uuid4().hex[:12], target.rstrip("/")
    tables = {"unit_costs": sku_cost_rollup(monthly_costs), "stock_value": stock_at_cost(production_lots, monthly_costs), "invoice_terms": supplier_invoice_terms(supplier_invoices)}
    staged = {name: f"{base}/_staging-{run}/{name}" for name in tables}
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: tables[name].write.parquet(staged[name]), tables))
    folders.swap_in(spark, [(path, f"{base}/{name}") for name, path in staged.items()], f"{base}/_replaced-{run}")

    used = monthly_costs.select("sku").union(production_lots.select("sku")).distinct()
    orphans = used.join(product_master.select("sku"), "sku", "left_anti").agg(F.count("*").alias("orphan_sku"))
    balances = lot_balance_check(production_lots).agg(F.count_if("exceeds_lot").alias("balance_over_lot"), F.count_if("increased").alias("balance_increased"))
    invoices = invoice_cogs_check(supplier_invoices, monthly_costs, tolerance).select(F.when(F.col("passed"), 0).otherwise(1).cast("long").alias("invoices_match_cogs"))
    counts = orphans.crossJoin(balances).crossJoin(invoices)  # one row each
    rows = F.inline(F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failures")) for c in counts.columns)))
    return counts.select(rows).withColumn("passed", F.col("failures") == 0)


COSTING_BUILD_SQL = f"""
WITH l AS ({LOT_BALANCE_CHECK_SQL}),
t AS (SELECT (SELECT sum(COALESCE(goods_amount, 0) + COALESCE(freight_surcharge, 0) + COALESCE(moq_fee, 0) - COALESCE(short_ship_credit, 0))
              FROM supplier_invoices) i,
             (SELECT sum(units_basis * (ingredient_cost + packaging_cost + conversion_cost)) FROM monthly_costs) m),
c AS (
  SELECT 'orphan_sku' n, (SELECT count(*) FROM (SELECT sku FROM monthly_costs UNION SELECT sku FROM production_lots)
                          WHERE sku NOT IN (SELECT sku FROM product_master)) f
  UNION ALL SELECT 'balance_over_lot', (SELECT count(*) FROM l WHERE x)
  UNION ALL SELECT 'balance_increased', (SELECT count(*) FROM l WHERE i)
  UNION ALL SELECT 'invoices_match_cogs', (SELECT CASE WHEN m <> 0 AND abs(i - m) > 0.02 * abs(m) THEN 1 ELSE 0 END FROM t))
SELECT n, f, f = 0 FROM c
"""
STOCK_AT_COST_SQL = f"""
WITH c(sku, month, units, st, ma, ls, la, pv) AS ({SKU_COST_ROLLUP_SQL}),
b AS (SELECT sku, UNNEST(balances, recursive := true) FROM production_lots)
SELECT b.sku, balance_date, sum(b.units), COALESCE(sum(b.units) * max(st), 0), COALESCE(sum(b.units) * max(la), 0)
FROM b LEFT JOIN c ON c.sku = b.sku AND c.month = date_trunc('month', balance_date) GROUP BY 1, 2
"""
