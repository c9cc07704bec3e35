"""Supplier side: invoices and their payment terms, unit costs over all suppliers of a SKU,
and the check that both add up to the same cost of goods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def invoice_amount() -> Column:
    """What an invoice asks for: goods, surcharge and fee less the credit for short shipments."""
    return _or_zero("goods_amount") + _or_zero("freight_surcharge") + _or_zero("moq_fee") - _or_zero("short_ship_credit")


def manufactured_cost() -> Column:
    """Unit cost of making a SKU, before freight and overhead."""
    return F.col("ingredient_cost") + F.col("packaging_cost") + F.col("conversion_cost")


def supplier_invoice_terms(supplier_invoices: DataFrame) -> DataFrame:
    """Amount of each invoice and the days from its due date to its payment.

    ``days_vs_terms`` is negative when paid early and null while unpaid.
    """
    return supplier_invoices.select(
        "invoice_id", "supplier_id", "invoice_date", "due_date", "paid_date",
        invoice_amount().cast("decimal(16,2)").alias("invoice_amount"),
        F.datediff("paid_date", "due_date").alias("days_vs_terms"))


SUPPLIER_INVOICE_TERMS_SQL = """
SELECT invoice_id, supplier_id, invoice_date, due_date, paid_date,
       CAST(COALESCE(goods_amount, 0) + COALESCE(freight_surcharge, 0) + COALESCE(moq_fee, 0)
            - COALESCE(short_ship_credit, 0) AS DECIMAL(16,2)),
       date_diff('day', due_date, paid_date)
FROM supplier_invoices
"""


def sku_cost_rollup(monthly_costs: DataFrame) -> DataFrame:
    """Unit costs of each SKU and month, as means over its suppliers weighted by their units.

    A month without units takes the plain mean.  ``price_variance`` is positive when the
    goods made cost more than standard.
    """
    extras = _or_zero("freight_cost") + _or_zero("overhead_cost")
    costs = monthly_costs.select(
        "sku", "month", F.col("units_basis").alias("units"), F.col("standard_cost").alias("standard"),
        manufactured_cost().alias("manufactured"), (F.col("standard_cost") + extras).alias("loaded_standard"),
        (manufactured_cost() + extras).alias("loaded_actual"))

    def mean(cost: str) -> Column:
        total = F.sum("units")
        weighted = F.sum(F.col(cost) * F.col("units")).cast("double") / F.nullif(total, F.lit(0)).cast("double")
        return F.when(total != 0, weighted).otherwise(F.avg(F.col(cost).cast("double"))).alias(cost)

    variance = F.sum((F.col("manufactured") - F.col("standard")) * F.col("units"))
    return costs.groupBy("sku", "month").agg(
        F.sum("units").alias("units"), *map(mean, ("standard", "manufactured", "loaded_standard", "loaded_actual")),
        variance.cast("decimal(28,4)").alias("price_variance"))


SKU_COST_ROLLUP_SQL = """
WITH c AS (
  SELECT sku, month, units_basis u, standard_cost s, ingredient_cost + packaging_cost + conversion_cost m,
         COALESCE(freight_cost, 0) + COALESCE(overhead_cost, 0) x FROM monthly_costs)
SELECT sku, month, CAST(sum(u) AS BIGINT),
       CASE WHEN sum(u) <> 0 THEN CAST(sum(s * u) AS DOUBLE) / sum(u) ELSE avg(s) END,
       CASE WHEN sum(u) <> 0 THEN CAST(sum(m * u) AS DOUBLE) / sum(u) ELSE avg(m) END,
       CASE WHEN sum(u) <> 0 THEN CAST(sum((s + x) * u) AS DOUBLE) / sum(u) ELSE avg(s + x) END,
       CASE WHEN sum(u) <> 0 THEN CAST(sum((m + x) * u) AS DOUBLE) / sum(u) ELSE avg(m + x) END,
       CAST(sum((m - s) * u) AS DECIMAL(28,4))
FROM c GROUP BY sku, month
"""


def invoice_cogs_check(supplier_invoices: DataFrame, monthly_costs: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """One row: everything invoiced against everything manufactured, which should differ by
    ``tolerance`` at most.  ``gap`` is relative to the manufactured cost, null if that is 0."""
    invoiced = supplier_invoices.agg(F.coalesce(F.sum(invoice_amount()), F.lit(0)).cast("decimal(24,2)").alias("invoiced"))
    made = F.sum(manufactured_cost() * F.col("units_basis"))
    manufactured = monthly_costs.agg(F.coalesce(made, F.lit(0)).cast("decimal(28,4)").alias("manufactured"))
    gap = (F.col("invoiced") - F.col("manufactured")).cast("double") / F.nullif(F.col("manufactured").cast("double"), F.lit(0.0))
    return (invoiced.crossJoin(manufactured).withColumn("gap", gap)
            .withColumn("passed", F.coalesce(F.abs("gap") <= tolerance, F.lit(True))))


INVOICE_COGS_CHECK_SQL = """
WITH i AS (SELECT CAST(COALESCE(sum(COALESCE(goods_amount, 0) + COALESCE(freight_surcharge, 0) + COALESCE(moq_fee, 0)
                                    - COALESCE(short_ship_credit, 0)), 0) AS DECIMAL(24,2)) a FROM supplier_invoices),
m AS (SELECT CAST(COALESCE(sum(units_basis * (ingredient_cost + packaging_cost + conversion_cost)), 0) AS DECIMAL(28,4)) b
      FROM monthly_costs),
g AS (SELECT a, b, CASE WHEN b <> 0 THEN CAST(a - b AS DOUBLE) / CAST(b AS DOUBLE) END gap FROM i, m)
SELECT a, b, gap, COALESCE(gap BETWEEN -0.02 AND 0.02, true) FROM g
"""
