"""Working capital: how long money is tied up in stock, in unpaid orders and in unpaid bills.

Every basis needs two sums over a period, a total and what to divide it by.  Each source is
reduced to such sums per day first, so the period list only meets daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import RELEASE_PERIODS, periods_sql_values
from ledgerline.operators.ranges import by_period
from ledgerline.plans.lots import stock_at_cost
from ledgerline.plans.supply import SKU_COST_ROLLUP_SQL, sku_cost_rollup

WORKING_CAPITAL_BASES = ("avg_inventory_value", "dio_days", "dso_days", "dpo_days", "ccc_days")


def _daily(frame: DataFrame, day: str, **sums: Column) -> DataFrame:
    return frame.groupBy(F.col(day).alias("day")).agg(*(F.sum(v).cast("double").alias(name) for name, v in sums.items()))


def collection_days(purchase_orders: DataFrame, trade_partners: DataFrame, remittances: DataFrame, earliest: int, latest: int) -> DataFrame:
    """Per order day, the days from retailer orders to the payments that may settle them,
    weighted by order value, and the weights.

    An order is paired with every remittance of its partner received ``earliest`` to
    ``latest`` days after the first of the order's month.  Orders of one partner and month
    share these, so their number and the sum of their dates say it all and no pair is built.
    """
    retailers = trade_partners.filter(F.col("channel_type") == "retailer").select("partner_id")
    day_number = lambda c: F.datediff(c, F.lit("1970-01-01").cast("date"))
    received = remittances.groupBy("partner_id", "received_date").agg(F.count("*").alias("n"))
    months = F.sequence(F.trunc(F.date_sub("received_date", latest), "month"), F.trunc(F.date_sub("received_date", earliest), "month"), F.expr("INTERVAL 1 MONTH"))
    payments = (received.withColumn("month", F.explode(months))
                .filter(F.datediff("received_date", "month").between(earliest, latest))
                .groupBy("partner_id", "month").agg(F.sum("n").alias("n"), F.sum(F.col("n") * day_number("received_date")).alias("dates")))
    ordered = (purchase_orders.join(retailers, "partner_id", "left_semi").groupBy("partner_id", "po_date")
               .agg(F.sum("total_value").alias("value")).withColumn("month", F.trunc("po_date", "month")))
    days = F.col("dates") - F.col("n") * day_number("po_date")
    return _daily(ordered.join(payments, ["partner_id", "month"]), "po_date", collected_days=F.col("value") * days, collected=F.col("value") * F.col("n"))


def working_capital_metrics(production_lots: DataFrame, monthly_costs: DataFrame, supplier_invoices: DataFrame, purchase_orders: DataFrame,
                            trade_partners: DataFrame, remittances: DataFrame, periods: DataFrame, payment_band: tuple[int, int] = (25, 55)) -> DataFrame:
    """Days of inventory, sales and payables per period, and the cash cycle they add up to.

    avg_inventory_value is the stock at loaded actual cost, averaged over the period's weeks;
    dio_days sets it against the loaded cost of the goods made in the period.  dso_days is the
    mean time from a retailer order to the payments received ``payment_band`` days after the
    start of its month, weighted by order value; dpo_days the mean time from supplier invoice
    to payment, unpaid ones skipped.  ccc_days = dio + dso - dpo.  A basis without data is 0.
    """
    stock = _daily(stock_at_cost(production_lots, monthly_costs), "balance_date", stock=F.col("value_at_actual")).withColumn("weeks", F.lit(1.0))
    made = _daily(sku_cost_rollup(monthly_costs), "month", made=F.col("units") * F.col("loaded_actual"))
    paid = _daily(supplier_invoices.filter(F.col("paid_date").isNotNull()), "invoice_date", paid_days=F.datediff("paid_date", "invoice_date"), paid=F.lit(1))
    sold = collection_days(purchase_orders, trade_partners, remittances, *payment_band)
    days = stock
    for other in (made, paid, sold):
        days = days.unionByName(other, allowMissingColumns=True)
    names = [c for c in days.columns if c != "day"]
    sums = by_period(days, "day", periods).groupBy("period").agg(*(F.sum(c).alias(c) for c in names))
    wide = periods.withColumn("days", F.datediff("end_date", "start_date") + 1).join(sums, "period", "left")

    def per(total: str, base: str) -> Column:
        return F.coalesce(F.col(total) / F.nullif(F.col(base), F.lit(0.0)), F.lit(0.0))

    value = wide.select("period", "days", "made", per("stock", "weeks").alias("avg_inventory_value"), per("collected_days", "collected").alias("dso_days"), per("paid_days", "paid").alias("dpo_days"))
    value = value.withColumn("dio_days", per("avg_inventory_value", "made") * F.col("days"))
    value = value.withColumn("ccc_days", F.col("dio_days") + F.col("dso_days") - F.col("dpo_days"))
    rows = F.inline(F.array(*(F.struct(F.lit(b).alias("basis"), "period", F.col(b).alias("value")) for b in WORKING_CAPITAL_BASES)))
    return value.select(rows).select(F.lit("working_capital").alias("metric"), "basis", "period", "value")


WORKING_CAPITAL_METRICS_SQL = f"""
WITH p AS (SELECT * FROM {periods_sql_values(RELEASE_PERIODS)}),
c(sku, month, units, st, ma, ls, la, pv) AS ({SKU_COST_ROLLUP_SQL}),
b AS (SELECT sku, UNNEST(balances, recursive := true) FROM production_lots),
s AS (SELECT balance_date d, sum(b.units * COALESCE(la, 0)) v FROM b
      LEFT JOIN c ON c.sku = b.sku AND c.month = date_trunc('month', balance_date) GROUP BY 1),
o AS (SELECT po_date, total_value v, date_diff('day', po_date, received_date) n
      FROM purchase_orders JOIN trade_partners t USING (partner_id) JOIN remittances r USING (partner_id)
      WHERE t.channel_type = 'retailer' AND received_date - CAST(date_trunc('month', po_date) AS DATE) BETWEEN 25 AND 55),
m AS (
  SELECT period, date_diff('day', start_date, end_date) + 1 AS span,
    COALESCE((SELECT avg(v) FROM s WHERE d BETWEEN start_date AND end_date), 0) inv,
    (SELECT sum(units * la) FROM c WHERE month BETWEEN start_date AND end_date) made,
    COALESCE((SELECT CAST(sum(v * n) AS DOUBLE) / CAST(sum(v) AS DOUBLE) FROM o WHERE po_date BETWEEN start_date AND end_date), 0) dso,
    COALESCE((SELECT avg(date_diff('day', invoice_date, paid_date)) FROM supplier_invoices
              WHERE invoice_date BETWEEN start_date AND end_date), 0) dpo
  FROM p),
x AS (SELECT *, CASE WHEN made <> 0 THEN inv / made * span ELSE 0 END dio FROM m)
SELECT 'working_capital', basis, period, value FROM (
  SELECT period, inv AS avg_inventory_value, dio AS dio_days, dso AS dso_days, dpo AS dpo_days, dio + dso - dpo AS ccc_days FROM x)
UNPIVOT (value FOR basis IN (avg_inventory_value, dio_days, dso_days, dpo_days, ccc_days))
"""
