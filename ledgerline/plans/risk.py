"""Which SKUs a trade partner is likely to fine in a month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

CASE = ["partner_id", "sku", "month"]
FEATURES = ["often", "volume", "short", "late", "short_and_late", "partner_risk", "sku_risk"]
PRIOR_FINES = 5.0  # fines at the usual rate that a partner's or SKU's own history starts from


def fulfilment_cases(purchase_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Order lines, units, short units and late lines per partner, SKU and month of ordering.

    Only shipments that left by the end of that month count.
    """
    month = F.trunc("po_date", "month").alias("month")
    ordered = purchase_orders.select("partner_id", month, F.explode("lines").alias("line")).select(
        "partner_id", "month", "line.sku", F.lit(1).alias("n_lines"), F.coalesce("line.units_ordered", F.lit(0)).alias("units"), F.lit(0).alias("short"), F.lit(0).alias("late"))
    orders = purchase_orders.select("order_id", "partner_id", month, F.col("requested_ship_date").alias("due"))
    sent = shipments.select("order_id", "ship_date", "lines").join(orders, "order_id").where(F.col("ship_date") <= F.last_day("month"))
    missed = F.greatest(F.coalesce(F.col("line.units_ordered") - F.col("line.units_shipped"), F.lit(0)), F.lit(0))
    late = F.coalesce(F.col("ship_date") > F.col("due"), F.lit(False)).cast("int").alias("late")
    shipped = sent.select("partner_id", "month", late, F.explode("lines").alias("line")).select(
        "partner_id", "month", "line.sku", F.lit(0).alias("n_lines"), F.lit(0).alias("units"), missed.alias("short"), "late")
    sums = (F.sum(c).alias(c) for c in ("n_lines", "units", "short", "late"))
    return ordered.unionByName(shipped).where("sku is not null").groupBy(*CASE).agg(*sums).where("n_lines > 0")


def _history(cases: DataFrame, key: str, rate: float) -> DataFrame:
    """Log of how much more often than usual the key was fined, drawn towards 0 where little is known."""
    risk = F.log((F.sum("label") + PRIOR_FINES) / (F.count("*") * rate + PRIOR_FINES))
    return cases.groupBy(key).agg(risk.alias(f"{key.removesuffix('_id')}_risk"))


def chargeback_risk(purchase_orders: DataFrame, shipments: DataFrame, chargebacks: DataFrame, cutoff: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Chance that a partner fines a SKU in a month, for every case from ``cutoff`` on, and whether it did.

    A case is a partner, SKU and month with an order line.  A logistic regression learns from
    the months before the cutoff how fines follow from the number and size of orders, short
    and late shipments, and the earlier fines of the partner and the SKU.  Without both fined
    and unfined cases to learn from, all get the smoothed share of fined ones.
    """
    fined = chargebacks.select(*CASE).distinct().withColumn("label", F.lit(1.0))
    cases = materialize(fulfilment_cases(purchase_orders, shipments).join(fined, CASE, "left").fillna(0.0, ["label"]), "fine-cases")
    earlier, later = cases.where(F.col("month") < cutoff), cases.where(F.col("month") >= cutoff)
    n, fines = earlier.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    result = lambda scored, chance: scored.select(*CASE, chance.cast("double").alias("probability"), (F.col("label") > 0).alias("fined"))
    if fines in (0, n):
        return result(later, F.lit((fines + 1) / (n + 2)))

    partners, skus = _history(earlier, "partner_id", fines / n), _history(earlier, "sku", fines / n)

    def described(rows: DataFrame) -> DataFrame:
        flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
        columns: dict[str, Column] = {
            "often": F.log("n_lines"), "volume": F.log1p(F.greatest("units", F.lit(0))), "short": flag(F.col("short") > 0), "late": flag(F.col("late") > 0),
            "short_and_late": flag((F.col("short") > 0) & (F.col("late") > 0)), "partner_risk": F.coalesce("partner_risk", F.lit(0.0)), "sku_risk": F.coalesce("sku_risk", F.lit(0.0))}
        joined = rows.join(partners, "partner_id", "left").join(skus, "sku", "left")
        return joined.select(*CASE, "label", *(value.alias(name) for name, value in columns.items()))

    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described(earlier)))
    # A fitted model holds on to its session, which can't be sent to tasks once any query of it was observed; its weights can.
    log_odds = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    chance = 1 / (1 + F.exp(-log_odds))
    return result(described(later), F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9)))
