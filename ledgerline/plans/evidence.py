"""How strong the evidence behind a dispute can be, judged from the fulfilment record.

Every factor sets the strongest tier that it allows.  The derived tier of a dispute is the
weakest of these, and a stated tier above a factor's limit has no basis in that factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.versions import current_disputes
from ledgerline.plans.conform import partner_channels
from ledgerline.plans.rules import completeness_flags
from ledgerline.sources.staging import order_lines

TIERS = ("strong", "moderate", "weak")


def _limit(weak: Column, moderate: Column | None = None) -> Column:
    """Place in TIERS of the strongest tier allowed; an unknown condition limits nothing."""
    return F.when(weak, 2).when(F.lit(False) if moderate is None else moderate, 1).otherwise(0)


def factor_limits(disputes: DataFrame, deductions: DataFrame, shipments: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Current disputes with ``limits``, a map from factor to the strongest tier it allows.

    filing: days from deduction to filing (over 60 weak, over 30 moderate).  pod: a shipment
    without a delivery date is weak.  asn, not for distributors: ship notice not sent weak,
    sent late moderate.  An order takes the weakest of its shipments.
    """
    orders = shipments.groupBy("order_id").agg(
        F.max(_limit(F.col("delivery_date").isNull())).alias("pod"),
        F.max(_limit(~F.col("asn_sent"), F.col("asn_sent_late"))).alias("asn"))
    cases = (current_disputes(disputes, ["deduction_id", "filed_date", "evidence_quality", "outcome"])
             .join(deductions.select("deduction_id", "partner_id", "order_id", "deduction_date"), "deduction_id", "left")
             .join(partner_channels(trade_partners), "partner_id", "left").join(orders, "order_id", "left"))
    days = F.datediff("filed_date", "deduction_date")
    notice = F.when(F.col("channel").eqNullSafe("distributor"), 0).otherwise(F.col("asn"))
    limits = F.create_map(F.lit("filing"), _limit(days > 60, days > 30), F.lit("pod"), F.col("pod"), F.lit("asn"), notice)
    return cases.select("dispute_id", "deduction_id", "partner_id", "channel", "order_id", "evidence_quality", "outcome",
                        days.alias("filing_days"), F.col("pod").isNotNull().alias("shipped"), limits.alias("limits"))


def dispute_evidence_check(disputes: DataFrame, deductions: DataFrame, shipments: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Current disputes without a basis for their evidence tier, one row per reason.

    missing_link: no deduction, or no shipment of its order.  filed_early: not filed, or not
    after the day of the deduction.  Otherwise each factor that the stated tier exceeds.
    """
    stated = F.array_position(F.array(*map(F.lit, TIERS)), F.col("evidence_quality")) - 1
    exceeded = F.map_keys(F.map_filter("limits", lambda _, limit: (F.col("stated") >= 0) & (F.col("stated") < limit)))
    reasons = (F.when(~F.col("shipped"), F.array(F.lit("missing_link")))
               .when(F.coalesce(F.col("filing_days"), F.lit(0)) < 1, F.array(F.lit("filed_early"))).otherwise(exceeded))
    judged = factor_limits(disputes, deductions, shipments, trade_partners).withColumn("stated", stated)
    return judged.select("dispute_id", F.explode(reasons).alias("reason"), "evidence_quality")


def evidence_tiers(disputes: DataFrame, deductions: DataFrame, shipments: DataFrame, product_master: DataFrame,
                   purchase_orders: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Derived evidence tier of each current dispute beside the stated one.

    A further factor, data, is the catalogue record of the order's largest line: fewer than
    two of its four parts filled is weak, two moderate.  Unknown factors limit nothing.
    """
    filled = completeness_flags(product_master).select("sku", "score")
    largest = order_lines(purchase_orders).groupBy("order_id").agg(F.max_by("sku", F.struct("line_total", "sku")).alias("sku"))
    data = largest.join(filled, "sku").select("order_id", F.create_map(F.lit("data"), _limit(F.col("score") < 2, F.col("score") < 3)).alias("data"))
    cases = factor_limits(disputes, deductions, shipments, trade_partners).join(data, "order_id", "left")
    limits = F.map_concat("limits", F.coalesce("data", F.create_map(F.lit("data"), F.lit(0))))
    weakest = F.coalesce(F.array_max(F.map_values(limits)), F.lit(0))
    derived = F.element_at(F.array(*map(F.lit, TIERS)), weakest + 1)
    return cases.select("dispute_id", "deduction_id", "partner_id", "channel", "order_id", "outcome", limits.alias("limits"),
                        F.col("evidence_quality").alias("stated_tier"), derived.alias("derived_tier"),
                        (derived == F.col("evidence_quality")).alias("matches_stated"))
