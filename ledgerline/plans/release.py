"""Published figures: one release of all period metrics, kept beside the earlier ones.

A release is a folder of one Parquet table, ``<target>/release=<n>``, which takes its place
by rename once it is complete.  Each row also says how it differs from the release before,
so readers get figures and changes from the same commit, and any earlier release can be
read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import capital, metrics
from ledgerline.sources import folders

KEY = ["metric", "basis", "period"]
DISTRIBUTION_MEASURES = ("starts", "ends", "active_at_end", "overlapping_pairs", "voids", "pct_selling")


def period_metrics(t, periods: DataFrame) -> DataFrame:
    """Every period metric of the raw tables ``t``, one row per metric, basis and period."""
    distribution = metrics.distribution_metrics(t.distribution_log, t.scan_data, periods)
    measures = F.inline(F.array(*(F.struct(F.lit(m).alias("basis"), "period", F.col(m).cast("double").alias("value")) for m in DISTRIBUTION_MEASURES)))
    parts = [
        metrics.revenue_metrics(t.scan_data, t.purchase_orders, t.trade_partners, t.storefront_events, t.remittances, periods),
        metrics.volume_metrics(t.scan_data, t.purchase_orders, t.product_master, t.storefront_events, periods),
        metrics.trade_metrics(t.deductions, t.remittances, t.chargebacks, t.disputes, periods),
        metrics.universe_metrics(t.scan_data, t.product_master, t.trade_partners, t.stores, t.distribution_log, periods),
        capital.working_capital_metrics(t.production_lots, t.monthly_costs, t.supplier_invoices, t.purchase_orders, t.trade_partners, t.remittances, periods),
        distribution.select(measures).withColumn("metric", F.lit("distribution")),
    ]
    out = None
    for part in parts:
        part = part.select(*KEY, F.col("value").cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def releases(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the releases below ``target``, oldest first."""
    return sorted(int(name.split("=")[1]) for name in folders.children(spark, target) if name.startswith("release="))


def read_release(spark: SparkSession, target: str, number: int | None = None) -> DataFrame:
    """The figures of a release, by default the latest: metric, basis, period, value."""
    number = number or releases(spark, target)[-1]
    return spark.read.parquet(f"{target}/release={number}").where("change IS NULL OR change <> 'vanished'").select(*KEY, "value")


def release_changes(spark: SparkSession, target: str, number: int | None = None) -> DataFrame:
    """What a release changed: metric, basis, period, previous, value and change, which is
    changed, appeared or vanished.  The first release changes nothing."""
    number = number or releases(spark, target)[-1]
    return spark.read.parquet(f"{target}/release={number}").where("change IS NOT NULL").select(*KEY, "previous", "value", "change")


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    """Unequal beyond what the order of adding doubles can explain; null equals null only."""
    apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def publish_release(spark: SparkSession, figures: DataFrame, target: str, tolerance: float = 1e-9) -> int:
    """Store ``figures`` (metric, basis, period, value) as the next release and return its number.

    If another job publishes the same number first, this one fails and leaves no release.
    """
    earlier = releases(spark, target)
    number = earlier[-1] + 1 if earlier else 1
    new = figures.select(*KEY, "value", F.lit(True).alias("now"))
    if earlier:
        last = read_release(spark, target).select(*KEY, F.col("value").alias("previous"), F.lit(True).alias("before"))
        change = (F.when(F.col("before").isNull(), "appeared").when(F.col("now").isNull(), "vanished")
                  .when(_differs(F.col("value"), F.col("previous"), tolerance), "changed"))
        new = new.join(last, KEY, "full").withColumn("change", change)
    else:
        new = new.withColumn("previous", F.lit(None).cast("double")).withColumn("change", F.lit(None).cast("string"))
    staged = f"{target}/_staging-{uuid.uuid4().hex}"
    new.select(*KEY, "value", "previous", "change").coalesce(1).write.parquet(staged)  # some hundred rows
    folders.move(spark, staged, f"{target}/release={number}")
    return number
