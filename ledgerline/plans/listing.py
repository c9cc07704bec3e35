"""Product data that retailers ask for: what is missing for a listing, and fines for missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.ranges import asof_backward
from ledgerline.operators.versions import current_scans
from ledgerline.plans.costing import parse_loose_date
from ledgerline.plans.rules import barcode_flags, completeness_flags


def retailer_requirements(requirements: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Product fields that each retailer requires, one row per retailer and field, with its name."""
    retailers = trade_partners.where("channel_type = 'retailer'").select("partner_id", "partner_name")
    return requirements.select("partner_id", "field").distinct().join(retailers, "partner_id").select("partner_id", "partner_name", "field")


def item_setup_readiness(product_master: DataFrame, trade_partners: DataFrame, stores: DataFrame, scan_data: DataFrame, required: DataFrame) -> DataFrame:
    """For every SKU and retailer, the required product fields that are missing and the SKU's sales there.

    ``required`` comes from ``retailer_requirements``; a retailer without requirements takes
    every SKU.  A field is missing if it is null, blank text or no column of the catalogue.
    The result has a row for each pair, as the catalogue and the partner list are both small.
    """
    text = {f.name for f in product_master.schema if isinstance(f.dataType, T.StringType)}
    filled = [F.when(F.col(f"`{c}`").rlike(r"(?U)\S") if c in text else F.col(f"`{c}`").isNotNull(), F.lit(c)) for c in product_master.columns]
    products = product_master.select("sku", F.array_compact(F.array(*filled)).alias("filled"))
    fields = required.groupBy("partner_id").agg(F.collect_set("field").alias("fields"))
    retailers = (trade_partners.where("channel_type = 'retailer'").select("partner_id", "partner_name").join(fields, "partner_id", "left")
                 .withColumn("fields", F.coalesce("fields", F.array().cast("array<string>"))))
    partner = stores.select("store_id", F.col("retailer_id").alias("partner_id"))
    sales = current_scans(scan_data, ["dollars_sold"]).join(partner, "store_id").groupBy("sku", "partner_id").agg(F.sum("dollars_sold").alias("dollars"))
    missing = F.array_sort(F.array_except("fields", "filled"))
    pairs = products.crossJoin(retailers).withColumn("missing_fields", missing)
    return pairs.join(sales, ["sku", "partner_id"], "left").select(
        "partner_id", "sku", "partner_name", F.size("fields").alias("required_fields"), "missing_fields", (F.size("missing_fields") == 0).alias("ready"),
        F.coalesce("dollars", F.lit(0)).cast("decimal(24,2)").alias("dollars"))


def data_fine_audit(chargebacks: DataFrame, product_master: DataFrame) -> DataFrame:
    """Fines for missing product data, against what was on file at the end of the fined month.

    ``on_file`` tells whether the field was in order then; it is null if no version of the
    product is dated so early.  Fines for data that was in order are worth contesting.
    ``still_open`` marks fields that aren't in order in the latest version, or whose SKU is
    not in the catalogue, so that the next shipment will be fined again.  A catalogue with
    history passes one row per SKU and version.
    """
    sound = {"gtin14": F.coalesce("gtin_valid", F.lit(False)), "upc": F.col("upc_present") & F.coalesce("upc_matches", F.lit(True)),
             "case_dims": F.col("dims_present"), "case_weight": F.col("weight_present")}
    in_order = F.array_compact(F.array(*(F.when(ok, F.lit(field)) for field, ok in sound.items()))).alias("in_order")
    versions = completeness_flags(barcode_flags(product_master)).select("sku", parse_loose_date(F.col("last_updated")).alias("updated"), in_order)
    latest = versions.groupBy("sku").agg(F.max(F.struct("updated", "in_order"))["in_order"].alias("in_order_now"))
    fines = chargebacks.where(F.col("triggered_by_field").isin(*sound)).withColumn("month_end", F.last_day("month"))
    known = asof_backward(fines, versions.where("updated is not null"), ["sku"], "month_end", "updated", how="left")
    on_file = F.array_contains("in_order", F.col("triggered_by_field"))
    now = F.coalesce(F.array_contains("in_order_now", F.col("triggered_by_field")), F.lit(False))
    return known.join(latest, "sku", "left").select(
        "chargeback_id", "partner_id", "sku", "month", F.col("triggered_by_field").alias("field"), "amount", on_file.alias("on_file"),
        F.coalesce(on_file, F.lit(False)).alias("contest"), (~now).alias("still_open"))
