"""Runnable jobs: each reads the raw tables below ``path`` and returns one model.

Every job has the signature ``job(spark, path) -> DataFrame`` and applies the model's
default parameters (as-of date, periods, thresholds).  Call the model functions in
``ledgerline.plans`` directly to pass other parameters or already-loaded DataFrames.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import RELEASE_PERIODS, periods_frame
from ledgerline.operators.versions import dealt
from ledgerline.plans import (analyses, capital, checks, claims, conform, costing, dimensions, evidence, facts, ledger, listing, lots, marts,
                              metrics, release, reports, risk, rules, supply, warehouse, worklists)
from ledgerline.session import checkpoint_dir, scratch_path
from ledgerline.sources import copy as copying
from ledgerline.sources import maintenance, staging
from ledgerline.streaming import feeds
from ledgerline.sources.tables import RAW_TABLES, RawTables, table_path


def stage_raw_tables(spark: SparkSession, path: str) -> DataFrame:
    """Flattened purchase-order lines (the staging view of the nested order feed)."""
    return staging.order_lines(RawTables(spark, path).purchase_orders)


def stage_fulfilment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Shipment lines and web-order lines, one row each."""
    t = RawTables(spark, path)
    return staging.fulfilment_lines(t.shipments, t.storefront_events)


def supplier_invoice_terms(spark: SparkSession, path: str) -> DataFrame:
    return supply.supplier_invoice_terms(RawTables(spark, path).supplier_invoices)


def sku_cost_rollup(spark: SparkSession, path: str) -> DataFrame:
    return supply.sku_cost_rollup(RawTables(spark, path).monthly_costs)


def invoice_cogs_check(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return supply.invoice_cogs_check(t.supplier_invoices, t.monthly_costs)


def check_channel_margin(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_channel_margin(channel_contribution(spark, path))


def distribution_voids(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return worklists.distribution_voids(t.distribution_log, t.stores, t.scan_data)


def deduction_recovery_worklist(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return worklists.deduction_recovery_worklist(t.deductions, t.disputes, t.trade_partners)


def open_receivables(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return claims.open_receivables(t.purchase_orders, t.remittances, t.trade_partners)


def deduction_order_links(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return claims.deduction_order_links(t.deductions, t.purchase_orders)


def data_fine_audit(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return listing.data_fine_audit(t.chargebacks, t.product_master)


def chargeback_risk(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return risk.chargeback_risk(t.purchase_orders, t.shipments, t.chargebacks)


def otif_scorecard(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return worklists.otif_scorecard(t.purchase_orders, t.trade_partners, t.shipments)


def promotion_lift(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return worklists.promotion_lift(t.promotions, t.stores, t.scan_data)


def ghost_promotions(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.ghost_promotions(t.deductions, t.promotions, t.trade_partners)


def partner_orders(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return conform.partner_orders(t.purchase_orders, t.trade_partners)


def deduction_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return conform.deduction_lifecycle(t.deductions, t.disputes, t.trade_partners)


def partner_price_card(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return conform.partner_price_card(t.product_master, t.trade_partners)


def dtc_order_economics(spark: SparkSession, path: str) -> DataFrame:
    return conform.dtc_order_economics(RawTables(spark, path).storefront_events)


def partner_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return marts.partner_reconciliation(t.trade_partners, t.purchase_orders, t.shipments, t.remittances,
                                        t.deductions, t.disputes, t.chargebacks)


def dtc_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    return marts.dtc_reconciliation(RawTables(spark, path).storefront_events)


def channel_contribution(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return marts.channel_contribution(t.purchase_orders, t.trade_partners, t.product_master, t.deductions,
                                      t.disputes, t.chargebacks, t.storefront_events)


def quarterly_sppd(spark: SparkSession, path: str) -> DataFrame:
    return marts.quarterly_sppd(RawTables(spark, path).scan_data)


def sku_scan_totals(spark: SparkSession, path: str) -> DataFrame:
    return marts.sku_scan_totals(RawTables(spark, path).scan_data)


def order_fulfilment_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.order_fulfilment_facts(t.purchase_orders, t.shipments)


def shipment_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.shipment_facts(t.shipments, t.purchase_orders)


def shipment_line_shortfalls(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.shipment_line_shortfalls(t.shipments, t.purchase_orders)


def receipt_discrepancies(spark: SparkSession, path: str) -> DataFrame:
    return facts.receipt_discrepancies(RawTables(spark, path).shipments)


def remittance_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.remittance_facts(t.remittances, t.deductions, t.disputes)


def scan_facts(spark: SparkSession, path: str) -> DataFrame:
    return facts.scan_facts(RawTables(spark, path).scan_data)


def distribution_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.distribution_facts(t.distribution_log, t.stores, dealt(t.scan_data, "sku", "store_id"))


def dtc_order_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.dtc_order_facts(t.storefront_events, t.product_master)


def dtc_payment_fees(spark: SparkSession, path: str) -> DataFrame:
    return facts.dtc_payment_fees(RawTables(spark, path).storefront_events)


def dtc_reversal_facts(spark: SparkSession, path: str) -> DataFrame:
    return facts.dtc_reversal_facts(RawTables(spark, path).storefront_events)


def chargeback_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.chargeback_facts(t.chargebacks, t.trade_partners)


def promotion_facts(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return facts.promotion_facts(t.promotions, t.trade_partners)


def dim_products(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.dim_products(t.product_master, t.distribution_log, t.stores, t.purchase_orders)


def dim_partners(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.dim_partners(t.trade_partners, t.stores, t.purchase_orders)


def dtc_channel_summary(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dtc_channel_summary(RawTables(spark, path).storefront_events)


def category_benchmarks(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.category_benchmarks(t.scan_data, t.product_master)


def shelf_space_cost(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.shelf_space_cost(t.product_master, t.distribution_log)


def cannibalization_delta(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.cannibalization_delta(t.distribution_log, t.product_master, t.scan_data)


def sku_loaded_contribution(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.sku_loaded_contribution(t.purchase_orders, t.trade_partners, t.product_master,
                                              t.chargebacks, t.deductions)


def data_quality_suite(spark: SparkSession, path: str) -> DataFrame:
    return checks.data_quality_suite(RawTables(spark, path).all())


def check_line_totals(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return checks.check_line_totals(t.purchase_orders, t.storefront_events)


def check_net_within_gross(spark: SparkSession, path: str) -> DataFrame:
    return checks.check_net_within_gross(RawTables(spark, path).remittances)


def check_recovery_bounded(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return checks.check_recovery_bounded(t.deductions, t.disputes)


def check_itemized_within_withheld(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return checks.check_itemized_within_withheld(t.remittances, t.deductions)


def check_band_rates(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return checks.check_band_rates(t.purchase_orders, t.shipments, t.deductions, t.chargebacks, t.disputes)


def unsupported_chargebacks(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return checks.unsupported_chargebacks(t.chargebacks, t.shipments, t.purchase_orders, t.trade_partners)


def dispute_evidence_check(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return evidence.dispute_evidence_check(t.disputes, t.deductions, t.shipments, t.trade_partners)


def check_metric_consistency(spark: SparkSession, path: str) -> DataFrame:
    """Wholesale and combined revenue must equal the sum of their channel parts."""
    rel = spark.createDataFrame(checks.default_relations(), checks.RELATION_SCHEMA)
    return checks.check_metric_consistency(revenue_metrics(spark, path), rel)


def revenue_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.revenue_metrics(t.scan_data, t.purchase_orders, t.trade_partners, t.storefront_events,
                                   t.remittances, periods_frame(spark))


def volume_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.volume_metrics(t.scan_data, t.purchase_orders, t.product_master, t.storefront_events,
                                  periods_frame(spark))


def universe_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.universe_metrics(t.scan_data, t.product_master, t.trade_partners, t.stores, t.distribution_log,
                                    periods_frame(spark))


def trade_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.trade_metrics(t.deductions, t.remittances, t.chargebacks, t.disputes, periods_frame(spark))


def distribution_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.distribution_metrics(t.distribution_log, t.scan_data, periods_frame(spark))


def data_windows(spark: SparkSession, path: str) -> DataFrame:
    return metrics.data_windows(spark, {name: table_path(path, name) for name in RAW_TABLES})


def cost_margin_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return metrics.cost_margin_metrics(t.monthly_costs, t.purchase_orders, t.storefront_events, periods_frame(spark))


def working_capital_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return capital.working_capital_metrics(t.production_lots, t.monthly_costs, t.supplier_invoices, t.purchase_orders,
                                           t.trade_partners, t.remittances, periods_frame(spark, RELEASE_PERIODS))


def metric_release(spark: SparkSession, path: str) -> DataFrame:
    """Publish all period metrics as the next release, and return its figures.

    Releases of one set of tables are kept together below the checkpoint folder.
    """
    target = f"{checkpoint_dir(spark)}/metric-releases-{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    number = release.publish_release(spark, release.period_metrics(RawTables(spark, path), periods_frame(spark, RELEASE_PERIODS)), target)
    return release.read_release(spark, target, number)


def scan_revenue_report(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.scan_revenue_report(t.scan_data, t.stores)


def order_revenue_report(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.order_revenue_report(t.purchase_orders, t.trade_partners, t.storefront_events)


def payment_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.payment_report(RawTables(spark, path).remittances)


def deduction_report(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.deduction_report(t.deductions, t.disputes)


def dtc_revenue_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.dtc_revenue_report(RawTables(spark, path).storefront_events)


def quarterly_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.quarterly_revenue(t.purchase_orders, t.storefront_events, t.scan_data, t.stores)


def trailing_weeks_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.trailing_weeks_revenue(t.scan_data, t.stores)


def all_in_trade_cost(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.all_in_trade_cost(t.scan_data, t.stores, t.trade_partners, t.deductions)


def chargeback_breakdown(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.chargeback_breakdown(t.chargebacks, t.trade_partners, t.storefront_events)


def deduction_breakdown(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.deduction_breakdown(t.deductions, t.trade_partners)


def dispute_recovery_by_tier(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.dispute_recovery_by_tier(t.disputes, t.deductions, t.trade_partners)


def remittance_waterfall(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.remittance_waterfall(t.remittances, t.trade_partners, t.deductions)


def fulfilment_summary(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return reports.fulfilment_summary(t.shipments, t.purchase_orders, t.trade_partners)


def revenue_report(spark: SparkSession, path: str) -> DataFrame:
    """The long revenue table: windows and quarters over scans, orders, payments, deductions and the web store."""
    t = RawTables(spark, path)
    return ledger.revenue_report(t.scan_data, t.stores, t.purchase_orders, t.storefront_events, t.remittances, t.deductions, t.disputes)


def export_revenue_report(spark: SparkSession, path: str) -> DataFrame:
    """Write the long revenue report as CSV and nested JSON below the checkpoint folder."""
    return reports.export_revenue_report(revenue_report(spark, path), scratch_path(spark, "revenue-report"))


def monthly_units(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.monthly_units(t.purchase_orders, t.storefront_events)


def margin_ladder(spark: SparkSession, path: str) -> DataFrame:
    """All-time margins from gross to fully loaded, from the channel contribution and the
    freight and overhead allocations."""
    t = RawTables(spark, path)
    return metrics.margin_ladder(channel_contribution(spark, path), freight_allocation(spark, path),
                                 overhead_allocation(spark, path), t.product_master)


def dim_stores(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return dimensions.dim_stores(t.stores, t.trade_partners)


def freight_allocation(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.freight_allocation(t.product_master, t.purchase_orders, t.storefront_events)


def overhead_allocation(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.overhead_allocation(t.purchase_orders, t.storefront_events)


def coverage_drops(spark: SparkSession, path: str) -> DataFrame:
    return costing.coverage_drops(RawTables(spark, path).scan_data)


def top_deauthorized(spark: SparkSession, path: str) -> DataFrame:
    return costing.top_deauthorized(RawTables(spark, path).distribution_log)


def lot_depletion(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.lot_depletion(t.production_lots, costing.weekly_demand(t.scan_data))


def reorder_signals(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.reorder_signals(lots.stock_positions(t.production_lots, costing.weekly_demand(t.scan_data)))


def lot_trace(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.lot_trace(t.shipments, t.production_lots)


def short_dated_inventory(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.short_dated_inventory(lots.lot_balances(t.production_lots).drop("sku"), t.production_lots)


def lot_balance_check(spark: SparkSession, path: str) -> DataFrame:
    return lots.lot_balance_check(RawTables(spark, path).production_lots)


def inventory_valuation(spark: SparkSession, path: str) -> DataFrame:
    """Weekly stock per SKU at the standard and the loaded actual cost of the month."""
    t = RawTables(spark, path)
    snapshots = lots.inventory_snapshots(t.production_lots, costing.weekly_demand(t.scan_data))
    costs = supply.sku_cost_rollup(t.monthly_costs).select("sku", "month", F.col("standard").alias("standard_cost"), F.col("loaded_actual").alias("actual_cost"))
    return costing.inventory_valuation(snapshots, costs)


def costing_build(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the costing tables below the checkpoint folder and return their checks."""
    t = RawTables(spark, path)
    return lots.costing_build(spark, t.product_master, t.monthly_costs, t.production_lots, t.supplier_invoices, scratch_path(spark, "costing"))


def point_in_time_quality(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return costing.point_in_time_quality(t.shipments, t.product_master)


def deduction_exposure(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return rules.deduction_exposure(t.shipments, t.purchase_orders, t.trade_partners)


def chargeback_exposure(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return rules.chargeback_exposure(t.shipments, t.purchase_orders, t.trade_partners)


def expected_remittances(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return rules.expected_remittances(t.purchase_orders, t.deductions, t.chargebacks, t.trade_partners)


def evidence_tiers(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return evidence.evidence_tiers(t.disputes, t.deductions, t.shipments, t.product_master, t.purchase_orders,
                                   t.trade_partners)


def payout_batches(spark: SparkSession, path: str) -> DataFrame:
    return rules.payout_batches(RawTables(spark, path).storefront_events)


def barcode_audit(spark: SparkSession, path: str) -> DataFrame:
    return rules.barcode_audit(RawTables(spark, path).product_master)


def product_completeness(spark: SparkSession, path: str) -> DataFrame:
    return rules.product_completeness(RawTables(spark, path).product_master)


def growth_decomposition(spark: SparkSession, path: str) -> DataFrame:
    return analyses.growth_decomposition(RawTables(spark, path).scan_data)


def seasonality_index(spark: SparkSession, path: str) -> DataFrame:
    return analyses.seasonality_index(RawTables(spark, path).scan_data)


def sku_dispersion(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return analyses.sku_dispersion(t.scan_data, t.product_master)


def scan_arrival_audit(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return analyses.scan_arrival_audit(t.scan_data, t.stores)


def web_customer_sessions(spark: SparkSession, path: str) -> DataFrame:
    return analyses.web_customer_sessions(RawTables(spark, path).storefront_events)


def approx_monthly_customers(spark: SparkSession, path: str) -> DataFrame:
    t = RawTables(spark, path)
    return analyses.approx_monthly_customers(t.storefront_events, t.scan_data)


def approx_velocity_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return analyses.approx_velocity_quantiles(RawTables(spark, path).scan_data)


def demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    return analyses.demand_forecast(RawTables(spark, path).scan_data)


def table_fingerprint(spark: SparkSession, path: str) -> DataFrame:
    return analyses.table_fingerprint(RawTables(spark, path).all())


def retired_term_scan(spark: SparkSession, path: str) -> DataFrame:
    """Search the document table for the default retired terms."""
    documents = spark.read.parquet(f"{path.rstrip('/')}/documents.parquet")
    return analyses.retired_term_scan(documents, max_bytes=2_000_000)


def copy_tables_resumable(spark: SparkSession, path: str) -> DataFrame:
    """Copy every raw table to a fresh target below the checkpoint folder."""
    return copying.copy_tables(spark, RawTables(spark, path).all(), scratch_path(spark, "copy"))


def reconcile_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Copy the raw tables, then reconcile row counts between the source and the copy."""
    target = scratch_path(spark, "copy")
    source = RawTables(spark, path).all()
    copying.copy_tables(spark, source, target)
    copied = {name: spark.read.parquet(f"{target}/{name}") for name in source}
    return copying.reconcile_row_counts(source, copied)


def _arrival_batches(df: DataFrame, ts_col: str) -> list[DataFrame]:
    """Split a feed into arrival batches by the year of its arrival timestamp, as ranges
    that the Parquet reader can compare with a row group's statistics."""
    years = sorted(r[0] for r in df.select(F.year(ts_col)).distinct().collect() if r[0] is not None)
    return [df.filter((F.col(ts_col) >= F.lit(dt.datetime(y, 1, 1)).cast("timestamp_ntz"))
                      & (F.col(ts_col) < F.lit(dt.datetime(y + 1, 1, 1)).cast("timestamp_ntz"))) for y in years]


def merge_scan_restatements(spark: SparkSession, path: str) -> DataFrame:
    """Build the current weekly scan table by merging the feed in arrival batches.  The
    table is partitioned by month of week, and each batch rewrites only the months it
    touches; each batch's staging output also cuts the plan lineage between batches."""
    out = scratch_path(spark, "current-scans")
    for i, batch in enumerate(_arrival_batches(RawTables(spark, path).scan_data, "received_at")):
        maintenance.apply_scan_batch(spark, f"{out}/table", batch, f"{out}/staging-{i}")
    return maintenance.read_current_scans(spark, f"{out}/table")


def merge_dispute_changes(spark: SparkSession, path: str) -> DataFrame:
    """Build the current dispute table by merging the change feed in arrival batches."""
    out = scratch_path(spark, "current-disputes")
    current = None
    for i, batch in enumerate(_arrival_batches(RawTables(spark, path).disputes, "updated_at")):
        current = maintenance.merge_dispute_batch(current, batch)
        current.write.mode("overwrite").parquet(f"{out}/v{i}")
        current = spark.read.parquet(f"{out}/v{i}")
    return current


def dedupe_storefront_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream the webhook feed into a clean event log with delivery counts."""
    work = scratch_path(spark, "event-intake")
    source = f"{path.rstrip('/')}/storefront_events*.parquet"
    feeds.run_event_intake(spark, source, f"{work}/sink", f"{work}/checkpoint")
    return feeds.event_intake_result(spark, f"{work}/sink")


def web_revenue_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the webhook feed into hourly web revenue."""
    work = scratch_path(spark, "web-revenue")
    source = f"{path.rstrip('/')}/storefront_events*.parquet"
    feeds.run_web_revenue(spark, source, f"{work}/sink", f"{work}/checkpoint")
    return feeds.web_revenue_result(spark, f"{work}/sink")


def stream_scan_current_totals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the scan feed into SKU totals over current (restated) rows."""
    work = scratch_path(spark, "scan-totals")
    source = f"{path.rstrip('/')}/scan_data*.parquet"
    feeds.run_scan_totals(spark, source, f"{work}/sink", f"{work}/checkpoint")
    return feeds.scan_totals_result(spark, f"{work}/sink")


def nightly_warehouse_build(spark: SparkSession, path: str) -> DataFrame:
    """Gate on the quality suite, then publish every model below the checkpoint folder."""
    return warehouse.nightly_warehouse_build(spark, RawTables(spark, path).all(), scratch_path(spark, "warehouse"))


def forecast_accuracy(spark: SparkSession, path: str) -> DataFrame:
    """Held-out accuracy of the weekly demand forecast over the last four weeks of scans."""
    return analyses.forecast_backtest(RawTables(spark, path).scan_data)


def _job_names():
    return [n for n, f in globals().items() if callable(f) and not n.startswith("_")
            and getattr(f, "__module__", None) == __name__]


JOBS = _job_names()
