"""The scheduled full rebuild: gate on the quality suite, then publish every model.

Staging is lazy (column selection and line flattening happen inside each model's plan),
so the build is: run the build's checks (one small result), and if all pass, write each
dimension, fact and analysis table as Parquet to a folder of this run.  While a table is
written, Spark counts the rows that break its checks, so checking what was built costs no
second pass.  Once all are written and pass, they take their places at ``target/<model>``
together, by rename, so readers never find old and new tables mixed.

The weekly scans and the authorizations are written first, in buckets by SKU and store; the
models that need them read these tables, and none has to shuffle the scans again.  Models are independent plans; each write is one Spark job whose shuffles are sized by AQE, and a
few run at once so that small models fill the cores a large one leaves free.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.versions import current_scans
from ledgerline.plans import conform, dimensions, facts, marts
from ledgerline.plans.checks import DEFAULT_CHECKS, ROW_KINDS, Check, data_quality_suite, row_violation
from ledgerline.sources import buckets, folders

# Every one of these must pass before anything is published.  Checks that only warn belong
# to the suite's report, not to the build.
BUILD_CHECKS = tuple(c for c in DEFAULT_CHECKS if c.severity == "error")

# What must hold for every row of a built table.
MODEL_CHECKS = (
    Check("scan_facts_key", "scan_facts", "rule", ("sku",), "sku IS NOT NULL AND store_id IS NOT NULL AND week_ending IS NOT NULL"),
    Check("dim_products_sku", "dim_products", "not_null", ("sku",)),
    Check("dim_stores_retailer", "dim_stores", "not_null", ("retailer_id",)),
    Check("dim_partners_stores", "dim_partners", "bounds", ("n_stores",), (0, 10_000_000)),
    Check("partner_orders_channel", "partner_orders", "accepted", ("channel",), ("retailer", "distributor")),
    Check("shipment_facts_partner", "shipment_facts", "not_null", ("partner_id",)),
    Check("distribution_facts_weeks", "distribution_facts", "rule", ("scan_weeks",), "(scan_weeks = 0) = (first_week IS NULL)"),
    Check("dtc_reversal_facts_order", "dtc_reversal_facts", "not_null", ("order_id",)),
    Check("sku_scan_totals_stores", "sku_scan_totals", "bounds", ("stores",), (1, 100_000_000)),
)

# Tables written first and in buckets, with the raw feed that later models read them as.
LAYOUT = ("sku", "store_id")
LAID_OUT = {"scan_facts": "scan_data", "authorizations": "distribution_log"}
MIN_BUCKETS, SCANS_PER_BUCKET = 32, 1_000_000

BUILD_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("status", T.StringType()),
])


def warehouse_models(t: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Every published model as a lazy builder over the raw tables."""
    return {
        "dim_products": lambda: dimensions.dim_products(t["product_master"], t["distribution_log"], t["stores"],
                                                        t["purchase_orders"]),
        "dim_stores": lambda: dimensions.dim_stores(t["stores"], t["trade_partners"]),
        "dim_partners": lambda: dimensions.dim_partners(t["trade_partners"], t["stores"], t["purchase_orders"]),
        "dtc_channel_summary": lambda: dimensions.dtc_channel_summary(t["storefront_events"]),
        "category_benchmarks": lambda: dimensions.category_benchmarks(t["scan_data"], t["product_master"]),
        "partner_orders": lambda: conform.partner_orders(t["purchase_orders"], t["trade_partners"]),
        "deduction_lifecycle": lambda: conform.deduction_lifecycle(t["deductions"], t["disputes"], t["trade_partners"]),
        "partner_price_card": lambda: conform.partner_price_card(t["product_master"], t["trade_partners"]),
        "dtc_order_economics": lambda: conform.dtc_order_economics(t["storefront_events"]),
        "order_fulfilment_facts": lambda: facts.order_fulfilment_facts(t["purchase_orders"], t["shipments"]),
        "shipment_facts": lambda: facts.shipment_facts(t["shipments"], t["purchase_orders"]),
        "shipment_line_shortfalls": lambda: facts.shipment_line_shortfalls(t["shipments"], t["purchase_orders"]),
        "receipt_discrepancies": lambda: facts.receipt_discrepancies(t["shipments"]),
        "remittance_facts": lambda: facts.remittance_facts(t["remittances"], t["deductions"], t["disputes"]),
        "scan_facts": lambda: current_scans(t["scan_data"], deal=False),
        "authorizations": lambda: t["distribution_log"],
        "distribution_facts": lambda: facts.distribution_facts(t["distribution_log"], t["stores"], t["scan_data"]),
        "dtc_order_facts": lambda: facts.dtc_order_facts(t["storefront_events"], t["product_master"]),
        "dtc_payment_fees": lambda: facts.dtc_payment_fees(t["storefront_events"]),
        "dtc_reversal_facts": lambda: facts.dtc_reversal_facts(t["storefront_events"]),
        "chargeback_facts": lambda: facts.chargeback_facts(t["chargebacks"], t["trade_partners"]),
        "partner_reconciliation": lambda: marts.partner_reconciliation(
            t["trade_partners"], t["purchase_orders"], t["shipments"], t["remittances"], t["deductions"],
            t["disputes"], t["chargebacks"]),
        "dtc_reconciliation": lambda: marts.dtc_reconciliation(t["storefront_events"]),
        "channel_contribution": lambda: marts.channel_contribution(
            t["purchase_orders"], t["trade_partners"], t["product_master"], t["deductions"], t["disputes"],
            t["chargebacks"], t["storefront_events"]),
        "quarterly_sppd": lambda: marts.quarterly_sppd(t["scan_data"]),
        "sku_scan_totals": lambda: marts.sku_scan_totals(t["scan_data"]),
        "shelf_space_cost": lambda: dimensions.shelf_space_cost(t["product_master"], t["distribution_log"]),
        "cannibalization_delta": lambda: dimensions.cannibalization_delta(
            t["distribution_log"], t["product_master"], t["scan_data"]),
        "sku_loaded_contribution": lambda: dimensions.sku_loaded_contribution(
            t["purchase_orders"], t["trade_partners"], t["product_master"], t["chargebacks"], t["deductions"]),
    }


def write_checked(df: DataFrame, checks: Sequence[Check], write: Callable[[DataFrame], None]) -> tuple[int, dict[str, int]]:
    """Write ``df``; return its rows and, per check, how many of them break it.

    Both are counted while the rows pass by on their way into the files.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *(F.count_if(row_violation(c)).alias(c.name) for c in checks)))
    counts = dict(seen.get)
    return counts.pop("rows"), counts


def nightly_warehouse_build(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                            checks: Sequence[Check] = BUILD_CHECKS, models: Sequence[str] | None = None,
                            parallelism: int = 4, model_checks: Sequence[Check] = MODEL_CHECKS, n_buckets: int | None = None) -> DataFrame:
    """Run ``checks``, write every model, and publish all of them only if every check passes.

    ``checks`` judge the raw tables before anything is written, ``model_checks`` (row checks
    only) the built tables while they are written; failures of either leave the published
    tables as they were.  Models are written by up to ``parallelism`` concurrent Spark jobs
    (submitted from a thread pool), so small models do not leave the cluster idle while a
    large one runs.  If a write fails, its error is raised and the published tables stay as
    they were; the tables a build replaces are kept below ``target/_replaced-<run>``.
    ``n_buckets`` is the number of files of the scan and authorization tables; it follows the
    number of scans if not given, so that a bucket stays small enough for a task's memory.
    Returns one row per check (step ``check``: failures and pass/fail) and per model
    (step ``model``: rows written and ``published``, or ``blocked`` when a check failed),
    in a fixed order.
    """
    suite = data_quality_suite(tables, checks).collect()
    rows = [("check", r["check_name"], r["failures"], "pass" if r["passed"] else "fail") for r in suite]
    names = list(models or warehouse_models(tables))
    if not all(r["passed"] for r in suite):
        rows += [("model", name, None, "blocked") for name in names]
        return spark.createDataFrame(rows, BUILD_SCHEMA)
    for c in model_checks:
        if c.kind not in ROW_KINDS:
            raise ValueError(f"{c.name}: only checks of single rows can run while a table is written")

    run, base = uuid.uuid4().hex[:12], target.rstrip("/")
    staged = {name: f"{base}/_staging-{run}/{name}" for name in names}
    current = dict(tables)
    first = [name for name in names if name in LAID_OUT]
    if first and not n_buckets:
        n_buckets = max(MIN_BUCKETS, tables["scan_data"].count() // SCANS_PER_BUCKET)

    def write(name: str) -> tuple[int, dict[str, int]]:
        source = current
        if name in LAID_OUT:  # one shuffle serves both the grouping and the layout
            source = current | {LAID_OUT[name]: current[LAID_OUT[name]].repartition(n_buckets, *LAYOUT)}

        def save(df: DataFrame) -> None:
            if name in LAID_OUT:
                buckets.write_bucketed(df, staged[name], LAYOUT, n_buckets, dealt=True)
            else:
                df.write.parquet(staged[name])
        return write_checked(warehouse_models(source)[name](), [c for c in model_checks if c.table == name], save)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        built = dict(zip(first, pool.map(write, first)))
        for name in first:
            current[LAID_OUT[name]] = buckets.read_bucketed(spark, staged[name], LAYOUT, n_buckets).drop("received_at")  # its rows are current
        rest = [name for name in names if name not in LAID_OUT]
        built |= zip(rest, pool.map(write, rest))
    failures = {check: n for _, broken in built.values() for check, n in broken.items()}
    rows += [("check", check, n, "fail" if n else "pass") for check, n in failures.items()]
    passed = not any(failures.values())
    if passed:
        folders.swap_in(spark, [(staged[name], f"{base}/{name}") for name in names], f"{base}/_replaced-{run}")
    rows += [("model", name, built[name][0], "published" if passed else "blocked") for name in names]
    return spark.createDataFrame(rows, BUILD_SCHEMA)
