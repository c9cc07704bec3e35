"""Access to the raw feeds of the brand: one Parquet table per feed below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve raw feeds, in dependency order (dimensions first, then facts).
RAW_TABLES = (
    "product_master",
    "trade_partners",
    "stores",
    "distribution_log",
    "scan_data",
    "purchase_orders",
    "shipments",
    "remittances",
    "deductions",
    "disputes",
    "chargebacks",
    "storefront_events",
)

# Planning and supplier tables, which some jobs read beside the feeds.
PLANNING_TABLES = ("promotions", "monthly_costs", "supplier_invoices", "production_lots")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table.  Selections made later are pruned into the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


class RawTables:
    """Lazy accessor: ``RawTables(spark, path).scan_data`` reads that feed on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES + PLANNING_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
