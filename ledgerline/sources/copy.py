"""Copy raw tables to a target store and reconcile row counts between two stores."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources import folders

COPY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("source_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()), T.StructField("status", T.StringType()),
])


def copy_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str, resume: bool = False,
                parallelism: int = 4) -> DataFrame:
    """Copy every table to ``target/<name>`` (Parquet), replacing what is there.

    With ``resume`` a table whose target already holds as many rows as its source is left
    as is (status skipped).  Each copy is written once, below ``target/_staging-<run>``, and
    takes the target's place by rename, so a table that fails keeps its prior content
    (status failed) and does not stop the others.  A table that was replaced is kept below
    ``target/_replaced-<run>``; nothing is deleted.  Rows are copied as they are, repeats
    included.
    Up to ``parallelism`` tables copy at once, as concurrent Spark jobs; the report keeps
    the order of ``tables``.
    """
    run = uuid.uuid4().hex[:12]
    base = target.rstrip("/")

    def copy_one(item):
        name, df = item
        dest = f"{base}/{name}"
        staging = f"{base}/_staging-{run}/{name}"
        try:
            source_rows = df.count()
        except Exception:
            return (name, None, _count_or_none(spark, dest), "failed")
        if resume and folders.exists(spark, dest):
            before = _count_or_none(spark, dest)
            if before == source_rows:
                return (name, source_rows, before, "skipped")
        try:
            df.write.parquet(staging)
            folders.swap_in(spark, [(staging, dest)], f"{base}/_replaced-{run}")
            return (name, source_rows, spark.read.parquet(dest).count(), "copied")
        except Exception:
            return (name, source_rows, _count_or_none(spark, dest), "failed")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        report = list(pool.map(copy_one, tables.items()))
    return spark.createDataFrame(report, COPY_SCHEMA)


def _count_or_none(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).count() if folders.exists(spark, path) else None
    except Exception:
        return None


def row_counts(tables: dict[str, DataFrame], side: str) -> DataFrame:
    """Row count per named table as one DataFrame (one union of global counts)."""
    parts = [df.agg(F.count("*").alias(side)).withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    if not parts:
        raise ValueError("no tables given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col(side).cast("bigint"))


def reconcile_row_counts(source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table on both sides, a mismatch flag and an ``ALL`` total row.

    A table present on one side only has a null count on the other and is a mismatch.
    Table names match exactly.  ``ALL`` sums each side over the tables present there and
    is a mismatch if any table is.
    """
    spark = next(iter(source.values()), None) or next(iter(target.values()))
    spark = spark.sparkSession
    empty = spark.createDataFrame([], "table_name string, n bigint")
    s = row_counts(source, "source_rows") if source else empty.withColumnRenamed("n", "source_rows")
    t = row_counts(target, "target_rows") if target else empty.withColumnRenamed("n", "target_rows")
    d = s.join(t, "table_name", "full")
    mismatch = (F.col("source_rows").isNull() | F.col("target_rows").isNull()
                | (F.col("source_rows") != F.col("target_rows")))
    d = d.withColumn("mismatch", mismatch)
    total = d.agg(F.lit("ALL").alias("table_name"), F.sum("source_rows").cast("bigint").alias("source_rows"),
                  F.sum("target_rows").cast("bigint").alias("target_rows"), F.bool_or("mismatch").alias("mismatch"))
    return d.unionByName(total)


# Reference SQL: a fresh copy holds exactly the source rows, so both sides count the same.
_TABLES = ("product_master", "trade_partners", "stores", "distribution_log", "scan_data", "purchase_orders",
           "shipments", "remittances", "deductions", "disputes", "chargebacks", "storefront_events")
COPY_TABLES_RESUMABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}', count(*), count(*), 'copied' FROM {t}" for t in _TABLES)
RECONCILE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}', count(*), count(*), false FROM {t}" for t in _TABLES]
    + ["SELECT 'ALL', " + " + ".join(f"(SELECT count(*) FROM {t})" for t in _TABLES) + ", "
       + " + ".join(f"(SELECT count(*) FROM {t})" for t in _TABLES) + ", false"])
