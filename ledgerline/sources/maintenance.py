"""Table maintenance: upserts of change feeds into current-state tables, and a guarded
delete that refuses to remove too much recent revenue.

Merges are keyed rewrites: only keys present in the incoming batch are recomputed;
untouched rows pass through an anti-join.  They are idempotent (a replayed batch changes
nothing) and independent of batch boundaries and arrival order, because the winner is
always the row with the greatest version timestamp and version counts come from the
set of distinct versions seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.operators.versions import SCAN_KEY, latest_version
from ledgerline.session import materialize
from ledgerline.sources import folders

SCAN_VALUES = ["units_sold", "dollars_sold"]
DISPUTE_KEY = ["dispute_id"]


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: list[str], order_col: str,
                 value_cols: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key the row with the greatest ``order_col``."""
    incoming = batch.select(*keys, *value_cols, order_col)
    if current is None:
        return latest_version(incoming, keys, order_col, value_cols)
    touched_keys = incoming.select(*keys).distinct()
    untouched = current.join(touched_keys, keys, "left_anti")
    candidates = current.join(touched_keys, keys, "left_semi").select(*keys, *value_cols, order_col) \
        .unionByName(incoming)
    merged = latest_version(candidates, keys, order_col, value_cols)
    return untouched.select(*keys, *value_cols, order_col).unionByName(merged)


def upsert_rows(target: DataFrame, changes: DataFrame, keys: list[str], update_cols: list[str] | None = None,
                mode: str = "upsert", action: str | None = None) -> DataFrame:
    """Apply keyed ``changes`` to ``target`` and return the new target.

    ``mode="update"`` rewrites ``update_cols`` (default: every non-key column of
    ``changes``) on target rows whose key appears in ``changes``, including to null;
    ``"insert_missing"`` appends change rows whose key the target lacks, leaving existing
    rows alone; ``"upsert"`` does both.  ``action`` names an added column that tells whether a row
    was updated, inserted or left unchanged.  ``changes`` must hold one row per key.  Keys
    compare with SQL equality, so a null key never matches.  One left join with a match
    flag and one anti-join: Spark broadcasts ``changes`` when its size allows, else both
    sides shuffle on the keys.
    """
    if mode not in ("update", "insert_missing", "upsert"):
        raise ValueError(f"unknown upsert mode {mode!r}")
    keys = list(keys)
    if update_cols is None:
        update_cols = [c for c in changes.columns if c not in keys]
    said = (lambda value: [value.alias(action)]) if action else (lambda value: [])
    out = target.select("*", *said(F.lit("unchanged")))
    if mode in ("update", "upsert"):
        incoming = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols],
                                  F.lit(True).alias("_matched"))
        joined = target.join(incoming, keys, "left")
        out = joined.select(*[F.when(F.col("_matched"), F.col(f"_new_{c}").cast(target.schema[c].dataType))
                              .otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
                              for c in target.columns],
                            *said(F.when(F.col("_matched"), "updated").otherwise("unchanged")))
    if mode in ("insert_missing", "upsert"):
        new_rows = changes.join(target.select(*keys), keys, "left_anti")
        out = out.unionByName(new_rows.select(*[F.col(c) if c in changes.columns
                                                else F.lit(None).cast(target.schema[c].dataType).alias(c)
                                                for c in target.columns], *said(F.lit("inserted"))))
    return out


def upsert_table(target: DataFrame, changes: DataFrame, keys: list[str], path: str, update_cols: list[str] | None = None,
                 mode: str = "upsert") -> DataFrame:
    """Write ``target`` with the changes of ``upsert_rows`` applied to a new folder ``path``.

    Returns the written rows with an ``action``: updated, inserted or unchanged.
    """
    upsert_rows(target, changes, keys, update_cols, mode, action="action").write.parquet(path)
    return target.sparkSession.read.parquet(path)


SCAN_PARTITION = "week_month"
SCAN_TABLE = ("sku string, store_id string, week_ending date, units_sold int, dollars_sold decimal(10,2), "
              "received_at timestamp_ntz, seen array<timestamp_ntz>, week_month date")


def merge_scan_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply one arrival batch of scan rows to the current table.

    ``seen`` lists the distinct received_at of every version ever applied to the key, so
    re-applying a batch changes neither the row nor its number of versions.

    Grouping into lists would sort all rows before the shuffle and again after it, as few
    are restated.  A window sorts them once, after the shuffle, and by month first, which is
    the order that writing by month needs.
    """
    key = list(SCAN_KEY)
    rows = batch.select(*key, *SCAN_VALUES, "received_at", F.lit(None).cast("array<timestamp_ntz>").alias("seen"))
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    latest_first = Window.partitionBy(SCAN_PARTITION, *key).orderBy(F.desc_nulls_last("received_at"))
    versions = latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest = rows.withColumn(SCAN_PARTITION, F.trunc("week_ending", "month")).withColumns({
        "place": F.row_number().over(latest_first), "before": F.collect_set("seen").over(versions),
        "sent": F.collect_set("received_at").over(versions)}).filter("place = 1")
    # A row without an arrival time is no version, so its values don't count.
    return latest.select(
        *key, *[F.when(F.col("received_at").isNotNull(), F.col(c)).alias(c) for c in SCAN_VALUES], "received_at",
        F.sort_array(F.array_union(F.flatten("before"), "sent")).alias("seen"), SCAN_PARTITION)


def apply_scan_batch(spark, table_path: str, batch: DataFrame, staging_path: str) -> None:
    """Merge one arrival batch into the current scan table stored below ``table_path``.

    The table is Parquet partitioned by the month of week_ending.  Only the months the
    batch touches are read (static partition pruning on a short, calendar-bounded list) and
    replaced, so a day's restatements cost the months they restate, not the whole history.

    ``staging_path`` belongs to this batch alone.  The merged months are written there first,
    because the table must keep its months until all of them are merged, and then change
    places with the table's by rename.  A batch that stopped part-way is applied again with
    the same path, before any later batch: if its staging copy is complete, the months still
    in it are moved without reading the table, which may lack the month that was being
    replaced.  A batch that was applied to the end is left alone.
    """
    table, merged = f"{table_path}/current", f"{staging_path}/merged"
    if folders.exists(spark, f"{staging_path}/_APPLIED"):
        return
    if not folders.exists(spark, f"{merged}/_SUCCESS"):
        if not folders.exists(spark, table):
            # Reads nothing of the table, so it needs no staging; months that a stopped
            # first batch left behind are merged like any others.
            _write_months(merge_scan_batch(None, batch), table)
            return
        batch = batch.select(*SCAN_KEY, *SCAN_VALUES, "received_at").persist()
        try:
            months = [r[0] for r in batch.select(F.trunc("week_ending", "month")).distinct().collect()]
            if not months:
                return
            touched = F.col(SCAN_PARTITION).isin([m for m in months if m is not None])
            if None in months:
                touched = touched | F.col(SCAN_PARTITION).isNull()
            current = spark.read.schema(SCAN_TABLE).parquet(table).filter(touched)
            _write_months(merge_scan_batch(current, batch), merged)
        finally:
            batch.unpersist()
    _replace_months(merged, table)
    folders.mark(spark, f"{staging_path}/_APPLIED")


def _write_months(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").partitionBy(SCAN_PARTITION).parquet(path)


def _replace_months(merged: str, table: str) -> None:
    """Move every month below ``merged`` into ``table``; the months they replace are kept beside ``merged``."""
    spark = SparkSession.active()
    months = [name for name in folders.children(spark, merged) if name.startswith(f"{SCAN_PARTITION}=")]
    folders.swap_in(spark, [(f"{merged}/{month}", f"{table}/{month}") for month in months], f"{merged}-replaced")
    spark.catalog.refreshByPath(table)


def read_current_scans(spark, table_path: str) -> DataFrame:
    """The current scan table written by ``apply_scan_batch``."""
    rows = spark.read.schema(SCAN_TABLE).parquet(f"{table_path}/current")
    return rows.select(*SCAN_KEY, *SCAN_VALUES, "received_at", F.size("seen").alias("versions"))


DISPUTE_VALUES = ["deduction_id", "filed_date", "filing_method", "evidence_quality", "outcome", "recovered_amount",
                  "closed_date", "labor_hours"]


def merge_dispute_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Apply one batch of the dispute change feed to the current-state dispute table."""
    out = merge_latest(current, batch, DISPUTE_KEY, "updated_at", DISPUTE_VALUES)
    return out.select("dispute_id", *DISPUTE_VALUES, "updated_at")


def guarded_delete_impact(scans: DataFrame, cutoffs: DataFrame, stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                          limit: float = 0.015) -> DataFrame:
    """Impact of deleting scan rows dated after their store's cutoff, per retailer.

    ``scans`` are current scan rows; ``cutoffs`` is (store_id, cutoff).  revenue and lost
    cover weeks in (as_of - 364 days, as_of]; refused is true on every row when any
    retailer would lose more than ``limit`` of that revenue.
    """
    doomed = F.col("cutoff").isNotNull() & (F.col("week_ending") > F.col("cutoff"))
    recent = F.col("week_ending") > F.date_sub(F.lit(as_of), 364)
    recent = recent & (F.col("week_ending") <= F.lit(as_of))
    d = scans.join(cutoffs.select("store_id", "cutoff"), "store_id", "left") \
        .join(stores.select("store_id", "retailer_id"), "store_id")
    per = d.groupBy("retailer_id").agg(
        F.coalesce(F.sum(F.when(recent, F.coalesce("dollars_sold", F.lit(0)))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(recent & doomed, F.coalesce("dollars_sold", F.lit(0)))), F.lit(0))
        .cast("decimal(20,2)").alias("lost"))
    retailers = stores.select("retailer_id").distinct()
    per = retailers.join(per, "retailer_id", "left").select(
        "retailer_id", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce("lost", F.lit(0)).cast("decimal(20,2)").alias("lost"))
    per = per.withColumn("share", F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(
        F.col("lost").cast("double") / F.col("revenue").cast("double")))
    refused = per.agg(F.bool_or(F.col("share") > F.lit(limit)).alias("refused"))
    return per.crossJoin(F.broadcast(refused)).select(
        "retailer_id", "revenue", "lost", "share", F.coalesce("refused", F.lit(False)).alias("refused"))


def guarded_scan_delete(scans: DataFrame, cutoffs: DataFrame, stores: DataFrame, out_path: str,
                        as_of: dt.date = DEFAULT_AS_OF, limit: float = 0.015) -> DataFrame:
    """Write the kept scan rows to ``out_path`` unless the delete is refused; returns the
    impact table.  Nothing is written when refused.

    ``scans`` may be the end of a long plan, so it is computed once: its rows are judged and
    then filtered from the same stored table.
    """
    scans = materialize(scans, "scans-to-judge")
    impact = materialize(guarded_delete_impact(scans, cutoffs, stores, as_of, limit), "delete-impact")
    refused = impact.filter("refused").limit(1).count() > 0
    if not refused:
        kept = (scans.join(cutoffs.select("store_id", "cutoff"), "store_id", "left")
                .filter(F.col("cutoff").isNull() | (F.col("week_ending") <= F.col("cutoff"))).drop("cutoff"))
        kept.write.mode("overwrite").parquet(out_path)
    return impact


# Reference SQL: the current scan table equals the latest version per key over all
# batches, with the number of distinct versions seen.
MERGE_SCAN_RESTATEMENTS_SQL = """
SELECT sku, store_id, week_ending, arg_max(units_sold, received_at), arg_max_null(dollars_sold, received_at),
       max(received_at), CAST(count(DISTINCT received_at) AS INTEGER)
FROM scan_data GROUP BY 1, 2, 3
"""

MERGE_DISPUTE_CHANGES_SQL = """
SELECT dispute_id, deduction_id, filed_date, filing_method, evidence_quality, outcome, recovered_amount, closed_date,
       labor_hours, updated_at FROM disputes
QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY updated_at DESC) = 1
"""
