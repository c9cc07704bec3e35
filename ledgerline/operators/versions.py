"""Collapse change feeds and redelivered rows to their current state.

All helpers are plain aggregations keyed on the business key, so Spark runs a partial
(map-side) aggregation before the shuffle: redeliveries and superseded versions are
dropped before they cross the network, and a hot key costs one combined row per task.
Weekly scans are the exception: few are restated, so they are dealt out by key first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN_KEY = ("sku", "store_id", "week_ending")


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys``, for groupings by them in which most rows have a key of their own.

    Combining such rows before the shuffle drops few of them, yet takes a hash table of all
    rows that a task reads.  After this shuffle a task only holds its share of the keys,
    which ``spark.sql.shuffle.partitions`` sets.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str] | None = None, count_versions: str | None = None) -> DataFrame:
    """One row per key holding the values of the row with the greatest ``order_col``.

    Rows that share a key and ``order_col`` must be identical copies (that is what a
    redelivery is), so any of them serves.  ``count_versions`` names an optional output
    column counting the distinct ``order_col`` values seen for the key.
    """
    keys = list(keys)
    if value_cols is None:
        value_cols = [c for c in df.columns if c not in keys and c != order_col]
    aggs = [F.max(order_col).alias(order_col)]
    aggs += [F.max_by(c, order_col).alias(c) for c in value_cols]
    if count_versions:
        aggs.append(F.count_distinct(order_col).cast("int").alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *value_cols, order_col, *([count_versions] if count_versions else []))


def current_scans(scan_data: DataFrame, value_cols: Sequence[str] = ("units_sold", "dollars_sold"), deal: bool = True) -> DataFrame:
    """Current weekly scan rows: per (sku, store_id, week_ending) the latest received row.

    Restatements supersede earlier versions; exact repeats collapse.  Negative units and
    null dollars are kept as sent.  A table without ``received_at`` holds current rows only
    and stays as it is.  ``deal=False`` leaves rows where they lie, for tables in buckets.
    """
    if "received_at" not in scan_data.columns:
        return scan_data.select(*SCAN_KEY, *value_cols)
    needed = scan_data.select(*SCAN_KEY, *value_cols, "received_at")
    return latest_version(dealt(needed, *SCAN_KEY) if deal else needed, SCAN_KEY, "received_at", list(value_cols))


def current_disputes(disputes: DataFrame, value_cols: Sequence[str] | None = None) -> DataFrame:
    """Current dispute state: per dispute_id the version with the greatest updated_at."""
    if value_cols is None:
        value_cols = [c for c in disputes.columns if c not in ("dispute_id", "updated_at")]
    return latest_version(disputes, ["dispute_id"], "updated_at", list(value_cols))


def distinct_events(events: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Web-store events once per event_id.

    Redeliveries are identical copies, so a distinct over the (pruned) columns both
    removes them and lets Spark combine copies map-side before the shuffle.
    """
    cols = list(cols)
    if "event_id" not in cols:
        cols = ["event_id"] + cols
    return events.select(*cols).distinct()
