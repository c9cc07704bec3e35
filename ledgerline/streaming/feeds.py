"""Structured Streaming jobs over the webhook and scan feeds.

Each job reads a folder (or file) of Parquet as a stream, keeps its progress and operator
state in a checkpoint folder, and writes results to a sink folder.  Output written from
``foreachBatch`` goes to a per-batch folder replaced on replay, so a batch re-run after a
failure overwrites its own output and the final result has no duplicates; the scan
totals stream instead merges each batch into one month-partitioned current table, which
is idempotent under replay.  Restarting a job with the same checkpoint resumes where it
stopped.

Deduplication keeps every event id seen (late events are accepted however late), so its
state grows with the number of distinct events; on a cluster run these jobs with the
RocksDB state store provider so that state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources import folders
from ledgerline.sources.maintenance import apply_scan_batch, read_current_scans

D24 = "decimal(24,2)"
EVENT_LOG_COLS = ["event_id", "event_type", "order_id", "occurred_at", "received_at", "amount"]


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    return q


def _per_batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch's rows to ``sink/batch_id=<n>`` (replaced on replay)."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows from the latest batch that emitted each key (update-mode sinks)."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")) \
        .drop("_last", "batch_id")


# --- exactly-once event intake ---------------------------------------------------------------

def run_event_intake(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append each distinct event once to ``sink/log`` and keep delivery counts in
    ``sink/deliveries``.  The log is a file sink (exactly-once through its commit log);
    the counts are an update-mode aggregation written per batch."""
    events = _stream(spark, source, max_files)
    log = events.select(*EVENT_LOG_COLS).dropDuplicates(["event_id"])
    _run(log.writeStream.format("parquet").outputMode("append")
         .option("path", f"{sink}/log").option("checkpointLocation", f"{checkpoint}/log"))
    counts = events.groupBy("event_id").agg(F.count("*").alias("n_deliveries"))
    _run(counts.writeStream.outputMode("update").foreachBatch(_per_batch_writer(f"{sink}/deliveries"))
         .option("checkpointLocation", f"{checkpoint}/deliveries"))


def event_intake_result(spark: SparkSession, sink: str) -> DataFrame:
    """The clean event log with the number of deliveries of each event."""
    log = spark.read.parquet(f"{sink}/log")
    counts = spark.read.parquet(f"{sink}/deliveries").groupBy("event_id").agg(
        F.max("n_deliveries").cast("int").alias("n_deliveries"))
    return log.join(counts, "event_id", "left").select(*EVENT_LOG_COLS, "n_deliveries")


# --- hourly web revenue ----------------------------------------------------------------------

def run_web_revenue(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Hourly web revenue by event time.  Events count once per event_id; a late event
    updates its own hour whenever it arrives (update mode, state per hour)."""
    events = _stream(spark, source, max_files)
    et = F.col("event_type")
    hourly = (events.select("event_id", "event_type", "occurred_at", "amount", "processing_fee", "platform_fee")
              .dropDuplicates(["event_id"])
              .groupBy(F.date_trunc("hour", "occurred_at").alias("hour_start"))
              .agg(F.count_if(et == "order_created").alias("orders"),
                   F.coalesce(F.sum(F.when(et == "payment_captured", F.col("amount"))), F.lit(0)).cast(D24).alias("gross"),
                   F.coalesce(F.sum(F.when(et == "payment_captured", F.coalesce("processing_fee", F.lit(0))
                                           + F.coalesce("platform_fee", F.lit(0)))), F.lit(0)).cast(D24).alias("fees"),
                   F.coalesce(F.sum(F.when(et == "refund_issued", F.col("amount"))), F.lit(0)).cast(D24).alias("refunds"),
                   F.coalesce(F.sum(F.when(et == "chargeback_opened", F.col("amount"))), F.lit(0))
                   .cast(D24).alias("chargebacks")))
    _run(hourly.writeStream.outputMode("update").foreachBatch(_per_batch_writer(f"{sink}/hours"))
         .option("checkpointLocation", f"{checkpoint}/hours"))


def web_revenue_result(spark: SparkSession, sink: str) -> DataFrame:
    h = _latest_per_key(spark.read.parquet(f"{sink}/hours"), ["hour_start"])
    net = (F.col("gross") - F.col("fees") - F.col("refunds") - F.col("chargebacks")).cast(D24)
    return h.select(F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), F.col("orders").cast("bigint"),
                    "gross", "fees", "refunds", "chargebacks", net.alias("net"))


# --- streaming scan totals with restatements ---------------------------------------------------

def run_scan_totals(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the current scan table (latest version per sku, store, week) as each batch
    arrives, so a restatement replaces the earlier version's contribution.

    The table lives below ``sink/table``, partitioned by month of week; each micro-batch
    rewrites only the months it touches (``apply_scan_batch``).  The merge keeps the
    greatest received_at per key and counts versions from the set of versions seen, so it
    is idempotent and order-free: a replayed batch, or one re-run after a crash part-way
    through its writes, leaves the same table as one clean run.
    """
    scans = _stream(spark, source, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_scan_batch(spark, f"{sink}/table", batch, f"{sink}/staging/batch_id={batch_id}")

    _run(scans.writeStream.foreachBatch(apply).option("checkpointLocation", f"{checkpoint}/scans"))


def scan_totals_result(spark: SparkSession, sink: str) -> DataFrame:
    """SKU totals over the current scan table kept by the stream."""
    if not folders.exists(spark, f"{sink}/table/current"):
        return spark.createDataFrame([], f"sku string, units bigint, dollars {D24}")
    cur = read_current_scans(spark, f"{sink}/table")
    return cur.groupBy("sku").agg(F.sum("units_sold").cast("bigint").alias("units"),
                                  F.sum("dollars_sold").cast(D24).alias("dollars"))


# Reference SQL for the final results of the three streams over the whole table.
DEDUPE_STOREFRONT_EVENTS_SQL = """
SELECT event_id, any_value(event_type), any_value(order_id), any_value(occurred_at), any_value(received_at),
       any_value(amount), CAST(count(*) AS INTEGER) FROM storefront_events GROUP BY event_id
"""

WEB_REVENUE_STREAM_SQL = """
WITH e AS (SELECT * FROM storefront_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT date_trunc('hour', occurred_at), count(*) FILTER (WHERE event_type = 'order_created'),
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'payment_captured'), 0) AS DECIMAL(24,2)) g,
       CAST(COALESCE(sum(COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0)) FILTER (WHERE event_type = 'payment_captured'), 0) AS DECIMAL(24,2)) f,
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'refund_issued'), 0) AS DECIMAL(24,2)) r,
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'chargeback_opened'), 0) AS DECIMAL(24,2)) c,
       CAST(COALESCE(sum(amount) FILTER (WHERE event_type = 'payment_captured'), 0)
            - COALESCE(sum(COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0)) FILTER (WHERE event_type = 'payment_captured'), 0)
            - COALESCE(sum(amount) FILTER (WHERE event_type = 'refund_issued'), 0)
            - COALESCE(sum(amount) FILTER (WHERE event_type = 'chargeback_opened'), 0) AS DECIMAL(24,2))
FROM e GROUP BY 1
"""

STREAM_SCAN_CURRENT_TOTALS_SQL = """
WITH c AS (SELECT * FROM scan_data
           QUALIFY row_number() OVER (PARTITION BY sku, store_id, week_ending ORDER BY received_at DESC) = 1)
SELECT sku, sum(units_sold), CAST(sum(dollars_sold) AS DECIMAL(24,2)) FROM c GROUP BY sku
"""
