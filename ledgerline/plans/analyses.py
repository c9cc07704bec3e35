"""Analyses over the scan history and the web store, table fingerprints, retired-term
search, and approximate distinct counts and quantiles for very large inputs.
"""

from __future__ import annotations

import fnmatch
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import norm_key
from ledgerline.operators.versions import SCAN_KEY, current_scans, distinct_events
from ledgerline.plans.reference_sql import CURRENT_SCANS_CTE, EVENTS_CTE

D24 = "decimal(24,2)"


# --- scan history ----------------------------------------------------------------------------

def growth_decomposition(scan_data: DataFrame) -> DataFrame:
    """Year-on-year scan revenue change split into new, continuing and lost stores.

    revenue - prior_revenue = new_stores + continuing + lost_stores, where new stores had
    no scans the year before and lost stores have none this year (their prior revenue,
    negated).  Store-year revenue is aggregated first; the year-to-year pairing is a full
    outer join of (store, year) with (store, year + 1).
    """
    sy = (current_scans(scan_data, ["dollars_sold"])
          .groupBy("store_id", F.year("week_ending").alias("year"))
          .agg(F.coalesce(F.sum("dollars_sold"), F.lit(0)).alias("rev")))
    prior = sy.select("store_id", (F.col("year") + 1).alias("year"), F.col("rev").alias("prior"))
    pairs = sy.join(prior, ["store_id", "year"], "full")
    years = sy.select("year").distinct()
    first = sy.agg(F.min("year").alias("first_year"))
    pairs = pairs.join(years, "year", "left_semi").crossJoin(F.broadcast(first)).filter(
        F.col("year") > F.col("first_year"))
    rev, pri = F.col("rev"), F.col("prior")
    g = pairs.groupBy("year").agg(
        F.coalesce(F.sum(rev), F.lit(0)).cast(D24).alias("revenue"),
        F.coalesce(F.sum(pri), F.lit(0)).cast(D24).alias("prior_revenue"),
        F.coalesce(F.sum(F.when(pri.isNull(), rev)), F.lit(0)).cast(D24).alias("new_stores"),
        F.coalesce(F.sum(F.when(rev.isNotNull() & pri.isNotNull(), rev - pri)), F.lit(0)).cast(D24).alias("continuing"),
        F.coalesce(-F.sum(F.when(rev.isNull(), pri)), F.lit(0)).cast(D24).alias("lost_stores"),
        F.count(rev).alias("stores"))
    return g.select("year", "revenue", "prior_revenue", "new_stores", "continuing", "lost_stores", "stores",
                    F.when(F.col("stores") > 0, F.col("revenue").cast("double") / F.col("stores")).alias("revenue_per_store"))


GROWTH_DECOMPOSITION_SQL = f"""
WITH {CURRENT_SCANS_CTE},
sy AS (SELECT store_id, CAST(year(week_ending) AS INTEGER) y, COALESCE(sum(dollars_sold), 0) r FROM current_scans GROUP BY 1, 2),
p AS (SELECT COALESCE(a.y, b.y + 1) y, a.r, b.r pr FROM sy a FULL JOIN sy b ON a.store_id = b.store_id AND a.y = b.y + 1),
f AS (SELECT * FROM p WHERE y IN (SELECT y FROM sy) AND y > (SELECT min(y) FROM sy))
SELECT y, CAST(COALESCE(sum(r), 0) AS DECIMAL(24,2)), CAST(COALESCE(sum(pr), 0) AS DECIMAL(24,2)),
       CAST(COALESCE(sum(r) FILTER (WHERE pr IS NULL), 0) AS DECIMAL(24,2)),
       CAST(COALESCE(sum(r - pr) FILTER (WHERE r IS NOT NULL AND pr IS NOT NULL), 0) AS DECIMAL(24,2)),
       CAST(COALESCE(-sum(pr) FILTER (WHERE r IS NULL), 0) AS DECIMAL(24,2)), count(r),
       CAST(COALESCE(sum(r), 0) AS DOUBLE) / count(r)
FROM f GROUP BY y
"""


def seasonality_index(scan_data: DataFrame) -> DataFrame:
    """Monthly scan revenue indexed to the year's mean month (100 = average month), with
    the year's weekly coefficient of variation and peak-to-trough ratio."""
    s = current_scans(scan_data, ["dollars_sold"]).select(
        "week_ending", F.coalesce("dollars_sold", F.lit(0)).alias("d"))
    weekly = s.groupBy("week_ending").agg(F.sum("d").alias("rev")).withColumn("year", F.year("week_ending"))
    monthly = weekly.groupBy("year", F.month("week_ending").alias("month")).agg(F.sum("rev").alias("revenue"))
    yearly = weekly.groupBy("year").agg(
        (F.stddev_samp(F.col("rev").cast("double")) / F.avg(F.col("rev").cast("double"))).alias("weekly_cv"),
        F.when(F.min("rev") > 0, F.max("rev").cast("double") / F.min("rev").cast("double")).alias("peak_to_trough"))
    mean_month = monthly.groupBy("year").agg(F.avg(F.col("revenue").cast("double")).alias("mean_month"))
    d = monthly.join(mean_month, "year").join(yearly, "year")
    return d.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("revenue").cast(D24).alias("revenue"),
                    F.round(F.lit(100.0) * F.col("revenue").cast("double") / F.col("mean_month"), 2).alias("index"),
                    "weekly_cv", "peak_to_trough")


SEASONALITY_INDEX_SQL = f"""
WITH {CURRENT_SCANS_CTE},
w AS (SELECT week_ending, sum(COALESCE(dollars_sold, 0)) r FROM current_scans GROUP BY 1),
m AS (SELECT year(week_ending) y, month(week_ending) mo, sum(r) r FROM w GROUP BY 1, 2),
mm AS (SELECT y, avg(CAST(r AS DOUBLE)) a FROM m GROUP BY 1),
yy AS (SELECT year(week_ending) y, stddev_samp(CAST(r AS DOUBLE)) / avg(CAST(r AS DOUBLE)) cv,
              CASE WHEN min(r) > 0 THEN CAST(max(r) AS DOUBLE) / CAST(min(r) AS DOUBLE) END pt FROM w GROUP BY 1)
SELECT CAST(m.y AS INTEGER), CAST(mo AS INTEGER), CAST(r AS DECIMAL(24,2)), round(100.0 * CAST(r AS DOUBLE) / a, 2), cv, pt
FROM m JOIN mm USING (y) JOIN yy USING (y)
"""


def sku_dispersion(scan_data: DataFrame, product_master: DataFrame) -> DataFrame:
    """One-row spread of SKU performance: velocity range and deciles, revenue share of the
    top and bottom revenue quartiles, and the revenue-margin correlation across SKUs.

    Work is reduced to one row per SKU before the global steps, so the ranking window
    runs over the catalogue, not the scans.
    """
    per = current_scans(scan_data).groupBy("sku").agg(
        F.coalesce(F.sum("dollars_sold"), F.lit(0)).cast("double").alias("revenue"),
        (F.sum("units_sold") / F.count("*")).cast("double").alias("velocity"))
    margin = product_master.select("sku", F.when(F.col("wholesale_price") != 0, (
        (F.col("wholesale_price") - F.col("cogs_per_unit")) / F.col("wholesale_price")).cast("double")).alias("margin"))
    d = per.join(margin, "sku", "left")
    quart = d.withColumn("q", F.ntile(4).over(Window.orderBy(F.col("revenue").desc(), F.col("sku"))))
    return quart.agg(
        F.min("velocity").alias("min_velocity"), F.max("velocity").alias("max_velocity"),
        F.percentile("velocity", 0.1).alias("p10_velocity"), F.percentile("velocity", 0.9).alias("p90_velocity"),
        (F.sum(F.when(F.col("q") == 1, F.col("revenue"))) / F.sum("revenue")).alias("top_share"),
        (F.sum(F.when(F.col("q") == 4, F.col("revenue"))) / F.sum("revenue")).alias("bottom_share"),
        F.corr("revenue", "margin").alias("corr"))


SKU_DISPERSION_SQL = f"""
WITH {CURRENT_SCANS_CTE},
p AS (SELECT sku, CAST(COALESCE(sum(dollars_sold), 0) AS DOUBLE) r, CAST(sum(units_sold) AS DOUBLE) / count(*) v
      FROM current_scans GROUP BY 1),
d AS (SELECT p.*, CAST((pm.wholesale_price - pm.cogs_per_unit) / pm.wholesale_price AS DOUBLE) m,
             ntile(4) OVER (ORDER BY r DESC, sku) q FROM p LEFT JOIN product_master pm USING (sku))
SELECT min(v), max(v), quantile_cont(v, 0.1), quantile_cont(v, 0.9), sum(r) FILTER (WHERE q = 1) / sum(r),
       sum(r) FILTER (WHERE q = 4) / sum(r), corr(r, m) FROM d
"""


def scan_arrival_audit(scan_data: DataFrame, stores: DataFrame) -> DataFrame:
    """How late and how often weekly scans arrive and are restated, per retailer and week.

    Scans are shuffled once, by SKU, store and week.  In order of arrival, copies of a row
    follow each other, and a restated key is counted at the first row of its second version,
    so no grouping by key is needed.
    """
    values = [c for c in scan_data.columns if c not in (*SCAN_KEY, "received_at")]
    arrival = Window.partitionBy(*SCAN_KEY).orderBy("received_at", *values)
    so_far = arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("received_at").over(arrival)
    raw = scan_data.withColumns({
        "first_copy": F.row_number().over(arrival) == F.rank().over(arrival),
        "second_version": (F.col("received_at") > previous) & (previous == F.min("received_at").over(so_far))})
    d = (raw.filter("first_copy").withColumn("lag", F.datediff(F.to_date("received_at"), "week_ending"))
         .join(stores.select("store_id", "retailer_id"), "store_id", "left"))
    return d.groupBy("retailer_id", "week_ending").agg(
        F.count("*").alias("rows"), F.count_if("second_version").alias("restated_keys"),
        F.count_if(F.col("lag") > 7).alias("late_rows"), F.max("lag").alias("max_lag_days"))


SCAN_ARRIVAL_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM scan_data),
k AS (SELECT sku, store_id, week_ending, count(*) n, count(DISTINCT received_at) v,
             count(*) FILTER (WHERE CAST(received_at AS DATE) - week_ending > 7) l,
             max(CAST(received_at AS DATE) - week_ending) ml FROM r GROUP BY 1, 2, 3)
SELECT s.retailer_id, week_ending, sum(n), count(*) FILTER (WHERE v > 1), sum(l), CAST(max(ml) AS INTEGER)
FROM k LEFT JOIN stores s USING (store_id) GROUP BY 1, 2
"""


# --- web store -------------------------------------------------------------------------------

SESSION_GAP_DAYS = 30


def web_customer_sessions(storefront_events: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Group each customer's web orders into buying sessions split by more than
    ``gap_days`` of inactivity.  Customers are trimmed, lower-cased emails.

    Orders first collapse to one row per customer and time bucket (a day, or the gap
    itself when it is shorter): two orders in one bucket are never more than the gap
    apart, so they always share a session.  The per-customer window then orders at most
    one row per active bucket, so a customer with a huge order count costs no more than
    its number of active days, and the collapse runs as a partial aggregation map-side.
    """
    gap_us = gap_days * 86400 * 1000000
    bucket_us = min(gap_us, 86400 * 1000000)
    orders = (distinct_events(storefront_events.filter(F.col("event_type") == "order_created"),
                              ["occurred_at", "email", "amount"])
              .filter(F.col("email").isNotNull()).withColumn("customer", norm_key("email")))
    us = F.unix_micros(F.col("occurred_at").cast("timestamp"))
    buckets = orders.groupBy("customer", F.floor(us / F.lit(bucket_us)).alias("bucket")).agg(
        F.min("occurred_at").alias("first_order"), F.max("occurred_at").alias("last_order"),
        F.count("*").alias("orders"), F.sum("amount").alias("value"))
    w = Window.partitionBy("customer").orderBy("bucket")
    gap = F.unix_micros(F.col("first_order").cast("timestamp")) - F.unix_micros(
        F.lag("last_order").over(w).cast("timestamp"))
    flagged = buckets.withColumn("new", F.when(gap.isNull() | (gap > F.lit(gap_us)), 1).otherwise(0))
    sess = flagged.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return sess.groupBy("customer", "session").agg(
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.sum("orders").alias("orders"), F.sum("value").cast(D24).alias("value"))


WEB_CUSTOMER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
o AS (SELECT event_id, occurred_at, amount, lower(trim(email)) c FROM events
      WHERE event_type = 'order_created' AND email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(occurred_at) OVER (PARTITION BY c ORDER BY occurred_at, event_id) IS NULL
                       OR occurred_at - lag(occurred_at) OVER (PARTITION BY c ORDER BY occurred_at, event_id) > INTERVAL 30 DAY
                     THEN 1 ELSE 0 END nw FROM o),
s AS (SELECT *, CAST(sum(nw) OVER (PARTITION BY c ORDER BY occurred_at, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) sn FROM g)
SELECT c, sn, min(occurred_at), max(occurred_at), count(*), CAST(sum(amount) AS DECIMAL(24,2)) FROM s GROUP BY 1, 2
"""


# --- approximate counts ----------------------------------------------------------------------

SKETCH_BITS = 14


def _distinct_estimate(keys: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct values per group from one theta sketch each: exact below 2^14, about 1% off above."""
    return keys.groupBy(group).agg(F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_BITS)).alias(value))


def approx_monthly_customers(storefront_events: DataFrame, scan_data: DataFrame) -> DataFrame:
    """Approximate distinct web customers and selling stores per month."""
    cust = (distinct_events(storefront_events.filter(F.col("event_type") == "order_created"),
                            ["occurred_at", "email"])
            .filter(F.col("email").isNotNull())
            .select(F.trunc(F.to_date("occurred_at"), "month").alias("month"), norm_key("email").alias("customers")))
    stores = scan_data.select(F.trunc("week_ending", "month").alias("month"), F.col("store_id").alias("stores"))
    c = _distinct_estimate(cust, "month", "customers")
    s = _distinct_estimate(stores, "month", "stores")
    d = c.join(s, "month", "full")
    return d.select("month", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"))


def approx_velocity_quantiles(scan_data: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of weekly store units per SKU.

    percentile_approx returns actual values of the data with rank error at most
    1 / ``accuracy`` of the row count, from a mergeable sketch per SKU (map-side combined).
    """
    s = current_scans(scan_data, ["units_sold"])
    q = s.groupBy("sku").agg(F.count("*").alias("rows"),
                             F.percentile_approx("units_sold", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return q.select("sku", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


# --- forecasting -----------------------------------------------------------------------------

def demand_forecast(scan_data: DataFrame, horizon: int = 4, level_weeks: int = 8, cutoff=None) -> DataFrame:
    """Forecast weekly units per SKU and store for the ``horizon`` weeks after the last
    week of data (or after ``cutoff``).

    forecast = level x season: level is the pair's units over the trailing ``level_weeks``
    weeks (missing weeks count as 0) divided by the seasons of those weeks; season is the SKU's week-of-year
    index (that week's mean units over all weeks' mean, from all history before the
    cutoff, 1 when unseen).  Everything is keyed aggregation; nothing is collected.
    """
    s = current_scans(scan_data, ["units_sold"])
    if cutoff is not None:
        s = s.filter(F.col("week_ending") <= F.lit(cutoff))
    last = s.agg(F.max("week_ending").alias("last_week"))
    recent = (s.crossJoin(F.broadcast(last))
              .filter(F.col("week_ending") > F.date_sub("last_week", 7 * level_weeks)))
    sku_week = s.groupBy("sku", "week_ending").agg(F.sum("units_sold").alias("u"))
    overall = sku_week.groupBy("sku").agg(F.avg("u").alias("mean_u"))
    season = (sku_week.groupBy("sku", F.weekofyear("week_ending").alias("woy")).agg(F.avg("u").alias("woy_u"))
              .join(overall, "sku")
              .select("sku", "woy", F.when(F.col("mean_u") > 0, F.col("woy_u") / F.col("mean_u")).alias("season")))
    weeks = F.explode(F.transform(F.sequence(F.lit(0), F.lit(level_weeks - 1)), lambda k: F.weekofyear(F.date_sub("last_week", k * 7)))).alias("woy")
    seasons = (overall.crossJoin(F.broadcast(last)).select("sku", weeks).join(season, ["sku", "woy"], "left")
               .groupBy("sku").agg(F.sum(F.coalesce("season", F.lit(1.0))).alias("seasons")))
    level = (recent.groupBy("sku", "store_id").agg(F.sum("units_sold").alias("units")).join(seasons, "sku")
             .select("sku", "store_id", F.when(F.col("seasons") > 0, F.col("units") / F.col("seasons")).otherwise(0.0).alias("level")))
    steps = s.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("step"))
    future = (level.crossJoin(F.broadcast(last)).crossJoin(F.broadcast(steps))
              .withColumn("week_ending", F.date_add("last_week", F.col("step") * 7))
              .withColumn("woy", F.weekofyear("week_ending")))
    d = future.join(season, ["sku", "woy"], "left")
    return d.select("sku", "store_id", "week_ending", "step",
                    (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast_units"))


def forecast_backtest(scan_data: DataFrame, holdout_weeks: int = 4, level_weeks: int = 8) -> DataFrame:
    """Held-out accuracy: forecast the last ``holdout_weeks`` weeks from the weeks before and
    compare with the actual current scans (a missing row counts as 0 units).

    Store-level demand is intermittent, so accuracy is given as root mean squared error
    beside that of an all-zero forecast, and as weighted absolute percentage error of the
    SKU-week totals.
    """
    import datetime as dt
    s = current_scans(scan_data, ["units_sold"])
    last = s.agg(F.max("week_ending").alias("last_week")).first()["last_week"]
    cutoff = last - dt.timedelta(days=7 * holdout_weeks)
    fc = demand_forecast(scan_data, horizon=holdout_weeks, level_weeks=level_weeks, cutoff=cutoff)
    actual = s.filter(F.col("week_ending") > F.lit(cutoff)).select("sku", "store_id", "week_ending", "units_sold")
    d = fc.join(actual, ["sku", "store_id", "week_ending"], "full").fillna(0, ["units_sold", "forecast_units"])
    err = F.col("forecast_units") - F.col("units_sold")
    cells = d.agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                  F.sqrt(F.avg(F.col("units_sold") * F.col("units_sold"))).alias("zero_rmse"),
                  F.count("*").alias("cells"))
    sku = d.groupBy("sku", "week_ending").agg(F.sum("forecast_units").alias("f"), F.sum("units_sold").alias("a"))
    wape = sku.agg((F.sum(F.abs(F.col("f") - F.col("a"))) / F.sum(F.abs("a"))).alias("sku_week_wape"))
    return cells.crossJoin(wape)


# --- fingerprints ----------------------------------------------------------------------------

def _encode(df: DataFrame) -> F.Column:
    """Unambiguous text of a row: each value length-prefixed, nulls marked, nested values
    as JSON, so that null, empty text and trailing spaces all encode differently."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        text = F.to_json(c) if f.dataType.typeName() in ("array", "struct", "map") else c.cast("string")
        parts.append(F.when(c.isNull(), F.lit("N")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *parts)


def table_fingerprint(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and an order-independent content hash per table.

    The fingerprint is the exact decimal sum of two 64-bit hashes of each row's encoding:
    it ignores row order and file layout, equal multisets give equal values, and a repeated
    or changed row changes it.  One aggregation per table, combined map-side.
    """
    parts = []
    for name, df in tables.items():
        enc = _encode(df)
        parts.append(df.select(enc.alias("e")).agg(
            F.count("*").alias("rows"),
            F.sum(F.xxhash64(F.lit("a"), "e").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.xxhash64(F.lit("b"), "e").cast("decimal(38,0)")).alias("h2"))
            .select(F.lit(name).alias("table_name"), "rows",
                    F.concat_ws("-", F.coalesce(F.col("h1").cast("string"), F.lit("0")),
                                F.coalesce(F.col("h2").cast("string"), F.lit("0"))).alias("fingerprint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- retired terms ---------------------------------------------------------------------------

# Default search: retired wording to keep out of published documents.  Each entry is
# (term, glob of document paths where the term is allowed).  No path is excluded by
# default; callers pass globs for folders that should never be searched.
DEFAULT_TERMS = (("all rights reserved", None), ("confidential", "src1*/*"), ("password", None), ("copyright", None))
DEFAULT_EXCLUSIONS = ()
EXCERPT_CHARS = 100


def _glob_regex(glob: str) -> str:
    """Pattern that only the whole path matches."""
    return r"\A" + fnmatch.translate(glob).replace(r"\Z", r"\z")


def fold_text(text: str) -> str:
    """Text in which letters that differ in case alone are equal, including ß and ss, ſ and s."""
    return text.upper().replace("Σ", "σ").lower()


def _term_lines(lines: Sequence[str], automaton: Automaton, everywhere: Sequence[int]) -> set[tuple[int, int]]:
    """Each line that holds a term, with the term's number; those of ``everywhere`` are in all lines."""
    lines = [fold_text(line) for line in lines]
    ends = list(accumulate(len(line) + 1 for line in lines))
    found = {(n, number) for number in everywhere for n in range(len(lines))}
    if len(automaton):
        found |= {(bisect_right(ends, last), number) for last, same in automaton.iter("\n".join(lines)) for number in same}
    return found


def retired_term_scan(documents: DataFrame, terms: Sequence[tuple] = DEFAULT_TERMS,
                      exclusions: Sequence[str] = DEFAULT_EXCLUSIONS, max_bytes: int | None = None) -> DataFrame:
    """Find retired terms in documents: case-folded literal search per line.

    Documents whose path (source/doc_id) matches an exclusion glob, or whose text exceeds
    ``max_bytes`` in UTF-8 (if given), are skipped.  A hit is (doc_id, line_number, term) with the
    line's first 100 characters after trimming.  The terms form one automaton (Aho-Corasick),
    which reads each text once however many there are.
    """
    if not terms:
        raise ValueError("the retired term list is empty")
    path = F.concat_ws("/", F.col("source"), F.col("doc_id"))
    keep = F.lit(True) if max_bytes is None else F.octet_length(F.col("text")) <= max_bytes
    for g in exclusions:
        keep = keep & ~path.rlike(_glob_regex(g))
    docs = documents.filter(keep & F.col("text").isNotNull()).select("doc_id", path.alias("path"), "text")
    allowed = [glob and re.compile(fnmatch.translate(glob)) for _, glob in terms]
    numbers: dict[str, list[int]] = {}  # of the terms that fold alike
    for number, (term, _) in enumerate(terms):
        numbers.setdefault(fold_text(term), []).append(number)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for folded, same in numbers.items():
            if "\n" not in folded:  # no line holds one
                automaton.add_word(folded, same)
        automaton.make_automaton()
        for batch in batches:
            found = []
            for row, (doc_path, text) in enumerate(zip(batch.column("path").to_pylist(), batch.column("text").to_pylist())):
                lines = text.split("\n")
                for line, number in _term_lines(lines, automaton, numbers.get("", ())):
                    if not (allowed[number] and allowed[number].match(doc_path)):
                        found.append((row, line + 1, terms[number][0], lines[line].strip(" ")[:EXCERPT_CHARS]))
            if found:
                rows, line_numbers, names, excerpts = map(pa.array, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(rows), line_numbers.cast(pa.int32()), names, excerpts], ["doc_id", "line_number", "term", "excerpt"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("line_number", T.IntegerType()), T.StructField("term", T.StringType()), T.StructField("excerpt", T.StringType())])
    return docs.mapInArrow(search, schema)
