"""Revenue, payment, deduction and trade reports.

Reporting windows (full history, trailing 3/6/12 months, calendar year, April-March fiscal
year) are a six-row broadcast table.  Facts are reduced to (day, partner) first, so the
window join and the grouping-set totals work on bounded daily rows.  Total rows ('ALL',
'B2B', channel subtotals) come from grouping sets, not from Python loops.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, windows_frame, windows_sql_values
from ledgerline.functions.numeric import ratio
from ledgerline.functions.text import is_present, norm_key
from ledgerline.operators.ranges import by_period
from ledgerline.operators.versions import current_disputes, current_scans, distinct_events
from ledgerline.plans.conform import dispute_totals_by_deduction, partner_channels
from ledgerline.plans.reference_sql import (CURRENT_DISPUTES_CTE, CURRENT_SCANS_CTE, EVENTS_CTE, ORDER_LINES_CTE,
                                            SHIPMENT_LINES_CTE)
from ledgerline.session import materialize
from ledgerline.sources.staging import order_lines, shipment_lines

D24 = "decimal(24,2)"
WINDOW_COLS = ("time_window", "window_start", "window_end")


def _in_windows(daily: DataFrame, day_col: str, windows: DataFrame) -> DataFrame:
    return by_period(daily, day_col, windows, WINDOW_COLS)


def _rollup(df: DataFrame, keys: Sequence[str], aggs: Sequence[F.Column]) -> DataFrame:
    """Rows per key combination, per leading-key subtotal and a grand total; rolled-up
    keys read 'ALL' while genuine null keys stay null."""
    flags = [F.grouping(k).alias(f"_g_{k}") for k in keys]
    r = df.rollup(*keys).agg(*aggs, *flags)
    labelled = [F.when(F.col(f"_g_{k}") == 1, F.lit("ALL")).otherwise(F.col(k)).alias(k) for k in keys]
    others = [c for c in r.columns if c not in keys and not c.startswith("_g_")]
    return r.select(*labelled, *others, F.expr(" + ".join(f"_g_{k}" for k in keys)).alias("_rolled"))


def _all_rows(windows: DataFrame, totals: DataFrame, zero_cols: Sequence[str]) -> DataFrame:
    """Left-join per-window totals onto every window so an empty window still reports zeros."""
    d = windows.select("time_window").join(totals, "time_window", "left")
    for c in zero_cols:
        d = d.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(totals.schema[c].dataType)))
    return d


# --- scans ---------------------------------------------------------------------------------

def scan_revenue_report(scan_data: DataFrame, stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scan dollars, units, rows and week span per reporting window and retailer, plus 'ALL'."""
    spark = scan_data.sparkSession
    windows = windows_frame(spark, as_of)
    daily = (current_scans(scan_data).join(stores.select("store_id", "retailer_id"), "store_id", "left")
             .groupBy("week_ending", "retailer_id").agg(
                 F.sum("dollars_sold").alias("dollars"), F.sum("units_sold").alias("units"), F.count("*").alias("rows")))
    w = _in_windows(daily, "week_ending", windows)
    aggs = [F.sum("dollars").cast(D24).alias("dollars"), F.sum("units").cast("bigint").alias("units"),
            F.sum("rows").cast("bigint").alias("rows"), F.min("week_ending").alias("first_week"),
            F.max("week_ending").alias("last_week")]
    per = w.groupBy("time_window", "retailer_id").agg(*aggs)
    tot = _all_rows(windows, w.groupBy("time_window").agg(*aggs), ["dollars", "units", "rows"]) \
        .withColumn("retailer_id", F.lit("ALL"))
    cols = ["time_window", "retailer_id", "dollars", "units", "rows", "first_week", "last_week"]
    return per.select(cols).unionByName(tot.select(cols))


SCAN_REVENUE_REPORT_SQL = f"""
WITH {CURRENT_SCANS_CTE},
w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
s AS (SELECT c.*, st.retailer_id FROM current_scans c LEFT JOIN stores st USING (store_id)),
j AS (SELECT w.time_window, s.* FROM s JOIN w ON s.week_ending BETWEEN w.window_start AND w.window_end)
SELECT time_window, retailer_id, CAST(sum(dollars_sold) AS DECIMAL(24,2)), sum(units_sold), count(*), min(week_ending),
       max(week_ending) FROM j GROUP BY 1, 2
UNION ALL
SELECT w.time_window, 'ALL', CAST(COALESCE(sum(j.dollars_sold), 0) AS DECIMAL(24,2)), COALESCE(sum(j.units_sold), 0),
       count(j.sku), min(j.week_ending), max(j.week_ending)
FROM w LEFT JOIN j USING (time_window) GROUP BY w.time_window
"""


def trailing_week_set(scan_data: DataFrame, n: int = 52) -> DataFrame:
    """The ``n`` latest distinct week_ending values present in the data (at most ``n`` rows)."""
    return scan_data.select("week_ending").distinct().orderBy(F.col("week_ending").desc()).limit(n)


def trailing_weeks_revenue(scan_data: DataFrame, stores: DataFrame, n: int = 52) -> DataFrame:
    """Scan revenue per retailer over the latest ``n`` distinct weeks with data, plus 'ALL'.

    The week set is a top-n (bounded by ``n``), so it is broadcast into a semi-join.
    """
    weeks = trailing_week_set(scan_data, n)
    s = (current_scans(scan_data).join(F.broadcast(weeks), "week_ending", "left_semi")
         .join(stores.select("store_id", "retailer_id"), "store_id", "left"))
    aggs = [F.sum("dollars_sold").cast(D24).alias("dollars"), F.sum("units_sold").cast("bigint").alias("units"),
            F.count_distinct("week_ending").alias("weeks")]
    per = s.groupBy("retailer_id").agg(*aggs)
    tot = s.agg(*aggs).withColumn("retailer_id", F.lit("ALL"))
    cols = ["retailer_id", "dollars", "units", "weeks"]
    return per.select(cols).unionByName(tot.select(cols))


TRAILING_WEEKS_REVENUE_SQL = f"""
WITH {CURRENT_SCANS_CTE},
wk AS (SELECT DISTINCT week_ending FROM scan_data ORDER BY week_ending DESC LIMIT 52),
s AS (SELECT c.*, st.retailer_id FROM current_scans c JOIN wk USING (week_ending) LEFT JOIN stores st USING (store_id))
SELECT retailer_id, CAST(sum(dollars_sold) AS DECIMAL(24,2)), sum(units_sold), count(DISTINCT week_ending) FROM s GROUP BY 1
UNION ALL SELECT 'ALL', CAST(sum(dollars_sold) AS DECIMAL(24,2)), sum(units_sold), count(DISTINCT week_ending) FROM s
"""


def all_in_trade_cost(scan_data: DataFrame, stores: DataFrame, trade_partners: DataFrame, deductions: DataFrame,
                      n: int = 52, years: float = 3) -> DataFrame:
    """Structural trade spend (trailing revenue x each retailer's trade rate) plus yearly
    deduction waste (non-billback deductions / ``years``), with shares of trailing revenue.

    A retailer with revenue but no trade rate fails the job: one row with failed = true
    and no figures.
    """
    rev = trailing_weeks_revenue(scan_data, stores, n)
    per = (rev.filter((F.col("retailer_id") != "ALL") & F.col("retailer_id").isNotNull())
           .join(trade_partners.select(F.col("partner_id").alias("retailer_id"), "trade_spend_pct"), "retailer_id", "left"))
    structural = per.agg(
        F.sum(F.col("dollars").cast("double") * F.col("trade_spend_pct").cast("double")).alias("structural"),
        F.count_if(F.col("dollars").isNotNull() & (F.col("dollars") != 0) & F.col("trade_spend_pct").isNull())
        .alias("unrated"))
    total_rev = rev.filter(F.col("retailer_id") == "ALL").select(F.col("dollars").alias("revenue"))
    waste = deductions.filter(F.col("deduction_type") != "promo_billback").agg(
        (F.coalesce(F.sum("amount"), F.lit(0)).cast("double") / F.lit(float(years))).alias("waste"))
    d = total_rev.crossJoin(structural).crossJoin(waste)
    failed = F.col("unrated") > 0
    total = F.coalesce("structural", F.lit(0.0)) + F.col("waste")

    def share(x):
        return F.when(F.col("revenue") > 0, F.round(x / F.col("revenue").cast("double"), 4))

    out = d.select(
        F.col("revenue").cast(D24).alias("revenue"), F.coalesce("structural", F.lit(0.0)).alias("structural"),
        F.col("waste"), total.alias("total"), share(F.coalesce("structural", F.lit(0.0))).alias("structural_share"),
        share(F.col("waste")).alias("waste_share"), share(total).alias("total_share"), failed.alias("failed"))
    nulls = [F.when(~F.col("failed"), F.col(c)).alias(c) for c in out.columns if c != "failed"]
    return out.select(*nulls, "failed")


# --- orders --------------------------------------------------------------------------------

def _web_orders(storefront_events: DataFrame) -> DataFrame:
    """Web orders once per event: day, order_id, amount, quantity q and number of lines n.

    Line lists are summed up before repeated events are dropped, so none is shuffled.
    """
    quantity = F.aggregate("lines", F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x["quantity"].cast("bigint"), F.lit(0).cast("bigint")))
    created = storefront_events.filter(F.col("event_type") == "order_created").select(
        "event_id", "order_id", F.to_date("occurred_at").alias("day"), "amount", quantity.alias("q"), F.size("lines").alias("n"))
    return distinct_events(created, created.columns)


def order_revenue_report(purchase_orders: DataFrame, trade_partners: DataFrame, storefront_events: DataFrame,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Invoiced revenue, units, orders and lines per window and partner, with 'DTC', 'B2B'
    (all wholesale partners) and 'ALL' rows in every window."""
    spark = purchase_orders.sparkSession
    windows = windows_frame(spark, as_of)
    ws = (purchase_orders.groupBy("po_date", "partner_id").agg(
        F.sum("total_value").alias("revenue"), F.sum("total_units").alias("units"), F.count("*").alias("orders"),
        F.sum(F.size("lines")).alias("lines")).withColumnRenamed("po_date", "day"))
    web = _web_orders(storefront_events)
    wsw = _in_windows(ws, "day", windows)
    aggs = [F.sum("revenue").cast(D24).alias("revenue"), F.sum("units").cast("bigint").alias("units"),
            F.sum("orders").cast("bigint").alias("orders"), F.sum("lines").cast("bigint").alias("lines")]
    per = wsw.groupBy("time_window", "partner_id").agg(*aggs)
    b2b = _all_rows(windows, wsw.groupBy("time_window").agg(*aggs), ["revenue", "units", "orders", "lines"])
    webw = _in_windows(web, "day", windows)
    dtc = _all_rows(windows, webw.groupBy("time_window").agg(
        F.sum("amount").cast(D24).alias("revenue"), F.sum("q").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"), F.sum("n").cast("bigint").alias("lines")),
        ["revenue", "units", "orders", "lines"])
    both = b2b.alias("b").join(dtc.alias("d"), "time_window").select(
        "time_window", *[(F.col(f"b.{c}") + F.col(f"d.{c}")).alias(c) for c in ("revenue", "units", "orders", "lines")])
    cols = ["time_window", "partner_id", "revenue", "units", "orders", "lines"]
    return (per.select(cols)
            .unionByName(dtc.withColumn("partner_id", F.lit("DTC")).select(cols))
            .unionByName(b2b.withColumn("partner_id", F.lit("B2B")).select(cols))
            .unionByName(both.withColumn("partner_id", F.lit("ALL")).withColumn("revenue", F.col("revenue").cast(D24))
                         .select(cols)))


ORDER_REVENUE_REPORT_SQL = f"""
WITH {EVENTS_CTE},
w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
o AS (SELECT w.time_window, po.* FROM purchase_orders po JOIN w ON po.po_date BETWEEN w.window_start AND w.window_end),
e AS (SELECT w.time_window, ev.* FROM events ev JOIN w ON CAST(ev.occurred_at AS DATE) BETWEEN w.window_start AND w.window_end
      WHERE ev.event_type = 'order_created'),
b AS (SELECT w.time_window, CAST(COALESCE(sum(o.total_value), 0) AS DECIMAL(24,2)) r, COALESCE(sum(o.total_units), 0) u,
             count(o.order_id) n, COALESCE(sum(len(o.lines)), 0) l FROM w LEFT JOIN o USING (time_window) GROUP BY 1),
d AS (SELECT w.time_window, CAST(COALESCE(sum(e.amount), 0) AS DECIMAL(24,2)) r,
             COALESCE(sum(list_sum([COALESCE(x.quantity, 0) FOR x IN e.lines])), 0) u, count(DISTINCT e.order_id) n,
             COALESCE(sum(len(e.lines)), 0) l FROM w LEFT JOIN e USING (time_window) GROUP BY 1)
SELECT time_window, partner_id, CAST(sum(total_value) AS DECIMAL(24,2)), sum(total_units), count(*), sum(len(lines))
FROM o GROUP BY 1, 2
UNION ALL SELECT time_window, 'B2B', r, u, n, l FROM b
UNION ALL SELECT time_window, 'DTC', r, u, n, l FROM d
UNION ALL SELECT b.time_window, 'ALL', b.r + d.r, b.u + d.u, b.n + d.n, b.l + d.l FROM b JOIN d USING (time_window)
"""


def quarterly_revenue(purchase_orders: DataFrame, storefront_events: DataFrame, scan_data: DataFrame,
                      stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Order revenue per calendar quarter and partner up to ``as_of`` (web store as 'DTC'),
    with scan dollars per quarter and retailer beside it."""
    cutoff = F.lit(as_of)
    orders = (purchase_orders.filter(F.col("po_date") <= cutoff)
              .groupBy(F.trunc("po_date", "quarter").alias("quarter_start"), "partner_id")
              .agg(F.sum("total_value").cast(D24).alias("revenue"), F.sum("total_units").cast("bigint").alias("units"),
                   F.count("*").alias("orders"))
              .withColumn("source", F.lit("orders")))
    web = (_web_orders(storefront_events).filter(F.col("day") <= cutoff)
           .groupBy(F.trunc("day", "quarter").alias("quarter_start"))
           .agg(F.sum("amount").cast(D24).alias("revenue"), F.sum("q").cast("bigint").alias("units"), F.count("*").alias("orders"))
           .withColumn("partner_id", F.lit("DTC")).withColumn("source", F.lit("orders")))
    scans = (current_scans(scan_data).filter(F.col("week_ending") <= cutoff)
             .join(stores.select("store_id", "retailer_id"), "store_id", "left")
             .groupBy(F.trunc("week_ending", "quarter").alias("quarter_start"), F.col("retailer_id").alias("partner_id"))
             .agg(F.sum("dollars_sold").cast(D24).alias("revenue"), F.sum("units_sold").cast("bigint").alias("units"))
             .withColumn("orders", F.lit(None).cast("bigint")).withColumn("source", F.lit("scans")))
    cols = ["quarter_start", "source", "partner_id", "revenue", "units", "orders"]
    return orders.select(cols).unionByName(web.select(cols)).unionByName(scans.select(cols))


QUARTERLY_REVENUE_SQL = f"""
WITH {EVENTS_CTE}, {CURRENT_SCANS_CTE}
SELECT CAST(date_trunc('quarter', po_date) AS DATE), 'orders', partner_id, CAST(sum(total_value) AS DECIMAL(24,2)),
       sum(total_units), count(*) FROM purchase_orders WHERE po_date <= DATE '{DEFAULT_AS_OF}' GROUP BY 1, 3
UNION ALL
SELECT CAST(date_trunc('quarter', CAST(occurred_at AS DATE)) AS DATE), 'orders', 'DTC', CAST(sum(amount) AS DECIMAL(24,2)),
       sum(list_sum([COALESCE(x.quantity, 0) FOR x IN lines])), count(*)
FROM events WHERE event_type = 'order_created' AND CAST(occurred_at AS DATE) <= DATE '{DEFAULT_AS_OF}' GROUP BY 1
UNION ALL
SELECT CAST(date_trunc('quarter', week_ending) AS DATE), 'scans', s.retailer_id, CAST(sum(dollars_sold) AS DECIMAL(24,2)),
       sum(units_sold), NULL FROM current_scans c LEFT JOIN stores s USING (store_id)
WHERE week_ending <= DATE '{DEFAULT_AS_OF}' GROUP BY 1, 3
"""


# --- payments and deductions ---------------------------------------------------------------

def payment_report(remittances: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Remitted gross, net, withheld and count per window and partner, plus 'ALL'."""
    spark = remittances.sparkSession
    windows = windows_frame(spark, as_of)
    daily = remittances.groupBy("received_date", "partner_id").agg(
        F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net"), F.count("*").alias("n"))
    w = _in_windows(daily, "received_date", windows)
    aggs = [F.sum("gross").cast(D24).alias("gross"), F.sum("net").cast(D24).alias("net"),
            F.sum("n").cast("bigint").alias("remittances"), F.min("received_date").alias("first_date"),
            F.max("received_date").alias("last_date")]
    per = w.groupBy("time_window", "partner_id").agg(*aggs)
    tot = _all_rows(windows, w.groupBy("time_window").agg(*aggs), ["gross", "net", "remittances"]) \
        .withColumn("partner_id", F.lit("ALL"))
    out = per.unionByName(tot.select(per.columns))
    return out.select("time_window", "partner_id", "gross", "net",
                      (F.col("gross") - F.col("net")).cast(D24).alias("withheld"), "remittances", "first_date", "last_date")


PAYMENT_REPORT_SQL = f"""
WITH w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
j AS (SELECT w.time_window, r.* FROM remittances r JOIN w ON r.received_date BETWEEN w.window_start AND w.window_end)
SELECT time_window, partner_id, CAST(sum(gross_amount) AS DECIMAL(24,2)), CAST(sum(net_amount) AS DECIMAL(24,2)),
       CAST(sum(gross_amount) - sum(net_amount) AS DECIMAL(24,2)), count(*), min(received_date), max(received_date)
FROM j GROUP BY 1, 2
UNION ALL
SELECT w.time_window, 'ALL', CAST(COALESCE(sum(gross_amount), 0) AS DECIMAL(24,2)), CAST(COALESCE(sum(net_amount), 0) AS DECIMAL(24,2)),
       CAST(COALESCE(sum(gross_amount), 0) - COALESCE(sum(net_amount), 0) AS DECIMAL(24,2)), count(j.remittance_id),
       min(received_date), max(received_date)
FROM w LEFT JOIN j USING (time_window) GROUP BY 1
"""


def deduction_report(deductions: DataFrame, disputes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deducted, recovered and net loss per window, partner and type, with partner subtotals
    (type 'ALL') and a window total ('ALL', 'ALL') that is always present."""
    spark = deductions.sparkSession
    windows = windows_frame(spark, as_of)
    d = (deductions.select("deduction_id", "partner_id", "deduction_type", "amount", "deduction_date")
         .join(dispute_totals_by_deduction(disputes).select("deduction_id", "recovered"), "deduction_id", "left"))
    daily = d.groupBy("deduction_date", "partner_id", "deduction_type").agg(
        F.sum("amount").alias("amount"), F.sum(F.coalesce("recovered", F.lit(0))).alias("recovered"),
        F.count("*").alias("n"))
    w = _in_windows(daily, "deduction_date", windows)
    aggs = [F.sum("amount").cast(D24).alias("amount"), F.sum("recovered").cast(D24).alias("recovered"),
            F.sum("n").cast("bigint").alias("deductions")]
    sets = w.groupingSets([["time_window", "partner_id", "deduction_type"], ["time_window", "partner_id"]],
                          "time_window", "partner_id", "deduction_type").agg(*aggs, F.grouping_id().alias("_g"))
    sets = sets.select("time_window", "partner_id",
                       F.when(F.col("_g") > 0, F.lit("ALL")).otherwise(F.col("deduction_type")).alias("deduction_type"),
                       "amount", "recovered", "deductions")
    tot = _all_rows(windows, w.groupBy("time_window").agg(*aggs), ["amount", "recovered", "deductions"]) \
        .withColumn("partner_id", F.lit("ALL")).withColumn("deduction_type", F.lit("ALL")).select(sets.columns)
    out = sets.unionByName(tot)
    return out.select("time_window", "partner_id", "deduction_type", "amount", "recovered",
                      (F.col("amount") - F.col("recovered")).cast(D24).alias("net_loss"), "deductions")


DEDUCTION_REPORT_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
r AS (SELECT deduction_id, sum(COALESCE(recovered_amount, 0)) rec FROM current_disputes GROUP BY 1),
d AS (SELECT d.*, COALESCE(r.rec, 0) rec FROM deductions d LEFT JOIN r USING (deduction_id)),
j AS (SELECT w.time_window, d.* FROM d JOIN w ON d.deduction_date BETWEEN w.window_start AND w.window_end)
SELECT time_window, partner_id, deduction_type, CAST(sum(amount) AS DECIMAL(24,2)), CAST(sum(rec) AS DECIMAL(24,2)),
       CAST(sum(amount) - sum(rec) AS DECIMAL(24,2)), count(*) FROM j GROUP BY 1, 2, 3
UNION ALL
SELECT time_window, partner_id, 'ALL', CAST(sum(amount) AS DECIMAL(24,2)), CAST(sum(rec) AS DECIMAL(24,2)),
       CAST(sum(amount) - sum(rec) AS DECIMAL(24,2)), count(*) FROM j GROUP BY 1, 2
UNION ALL
SELECT w.time_window, 'ALL', 'ALL', CAST(COALESCE(sum(amount), 0) AS DECIMAL(24,2)), CAST(COALESCE(sum(rec), 0) AS DECIMAL(24,2)),
       CAST(COALESCE(sum(amount), 0) - COALESCE(sum(rec), 0) AS DECIMAL(24,2)), count(j.deduction_id)
FROM w LEFT JOIN j USING (time_window) GROUP BY 1
"""


# --- web store -----------------------------------------------------------------------------

def dtc_revenue_report(storefront_events: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Web-store gross, fees, net, orders, average order value, customers, orders per
    customer and annualized revenue per reporting window."""
    spark = storefront_events.sparkSession
    windows = windows_frame(spark, as_of)
    ev = distinct_events(storefront_events.filter(F.col("event_type").isin("payment_captured", "order_created")),
                         ["event_type", "order_id", "occurred_at", "email", "amount", "processing_fee", "platform_fee"])
    ev = ev.withColumn("day", F.to_date("occurred_at"))
    pay = ev.filter(F.col("event_type") == "payment_captured").groupBy("day").agg(
        F.sum("amount").alias("gross"),
        F.sum(F.coalesce("processing_fee", F.lit(0)) + F.coalesce("platform_fee", F.lit(0))).alias("fees"))
    pw = _in_windows(pay, "day", windows).groupBy("time_window").agg(
        F.sum("gross").cast(D24).alias("gross"), F.sum("fees").cast(D24).alias("fees"),
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("days"))
    created = ev.filter(F.col("event_type") == "order_created").select("day", "order_id", "amount",
                                                                      norm_key("email").alias("customer"))
    cw = _in_windows(created, "day", windows).groupBy("time_window").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("amount").alias("order_value"),
        F.count_distinct("customer").alias("customers"))
    d = windows.select("time_window").join(pw, "time_window", "left").join(cw, "time_window", "left")
    gross = F.coalesce("gross", F.lit(0)).cast(D24)
    fees = F.coalesce("fees", F.lit(0)).cast(D24)
    orders = F.coalesce("orders", F.lit(0)).cast("bigint")
    customers = F.coalesce("customers", F.lit(0)).cast("bigint")
    return d.select(
        "time_window", gross.alias("gross"), fees.alias("fees"), (gross - fees).cast(D24).alias("net"),
        orders.alias("orders"),
        F.when(orders > 0, F.col("order_value").cast("double") / orders).alias("aov"),
        customers.alias("customers"),
        F.when(customers > 0, orders / customers).cast("double").alias("orders_per_customer"),
        F.when(F.col("days") > 0, gross.cast("double") * 365 / F.col("days")).alias("annualized"))


DTC_REVENUE_REPORT_SQL = f"""
WITH {EVENTS_CTE},
w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
p AS (SELECT w.time_window, CAST(sum(amount) AS DECIMAL(24,2)) g,
             CAST(sum(COALESCE(processing_fee, 0) + COALESCE(platform_fee, 0)) AS DECIMAL(24,2)) f,
             max(CAST(occurred_at AS DATE)) - min(CAST(occurred_at AS DATE)) + 1 dd
      FROM events e JOIN w ON CAST(e.occurred_at AS DATE) BETWEEN w.window_start AND w.window_end
      WHERE event_type = 'payment_captured' GROUP BY 1),
c AS (SELECT w.time_window, count(DISTINCT order_id) o, sum(amount) v, count(DISTINCT lower(trim(email))) cu
      FROM events e JOIN w ON CAST(e.occurred_at AS DATE) BETWEEN w.window_start AND w.window_end
      WHERE event_type = 'order_created' GROUP BY 1)
SELECT w.time_window, COALESCE(g, 0), COALESCE(f, 0), COALESCE(g, 0) - COALESCE(f, 0), COALESCE(o, 0),
       CASE WHEN o > 0 THEN CAST(v AS DOUBLE) / o END, COALESCE(cu, 0), CASE WHEN cu > 0 THEN o / cu END,
       CASE WHEN dd > 0 THEN CAST(COALESCE(g, 0) AS DOUBLE) * 365 / dd END
FROM w LEFT JOIN p USING (time_window) LEFT JOIN c USING (time_window)
"""


# --- breakdowns ----------------------------------------------------------------------------

def chargeback_breakdown(chargebacks: DataFrame, trade_partners: DataFrame, storefront_events: DataFrame) -> DataFrame:
    """Count and amount of fines by channel and reason, with channel subtotals and a total."""
    ws = chargebacks.join(partner_channels(trade_partners), "partner_id", "left").select("channel", "reason", "amount")
    web = (distinct_events(storefront_events.filter(F.col("event_type") == "chargeback_opened"), ["reason", "amount"])
           .select(F.lit("dtc").alias("channel"), "reason", "amount"))
    u = ws.unionByName(web)
    r = _rollup(u, ["channel", "reason"], [F.count("*").alias("count"), F.sum("amount").cast(D24).alias("amount")])
    return r.drop("_rolled")


CHARGEBACK_BREAKDOWN_SQL = f"""
WITH {EVENTS_CTE},
u AS (SELECT p.channel_type ch, c.reason, c.amount FROM chargebacks c LEFT JOIN trade_partners p USING (partner_id)
      UNION ALL SELECT 'dtc', reason, amount FROM events WHERE event_type = 'chargeback_opened')
SELECT CASE WHEN grouping(ch) = 1 THEN 'ALL' ELSE ch END, CASE WHEN grouping(reason) = 1 THEN 'ALL' ELSE reason END,
       count(*), CAST(sum(amount) AS DECIMAL(24,2))
FROM u GROUP BY ROLLUP (ch, reason)
"""


def deduction_breakdown(deductions: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Deductions by channel and type with totals, and tallies of unlinked, uncoded and
    post-audit rows."""
    d = deductions.join(partner_channels(trade_partners), "partner_id", "left")
    r = _rollup(d, ["channel", "deduction_type"], [
        F.count("*").alias("count"), F.sum("amount").cast(D24).alias("amount"),
        F.count_if(F.col("order_id").isNull()).alias("unlinked"),
        F.count_if(~is_present("deduction_code")).alias("uncoded"),
        F.count_if(F.col("is_post_audit")).alias("post_audit")])
    return r.drop("_rolled")


DEDUCTION_BREAKDOWN_SQL = """
SELECT CASE WHEN grouping(p.channel_type) = 1 THEN 'ALL' ELSE p.channel_type END,
       CASE WHEN grouping(deduction_type) = 1 THEN 'ALL' ELSE deduction_type END, count(*),
       CAST(sum(amount) AS DECIMAL(24,2)), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE deduction_code IS NULL OR trim(deduction_code) = ''), count(*) FILTER (WHERE is_post_audit)
FROM deductions d LEFT JOIN trade_partners p USING (partner_id) GROUP BY ROLLUP (p.channel_type, deduction_type)
"""


def dispute_recovery_by_tier(disputes: DataFrame, deductions: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Recovered share of disputed dollars by channel and evidence tier (pending disputes
    stay in the denominator); the grand total also gives recovered / all deducted dollars."""
    cur = current_disputes(disputes, ["deduction_id", "evidence_quality", "recovered_amount"])
    ded = deductions.select("deduction_id", "partner_id", "amount")
    d = cur.join(ded, "deduction_id").join(partner_channels(trade_partners), "partner_id", "left")
    r = _rollup(d, ["channel", "evidence_quality"], [
        F.count("*").alias("disputes"), F.sum("amount").cast(D24).alias("disputed"),
        F.sum(F.coalesce("recovered_amount", F.lit(0))).cast(D24).alias("recovered")])
    all_ded = deductions.agg(F.sum("amount").alias("all_deducted"))
    r = r.crossJoin(F.broadcast(all_ded))
    return r.select("channel", "evidence_quality", "disputes", "disputed", "recovered",
                    ratio("recovered", "disputed", 4, positive_base=False).alias("rate"),
                    F.when(F.col("_rolled") == 2, ratio("recovered", "all_deducted", 4, positive_base=False))
                    .alias("all_rate"))


DISPUTE_RECOVERY_BY_TIER_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
d AS (SELECT p.channel_type ch, x.evidence_quality eq, dd.amount, COALESCE(x.recovered_amount, 0) rec
      FROM current_disputes x JOIN deductions dd USING (deduction_id) LEFT JOIN trade_partners p ON p.partner_id = dd.partner_id),
t AS (SELECT sum(amount) a FROM deductions)
SELECT CASE WHEN grouping(ch) = 1 THEN 'ALL' ELSE ch END, CASE WHEN grouping(eq) = 1 THEN 'ALL' ELSE eq END, count(*),
       CAST(sum(amount) AS DECIMAL(24,2)), CAST(sum(rec) AS DECIMAL(24,2)),
       CASE WHEN sum(amount) <> 0 THEN round(CAST(sum(rec) AS DECIMAL(28,8)) / sum(amount), 4) END,
       CASE WHEN grouping(ch) = 1 AND grouping(eq) = 1 THEN round(CAST(sum(rec) AS DECIMAL(28,8)) / (SELECT a FROM t), 4) END
FROM d GROUP BY ROLLUP (ch, eq)
"""


def remittance_waterfall(remittances: DataFrame, trade_partners: DataFrame, deductions: DataFrame) -> DataFrame:
    """Gross-to-net payment waterfall per channel and in total: allowance, itemized
    deductions, chargebacks and residual, the classified share of the shortfall and the
    cents kept per dollar."""
    item = deductions.filter(F.col("remittance_id").isNotNull()).groupBy("remittance_id").agg(
        F.sum("amount").alias("itemized"))
    r = (remittances.join(item, "remittance_id", "left").join(partner_channels(trade_partners), "partner_id", "left"))
    g = _rollup(r, ["channel"], [
        F.sum("gross_amount").cast(D24).alias("gross"), F.sum("trade_allowance").cast(D24).alias("allowance"),
        F.coalesce(F.sum("itemized"), F.lit(0)).cast(D24).alias("itemized"),
        F.sum("chargebacks_applied").cast(D24).alias("chargebacks_applied"),
        F.sum("timing_residual").cast(D24).alias("residual"), F.sum("net_amount").cast(D24).alias("net")])
    shortfall = (F.col("gross") - F.col("net")).cast(D24)
    g = g.withColumn("shortfall", shortfall)
    return g.select("channel", "gross", "allowance", "itemized", "chargebacks_applied", "residual", "net", "shortfall",
                    ratio(F.col("allowance") + F.col("itemized") + F.col("chargebacks_applied"), "shortfall", 4,
                          positive_base=False).alias("classified_share"),
                    F.when(F.col("gross") != 0, F.round(F.lit(100) * F.try_divide(F.col("net").cast("decimal(28,8)"),
                                                                                  F.col("gross")), 2))
                    .cast("double").alias("cents_kept"))


REMITTANCE_WATERFALL_SQL = """
WITH i AS (SELECT remittance_id, sum(amount) it FROM deductions WHERE remittance_id IS NOT NULL GROUP BY 1),
r AS (SELECT r.*, p.channel_type ch, COALESCE(i.it, 0) it FROM remittances r LEFT JOIN i USING (remittance_id)
      LEFT JOIN trade_partners p USING (partner_id)),
g AS (SELECT CASE WHEN grouping(ch) = 1 THEN 'ALL' ELSE ch END c, sum(gross_amount) g, sum(trade_allowance) a, sum(it) it,
             sum(chargebacks_applied) cb, sum(timing_residual) res, sum(net_amount) n FROM r GROUP BY ROLLUP (ch))
SELECT c, g, a, it, cb, res, n, g - n,
       CASE WHEN g - n <> 0 THEN round(CAST(a + it + cb AS DECIMAL(28,8)) / (g - n), 4) END,
       CASE WHEN g <> 0 THEN round(100 * CAST(n AS DECIMAL(28,8)) / g, 2) END
FROM g
"""


def fulfilment_summary(shipments: DataFrame, purchase_orders: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Shipped dollars and unit fill rate per wholesale channel.

    Shipment lines are priced at their order line's unit price (the lowest when a SKU
    repeats on the order); lines with no matching order line count in units only.
    """
    price = order_lines(purchase_orders).groupBy("order_id", "sku").agg(F.min("unit_price").alias("price"))
    orders = purchase_orders.select("order_id", "partner_id").join(partner_channels(trade_partners), "partner_id", "left")
    lines = shipment_lines(shipments).join(orders, "order_id").join(price, ["order_id", "sku"], "left")
    g = lines.groupBy("channel").agg(
        F.sum("units_ordered").cast("bigint").alias("units_ordered"),
        F.sum("units_shipped").cast("bigint").alias("units_shipped"),
        F.coalesce(F.sum(F.col("units_shipped") * F.col("price")), F.lit(0)).cast(D24).alias("shipped_value"))
    return g.withColumn("fill_rate", ratio("units_shipped", "units_ordered", 4))


FULFILMENT_SUMMARY_SQL = f"""
WITH {ORDER_LINES_CTE}, {SHIPMENT_LINES_CTE},
pr AS (SELECT order_id, sku, min(unit_price) p FROM order_lines GROUP BY 1, 2),
l AS (SELECT s.*, t.channel_type ch, pr.p FROM shipment_lines s JOIN purchase_orders o USING (order_id)
      LEFT JOIN trade_partners t ON t.partner_id = o.partner_id LEFT JOIN pr USING (order_id, sku))
SELECT ch, sum(units_ordered), sum(units_shipped), CAST(COALESCE(sum(units_shipped * p), 0) AS DECIMAL(24,2)),
       CASE WHEN sum(units_ordered) > 0 THEN round(CAST(sum(units_shipped) AS DECIMAL(28,8)) / sum(units_ordered), 4) END
FROM l GROUP BY ch
"""


def ghost_promotions(deductions: DataFrame, promotions: DataFrame, trade_partners: DataFrame) -> DataFrame:
    """Billbacks of retailers for days on which the retailer ran no promotion at all.

    Promotions become one row per retailer and day, so the join is on equal keys and a
    retailer with many promotions costs no more than its days.
    """
    days = promotions.where("end_date >= start_date").select(
        "partner_id", F.explode(F.sequence("start_date", "end_date")).alias("deduction_date")).distinct()
    retailers = trade_partners.where("channel_type = 'retailer'").select("partner_id")
    return (deductions.where("deduction_type = 'promo_billback'").join(retailers, "partner_id", "left_semi")
            .join(days, ["partner_id", "deduction_date"], "left_anti")
            .select("deduction_id", "partner_id", "order_id", "deduction_date", "amount"))


GHOST_PROMOTIONS_SQL = """
SELECT deduction_id, partner_id, order_id, deduction_date, amount FROM deductions d
WHERE deduction_type = 'promo_billback' AND partner_id IN (SELECT partner_id FROM trade_partners WHERE channel_type = 'retailer')
  AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.partner_id = d.partner_id AND d.deduction_date BETWEEN p.start_date AND p.end_date)
"""


# --- export of the long report ---------------------------------------------------------------

def report_sections(report: DataFrame) -> DataFrame:
    """The long report nested as one row per metric (section) and window, each carrying
    its partner rows as an array of structs: the JSON shape of the export."""
    return (report.groupBy("metric", "time_window", "window_start", "window_end")
            .agg(F.sort_array(F.collect_list(F.struct("partner_id", "value", "units", "row_count", "date_min",
                                                       "date_max"))).alias("rows")))


def export_revenue_report(report: DataFrame, path: str) -> DataFrame:
    """Write the long report as CSV and as JSON nested by section and window under ``path``.

    Returns one row per written format with its folder and row count.  The nested JSON
    groups a (metric, window) pair's partner rows together; each group is bounded by the
    number of partners, not by the data size.
    """
    spark = report.sparkSession
    report = materialize(report, "revenue-report")  # written once, so that both formats hold the same figures
    csv_path, json_path = f"{path.rstrip('/')}/csv", f"{path.rstrip('/')}/json"
    report.write.mode("overwrite").option("header", True).csv(csv_path)
    sections = report_sections(report)
    sections.write.mode("overwrite").json(json_path)
    n_csv = spark.read.option("header", True).csv(csv_path).count()
    n_json = spark.read.json(json_path).count()
    return spark.createDataFrame([("csv", csv_path, n_csv), ("json", json_path, n_json)],
                                 "format string, path string, rows bigint")


ALL_IN_TRADE_COST_SQL = f"""
WITH {CURRENT_SCANS_CTE},
wk AS (SELECT DISTINCT week_ending FROM scan_data ORDER BY week_ending DESC LIMIT 52),
s AS (SELECT c.*, st.retailer_id FROM current_scans c JOIN wk USING (week_ending) LEFT JOIN stores st USING (store_id)),
per AS (SELECT retailer_id, sum(dollars_sold) d FROM s WHERE retailer_id IS NOT NULL GROUP BY 1),
r AS (SELECT per.*, t.trade_spend_pct FROM per LEFT JOIN trade_partners t ON t.partner_id = per.retailer_id),
x AS (SELECT (SELECT sum(dollars_sold) FROM s) rev,
             COALESCE((SELECT sum(CAST(d AS DOUBLE) * CAST(trade_spend_pct AS DOUBLE)) FROM r), 0) st,
             (SELECT count(*) FROM r WHERE d IS NOT NULL AND d <> 0 AND trade_spend_pct IS NULL) unrated,
             CAST(COALESCE((SELECT sum(amount) FROM deductions WHERE deduction_type <> 'promo_billback'), 0) AS DOUBLE) / 3 w)
SELECT CASE WHEN unrated = 0 THEN CAST(rev AS DECIMAL(24,2)) END, CASE WHEN unrated = 0 THEN st END,
       CASE WHEN unrated = 0 THEN w END, CASE WHEN unrated = 0 THEN st + w END,
       CASE WHEN unrated = 0 AND rev > 0 THEN round(st / CAST(rev AS DOUBLE), 4) END,
       CASE WHEN unrated = 0 AND rev > 0 THEN round(w / CAST(rev AS DOUBLE), 4) END,
       CASE WHEN unrated = 0 AND rev > 0 THEN round((st + w) / CAST(rev AS DOUBLE), 4) END, unrated > 0
FROM x
"""
