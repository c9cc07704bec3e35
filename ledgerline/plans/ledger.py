"""The long revenue report, from running totals per partner and day.

Every raw table is read once, into a ledger with one row per source, partner and day.  With
running totals beside each day, the figures of any window are those of its last day less
those of the day before it, so another window costs two rows and no further pass.  What
doesn't add up over days, distinct web orders and date spans, is found separately.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF, windows_frame, windows_sql_values
from ledgerline.operators.ranges import PeriodBits
from ledgerline.operators.versions import current_scans, distinct_events
from ledgerline.plans.conform import dispute_totals_by_deduction
from ledgerline.plans.reports import (DEDUCTION_REPORT_SQL, DTC_REVENUE_REPORT_SQL, ORDER_REVENUE_REPORT_SQL, PAYMENT_REPORT_SQL,
                                      QUARTERLY_REVENUE_SQL, SCAN_REVENUE_REPORT_SQL)
from ledgerline.session import materialize

D24 = "decimal(24,2)"
MEASURES = ("value", "other", "units", "rows", "filled")
REPORT_COLUMNS = ["metric", "time_window", "window_start", "window_end", "partner_id", "value", "units", "row_count", "date_min", "date_max"]


def _per_day(frame: DataFrame, source: str, day: str, partner: str | Column, value: Column | str, other: Column | str | None = None, units: Column | str | None = None) -> DataFrame:
    column = lambda c: F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c
    rows = frame.select(F.lit(source).alias("source"), column(partner).alias("partner_id"), F.col(day).alias("day"),
                        column(value).cast(D24).alias("value"), column(other).cast(D24).alias("other"), column(units).cast("long").alias("units"))
    return rows.groupBy("source", "partner_id", "day").agg(
        *(F.sum(c).cast(t).alias(c) for c, t in (("value", D24), ("other", D24), ("units", "long"))), F.count("*").alias("rows"), F.count("value").alias("filled"))


def web_store_events(storefront_events: DataFrame) -> DataFrame:
    """Orders and payments of the web store once per event, with what reports need of them."""
    fees = F.coalesce("processing_fee", F.lit(0)) + F.coalesce("platform_fee", F.lit(0))
    quantity = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + F.coalesce(line["quantity"].cast("long"), F.lit(0).cast("long")))
    needed = storefront_events.filter(F.col("event_type").isin("order_created", "payment_captured")).select(
        "event_id", "event_type", "order_id", F.to_date("occurred_at").alias("day"), "amount", fees.alias("fees"), quantity.alias("quantity"))
    return distinct_events(needed, needed.columns)


def daily_ledger(scan_data: DataFrame, stores: DataFrame, purchase_orders: DataFrame, web_events: DataFrame, remittances: DataFrame,
                 deductions: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per source, partner and day.

    value and other are: dollars (scans), revenue (orders, web_orders), gross and net
    (payments), amount and recovered (deductions), gross and fees (web_payments).  filled
    counts the rows whose value isn't null.
    """
    scans = current_scans(scan_data).join(stores.select("store_id", "retailer_id"), "store_id", "left")
    recovered = deductions.join(dispute_totals_by_deduction(disputes).select("deduction_id", "recovered"), "deduction_id", "left")
    dtc = F.lit("DTC")
    parts = [
        _per_day(scans, "scans", "week_ending", "retailer_id", "dollars_sold", units="units_sold"),
        _per_day(purchase_orders, "orders", "po_date", "partner_id", "total_value", units="total_units"),
        _per_day(remittances, "payments", "received_date", "partner_id", "gross_amount", "net_amount"),
        _per_day(recovered, "deductions", "deduction_date", "partner_id", "amount", F.coalesce("recovered", F.lit(0))),
        _per_day(web_events.filter(F.col("event_type") == "order_created"), "web_orders", "day", dtc, "amount", units="quantity"),
        _per_day(web_events.filter(F.col("event_type") == "payment_captured"), "web_payments", "day", dtc, "amount", "fees"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def running_totals(ledger: DataFrame) -> DataFrame:
    """The ledger with every measure summed up to and including each day, per source and partner."""
    up_to = Window.partitionBy("source", "partner_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return ledger.select("source", "partner_id", "day", *(F.coalesce(F.sum(m).over(up_to), F.lit(0)).alias(m) for m in MEASURES))


def window_totals(running: DataFrame, windows: DataFrame) -> DataFrame:
    """Every measure per source, partner and window: its last running total less the last one before it."""
    inside = F.col("day").between(F.col("window_start"), F.col("window_end"))
    at = lambda day_before: F.max_by(F.when(day_before, F.struct(*MEASURES)), F.when(day_before, F.col("day")))
    both = running.join(F.broadcast(windows), F.col("day") <= F.col("window_end")).groupBy("source", "partner_id", "time_window").agg(
        at(F.col("day") <= F.col("window_end")).alias("end"), at(F.col("day") < F.col("window_start")).alias("start"),
        F.min(F.when(inside, F.col("day"))).alias("date_min"), F.max(F.when(inside, F.col("day"))).alias("date_max"))
    less = {m: F.col(f"end.{m}") - F.coalesce(F.col(f"start.{m}"), F.lit(0)) for m in MEASURES}
    return both.select("source", "partner_id", "time_window", *(v.alias(m) for m, v in less.items()), "date_min", "date_max")


def revenue_report(scan_data: DataFrame, stores: DataFrame, purchase_orders: DataFrame, storefront_events: DataFrame, remittances: DataFrame,
                   deductions: DataFrame, disputes: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One long table: metric, window (with its bounds), partner, value, units, rows and date span.

    A partner has a row where it has rows in the window; 'ALL' (and, for orders, 'B2B' and
    'DTC') stand in every window.  Quarters up to ``as_of`` follow as windows of their own.
    """
    windows = windows_frame(scan_data.sparkSession, as_of)
    web_events = materialize(web_store_events(storefront_events), "web-events")
    ledger = materialize(daily_ledger(scan_data, stores, purchase_orders, web_events, remittances, deductions, disputes), "daily-ledger")
    per_partner = window_totals(running_totals(ledger), windows).filter(F.col("rows") > 0)
    sums = [F.sum(m).alias(m) for m in MEASURES] + [F.min("date_min").alias("date_min"), F.max("date_max").alias("date_max")]
    sources = F.explode(F.array(*map(F.lit, ("scans", "orders", "payments", "deductions", "web_orders", "web_payments")))).alias("source")
    totals = windows.select("time_window", sources).join(per_partner.groupBy("source", "time_window").agg(*sums), ["source", "time_window"], "left").fillna(0, list(MEASURES))

    bits = PeriodBits(windows.toDF("period", "start_date", "end_date"))
    orders = (web_events.filter(F.col("event_type") == "order_created").select("order_id", *bits.mask("placed", lambda start, end: F.col("day").between(start, end)))
              .groupBy("order_id").agg(*bits.combined("placed")))
    placed = orders.agg(*(F.count_if(bits.has("placed", i)).alias(f"n_{i}") for i in range(len(bits.periods)))).select(
        F.inline(F.array(*(F.struct(F.lit(window).alias("time_window"), F.col(f"n_{i}").alias("placed")) for i, (window, *_) in enumerate(bits.periods)))))

    def shape(frame: DataFrame, metric: str, partner: str | None, value: Column | str, units: bool = False, rows: str = "rows", dates: bool = False) -> DataFrame:
        kept = lambda c, keep, kind: (F.col(c) if keep else F.lit(None)).cast(kind)
        return frame.select(F.lit(metric).alias("metric"), "time_window", (F.lit(partner) if partner else F.col("partner_id")).alias("partner_id"),
                            (F.col(value) if isinstance(value, str) else value).cast(D24).alias("value"), kept("units", units, "long").alias("units"),
                            F.col(rows).cast("long").alias("row_count"), kept("date_min", dates, "date").alias("date_min"), kept("date_max", dates, "date").alias("date_max"))

    less = F.col("value") - F.col("other")
    of = lambda frame, source: frame.filter(F.col("source") == source)
    web, web_paid = (of(totals, s).join(placed, "time_window") for s in ("web_orders", "web_payments"))
    trade = of(totals, "orders")
    everything = trade.join(web.select("time_window", F.col("value").alias("web_value"), F.col("units").alias("web_units"), "placed"), "time_window").withColumns(
        {"value": F.col("value") + F.col("web_value"), "units": F.col("units") + F.col("web_units"), "rows": F.col("rows") + F.col("placed")})
    parts = [shape(trade, "order_revenue", "B2B", "value", units=True), shape(web, "order_revenue", "DTC", "value", units=True, rows="placed"),
             shape(everything, "order_revenue", "ALL", "value", units=True), shape(of(per_partner, "orders"), "order_revenue", None, "value", units=True),
             shape(web_paid, "dtc_gross", "DTC", "value", rows="placed"), shape(web_paid, "dtc_net", "DTC", less, rows="placed")]
    for partner, frame in ((None, per_partner), ("ALL", totals)):
        dollars = F.when(F.col("filled") > 0, F.col("value")) if partner is None else F.col("value")
        parts += [shape(of(frame, "scans"), "scan_dollars", partner, dollars, units=True, dates=True)]
        parts += [shape(of(frame, "payments"), f"payments_{name}", partner, value, dates=name != "withheld") for name, value in (("gross", "value"), ("net", "other"), ("withheld", less))]
        parts += [shape(of(frame, "deductions"), name, partner, value) for name, value in (("deductions", "value"), ("deduction_net_loss", less))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.join(F.broadcast(windows), "time_window").select(REPORT_COLUMNS).unionByName(_quarters(ledger, as_of))


def _quarters(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Orders (the web store as partner 'DTC') and scans per calendar quarter up to ``as_of``."""
    kind = F.when(F.col("source") == "scans", "quarterly_scans").when(F.col("source").isin("orders", "web_orders"), "quarterly_orders")
    start = F.trunc("day", "quarter")
    sums = (ledger.filter(F.col("day") <= F.lit(as_of)).select(kind.alias("metric"), start.alias("window_start"), "partner_id", "value", "units", "rows").filter(F.col("metric").isNotNull())
            .groupBy("metric", "window_start", "partner_id").agg(F.sum("value").cast(D24).alias("value"), F.sum("units").alias("units"), F.sum("rows").alias("rows")))
    return sums.select("metric", F.concat(F.year("window_start"), F.lit("Q"), F.quarter("window_start")).alias("time_window"), "window_start",
                       F.date_sub(F.add_months("window_start", 3), 1).alias("window_end"), "partner_id", "value", "units",
                       F.when(F.col("metric") == "quarterly_orders", F.col("rows")).alias("row_count"), F.lit(None).cast("date").alias("date_min"), F.lit(None).cast("date").alias("date_max"))


REVENUE_REPORT_SQL = f"""
WITH w AS (SELECT * FROM {windows_sql_values(DEFAULT_AS_OF)}),
s(tw, p, v, u, n, a, b) AS ({SCAN_REVENUE_REPORT_SQL}),
o(tw, p, v, u, n, l) AS ({ORDER_REVENUE_REPORT_SQL}),
y(tw, p, g, v, h, n, a, b) AS ({PAYMENT_REPORT_SQL}),
d(tw, p, t, v, r, l, n) AS ({DEDUCTION_REPORT_SQL}),
e(tw, g, f, v, n, x1, x2, x3, x4) AS ({DTC_REVENUE_REPORT_SQL}),
q(qs, src, p, v, u, n) AS ({QUARTERLY_REVENUE_SQL}),
r AS (
  SELECT 'scan_dollars' m, tw, p, v, u, n, a, b FROM s
  UNION ALL SELECT 'order_revenue', tw, p, v, u, n, NULL, NULL FROM o
  UNION ALL SELECT 'payments_gross', tw, p, g, NULL, n, a, b FROM y
  UNION ALL SELECT 'payments_net', tw, p, v, NULL, n, a, b FROM y
  UNION ALL SELECT 'payments_withheld', tw, p, h, NULL, n, NULL, NULL FROM y
  UNION ALL SELECT 'deductions', tw, p, v, NULL, n, NULL, NULL FROM d WHERE t = 'ALL'
  UNION ALL SELECT 'deduction_net_loss', tw, p, l, NULL, n, NULL, NULL FROM d WHERE t = 'ALL'
  UNION ALL SELECT 'dtc_gross', tw, 'DTC', g, NULL, n, NULL, NULL FROM e
  UNION ALL SELECT 'dtc_net', tw, 'DTC', v, NULL, n, NULL, NULL FROM e)
SELECT m, tw, window_start, window_end, p, v, u, n, a, b FROM r JOIN w ON w.time_window = r.tw
UNION ALL
SELECT 'quarterly_' || src, year(qs) || 'Q' || quarter(qs), qs, CAST(qs + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE), p, v, u, n, NULL, NULL FROM q
"""
