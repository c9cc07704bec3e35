"""Period metrics in the long form ``(metric, basis, period, value)``.

Shared plan: reduce each fact to one row per (day, basis), join that bounded daily table
to the broadcast period list (periods may overlap, so a day can land in several), sum per
(period, basis), then left-join onto the full (period, basis) grid so empty periods read
0.  Distinct counts cannot be rolled up from days, so they are counted per period from
distinct (day, key) rows instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerline.functions.calendar import periods_sql_values
from ledgerline.operators.ranges import PeriodBits, by_period, fill_periods
from ledgerline.operators.versions import current_disputes, current_scans, dealt, distinct_events
from ledgerline.plans.conform import partner_channels
from ledgerline.plans.costing import FREIGHT_ALLOCATION_SQL, OVERHEAD_ALLOCATION_SQL
from ledgerline.plans.marts import CHANNEL_CONTRIBUTION_SQL
from ledgerline.plans.supply import sku_cost_rollup
from ledgerline.plans.reference_sql import CURRENT_DISPUTES_CTE, CURRENT_SCANS_CTE, EVENTS_CTE, ORDER_LINES_CTE
from ledgerline.sources.staging import order_lines

D24 = "decimal(24,2)"


def _daily(df: DataFrame, date_col, basis: str, value) -> DataFrame:
    """One row per day for one basis."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(d.alias("day"), v.alias("value"))
            .groupBy("day").agg(F.sum("value").cast("decimal(38,6)").alias("value"))
            .withColumn("basis", F.lit(basis)))


def _daily_by(df: DataFrame, date_col: str, basis_col: F.Column, value) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(F.col(date_col).alias("day"), basis_col.alias("basis"), v.alias("value"))
            .groupBy("day", "basis").agg(F.sum("value").cast("decimal(38,6)").alias("value")))


def _roll_up(daily: Sequence[DataFrame], periods: DataFrame, bases: Sequence[str], metric: str,
             derived: dict[str, Sequence[str]] | None = None, out_type: str = D24,
             rounding: dict[str, int] | None = None) -> DataFrame:
    """Sum daily rows into periods; ``derived`` bases are sums of other bases."""
    spark = periods.sparkSession
    u = daily[0].select("day", "basis", "value")
    for d in daily[1:]:
        u = u.unionByName(d.select("day", "basis", "value"))
    if derived:
        mapping = [(b, b) for b in bases if b not in derived]
        mapping += [(src, tgt) for tgt, srcs in derived.items() for src in srcs]
        m = spark.createDataFrame(mapping, "basis string, target string")
        u = u.join(F.broadcast(m), "basis").select("day", F.col("target").alias("basis"), "value")
    per = (by_period(u, "day", periods).groupBy("period", "basis").agg(F.sum("value").alias("value")))
    for b, places in (rounding or {}).items():
        per = per.withColumn("value", F.when(F.col("basis") == b, F.round("value", places)).otherwise(F.col("value")))
    per = per.withColumn("value", F.col("value").cast(out_type))
    out = fill_periods(per, periods.select("period"), bases)
    return out.select(F.lit(metric).alias("metric"), "basis", "period", "value")


def _unpivot(row: DataFrame, cells: Sequence[tuple[str, str, F.Column]]) -> DataFrame:
    """One row per (basis, period, value) of a single wide row."""
    return row.select(F.inline(F.array(*(F.struct(F.lit(basis).alias("basis"), F.lit(period).alias("period"), value.alias("value"))
                                         for basis, period, value in cells))))


def _distinct_per_period(keys: DataFrame, periods: DataFrame, basis: str, key_cols: Sequence[str]) -> DataFrame:
    """Exact distinct count of ``key_cols`` per period from distinct (day, key) rows."""
    k = keys.select("day", *key_cols).distinct()
    return (by_period(k, "day", periods).groupBy("period")
            .agg(F.count_distinct(*key_cols).cast("decimal(38,6)").alias("value"))
            .withColumn("basis", F.lit(basis)))


# --- revenue -------------------------------------------------------------------------------

REVENUE_BASES = ("retail_scan", "retailer", "distributor", "b2b", "dtc", "combined", "gross_payments_retailer",
                 "gross_payments_distributor", "retailer_net_collected")


def revenue_metrics(scan_data: DataFrame, purchase_orders: DataFrame, trade_partners: DataFrame,
                    storefront_events: DataFrame, remittances: DataFrame, periods: DataFrame) -> DataFrame:
    """Revenue per named period on nine bases (0 for an empty period)."""
    chan = partner_channels(trade_partners)
    scans = _daily(current_scans(scan_data, ["dollars_sold"]), "week_ending", "retail_scan", "dollars_sold")
    orders = _daily_by(purchase_orders.join(chan, "partner_id"), "po_date", F.col("channel"), "total_value")
    web = _daily(distinct_events(storefront_events.filter(F.col("event_type") == "order_created"),
                                 ["occurred_at", "amount"]), F.to_date("occurred_at"), "dtc", "amount")
    rem = remittances.join(chan, "partner_id")
    gross = _daily_by(rem, "received_date", F.concat(F.lit("gross_payments_"), F.col("channel")), "gross_amount")
    net = _daily(rem.filter(F.col("channel") == "retailer"), "received_date", "retailer_net_collected", "net_amount")
    derived = {"b2b": ["retailer", "distributor"], "combined": ["retailer", "distributor", "dtc"]}
    return _roll_up([scans, orders, web, gross, net], periods, REVENUE_BASES, "revenue", derived)


REVENUE_METRICS_SQL = f"""
WITH {CURRENT_SCANS_CTE}, {EVENTS_CTE},
p AS (SELECT * FROM {periods_sql_values()}),
b AS (SELECT * FROM (VALUES {", ".join(f"('{b}')" for b in REVENUE_BASES)}) t(basis)),
f AS (
  SELECT week_ending d, 'retail_scan' basis, dollars_sold v FROM current_scans
  UNION ALL SELECT po_date, t.channel_type, total_value FROM purchase_orders o JOIN trade_partners t USING (partner_id)
  UNION ALL SELECT po_date, 'b2b', total_value FROM purchase_orders o JOIN trade_partners t USING (partner_id)
    WHERE t.channel_type IN ('retailer', 'distributor')
  UNION ALL SELECT po_date, 'combined', total_value FROM purchase_orders o JOIN trade_partners t USING (partner_id)
    WHERE t.channel_type IN ('retailer', 'distributor')
  UNION ALL SELECT CAST(occurred_at AS DATE), 'dtc', amount FROM events WHERE event_type = 'order_created'
  UNION ALL SELECT CAST(occurred_at AS DATE), 'combined', amount FROM events WHERE event_type = 'order_created'
  UNION ALL SELECT received_date, 'gross_payments_' || t.channel_type, gross_amount FROM remittances r
    JOIN trade_partners t USING (partner_id)
  UNION ALL SELECT received_date, 'retailer_net_collected', net_amount FROM remittances r
    JOIN trade_partners t USING (partner_id) WHERE t.channel_type = 'retailer')
SELECT 'revenue', b.basis, p.period,
       CAST(COALESCE((SELECT sum(v) FROM f WHERE f.basis = b.basis AND f.d BETWEEN p.start_date AND p.end_date), 0)
            AS DECIMAL(24,2))
FROM p CROSS JOIN b
"""


# --- volume --------------------------------------------------------------------------------

VOLUME_BASES = ("scan_units", "b2b_units", "b2b_cases", "b2b_orders", "dtc_orders", "scan_weeks")


def volume_metrics(scan_data: DataFrame, purchase_orders: DataFrame, product_master: DataFrame,
                   storefront_events: DataFrame, periods: DataFrame) -> DataFrame:
    """Unit, case and order volumes per named period.  Cases are rounded per period total."""
    scans = current_scans(scan_data, ["units_sold"])
    units = _daily(scans, "week_ending", "scan_units", "units_sold")
    b2b_units = _daily(purchase_orders, "po_date", "b2b_units", "total_units")
    b2b_orders = _daily(purchase_orders, "po_date", "b2b_orders", F.lit(1))
    cases = (order_lines(purchase_orders).join(product_master.select("sku", "case_pack_qty"), "sku")
             .groupBy(F.col("po_date").alias("day"), "case_pack_qty").agg(F.sum("units_ordered").alias("units")))
    # whole units per pack size and period, so that only the period's total is rounded
    cases = by_period(cases, "day", periods).groupBy("period", "case_pack_qty").agg(F.sum("units").cast("decimal(20,0)").alias("units"))
    cases = (cases.groupBy("period").agg(F.round(F.sum(F.col("units") / F.col("case_pack_qty")), 0).cast("decimal(38,6)").alias("value"))
             .withColumn("basis", F.lit("b2b_cases")))
    sums = _roll_up([units, b2b_units, b2b_orders], periods, ["scan_units", "b2b_units", "b2b_orders"], "volume")
    web = distinct_events(storefront_events.filter(F.col("event_type") == "order_created"), ["order_id", "occurred_at"]) \
        .select(F.to_date("occurred_at").alias("day"), "order_id")
    weeks = scans.select(F.col("week_ending").alias("day"), F.col("week_ending").alias("week"))
    distinct = (_distinct_per_period(web, periods, "dtc_orders", ["order_id"])
                .unionByName(_distinct_per_period(weeks, periods, "scan_weeks", ["week"])).unionByName(cases))
    counts = fill_periods(distinct.withColumn("value", F.col("value").cast(D24)), periods.select("period"),
                          ["dtc_orders", "scan_weeks", "b2b_cases"]).select(F.lit("volume").alias("metric"), "basis", "period", "value")
    return sums.unionByName(counts)


VOLUME_METRICS_SQL = f"""
WITH {CURRENT_SCANS_CTE}, {EVENTS_CTE}, {ORDER_LINES_CTE},
p AS (SELECT * FROM {periods_sql_values()}),
cs AS (SELECT po_date, CAST(l.units_ordered AS DOUBLE) / pm.case_pack_qty c
       FROM order_lines l JOIN product_master pm USING (sku))
SELECT 'volume', 'scan_units', period,
       CAST(COALESCE((SELECT sum(units_sold) FROM current_scans WHERE week_ending BETWEEN start_date AND end_date), 0) AS DECIMAL(24,2)) FROM p
UNION ALL SELECT 'volume', 'b2b_units', period,
       CAST(COALESCE((SELECT sum(total_units) FROM purchase_orders WHERE po_date BETWEEN start_date AND end_date), 0) AS DECIMAL(24,2)) FROM p
UNION ALL SELECT 'volume', 'b2b_cases', period,
       CAST(COALESCE((SELECT round(sum(c), 0) FROM cs WHERE po_date BETWEEN start_date AND end_date), 0) AS DECIMAL(24,2)) FROM p
UNION ALL SELECT 'volume', 'b2b_orders', period,
       CAST((SELECT count(*) FROM purchase_orders WHERE po_date BETWEEN start_date AND end_date) AS DECIMAL(24,2)) FROM p
UNION ALL SELECT 'volume', 'dtc_orders', period,
       CAST((SELECT count(DISTINCT order_id) FROM events WHERE event_type = 'order_created'
             AND CAST(occurred_at AS DATE) BETWEEN start_date AND end_date) AS DECIMAL(24,2)) FROM p
UNION ALL SELECT 'volume', 'scan_weeks', period,
       CAST((SELECT count(DISTINCT week_ending) FROM current_scans WHERE week_ending BETWEEN start_date AND end_date) AS DECIMAL(24,2)) FROM p
"""


# --- universe ------------------------------------------------------------------------------

def universe_metrics(scan_data: DataFrame, product_master: DataFrame, trade_partners: DataFrame,
                     stores: DataFrame, distribution_log: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct selling SKUs, stores and pairs per period, plus all-time dimension counts.

    Each SKU and store gets one bit per period it sold in; SKUs and stores then combine the
    bits of their pairs, and one aggregation counts them all.
    """
    bits = PeriodBits(periods)
    scans = scan_data.select("sku", "store_id", "week_ending", "units_sold", "received_at").repartition("sku", "store_id")  # serves both groupings
    sold = current_scans(scans, ["units_sold"]).filter(F.col("units_sold") > 0)
    pairs = (sold.select("sku", "store_id", *bits.mask("sold", lambda start, end: F.col("week_ending").between(start, end)))
             .groupBy("sku", "store_id").agg(*bits.combined("sold")))
    keys = (pairs.groupingSets([["sku", "store_id"], ["sku"], ["store_id"]], "sku", "store_id")
            .agg(F.grouping_id().alias("level"), *bits.combined("sold")))
    levels = ((0, "selling_pairs"), (1, "selling_skus"), (2, "selling_stores"))
    cells = [(basis, period, f"{basis}_{i}", F.count_if((F.col("level") == level) & bits.has("sold", i)))
             for level, basis in levels for i, (period, *_) in enumerate(bits.periods)]
    grid = _unpivot(keys.agg(*(count.alias(name) for *_, name, count in cells)), [(b, p, F.col(name)) for b, p, name, _ in cells])
    dims = (product_master.agg(F.lit("products").alias("basis"), F.count("*").alias("value"))
            .unionByName(trade_partners.agg(F.lit("retailers").alias("basis"),
                                            F.count_if(F.col("channel_type") == "retailer").alias("value")))
            .unionByName(trade_partners.agg(F.lit("distributors").alias("basis"),
                                            F.count_if(F.col("channel_type") == "distributor").alias("value")))
            .unionByName(stores.agg(F.lit("stores").alias("basis"), F.count("*").alias("value")))
            .unionByName(distribution_log.select("sku", "store_id").distinct()
                         .agg(F.lit("authorized_pairs").alias("basis"), F.count("*").alias("value")))
            .withColumn("period", F.lit("all")))
    out = grid.select("basis", "period", F.col("value").cast("bigint")).unionByName(
        dims.select("basis", "period", F.col("value").cast("bigint")))
    return out.select(F.lit("universe").alias("metric"), "basis", "period", "value")


UNIVERSE_METRICS_SQL = f"""
WITH {CURRENT_SCANS_CTE},
p AS (SELECT * FROM {periods_sql_values()}),
s AS (SELECT * FROM current_scans WHERE units_sold > 0)
SELECT 'universe', 'selling_skus', period, (SELECT count(DISTINCT sku) FROM s WHERE week_ending BETWEEN start_date AND end_date) FROM p
UNION ALL SELECT 'universe', 'selling_stores', period,
  (SELECT count(DISTINCT store_id) FROM s WHERE week_ending BETWEEN start_date AND end_date) FROM p
UNION ALL SELECT 'universe', 'selling_pairs', period,
  (SELECT count(*) FROM (SELECT DISTINCT sku, store_id FROM s WHERE week_ending BETWEEN start_date AND end_date)) FROM p
UNION ALL SELECT 'universe', 'products', 'all', (SELECT count(*) FROM product_master)
UNION ALL SELECT 'universe', 'retailers', 'all', (SELECT count(*) FROM trade_partners WHERE channel_type = 'retailer')
UNION ALL SELECT 'universe', 'distributors', 'all', (SELECT count(*) FROM trade_partners WHERE channel_type = 'distributor')
UNION ALL SELECT 'universe', 'stores', 'all', (SELECT count(*) FROM stores)
UNION ALL SELECT 'universe', 'authorized_pairs', 'all', (SELECT count(*) FROM (SELECT DISTINCT sku, store_id FROM distribution_log))
"""


# --- trade ---------------------------------------------------------------------------------

TRADE_BASES = ("deduction_amount", "deduction_rows", "promo_billbacks", "other_deductions", "trade_allowance",
               "chargeback_amount", "chargeback_rows", "recovered")


def trade_metrics(deductions: DataFrame, remittances: DataFrame, chargebacks: DataFrame, disputes: DataFrame,
                  periods: DataFrame) -> DataFrame:
    """Trade spend and waste per period."""
    promo = F.col("deduction_type") == "promo_billback"
    daily = [
        _daily(deductions, "deduction_date", "deduction_amount", "amount"),
        _daily(deductions, "deduction_date", "deduction_rows", F.lit(1)),
        _daily(deductions.filter(promo), "deduction_date", "promo_billbacks", "amount"),
        _daily(deductions.filter(~promo), "deduction_date", "other_deductions", "amount"),
        _daily(remittances, "received_date", "trade_allowance", "trade_allowance"),
        _daily(chargebacks, "month", "chargeback_amount", "amount"),
        _daily(chargebacks, "month", "chargeback_rows", F.lit(1)),
        _daily(current_disputes(disputes, ["filed_date", "recovered_amount"]).filter(F.col("filed_date").isNotNull()),
               "filed_date", "recovered", "recovered_amount"),
    ]
    return _roll_up(daily, periods, TRADE_BASES, "trade")


TRADE_METRICS_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
p AS (SELECT * FROM {periods_sql_values()}),
f AS (
  SELECT deduction_date d, 'deduction_amount' b, amount v FROM deductions
  UNION ALL SELECT deduction_date, 'deduction_rows', 1 FROM deductions
  UNION ALL SELECT deduction_date, 'promo_billbacks', amount FROM deductions WHERE deduction_type = 'promo_billback'
  UNION ALL SELECT deduction_date, 'other_deductions', amount FROM deductions WHERE deduction_type <> 'promo_billback'
  UNION ALL SELECT received_date, 'trade_allowance', trade_allowance FROM remittances
  UNION ALL SELECT month, 'chargeback_amount', amount FROM chargebacks
  UNION ALL SELECT month, 'chargeback_rows', 1 FROM chargebacks
  UNION ALL SELECT filed_date, 'recovered', recovered_amount FROM current_disputes),
b AS (SELECT * FROM (VALUES {", ".join(f"('{b}')" for b in TRADE_BASES)}) t(b))
SELECT 'trade', b.b, p.period,
       CAST(COALESCE((SELECT sum(v) FROM f WHERE f.b = b.b AND f.d BETWEEN p.start_date AND p.end_date), 0) AS DECIMAL(24,2))
FROM p CROSS JOIN b
"""


# --- distribution --------------------------------------------------------------------------

def distribution_metrics(distribution_log: DataFrame, scan_data: DataFrame, periods: DataFrame) -> DataFrame:
    """Authorization starts, ends, active count at period end, voids and share selling.

    Overlap treats a null deauthorized_date as open.  Scans of any version count as
    selling, but only for authorized pairs.  Authorizations and scans get one bit per period
    they fall into; one grouping by SKU and store combines both, and the rest is counting.
    """
    bits = PeriodBits(periods)
    start_of, end_of = F.col("authorized_date"), F.col("deauthorized_date")
    counted = {"starts": lambda start, end: start_of.between(start, end), "ends": lambda start, end: end_of.between(start, end),
               "active_at_end": lambda start, end: (start_of <= end) & (end_of.isNull() | (end_of > end))}
    rows = distribution_log.agg(*(F.count_if(holds(F.lit(start), F.lit(end))).alias(f"{name}_{i}")
                                  for name, holds in counted.items() for i, (_, start, end) in enumerate(bits.periods)))
    log = distribution_log.select("sku", "store_id", *bits.mask("open", lambda start, end: (start_of <= end) & (end_of.isNull() | (end_of >= start))))
    scans = scan_data.select("sku", "store_id", *bits.mask("sold", lambda start, end: F.col("week_ending").between(start, end)))
    pairs = (dealt(log.unionByName(scans, allowMissingColumns=True), "sku", "store_id").groupBy("sku", "store_id")
             .agg(*bits.combined("open"), *bits.combined("sold")))
    held_and_selling = []
    for i in range(len(bits.periods)):
        held_and_selling += [F.count_if(bits.has("open", i)).alias(f"pairs_{i}"), F.count_if(bits.has("open", i) & bits.has("sold", i)).alias(f"selling_{i}")]

    def measures(i: int, period: str) -> F.Column:
        held, selling = F.col(f"pairs_{i}"), F.col(f"selling_{i}")
        share = F.round(F.lit(100.0) * selling.cast("decimal(20,0)") / F.nullif(held, F.lit(0)), 2).cast("double")
        return F.struct(F.lit(period).alias("period"), *(F.col(f"{name}_{i}").alias(name) for name in counted),
                        held.alias("overlapping_pairs"), (held - selling).alias("voids"), share.alias("pct_selling"))

    return rows.crossJoin(pairs.agg(*held_and_selling)).select(F.inline(F.array(*(measures(i, period) for i, (period, *_) in enumerate(bits.periods)))))


DISTRIBUTION_METRICS_SQL = f"""
WITH p AS (SELECT * FROM {periods_sql_values()}),
ov AS (SELECT DISTINCT p.period, a.sku, a.store_id FROM distribution_log a JOIN p
       ON a.authorized_date <= p.end_date AND (a.deauthorized_date IS NULL OR a.deauthorized_date >= p.start_date)),
sc AS (SELECT DISTINCT p.period, s.sku, s.store_id FROM scan_data s JOIN p ON s.week_ending BETWEEN p.start_date AND p.end_date),
pr AS (SELECT ov.period, count(*) n, count(sc.sku) sel FROM ov LEFT JOIN sc USING (period, sku, store_id) GROUP BY 1)
SELECT p.period,
  (SELECT count(*) FROM distribution_log WHERE authorized_date BETWEEN p.start_date AND p.end_date),
  (SELECT count(*) FROM distribution_log WHERE deauthorized_date BETWEEN p.start_date AND p.end_date),
  (SELECT count(*) FROM distribution_log WHERE authorized_date <= p.end_date
     AND (deauthorized_date IS NULL OR deauthorized_date > p.end_date)),
  COALESCE(pr.n, 0), COALESCE(pr.n - pr.sel, 0),
  CASE WHEN pr.n > 0 THEN round(100.0 * pr.sel / pr.n, 2) END
FROM p LEFT JOIN pr USING (period)
"""


# --- freshness -----------------------------------------------------------------------------

TRACKED_DATES = (
    ("scan_data", "week_ending"), ("purchase_orders", "po_date"), ("shipments", "ship_date"),
    ("shipments", "delivery_date"), ("deductions", "deduction_date"), ("disputes", "filed_date"),
    ("remittances", "received_date"), ("chargebacks", "month"), ("distribution_log", "authorized_date"),
    ("storefront_events", "occurred_at"),
)


def data_windows(spark: SparkSession, paths: dict[str, str], tracked=TRACKED_DATES) -> DataFrame:
    """First date, last date and non-null count of each tracked date column (raw rows).

    ``paths`` names the Parquet folder of each table.  Counts come from the statistics in the
    files' footers, and so do the dates of columns without nulls; only the others (a row group
    of nulls has no least date) and timestamps are scanned.
    """
    footers = spark.newSession()  # the settings below stay in this session
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    parts = []
    for table in dict.fromkeys(t for t, _ in tracked):
        columns = [c for t, c in tracked if t == table]
        df = footers.read.parquet(paths[table])
        rows, *filled = df.agg(F.count("*"), *map(F.count, columns)).first()
        for column, n in zip(columns, filled):
            stated = n == rows and n and df.schema[column].dataType == DateType()
            held = df if stated else df.filter(F.col(column).isNotNull())  # a filter keeps Spark from asking the footers
            day = F.to_date(column)
            parts.append(held.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date")).select(
                F.lit(f"{table}.{column}").alias("source"), "first_date", "last_date", F.lit(n or 0).cast("bigint").alias("filled")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DATA_WINDOWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}', min(CAST({c} AS DATE)), max(CAST({c} AS DATE)), count({c}) FROM {t}" for t, c in TRACKED_DATES)


# --- cost and margin -------------------------------------------------------------------------

COST_BASES = ("units", "standard_cost", "manufactured_cost", "loaded_standard_cost", "loaded_actual_cost", "freight_overhead", "price_variance", "revenue")


def cost_margin_metrics(monthly_costs: DataFrame, purchase_orders: DataFrame, storefront_events: DataFrame, periods: DataFrame) -> DataFrame:
    """What the goods made in each period cost, and the margins and price variance derived from it.

    Costs are the month's units times the unit costs of ``supply.sku_cost_rollup``, for months
    that start in the period; revenue is that of wholesale and web orders.  Derived
    percentages (2 places, null on a zero base): loaded_actual_pct and loaded_standard_pct =
    100 x (1 - loaded cost / revenue), price_variance_pct = 100 x price_variance / standard_cost.
    """
    made = sku_cost_rollup(monthly_costs)
    cost = lambda c: F.sum(F.col("units") * F.col(c))
    months = made.groupBy(F.col("month").alias("day")).agg(
        F.sum("units").cast("double").alias("units"), cost("standard").alias("standard_cost"), cost("manufactured").alias("manufactured_cost"),
        cost("loaded_standard").alias("loaded_standard_cost"), cost("loaded_actual").alias("loaded_actual_cost"),
        (cost("loaded_actual") - cost("manufactured")).alias("freight_overhead"), F.sum("price_variance").cast("double").alias("price_variance"))
    web = distinct_events(storefront_events.filter(F.col("event_type") == "order_created"), ["occurred_at", "amount"])
    sold = (purchase_orders.select(F.col("po_date").alias("day"), F.col("total_value").alias("revenue"))
            .unionByName(web.select(F.to_date("occurred_at").alias("day"), F.col("amount").alias("revenue")))
            .groupBy("day").agg(F.sum("revenue").cast("double").alias("revenue")))
    sums = (by_period(months.unionByName(sold, allowMissingColumns=True), "day", periods).groupBy("period")
            .agg(*(F.sum(b).alias(b) for b in COST_BASES)))
    totals = periods.select("period").join(sums, "period", "left").fillna(0.0, list(COST_BASES))
    share = lambda part, base: 100 * F.col(part) / F.nullif(F.col(base), F.lit(0.0))
    rows = [("cost", b, F.col(b)) for b in COST_BASES]
    rows += [("margin", f"{kind}_pct", 100 - share(f"{kind}_cost", "revenue")) for kind in ("loaded_actual", "loaded_standard")]
    rows += [("margin", "price_variance_pct", share("price_variance", "standard_cost"))]
    return totals.select(F.inline(F.array(*(F.struct(
        F.lit(metric).alias("metric"), F.lit(basis).alias("basis"), "period", F.round(value, 2).cast(D24).alias("value")) for metric, basis, value in rows))))


COST_MARGIN_METRICS_SQL = f"""
WITH {EVENTS_CTE}, p AS (SELECT * FROM {periods_sql_values()}),
c AS (SELECT month d, units_basis u, standard_cost s, ingredient_cost + packaging_cost + conversion_cost m,
             COALESCE(freight_cost, 0) + COALESCE(overhead_cost, 0) x FROM monthly_costs),
r AS (SELECT po_date d, total_value v FROM purchase_orders
      UNION ALL SELECT CAST(occurred_at AS DATE), amount FROM events WHERE event_type = 'order_created'),
t AS (SELECT period, COALESCE(sum(u), 0) u, COALESCE(sum(u * s), 0) s, COALESCE(sum(u * m), 0) m, COALESCE(sum(u * x), 0) x,
             COALESCE((SELECT sum(v) FROM r WHERE r.d BETWEEN start_date AND end_date), 0) v
      FROM p LEFT JOIN c ON c.d BETWEEN start_date AND end_date GROUP BY period, start_date, end_date),
f AS (SELECT period, CAST(u AS DOUBLE) u, CAST(s AS DOUBLE) s, CAST(m AS DOUBLE) m, CAST(x AS DOUBLE) x, CAST(v AS DOUBLE) v FROM t)
SELECT metric, basis, period, CAST(round(value, 2) AS DECIMAL(24,2)) FROM (
  SELECT period, UNNEST([
    {{'metric': 'cost', 'basis': 'units', 'value': u}}, {{'metric': 'cost', 'basis': 'standard_cost', 'value': s}},
    {{'metric': 'cost', 'basis': 'manufactured_cost', 'value': m}}, {{'metric': 'cost', 'basis': 'loaded_standard_cost', 'value': s + x}},
    {{'metric': 'cost', 'basis': 'loaded_actual_cost', 'value': m + x}}, {{'metric': 'cost', 'basis': 'freight_overhead', 'value': x}},
    {{'metric': 'cost', 'basis': 'price_variance', 'value': m - s}}, {{'metric': 'cost', 'basis': 'revenue', 'value': v}},
    {{'metric': 'margin', 'basis': 'loaded_actual_pct', 'value': CASE WHEN v <> 0 THEN 100 - 100 * (m + x) / v END}},
    {{'metric': 'margin', 'basis': 'loaded_standard_pct', 'value': CASE WHEN v <> 0 THEN 100 - 100 * (s + x) / v END}},
    {{'metric': 'margin', 'basis': 'price_variance_pct', 'value': CASE WHEN s <> 0 THEN 100 * (m - s) / s END}}], recursive := true) FROM f)
"""


# --- all-time margin ladder ------------------------------------------------------------------

def margin_ladder(contribution: DataFrame, freight: DataFrame, overhead: DataFrame,
                  product_master: DataFrame) -> DataFrame:
    """All-time margins from gross to fully loaded, in the long metric form.

    gross_at_standard_pct = 100 x (gross - COGS) / gross and contribution_pct = 100 x
    contribution / gross over all channels of ``contribution``; gross_at_landed_pct = 100 x
    (1 - units x landed cost / gross) over the ordered-unit cost basis; sku_loaded_min_pct
    and sku_loaded_max_pct are the lowest and highest 100 x (1 - loaded / wholesale price)
    of SKUs with ordered units, where loaded = COGS + allocated freight + allocated
    overhead per unit.  Every input is already one row per channel or SKU, so the ladder is
    a handful of one-row aggregates.  Values have 2 places; null on a zero base.
    """
    ch = contribution.agg(F.sum("gross").alias("gross"), F.sum(F.col("gross") - F.col("cogs")).alias("gm"),
                          F.sum("contribution").alias("cm"))
    costs = product_master.select("sku", "cogs_per_unit", "landed_cost_per_unit", "wholesale_price")
    basis = freight.select("sku", "units", "freight_per_unit").join(costs, "sku")
    landed = basis.agg(F.sum(F.col("units") * F.col("landed_cost_per_unit")).alias("landed"))
    loaded = (F.col("cogs_per_unit").cast("double") + F.coalesce("freight_per_unit", F.lit(0.0))
              + F.coalesce("overhead_per_unit", F.lit(0.0)))
    sku = (basis.filter((F.col("units") > 0) & (F.col("wholesale_price") > 0))
           .join(overhead.select("sku", "overhead_per_unit"), "sku", "left")
           .select((F.lit(100.0) * (F.lit(1.0) - loaded / F.col("wholesale_price").cast("double"))).alias("m"))
           .agg(F.min("m").alias("lo"), F.max("m").alias("hi")))
    d = ch.crossJoin(landed).crossJoin(sku)
    g = F.col("gross")

    def share(num):
        return F.when(g != 0, F.round(F.lit(100) * num.cast("decimal(28,8)") / g, 2))

    rows = [("gross_at_standard_pct", share(F.col("gm"))),
            ("contribution_pct", share(F.col("cm"))),
            ("gross_at_landed_pct", share(g - F.col("landed"))),
            ("sku_loaded_min_pct", F.round("lo", 2)),
            ("sku_loaded_max_pct", F.round("hi", 2))]
    out = d.select(F.inline(F.array(*[F.struct(F.lit(b).alias("basis"), v.cast(D24).alias("value"))
                                        for b, v in rows])))
    return out.select(F.lit("margin").alias("metric"), "basis", F.lit("all_time").alias("period"), "value")


MARGIN_LADDER_SQL = f"""
WITH ch AS (SELECT * FROM ({CHANNEL_CONTRIBUTION_SQL}) x),
fr AS (SELECT * FROM ({FREIGHT_ALLOCATION_SQL}) f(sku, dens, cls, units, fpu, pen)),
oh AS (SELECT * FROM ({OVERHEAD_ALLOCATION_SQL}) o(sku, units, opu, eff)),
t AS (SELECT sum(gross) g, sum(gross - cogs) gm, sum(contribution) cm FROM ch),
l AS (SELECT sum(fr.units * pm.landed_cost_per_unit) landed FROM fr JOIN product_master pm USING (sku)),
s AS (SELECT min(m) lo, max(m) hi FROM (
        SELECT 100.0 * (1.0 - (CAST(pm.cogs_per_unit AS DOUBLE) + COALESCE(fr.fpu, 0) + COALESCE(oh.opu, 0))
                              / CAST(pm.wholesale_price AS DOUBLE)) m
        FROM fr JOIN product_master pm USING (sku) LEFT JOIN oh USING (sku)
        WHERE fr.units > 0 AND pm.wholesale_price > 0))
SELECT 'margin', b, 'all_time', CAST(v AS DECIMAL(24,2)) FROM (
  SELECT 'gross_at_standard_pct' b, CASE WHEN g <> 0 THEN round(100 * CAST(gm AS DECIMAL(28,8)) / g, 2) END v FROM t
  UNION ALL SELECT 'contribution_pct', CASE WHEN g <> 0 THEN round(100 * CAST(cm AS DECIMAL(28,8)) / g, 2) END FROM t
  UNION ALL SELECT 'gross_at_landed_pct', CASE WHEN g <> 0 THEN round(100 * CAST(g - landed AS DECIMAL(28,8)) / g, 2) END
            FROM t, l
  UNION ALL SELECT 'sku_loaded_min_pct', round(lo, 2) FROM s
  UNION ALL SELECT 'sku_loaded_max_pct', round(hi, 2) FROM s)
"""
