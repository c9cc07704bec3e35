"""Data-quality checks.  Each returns the violating rows (an empty result passes) unless its
grain says otherwise.

Column checks of one table are evaluated together in a single aggregation over one scan
(``count_if`` per rule); uniqueness and reference checks need their own keyed
aggregation or anti-join, both of which combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numeric import ratio
from ledgerline.operators.versions import current_disputes, distinct_events
from ledgerline.plans.conform import dispute_totals_by_deduction, partner_channels, web_orders
from ledgerline.plans.marts import CHANNEL_CONTRIBUTION_SQL, order_shipped_units
from ledgerline.plans.reference_sql import (CURRENT_DISPUTES_CTE, EVENTS_CTE, ORDER_LINES_CTE,
                                            SHIPMENT_LINES_CTE, WEB_ORDERS_CTE)
from ledgerline.sources.staging import order_lines, shipment_lines, web_order_lines


# --- the publishing gate ---------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One column check.  kind: not_null, unique, accepted, bounds, references or rule.

    argument: accepted -> list of values; bounds -> (low, high); references ->
    (parent_table, parent_column) or (parent_table, (parent columns...)) matching
    ``columns`` one to one, for a composite key; rule -> a SQL boolean expression over the
    row's columns that must hold (a null result passes, as in a table constraint).
    severity "error" blocks publishing; "warn" reports only.
    """
    name: str
    table: str
    kind: str
    columns: tuple
    argument: object = field(default=None)
    severity: str = "error"


DEDUCTION_TYPES = ("short_ship", "promo_billback", "slotting", "late_delivery", "label_fine", "pallet_fine",
                   "spoilage", "damaged", "pricing_error")
CHARGEBACK_REASONS = ("short_ship", "late_delivery", "receiving_discrepancy", "label_fine", "damaged",
                      "pricing_error")

# The default gate over the raw feeds: keys present and unique, enumerations closed,
# amounts in range, and every foreign key resolvable.
DEFAULT_CHECKS = (
    Check("product_master_sku_not_null", "product_master", "not_null", ("sku",)),
    Check("product_master_sku_unique", "product_master", "unique", ("sku",)),
    Check("product_master_price_bounds", "product_master", "bounds", ("wholesale_price",), (0, 100000)),
    Check("trade_partners_id_unique", "trade_partners", "unique", ("partner_id",)),
    Check("trade_partners_channel_accepted", "trade_partners", "accepted", ("channel_type",), ("retailer", "distributor")),
    Check("stores_id_unique", "stores", "unique", ("store_id",)),
    Check("stores_tier_accepted", "stores", "accepted", ("volume_tier",), ("high", "medium", "low")),
    Check("stores_retailer_references", "stores", "references", ("retailer_id",), ("trade_partners", "partner_id")),
    Check("distribution_log_sku_references", "distribution_log", "references", ("sku",), ("product_master", "sku")),
    Check("distribution_log_store_references", "distribution_log", "references", ("store_id",), ("stores", "store_id")),
    Check("purchase_orders_id_unique", "purchase_orders", "unique", ("order_id",)),
    Check("purchase_orders_partner_references", "purchase_orders", "references", ("partner_id",),
          ("trade_partners", "partner_id")),
    Check("purchase_orders_units_bounds", "purchase_orders", "bounds", ("total_units",), (0, 10000000)),
    Check("shipments_id_unique", "shipments", "unique", ("shipment_id",)),
    Check("shipments_order_references", "shipments", "references", ("order_id",), ("purchase_orders", "order_id")),
    Check("shipments_carrier_not_null", "shipments", "not_null", ("carrier",), severity="warn"),
    Check("remittances_id_unique", "remittances", "unique", ("remittance_id",)),
    Check("remittances_partner_references", "remittances", "references", ("partner_id",),
          ("trade_partners", "partner_id")),
    Check("deductions_id_unique", "deductions", "unique", ("deduction_id",)),
    Check("deductions_type_accepted", "deductions", "accepted", ("deduction_type",), DEDUCTION_TYPES),
    Check("deductions_amount_bounds", "deductions", "bounds", ("amount",), (0, 10000000)),
    Check("deductions_order_references", "deductions", "references", ("order_id",), ("purchase_orders", "order_id")),
    Check("chargebacks_id_unique", "chargebacks", "unique", ("chargeback_id",)),
    Check("chargebacks_reason_accepted", "chargebacks", "accepted", ("reason",), CHARGEBACK_REASONS),
    Check("chargebacks_partner_references", "chargebacks", "references", ("partner_id",),
          ("trade_partners", "partner_id")),
)

SUITE_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("failures", T.LongType()),
])


def row_violation(check: Check) -> F.Column:
    """Predicate true for a violating row of a row-level check (nulls pass except not_null)."""
    c = F.col(check.columns[0])
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted":
        return c.isNotNull() & ~c.isin(list(check.argument))
    if check.kind == "bounds":
        low, high = check.argument
        return c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))
    if check.kind == "rule":
        return F.coalesce(~F.expr(check.argument), F.lit(False))
    raise ValueError(check.kind)


ROW_KINDS = ("not_null", "accepted", "bounds", "rule")


def _parent_columns(check: Check) -> list[str]:
    parent_cols = check.argument[1]
    return [parent_cols] if isinstance(parent_cols, str) else list(parent_cols)


def check_violations(tables: dict[str, DataFrame], check: Check) -> DataFrame:
    """The violating rows (or keys) of one check, for inspection."""
    df = tables[check.table]
    cols = list(check.columns)
    if check.kind in ROW_KINDS:
        return df.filter(row_violation(check))
    if check.kind == "unique":
        keyed = df.select(*cols)
        for c in cols:
            keyed = keyed.filter(F.col(c).isNotNull())
        return keyed.groupBy(*cols).count().filter(F.col("count") > 1)
    if check.kind == "references":
        parent = tables[check.argument[0]].select(
            *[F.col(p).alias(c) for p, c in zip(_parent_columns(check), cols)]).distinct()
        child = df.select(*cols)
        for c in cols:
            child = child.filter(F.col(c).isNotNull())
        return child.distinct().join(parent, cols, "left_anti")
    raise ValueError(check.kind)


def data_quality_suite(tables: dict[str, DataFrame], checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Failure count per named check, with ``passed`` = no failures.

    Row-level checks of one table share one aggregation; each unique or reference check is
    one keyed aggregation.  All results are tiny and unioned.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    by_table: dict[str, list[Check]] = {}
    for chk in checks:
        if chk.kind in ROW_KINDS:
            by_table.setdefault(chk.table, []).append(chk)
        else:
            v = check_violations(tables, chk)
            parts.append(v.agg(F.count("*").alias("failures")).select(
                F.lit(chk.name).alias("check_name"), F.lit(chk.table).alias("table_name"),
                F.lit(chk.kind).alias("kind"), F.col("failures").cast("bigint")))
    for table, group in by_table.items():
        counts = tables[table].agg(*[F.count_if(row_violation(c)).alias(f"c{i}") for i, c in enumerate(group)])
        stack = F.inline(F.array(*[F.struct(F.lit(c.name).alias("check_name"), F.lit(c.table).alias("table_name"),
                                             F.lit(c.kind).alias("kind"), F.col(f"c{i}").cast("bigint").alias("failures"))
                                   for i, c in enumerate(group)]))
        parts.append(counts.select(stack))
    out = spark.createDataFrame([], SUITE_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def quality_suite_sql(checks: Sequence[Check] = DEFAULT_CHECKS) -> str:
    """Reference SQL for a check list: one SELECT per check."""
    selects = []
    for c in checks:
        col = c.columns[0]
        if c.kind == "not_null":
            q = f"SELECT count(*) FROM {c.table} WHERE {col} IS NULL"
        elif c.kind == "accepted":
            vals = ", ".join(f"'{v}'" for v in c.argument)
            q = f"SELECT count(*) FROM {c.table} WHERE {col} IS NOT NULL AND {col} NOT IN ({vals})"
        elif c.kind == "bounds":
            q = f"SELECT count(*) FROM {c.table} WHERE {col} < {c.argument[0]} OR {col} > {c.argument[1]}"
        elif c.kind == "rule":
            q = f"SELECT count(*) FROM {c.table} WHERE NOT ({c.argument})"
        elif c.kind == "unique":
            q = (f"SELECT count(*) FROM (SELECT {col} FROM {c.table} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING count(*) > 1)")
        elif len(c.columns) == 1:
            pt, pc = c.argument[0], _parent_columns(c)[0]
            q = (f"SELECT count(DISTINCT {col}) FROM {c.table} WHERE {col} IS NOT NULL "
                 f"AND {col} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)")
        else:
            pt, pcs = c.argument[0], _parent_columns(c)
            keys = ", ".join(c.columns)
            present = " AND ".join(f"{k} IS NOT NULL" for k in c.columns)
            match = " AND ".join(f"p.{p} = x.{k}" for p, k in zip(pcs, c.columns))
            q = (f"SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {c.table} WHERE {present}) x "
                 f"WHERE NOT EXISTS (SELECT 1 FROM {pt} p WHERE {match})")
        selects.append(f"SELECT '{c.name}', '{c.table}', '{c.kind}', ({q}) AS f, ({q}) = 0")
    return "\nUNION ALL\n".join(selects)


DATA_QUALITY_SUITE_SQL = quality_suite_sql()


class QualityGateError(RuntimeError):
    """Raised when a quality suite has failures and publishing must not proceed."""


def assert_quality(results: DataFrame) -> None:
    """Block publishing: raise if any check failed (one tiny collect of failed names)."""
    failed = [r["check_name"] for r in results.filter(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(sorted(failed))}")


# --- arithmetic and grain checks -------------------------------------------------------

def check_line_totals(purchase_orders: DataFrame, storefront_events: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Order lines whose total differs from units x price by more than ``tolerance``.

    Web orders come with their events, which may arrive twice; only the lines that fail are
    shuffled to drop the repeats.
    """
    tolerated = F.lit(tolerance).cast("decimal(10,4)")

    def failing(lines: DataFrame, source: str, units: str) -> DataFrame:
        diff = (F.col("line_total") - F.col(units) * F.col("unit_price")).cast("decimal(20,2)")
        return lines.withColumn("difference", diff).filter(F.abs("difference") > tolerated).select(
            F.lit(source).alias("source"), *(["event_id"] if "event_id" in lines.columns else []), "order_id", "line_number", "sku",
            F.col(units).alias("units"), "unit_price", "line_total", "difference")

    web = web_order_lines(storefront_events.filter(F.col("event_type") == "order_created"))
    return failing(order_lines(purchase_orders), "wholesale", "units_ordered").unionByName(failing(web, "dtc", "quantity").distinct().drop("event_id"))


CHECK_LINE_TOTALS_SQL = f"""
WITH {ORDER_LINES_CTE}, {EVENTS_CTE},
wl AS (SELECT order_id, UNNEST(generate_series(1, len(lines))) n, UNNEST(lines) l FROM events WHERE event_type = 'order_created'),
al AS (SELECT 'wholesale' s, order_id, line_number n, sku, units_ordered u, unit_price p, line_total t FROM order_lines
       UNION ALL SELECT 'dtc', order_id, CAST(n AS INTEGER), l.sku, l.quantity, l.unit_price, l.line_total FROM wl)
SELECT s, order_id, n, sku, u, p, t, CAST(t - u * p AS DECIMAL(20,2)) FROM al WHERE abs(t - u * p) > 0.01
"""


def check_net_within_gross(remittances: DataFrame) -> DataFrame:
    """Remittances with net above gross, or net not equal to gross minus stated deductions."""
    gap = (F.col("gross_amount") - F.col("total_deductions") - F.col("net_amount")).cast("decimal(14,2)")
    r = remittances.withColumn("gap", gap)
    cols = ["remittance_id", "rule", "gross_amount", "net_amount", "gap"]
    over = r.filter(F.col("net_amount") > F.col("gross_amount")).withColumn("rule", F.lit("net_over_gross"))
    mismatch = r.filter(F.col("gap") != 0).withColumn("rule", F.lit("net_mismatch"))
    return over.select(cols).unionByName(mismatch.select(cols))


CHECK_NET_WITHIN_GROSS_SQL = """
SELECT remittance_id, 'net_over_gross', gross_amount, net_amount, gross_amount - total_deductions - net_amount
FROM remittances WHERE net_amount > gross_amount
UNION ALL
SELECT remittance_id, 'net_mismatch', gross_amount, net_amount, gross_amount - total_deductions - net_amount
FROM remittances WHERE net_amount <> gross_amount - total_deductions
"""


def check_recovery_bounded(deductions: DataFrame, disputes: DataFrame) -> DataFrame:
    """Deductions whose current disputes recovered more than was deducted."""
    d = deductions.select("deduction_id", "amount").join(dispute_totals_by_deduction(disputes), "deduction_id")
    return d.filter(F.col("recovered") > F.col("amount")).select("deduction_id", "amount", "recovered")


CHECK_RECOVERY_BOUNDED_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
t AS (SELECT deduction_id, CAST(sum(COALESCE(recovered_amount, 0)) AS DECIMAL(20,2)) r FROM current_disputes GROUP BY 1)
SELECT d.deduction_id, d.amount, t.r FROM deductions d JOIN t USING (deduction_id) WHERE t.r > d.amount
"""


def check_itemized_within_withheld(remittances: DataFrame, deductions: DataFrame) -> DataFrame:
    """Partners whose itemized deductions exceed what their remittances withheld."""
    w = remittances.groupBy("partner_id").agg(F.sum(F.col("gross_amount") - F.col("net_amount")).alias("withheld"))
    i = deductions.groupBy("partner_id").agg(F.sum("amount").alias("itemized"))
    d = w.join(i, "partner_id", "full")
    d = d.select("partner_id", F.coalesce("withheld", F.lit(0)).cast("decimal(24,2)").alias("withheld"),
                 F.coalesce("itemized", F.lit(0)).cast("decimal(24,2)").alias("itemized"))
    return d.filter(F.col("itemized") > F.col("withheld"))


CHECK_ITEMIZED_WITHIN_WITHHELD_SQL = """
WITH w AS (SELECT partner_id, sum(gross_amount - net_amount) w FROM remittances GROUP BY 1),
i AS (SELECT partner_id, sum(amount) i FROM deductions GROUP BY 1),
j AS (SELECT COALESCE(w.partner_id, i.partner_id) p, CAST(COALESCE(w.w, 0) AS DECIMAL(24,2)) w,
             CAST(COALESCE(i.i, 0) AS DECIMAL(24,2)) i FROM w FULL JOIN i ON w.partner_id = i.partner_id)
SELECT p, w, i FROM j WHERE i > w
"""


# --- plausibility bands ----------------------------------------------------------------

# Expected recovery rate per evidence tier, checked with a tolerance of 0.03.
RECOVERY_CURVE = (("strong", 0.65), ("moderate", 0.27), ("weak", 0.13))


def check_band_rates(purchase_orders: DataFrame, shipments: DataFrame, deductions: DataFrame,
                     chargebacks: DataFrame, disputes: DataFrame, channel_margins: DataFrame | None = None,
                     fill_band=(0.85, 1.0), leakage_band=(0.01, 0.09), margin_band=(0.05, 0.85),
                     recovery_curve=RECOVERY_CURVE, recovery_tolerance: float = 0.03) -> DataFrame:
    """Values outside their plausibility band: fill rate per partner, wholesale trade
    leakage, recovery rate per evidence tier, and (given ``channel_margins``, the output of
    channel_contribution) contribution margin per channel.  Values are rounded to 4 places
    before comparing."""
    spark = purchase_orders.sparkSession
    shipped = order_shipped_units(shipments)
    fill = (purchase_orders.join(shipped, "order_id")
            .groupBy("partner_id").agg(F.sum("shipped_units").alias("s"), F.sum("total_units").alias("o"))
            .select(F.lit("fill_rate").alias("check_name"), F.col("partner_id").alias("subject"),
                    ratio("s", "o", 4).alias("value"),
                    F.lit(fill_band[0]).cast("double").alias("low"), F.lit(fill_band[1]).cast("double").alias("high")))
    ded = deductions.agg(F.sum("amount").alias("d"))
    cb = chargebacks.agg(F.sum("amount").alias("c"))
    ov = purchase_orders.agg(F.sum("total_value").alias("v"))
    leak = (ded.crossJoin(cb).crossJoin(ov)
            .select(F.lit("trade_leakage").alias("check_name"), F.lit("wholesale").alias("subject"),
                    ratio(F.coalesce("d", F.lit(0)) + F.coalesce("c", F.lit(0)), "v", 4).alias("value"),
                    F.lit(leakage_band[0]).cast("double").alias("low"),
                    F.lit(leakage_band[1]).cast("double").alias("high")))
    curve = spark.createDataFrame([(t, float(e)) for t, e in recovery_curve], "evidence_quality string, expected double")
    cur = current_disputes(disputes, ["deduction_id", "evidence_quality", "outcome", "recovered_amount"]) \
        .filter(F.col("outcome") != "pending")
    rec = (cur.join(deductions.select("deduction_id", "amount"), "deduction_id")
           .groupBy("evidence_quality").agg(F.sum(F.coalesce("recovered_amount", F.lit(0))).alias("r"),
                                            F.sum("amount").alias("d"))
           .join(F.broadcast(curve), "evidence_quality")
           .select(F.lit("recovery_rate").alias("check_name"), F.col("evidence_quality").alias("subject"),
                   ratio("r", "d", 4).alias("value"),
                   F.round(F.col("expected") - recovery_tolerance, 4).alias("low"),
                   F.round(F.col("expected") + recovery_tolerance, 4).alias("high")))
    parts = [fill, leak, rec]
    if channel_margins is not None:
        parts.append(channel_margins.filter(F.col("gross") > 0).select(
            F.lit("channel_margin").alias("check_name"), F.col("channel").alias("subject"),
            ratio("contribution", "gross", 4, positive_base=True).alias("value"),
            F.lit(margin_band[0]).cast("double").alias("low"), F.lit(margin_band[1]).cast("double").alias("high")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))


def check_channel_margin(channel_margins: DataFrame, low: str = "0.05", high: str = "0.85") -> DataFrame:
    """Channels of channel_contribution whose contribution is an implausible share of gross."""
    share = {name: F.col("gross") * F.lit(value).cast("decimal(4,2)") for name, value in (("low", low), ("high", high))}
    outside = (F.col("contribution") < share["low"]) | (F.col("contribution") > share["high"])
    margin = F.try_divide(F.col("contribution").cast("double"), F.col("gross").cast("double"))
    return channel_margins.where((F.col("gross") > 0) & outside).select("channel", "gross", "contribution", margin.alias("margin"))


CHECK_CHANNEL_MARGIN_SQL = f"""
SELECT channel, gross, contribution, CAST(contribution AS DOUBLE) / CAST(gross AS DOUBLE) FROM ({CHANNEL_CONTRIBUTION_SQL}) c
WHERE gross > 0 AND (contribution < 0.05 * gross OR contribution > 0.85 * gross)
"""


# --- cause and effect ------------------------------------------------------------------

def fulfilment_events(shipments: DataFrame, purchase_orders: DataFrame, trade_partners: DataFrame,
                      distributor_days: int = 12) -> DataFrame:
    """Observed fulfilment failures per (partner_id, sku, month, reason):

    short_ship (a line shipped fewer units than ordered; month of ship_date),
    late_delivery (delivered after the request for retailers, after po_date +
    ``distributor_days`` for distributors; month of delivery_date) and
    receiving_discrepancy (fewer units received than shipped; month of delivery_date).
    """
    orders = purchase_orders.select("order_id", "partner_id", "po_date", "requested_ship_date") \
        .join(partner_channels(trade_partners), "partner_id", "left")
    lines = shipment_lines(shipments).join(orders, "order_id")
    late = (F.when(F.col("channel") == "distributor",
                   F.col("delivery_date") > F.date_add("po_date", distributor_days))
            .otherwise(F.col("delivery_date") > F.col("requested_ship_date")))
    ev = lines.select(
        "partner_id", "sku",
        F.array(
            F.when(F.col("units_shipped") < F.col("units_ordered"),
                   F.struct(F.lit("short_ship").alias("reason"), F.trunc("ship_date", "month").alias("month"))),
            F.when(late, F.struct(F.lit("late_delivery").alias("reason"), F.trunc("delivery_date", "month").alias("month"))),
            F.when(F.col("units_received") < F.col("units_shipped"),
                   F.struct(F.lit("receiving_discrepancy").alias("reason"),
                            F.trunc("delivery_date", "month").alias("month")))).alias("ev"))
    return (ev.select("partner_id", "sku", F.explode("ev").alias("e")).filter(F.col("e").isNotNull())
            .select("partner_id", "sku", F.col("e.month").alias("month"), F.col("e.reason").alias("reason"))
            .distinct())


OPERATIONAL_REASONS = ("short_ship", "late_delivery", "receiving_discrepancy")


def unsupported_chargebacks(chargebacks: DataFrame, shipments: DataFrame, purchase_orders: DataFrame,
                            trade_partners: DataFrame, distributor_days: int = 12) -> DataFrame:
    """Operational fines with no matching fulfilment event for partner, SKU, month and reason."""
    ev = fulfilment_events(shipments, purchase_orders, trade_partners, distributor_days)
    fines = chargebacks.filter(F.col("reason").isin(*OPERATIONAL_REASONS))
    return (fines.join(ev, ["partner_id", "sku", "month", "reason"], "left_anti")
            .select("chargeback_id", "partner_id", "sku", "month", "reason", "amount"))


UNSUPPORTED_CHARGEBACKS_SQL = f"""
WITH {SHIPMENT_LINES_CTE},
o AS (SELECT o.order_id, o.partner_id, o.po_date, o.requested_ship_date, p.channel_type ch
      FROM purchase_orders o LEFT JOIN trade_partners p USING (partner_id)),
l AS (SELECT * FROM shipment_lines JOIN o USING (order_id)),
ev AS (SELECT partner_id, sku, date_trunc('month', ship_date) m, 'short_ship' r FROM l WHERE units_shipped < units_ordered
       UNION ALL SELECT partner_id, sku, date_trunc('month', delivery_date), 'late_delivery' FROM l
       WHERE CASE WHEN ch = 'distributor' THEN delivery_date > po_date + 12 ELSE delivery_date > requested_ship_date END
       UNION ALL SELECT partner_id, sku, date_trunc('month', delivery_date), 'receiving_discrepancy' FROM l
       WHERE units_received < units_shipped)
SELECT c.chargeback_id, c.partner_id, c.sku, c.month, c.reason, c.amount FROM chargebacks c
WHERE c.reason IN ('short_ship', 'late_delivery', 'receiving_discrepancy')
  AND NOT EXISTS (SELECT 1 FROM ev WHERE ev.partner_id = c.partner_id AND ev.sku = c.sku
                  AND CAST(ev.m AS DATE) = c.month AND ev.r = c.reason)
"""


# --- metric gates ----------------------------------------------------------------------

METRIC_KEYS = ["metric", "basis", "period"]


def check_metric_drift(actual: DataFrame, locked: DataFrame, money_tolerance: float = 0.02,
                       rate_points: float = 0.5) -> DataFrame:
    """Compare computed metrics with locked values, one row per locked metric.

    count: exact; money: within ``money_tolerance`` relative; rate: within ``rate_points``
    absolute.  A locked 0 passes only an actual 0; a missing actual is ``missing``.
    """
    a = actual.select(*METRIC_KEYS, F.col("value").cast("double").alias("actual"))
    lk = locked.select(*METRIC_KEYS, "kind", F.col("value").cast("double").alias("locked"))
    d = lk.join(a, METRIC_KEYS, "left")
    diff = F.abs(F.col("actual") - F.col("locked"))
    ok = (F.when(F.col("locked") == 0, F.col("actual") == 0)
          .when(F.col("kind") == "count", F.col("actual") == F.col("locked"))
          .when(F.col("kind") == "money", diff <= F.lit(money_tolerance) * F.abs(F.col("locked")))
          .when(F.col("kind") == "rate", diff <= F.lit(rate_points))
          .otherwise(F.lit(False)))
    status = F.when(F.col("actual").isNull(), "missing").when(ok, "pass").otherwise("fail")
    return d.select(*METRIC_KEYS, "locked", "actual", status.alias("status"))


RELATION_SCHEMA = "name string, total_basis string, part_bases array<string>, divisor double, period string"


def default_relations(periods=("cy2022", "cy2023", "cy2024", "all")) -> list[tuple]:
    """Wholesale = retailer + distributor, and combined = wholesale + web store, per period."""
    rows = []
    for p in periods:
        rows.append((f"b2b_parts_{p}", "b2b", ["retailer", "distributor"], 1.0, p))
        rows.append((f"combined_parts_{p}", "combined", ["b2b", "dtc"], 1.0, p))
    return rows


def check_metric_consistency(metrics: DataFrame, relations: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Check that parts add up to their total (or to total x divisor for annual figures).

    One row per relation: total, parts_sum = sum of parts / divisor, and status pass, fail
    or missing (a total or part without a metric row).
    """
    m = metrics.select("basis", "period", F.col("value").cast("double").alias("value"))
    rel = relations.select("name", "total_basis", "part_bases", "divisor", "period")
    total = rel.join(m.withColumnRenamed("basis", "total_basis").withColumnRenamed("value", "total"),
                     ["total_basis", "period"], "left")
    parts = (rel.select("name", "period", "divisor", F.explode("part_bases").alias("basis"))
             .join(m, ["basis", "period"], "left")
             .groupBy("name").agg((F.sum("value") / F.first("divisor")).alias("parts_sum"),
                                  F.count_if(F.col("value").isNull()).alias("missing_parts")))
    d = total.join(parts, "name", "left")
    status = (F.when(F.col("total").isNull() | (F.coalesce("missing_parts", F.lit(1)) > 0), "missing")
              .when(F.abs(F.col("parts_sum") - F.col("total")) <= F.lit(tolerance) * F.abs(F.col("total")), "pass")
              .otherwise("fail"))
    return d.select("name", "total", F.when(F.col("missing_parts") == 0, F.col("parts_sum")).alias("parts_sum"),
                    status.alias("status"))


CHECK_BAND_RATES_SQL = f"""
WITH {CURRENT_DISPUTES_CTE},
sh AS (SELECT order_id, sum(units_shipped) su FROM shipments GROUP BY 1),
f AS (SELECT partner_id, round(CAST(sum(su) AS DECIMAL(28,8)) / sum(total_units), 4) v
      FROM purchase_orders JOIN sh USING (order_id) GROUP BY 1 HAVING sum(total_units) > 0),
l AS (SELECT round(CAST(COALESCE((SELECT sum(amount) FROM deductions), 0) + COALESCE((SELECT sum(amount) FROM chargebacks), 0)
                   AS DECIMAL(28,8)) / (SELECT sum(total_value) FROM purchase_orders), 4) v),
c AS (SELECT * FROM (VALUES ('strong', 0.65), ('moderate', 0.27), ('weak', 0.13)) t(tier, e)),
r AS (SELECT x.evidence_quality tier, round(CAST(sum(COALESCE(x.recovered_amount, 0)) AS DECIMAL(28,8)) / sum(d.amount), 4) v
      FROM current_disputes x JOIN deductions d USING (deduction_id) WHERE x.outcome <> 'pending' GROUP BY 1
      HAVING sum(d.amount) > 0)
SELECT 'fill_rate', partner_id, v, 0.85, 1.0 FROM f WHERE v < 0.85 OR v > 1.0
UNION ALL SELECT 'trade_leakage', 'wholesale', v, 0.01, 0.09 FROM l WHERE v < 0.01 OR v > 0.09
UNION ALL SELECT 'recovery_rate', tier, v, round(e - 0.03, 4), round(e + 0.03, 4) FROM r JOIN c USING (tier)
          WHERE v < round(e - 0.03, 4) OR v > round(e + 0.03, 4)
"""
