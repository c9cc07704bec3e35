"""Money between the brand and its partners that somebody has to chase: orders still unpaid,
deductions without an order, and deductions filed under the wrong code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import DEFAULT_AS_OF
from ledgerline.functions.text import is_present, norm_key


def open_receivables(purchase_orders: DataFrame, remittances: DataFrame, trade_partners: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Orders not fully paid on ``as_of``, when a partner's payments clear its oldest orders first.

    Payments count gross, so deducted money is paid.  Running totals are kept per partner and
    day; single orders are only added up within the day on which a partner's payments run out,
    so no task holds all orders of a large partner.
    """
    orders = purchase_orders.where((F.col("po_date") <= as_of) & (F.col("total_value") > 0)).select("order_id", "partner_id", "po_date", "total_value")
    paid = remittances.where(F.col("received_date") <= as_of).groupBy("partner_id").agg(F.greatest(F.sum("gross_amount"), F.lit(0)).alias("paid"))
    daily = orders.groupBy("partner_id", "po_date").agg(F.sum("total_value").alias("ordered"))
    by_day = Window.partitionBy("partner_id").orderBy("po_date")
    days = (daily.withColumn("upto", F.sum("ordered").over(by_day)).join(paid, "partner_id", "left")
            .withColumn("credit", F.coalesce("paid", F.lit(0)) - (F.col("upto") - F.col("ordered")))  # what is left for the day's orders
            .where(F.col("credit") < F.col("ordered")).select("partner_id", "po_date", "credit"))
    unpaid = orders.join(days, ["partner_id", "po_date"])
    in_day = Window.partitionBy("partner_id", "po_date").orderBy("order_id")
    partly = unpaid.where("credit > 0").withColumn("left", F.sum("total_value").over(in_day) - F.col("credit")).where("left > 0")
    rest = unpaid.where("credit <= 0").withColumn("left", F.col("total_value")).unionByName(partly)
    terms = trade_partners.select("partner_id", "payment_terms_days")
    due = F.date_add("po_date", F.col("payment_terms_days"))
    return rest.join(terms, "partner_id", "left").select(
        "order_id", "partner_id", "po_date", due.alias("due_date"), "total_value",
        F.least("left", "total_value").cast("decimal(12,2)").alias("open_amount"), F.datediff(F.lit(as_of), due).alias("days_overdue"))


OPEN_RECEIVABLES_SQL = f"""
WITH o AS (SELECT order_id, partner_id, po_date, total_value,
                  sum(total_value) OVER (PARTITION BY partner_id ORDER BY po_date, order_id ROWS UNBOUNDED PRECEDING) upto
           FROM purchase_orders WHERE po_date <= DATE '{DEFAULT_AS_OF}' AND total_value > 0),
p AS (SELECT partner_id, greatest(sum(gross_amount), 0) paid FROM remittances WHERE received_date <= DATE '{DEFAULT_AS_OF}' GROUP BY 1)
SELECT order_id, o.partner_id, po_date, po_date + payment_terms_days, total_value,
       least(total_value, upto - COALESCE(paid, 0)), DATE '{DEFAULT_AS_OF}' - (po_date + payment_terms_days)
FROM o LEFT JOIN p ON p.partner_id = o.partner_id LEFT JOIN trade_partners t ON t.partner_id = o.partner_id
WHERE upto > COALESCE(paid, 0)
"""


RUN = r"[\p{L}\p{Nd}-]+"  # what an order id may not directly touch


def _mentioned(memo: Column, order_id: Column) -> Column:
    """Whether the memo holds the id with no letter, digit or hyphen directly beside it."""
    literal = F.regexp_replace(order_id, r"([^\p{L}\p{Nd}])", r"\\$1")
    return F.regexp_like(memo, F.concat(F.lit(r"(?<![\p{L}\p{Nd}-])"), literal, F.lit(r"(?![\p{L}\p{Nd}-])")))


def deduction_order_links(deductions: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """The order behind each deduction that came without one, if its memo names exactly one.

    Candidates are orders of the same partner whose id stands in the memo as a whole, in any
    case.  Memos and ids meet on runs of letters, digits and hyphens, so no memo is searched
    for every order; ids of several runs are then looked for in full.
    """
    unlinked = deductions.where("order_id is null").select("deduction_id", "partner_id", "deduction_type", "amount", F.lower("memo").alias("memo"))
    runs = F.array_distinct(F.concat(F.regexp_extract_all("memo", F.lit(RUN), F.lit(0)), F.array(F.lit(""))))
    words = unlinked.where(is_present("memo")).select("deduction_id", "partner_id", "memo", F.explode(runs).alias("run"))
    name = F.lower("order_id")
    named = purchase_orders.where(is_present("order_id")).select("partner_id", "order_id", name.alias("name"), F.regexp_extract(name, RUN, 0).alias("run"))
    whole = (F.col("name") == F.col("run")) | _mentioned(F.col("memo"), F.col("name"))
    found = words.join(named, ["partner_id", "run"]).where(whole).select("deduction_id", "order_id").distinct()
    links = found.groupBy("deduction_id").agg(F.count("*").cast("int").alias("candidates"), F.min("order_id").alias("order_id"))
    return unlinked.join(links, "deduction_id", "left").select(
        "deduction_id", "partner_id", "deduction_type", "amount", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("order_id")).alias("order_id"))


DEDUCTION_ORDER_LINKS_SQL = r"""
WITH c AS (
  SELECT deduction_id, count(DISTINCT o.order_id) n, min(o.order_id) o
  FROM deductions d JOIN purchase_orders o ON o.partner_id = d.partner_id AND d.order_id IS NULL AND trim(o.order_id) <> ''
   AND contains(lower(d.memo), lower(o.order_id))
   AND regexp_matches(lower(d.memo), '(^|[^\p{L}\p{Nd}-])' || regexp_escape(lower(o.order_id)) || '($|[^\p{L}\p{Nd}-])')
  GROUP BY 1)
SELECT d.deduction_id, partner_id, deduction_type, amount, CAST(COALESCE(n, 0) AS INTEGER), CASE WHEN n = 1 THEN o END
FROM deductions d LEFT JOIN c ON c.deduction_id = d.deduction_id WHERE d.order_id IS NULL
"""


def deduction_crosswalk(deductions: DataFrame, trade_partners: DataFrame, codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Retailer deductions against the retailer's own code list and dispute rules.

    ``codes`` lists (partner_id, code, deduction_type), ``rules`` has one row per partner and
    type with dispute_window_days and required_evidence.  Codes match in any case and spacing.
    ``code_status`` is ``missing`` without a code, ``unlisted`` if the retailer has no such
    code, ``misfiled`` if it stands for other types only (see ``listed_types``), else
    ``listed``.  Without a rule the retailer's general dispute window holds; a deadline that
    the deduction states itself goes first.
    """
    retailers = trade_partners.where("channel_type = 'retailer'").select("partner_id", F.col("dispute_window_days").alias("usual_days"), "auto_deduct")
    listed = codes.groupBy("partner_id", norm_key("code").alias("code_key")).agg(F.array_sort(F.collect_set("deduction_type")).alias("listed_types"))
    terms = rules.select("partner_id", "deduction_type", "dispute_window_days", "required_evidence")
    rows = (deductions.withColumn("code_key", norm_key("deduction_code")).join(retailers, "partner_id")
            .join(listed, ["partner_id", "code_key"], "left").join(terms, ["partner_id", "deduction_type"], "left"))
    status = (F.when(F.coalesce(F.col("code_key"), F.lit("")) == "", "missing").when(F.col("listed_types").isNull(), "unlisted")
              .when(F.array_contains("listed_types", F.col("deduction_type")), "listed").otherwise("misfiled"))
    days = F.coalesce("dispute_window_days", "usual_days")
    return rows.select("deduction_id", "partner_id", "deduction_type", "deduction_code", status.alias("code_status"), "listed_types", "amount",
                       F.coalesce("dispute_deadline", F.date_add("deduction_date", days)).alias("dispute_by"), "auto_deduct", "required_evidence")
