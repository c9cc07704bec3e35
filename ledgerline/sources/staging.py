"""Staging layer: flatten the nested line lists of orders, shipments and web orders.

No filtering, trimming or deduplication happens here: a SKU on two lines gives two rows,
nulls pass through, and an empty list gives no rows.  ``posexplode`` runs inside the scan
stage (no shuffle), and ``line_number`` is the 1-based list position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flatten(df: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    exploded = df.select(*keep, F.posexplode("lines").alias("_pos", "_line"))
    return exploded.select(
        *keep[:1], (F.col("_pos") + 1).cast("int").alias("line_number"), *keep[1:],
        *[F.col("_line")[f].alias(f) for f in fields])


def order_lines(purchase_orders: DataFrame) -> DataFrame:
    """One row per purchase-order line: order_id, line_number, partner_id, po_date, sku,
    units_ordered, unit_price, line_total."""
    return _flatten(purchase_orders, ["order_id", "partner_id", "po_date"],
                    ["sku", "units_ordered", "unit_price", "line_total"])


def shipment_lines(shipments: DataFrame) -> DataFrame:
    """One row per shipment line with ordered, shipped and received units and reasons."""
    return _flatten(shipments, ["shipment_id", "order_id", "ship_date", "delivery_date"],
                    ["sku", "units_ordered", "units_shipped", "units_received",
                     "shortfall_reason", "discrepancy_reason"])


def web_order_lines(order_events: DataFrame) -> DataFrame:
    """Lines of web-store ``order_created`` events (already one row per event)."""
    return _flatten(order_events, ["event_id", "order_id", "occurred_at"],
                    ["sku", "quantity", "unit_price", "line_total"])


def fulfilment_lines(shipments: DataFrame, storefront_events: DataFrame) -> DataFrame:
    """Every nested line of shipments and web-store events as one row, in one set of columns.

    ``units`` is what was ordered; columns that a source lacks are null.
    """
    def rows(df: DataFrame, source: str, document: str, fields: dict[str, str]) -> DataFrame:
        flat = df.select(F.col(document).alias("document_id"), "order_id", F.posexplode("lines").alias("at", "line"))
        values = [(F.col("line")[fields[name]] if name in fields else F.lit(None)).cast(kind).alias(name) for name, kind in FULFILMENT_VALUES.items()]
        return flat.select(F.lit(source).alias("source"), "document_id", "order_id", (F.col("at") + 1).alias("line_number"), "line.sku", *values)

    shipped = {name: name for name in ("units_shipped", "units_received", "shortfall_reason", "discrepancy_reason")}
    return rows(shipments, "shipment", "shipment_id", {"units": "units_ordered", **shipped}).unionByName(
        rows(storefront_events, "web", "event_id", {"units": "quantity", "unit_price": "unit_price", "line_total": "line_total"}))


FULFILMENT_VALUES = {"units": "int", "units_shipped": "int", "units_received": "int", "shortfall_reason": "string",
                     "discrepancy_reason": "string", "unit_price": "decimal(8,2)", "line_total": "decimal(10,2)"}

STAGE_FULFILMENT_LINES_SQL = """
WITH s AS (SELECT shipment_id, order_id, UNNEST(generate_series(1, len(lines))) n, UNNEST(lines) l FROM shipments),
w AS (SELECT event_id, order_id, UNNEST(generate_series(1, len(lines))) n, UNNEST(lines) l FROM storefront_events)
SELECT 'shipment', shipment_id, order_id, CAST(n AS INTEGER), l.sku, l.units_ordered, l.units_shipped, l.units_received,
       l.shortfall_reason, l.discrepancy_reason, NULL, NULL FROM s
UNION ALL
SELECT 'web', event_id, order_id, CAST(n AS INTEGER), l.sku, l.quantity, NULL, NULL, NULL, NULL, l.unit_price, l.line_total FROM w
"""


# Reference SQL for the flattened purchase-order lines (DuckDB; tables as views).
ORDER_LINES_SQL = """
WITH order_lines_raw AS (
  SELECT order_id, partner_id, po_date, UNNEST(generate_series(1, len(lines))) AS line_number,
         UNNEST(lines) AS l FROM purchase_orders)
SELECT order_id, CAST(line_number AS INTEGER) AS line_number, partner_id, po_date, l.sku AS sku,
       l.units_ordered AS units_ordered, l.unit_price AS unit_price, l.line_total AS line_total
FROM order_lines_raw
"""
