"""Shared common-table expressions for the reference SQL of the models.

Each model module keeps a ``*_SQL`` constant next to its Spark code stating, in DuckDB SQL
over the raw tables (registered as views under their own names), what the model returns.
The tests run both and compare.  These fragments are the current-state rules every model
shares, written independently of the Spark implementation (window ranking here, keyed
aggregation there).
"""

# Current scan rows: latest received_at per (sku, store_id, week_ending).
CURRENT_SCANS_CTE = """current_scans AS (
  SELECT sku, store_id, week_ending, units_sold, dollars_sold, received_at FROM scan_data
  QUALIFY row_number() OVER (PARTITION BY sku, store_id, week_ending ORDER BY received_at DESC) = 1)"""

# Web-store events once per event_id.
EVENTS_CTE = """events AS (
  SELECT * FROM storefront_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)"""

# Current dispute state: latest updated_at per dispute_id.
CURRENT_DISPUTES_CTE = """current_disputes AS (
  SELECT * FROM disputes
  QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY updated_at DESC) = 1)"""

# Earliest order_created event per web order (ties by smallest event_id).
WEB_ORDERS_CTE = """web_orders AS (
  SELECT * FROM events WHERE event_type = 'order_created'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY occurred_at, event_id) = 1)"""

# Purchase-order lines with their 1-based position.
ORDER_LINES_CTE = """order_lines_raw AS (
  SELECT order_id, partner_id, po_date, UNNEST(generate_series(1, len(lines))) AS line_number,
         UNNEST(lines) AS l FROM purchase_orders),
order_lines AS (
  SELECT order_id, CAST(line_number AS INTEGER) AS line_number, partner_id, po_date, l.sku AS sku,
         l.units_ordered AS units_ordered, l.unit_price AS unit_price, l.line_total AS line_total
  FROM order_lines_raw)"""

# Shipment lines with their 1-based position.
SHIPMENT_LINES_CTE = """shipment_lines_raw AS (
  SELECT shipment_id, order_id, ship_date, delivery_date,
         UNNEST(generate_series(1, len(lines))) AS line_number, UNNEST(lines) AS l FROM shipments),
shipment_lines AS (
  SELECT shipment_id, CAST(line_number AS INTEGER) AS line_number, order_id, ship_date, delivery_date,
         l.sku AS sku, l.units_ordered AS units_ordered, l.units_shipped AS units_shipped,
         l.units_received AS units_received, l.shortfall_reason AS shortfall_reason,
         l.discrepancy_reason AS discrepancy_reason
  FROM shipment_lines_raw)"""
