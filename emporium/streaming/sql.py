"""Independent DuckDB SQL for the final tables of the streaming jobs, which equal the batch
results over the same rows; over the raw tables as views."""

from emporium.plans.warehouse import sql as wh

STREAM_DAILY_SALES_SQL = f"""
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE order_status NOT IN ('canceled', 'unavailable')) AS sales,
       coalesce(sum(order_value::DECIMAL(18,2)) FILTER (WHERE order_status NOT IN ('canceled', 'unavailable')), 0)::DOUBLE AS gmv
FROM ({wh.FCT_ORDERS_SQL}) f WHERE order_date IS NOT NULL GROUP BY order_date
"""

STREAM_LATEST_REVIEWS_SQL = wh.FCT_REVIEWS_SQL

STREAM_LATE_DELIVERY_ALERTS_SQL = f"""
SELECT order_id, customer_id, delivered_to_customer_at, estimated_delivery_at, days_late
FROM ({wh.FCT_ORDERS_SQL}) f WHERE is_late
"""

UPSERT_FCT_ORDERS_SQL = f"""
SELECT order_id, customer_unique_id, order_status, order_value, freight_value, item_count, days_to_deliver,
       days_late, is_late, order_date
FROM ({wh.FCT_ORDERS_SQL}) f
"""
