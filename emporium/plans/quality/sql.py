"""Independent DuckDB SQL for the quality checks, over the raw tables as views."""

from emporium.plans.quality.checks import RAW_FOREIGN_KEYS, RAW_PRIMARY_KEYS
from emporium.plans.quality.suite import RULES
from emporium.plans.warehouse import sql as wh

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
       count(DISTINCT {cc}) AS orphan_values
       FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in RAW_FOREIGN_KEYS)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS surplus_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) = 0 AS is_unique FROM {t}"""
    for t, k in RAW_PRIMARY_KEYS)

CHECK_ITEM_COMPOSITE_KEY_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) AS surplus_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) = 0 AS is_unique
FROM order_items
"""

_STAGED = {
    "stg_orders": wh.STG_ORDERS_SQL, "stg_order_items": wh.STG_ORDER_ITEMS_SQL, "stg_payments": wh.STG_PAYMENTS_SQL,
    "stg_reviews": wh.STG_REVIEWS_SQL, "stg_customers": wh.STG_CUSTOMERS_SQL, "stg_products": wh.STG_PRODUCTS_SQL,
    "stg_sellers": wh.STG_SELLERS_SQL,
}
_EDGES = (
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_payments", "order_id", "stg_orders", "order_id"),
    ("stg_reviews", "order_id", "stg_orders", "order_id"),
    ("stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
)

CHECK_RELATIONSHIP_ROWS_SQL = "WITH " + ",\n".join(f"{n} AS ({s})" for n, s in _STAGED.items()) + "\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS child_model, '{cc}' AS child_column, '{p}' AS parent_model, count(*) AS orphan_rows,
       count(*) = 0 AS passed
       FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
    for c, cc, p, pc in _EDGES)

CHECK_DELIVERED_HAS_DATE_SQL = """
SELECT order_id, customer_id, try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchased_at
FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
"""

CHECK_NEGATIVE_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments WHERE payment_value < 0 AND NOT isnan(payment_value)
"""

_MODELS = {
    "stg_orders": wh.STG_ORDERS_SQL, "stg_order_items": wh.STG_ORDER_ITEMS_SQL, "stg_payments": wh.STG_PAYMENTS_SQL,
    "stg_reviews": wh.STG_REVIEWS_SQL, "stg_customers": wh.STG_CUSTOMERS_SQL, "stg_sellers": wh.STG_SELLERS_SQL,
    "stg_products": wh.STG_PRODUCTS_SQL, "stg_geolocation": wh.STG_GEOLOCATION_SQL, "dim_dates": wh.DIM_DATES_SQL,
    "dim_customers": wh.DIM_CUSTOMERS_SQL, "dim_sellers": wh.DIM_SELLERS_SQL, "dim_products": wh.DIM_PRODUCTS_SQL,
    "fct_orders": wh.FCT_ORDERS_SQL, "fct_order_items": wh.FCT_ORDER_ITEMS_SQL, "fct_payments": wh.FCT_PAYMENTS_SQL,
    "fct_reviews": wh.FCT_REVIEWS_SQL,
}


def _rule_rows() -> str:
    parts = []
    for t, spec in RULES.items():
        src = f"({_MODELS[t]})" if t in _MODELS else t
        for c in spec.get("not_null", ()):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {src} x")
        for c in spec.get("unique", ()):
            parts.append(f"SELECT '{t}', '{c}', 'unique', count(*) FROM (SELECT {c} FROM {src} x WHERE {c} IS NOT NULL "
                         f"GROUP BY {c} HAVING count(*) > 1) u")
        for c, values in spec.get("accepted", {}).items():
            listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
            parts.append(f"SELECT '{t}', '{c}', 'accepted_values', count(DISTINCT {c}) FROM {src} x "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})")
    return "\nUNION ALL ".join(parts)


RUN_QUALITY_SUITE_SQL = f"""
SELECT table_name, column_name, rule, failures::BIGINT AS failures, failures = 0 AS passed
FROM ({_rule_rows()}) r
"""

_STAGES = {
    "purchased": "order_purchase_timestamp", "approved": "order_approved_at",
    "delivered_to_carrier": "order_delivered_carrier_date", "delivered_to_customer": "order_delivered_customer_date",
}

CHECK_ORDER_TIMELINE_SQL = "WITH stages AS (" + " UNION ALL ".join(
    f"SELECT order_id, order_status, {k} AS due, '{stage}' AS stage, try_strptime({column}, '%Y-%m-%d %H:%M:%S') AS at FROM order_headers"
    for k, (stage, column) in enumerate(_STAGES.items())) + """)
SELECT a.order_id, a.order_status, a.stage AS earlier_stage, b.stage AS later_stage, a.at AS earlier_stage_at, b.at AS later_stage_at
FROM stages a JOIN stages b ON a.order_id = b.order_id AND a.due < b.due AND b.at < a.at
"""
