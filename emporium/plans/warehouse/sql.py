"""Independent DuckDB SQL for the warehouse models, over the raw tables registered as views
under their own names. Tests run each statement and compare it with the Spark model.

The statements are plain SELECTs so that marts can nest them as common table expressions.
"""

TS = "'%Y-%m-%d %H:%M:%S'"

STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       strptime(order_purchase_timestamp, {TS}) AS purchased_at,
       strptime(order_approved_at, {TS}) AS approved_at,
       strptime(order_delivered_carrier_date, {TS}) AS delivered_to_carrier_at,
       strptime(order_delivered_customer_date, {TS}) AS delivered_to_customer_at,
       strptime(order_estimated_delivery_date, {TS}) AS estimated_delivery_at
FROM order_headers
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       strptime(shipping_limit_date, {TS}) AS shipping_limit_at, price, freight_value
FROM order_items
"""

STG_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
WHERE payment_value >= 0 AND NOT isnan(payment_value)
"""

STG_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_created_at, review_answered_at FROM (
  SELECT review_id, order_id, review_score,
         strptime(review_creation_date, {TS}) AS review_created_at,
         strptime(review_answer_timestamp, {TS}) AS review_answered_at,
         row_number() OVER (PARTITION BY review_id
                            ORDER BY strptime(review_answer_timestamp, {TS}) DESC NULLS FIRST,
                                     order_id ASC NULLS LAST, review_score ASC NULLS LAST,
                                     strptime(review_creation_date, {TS}) ASC NULLS LAST) AS pick
  FROM order_reviews) ranked
WHERE pick = 1
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM customers
"""

STG_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
"""

STG_PRODUCTS_SQL = """
SELECT p.product_id,
       coalesce(p.product_category_name, 'unknown') AS product_category_name,
       coalesce(t.product_category_name_english,
                CASE p.product_category_name
                  WHEN 'pc_gamer' THEN 'PC Gamer'
                  WHEN 'portateis_cozinha_e_preparadores_de_alimentos' THEN 'Portable Kitchen & Food Processors'
                END,
                'unknown') AS product_category_name_en,
       coalesce(p.product_weight_g, 0) AS product_weight_g,
       coalesce(p.product_length_cm, 0) AS product_length_cm,
       coalesce(p.product_height_cm, 0) AS product_height_cm,
       coalesce(p.product_width_cm, 0) AS product_width_cm
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

STG_GEOLOCATION_SQL = """
SELECT zip_code_prefix,
       quantile_cont(lat, 0.5) AS lat, quantile_cont(lng, 0.5) AS lng,
       max(city COLLATE "binary") AS city, max(state COLLATE "binary") AS state
FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat,
             geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
      FROM geolocation
      WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) points
GROUP BY zip_code_prefix
"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state,
       first_order_date FROM (
  SELECT c.*, f.first_order_date,
         row_number() OVER (PARTITION BY c.customer_unique_id
                            ORDER BY f.first_order_date ASC NULLS LAST, c.customer_id ASC NULLS LAST) AS pick
  FROM customers c
  LEFT JOIN (SELECT customer_id, CAST(min(strptime(order_purchase_timestamp, {TS})) AS DATE) AS first_order_date
             FROM order_headers GROUP BY customer_id) f ON c.customer_id = f.customer_id) ranked
WHERE pick = 1
"""

DIM_SELLERS_SQL = f"""
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       g.lat AS seller_lat, g.lng AS seller_lng
FROM sellers s LEFT JOIN ({STG_GEOLOCATION_SQL}) g ON s.seller_zip_code_prefix = g.zip_code_prefix
"""

DIM_PRODUCTS_SQL = STG_PRODUCTS_SQL

FCT_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
       o.purchased_at, o.approved_at, o.delivered_to_carrier_at, o.delivered_to_customer_at,
       o.estimated_delivery_at,
       coalesce(i.order_value, 0)::DOUBLE AS order_value,
       coalesce(i.freight_value, 0)::DOUBLE AS freight_value,
       coalesce(i.item_count, 0)::BIGINT AS item_count,
       CAST(trunc((epoch(o.delivered_to_customer_at) - epoch(o.purchased_at)) / 86400) AS INTEGER) AS days_to_deliver,
       CAST(trunc((epoch(o.delivered_to_customer_at) - epoch(o.estimated_delivery_at)) / 86400) AS INTEGER) AS days_late,
       o.delivered_to_customer_at > o.estimated_delivery_at AS is_late,
       CAST(o.purchased_at AS DATE) AS order_date
FROM ({STG_ORDERS_SQL}) o
LEFT JOIN (SELECT order_id, sum(price::DECIMAL(18,2)) AS order_value,
                  sum(freight_value::DECIMAL(18,2)) AS freight_value, count(*) AS item_count
           FROM order_items GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
"""

FCT_ORDER_ITEMS_SQL = f"""
SELECT *,
       CASE WHEN price::DECIMAL(18,2) > 0 AND freight_value IS NOT NULL THEN
         (sign(round(freight_value * 100)) *
          ((abs(round(freight_value * 100))::HUGEINT * 20000 + round(price * 100)::HUGEINT)
           // (2 * round(price * 100)::HUGEINT)))::DECIMAL(18,0) / 10000
       END::DECIMAL(18,4) AS freight_ratio
FROM ({STG_ORDER_ITEMS_SQL}) i
"""

FCT_PAYMENTS_SQL = STG_PAYMENTS_SQL

FCT_REVIEWS_SQL = f"""
SELECT *, CAST(trunc((epoch(review_answered_at) - epoch(review_created_at)) / 86400) AS INTEGER) AS response_days
FROM ({STG_REVIEWS_SQL}) r
"""

DIM_DATES_SQL = """
SELECT d::DATE AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter,
       rpad(monthname(d), 9, ' ') AS month_name, dayofweek(d)::INTEGER AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend,
       dayofweek(d) NOT IN (0, 6) AS is_weekday, strftime(d, '%Y-%m') AS year_month
FROM range(DATE '2017-01-01', DATE '2018-09-01', INTERVAL 1 DAY) t(d)
"""

WAREHOUSE_SQL = {
    "stg_orders": STG_ORDERS_SQL, "stg_order_items": STG_ORDER_ITEMS_SQL, "stg_payments": STG_PAYMENTS_SQL,
    "stg_reviews": STG_REVIEWS_SQL, "stg_customers": STG_CUSTOMERS_SQL, "stg_sellers": STG_SELLERS_SQL,
    "stg_products": STG_PRODUCTS_SQL, "stg_geolocation": STG_GEOLOCATION_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL, "dim_sellers": DIM_SELLERS_SQL, "dim_products": DIM_PRODUCTS_SQL,
    "fct_orders": FCT_ORDERS_SQL, "fct_order_items": FCT_ORDER_ITEMS_SQL, "fct_payments": FCT_PAYMENTS_SQL,
    "fct_reviews": FCT_REVIEWS_SQL,
}

_LAYERS = (
    [(n, "staging", "view") for n in ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews", "stg_customers",
                                      "stg_sellers", "stg_products", "stg_geolocation")]
    + [(n, "dimension", "table") for n in ("dim_dates", "dim_customers", "dim_sellers", "dim_products")]
    + [(n, "fact", "table") for n in ("fct_orders", "fct_order_items", "fct_payments", "fct_reviews")]
)

BUILD_WAREHOUSE_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS model, '{layer}' AS layer, '{kind}' AS materialized, count(*) AS rows FROM ({WAREHOUSE_SQL.get(n, DIM_DATES_SQL)}) m"
    for n, layer, kind in _LAYERS)
