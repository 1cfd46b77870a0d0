"""Independent DuckDB SQL for the order, customer and geographic analyses, over the raw tables
as views, with the default analysis window 2017-01-01 to 2018-08-31."""

from emporium.plans.marts.sql import BASE
from emporium.plans.warehouse import sql as wh

PAYMENT_RECONCILIATION_SQL = BASE + f""",
paid AS (SELECT order_id, sum(payment_value::DECIMAL(18,2)) AS paid, count(*) AS lines
         FROM ({wh.STG_PAYMENTS_SQL}) p WHERE order_id IS NOT NULL GROUP BY 1),
due AS (SELECT order_id, order_value::DECIMAL(18,2) + freight_value::DECIMAL(18,2) AS due FROM fct_orders
        WHERE order_id IS NOT NULL)
SELECT coalesce(d.order_id, p.order_id) AS order_id, coalesce(p.paid, 0)::DOUBLE AS paid_amount, d.due::DOUBLE AS due_amount,
       (coalesce(p.paid, 0) - d.due)::DOUBLE AS difference, coalesce(p.lines, 0) AS payment_lines,
       CASE WHEN d.order_id IS NULL THEN 'no_order' WHEN p.order_id IS NULL THEN 'no_payment'
            WHEN coalesce(p.paid, 0) - d.due = 0 THEN 'match' WHEN coalesce(p.paid, 0) - d.due < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM due d FULL JOIN paid p ON d.order_id = p.order_id
"""

CUSTOMER_SUMMARY_SQL = BASE + """,
people AS (SELECT customer_unique_id, count(DISTINCT customer_state) AS states FROM customers
           WHERE customer_unique_id IS NOT NULL GROUP BY 1),
agg AS (SELECT o.customer_unique_id, count(*) AS orders,
               count(*) FILTER (WHERE o.order_status NOT IN ('canceled', 'unavailable')) AS sales,
               sum(o.order_value::DECIMAL(18,2)) FILTER (WHERE o.order_status NOT IN ('canceled', 'unavailable')) AS gmv,
               min(o.purchased_at) AS first_purchase_at, max(o.purchased_at) AS last_purchase_at,
               avg(s.order_score) AS mean_score
        FROM fct_orders o LEFT JOIN scores s ON o.order_id = s.order_id
        WHERE o.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT p.customer_unique_id, coalesce(a.orders, 0) AS orders, coalesce(a.sales, 0) AS sales,
       coalesce(a.gmv, 0)::DOUBLE AS gmv, a.first_purchase_at, a.last_purchase_at, p.states, a.mean_score
FROM people p LEFT JOIN agg a ON p.customer_unique_id = a.customer_unique_id
"""

PURCHASE_WEEKDAY_HOUR_SQL = f"""
WITH o AS ({wh.STG_ORDERS_SQL}),
c AS (SELECT dayofweek(purchased_at) AS day_of_week, hour(purchased_at) AS hour, count(*) AS orders
      FROM o WHERE purchased_at IS NOT NULL GROUP BY 1, 2)
SELECT (g.i // 24)::INTEGER AS day_of_week, (g.i % 24)::INTEGER AS hour, coalesce(c.orders, 0) AS orders
FROM range(0, 168) g(i) LEFT JOIN c ON c.day_of_week = g.i // 24 AND c.hour = g.i % 24
"""

PRODUCT_PAIRS_SQL = BASE + """,
baskets AS (SELECT DISTINCT i.order_id, i.product_id FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id
            WHERE i.product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id COLLATE "binary" < b.product_id COLLATE "binary"
GROUP BY 1, 2 HAVING count(*) >= 2
"""

STATE_FLOWS_SQL = BASE + """,
per_order AS (SELECT se.seller_state, c.customer_state, i.order_id, count(*) AS items, sum(i.price::DECIMAL(18,2)) AS gmv,
                     sum(i.freight_value::DECIMAL(18,2)) AS freight, any_value(s.days_to_deliver) AS days
              FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id
              LEFT JOIN customers c ON c.customer_id = s.customer_id
              LEFT JOIN sellers se ON se.seller_id = i.seller_id
              GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, sum(items)::BIGINT AS items, count(*) AS orders, sum(gmv)::DOUBLE AS gmv,
       sum(freight)::DOUBLE AS freight, avg(days) AS mean_days_to_deliver
FROM per_order GROUP BY 1, 2
"""

SHIPPING_DISTANCE_SQL = BASE + f""",
centres AS ({wh.STG_GEOLOCATION_SQL}),
parts AS (SELECT order_id, seller_id, sum(freight_value::DECIMAL(18,2))::DOUBLE AS freight FROM fct_order_items GROUP BY 1, 2),
located AS (SELECT p.order_id, p.seller_id, p.freight, o.days_to_deliver, sc.lat AS slat, sc.lng AS slng, cc.lat AS clat, cc.lng AS clng
            FROM parts p JOIN fct_orders o ON p.order_id = o.order_id
            LEFT JOIN customers c ON c.customer_id = o.customer_id
            LEFT JOIN sellers se ON se.seller_id = p.seller_id
            LEFT JOIN centres sc ON sc.zip_code_prefix = se.seller_zip_code_prefix
            LEFT JOIN centres cc ON cc.zip_code_prefix = c.customer_zip_code_prefix)
SELECT order_id, seller_id, freight,
       2 * 6371.0 * asin(least(sqrt(pow(sin((radians(clat) - radians(slat)) / 2), 2)
                       + cos(radians(slat)) * cos(radians(clat)) * pow(sin((radians(clng) - radians(slng)) / 2), 2)), 1.0)) AS distance_km,
       days_to_deliver
FROM located
"""

PAYMENT_INSTALLMENT_VALUE_SQL = f"""
SELECT payment_type, payment_installments, count(*) AS lines, count(DISTINCT order_id) AS orders,
       avg(payment_value) AS mean_value, quantile_cont(payment_value, 0.5) AS median_value
FROM ({wh.STG_PAYMENTS_SQL}) p
WHERE payment_type IS NOT NULL AND payment_installments IS NOT NULL
GROUP BY 1, 2
"""

SELLER_SHIPPING_SLA_SQL = BASE + """,
per_order AS (SELECT i.seller_id, i.order_id, count(*) AS items,
                     count(*) FILTER (WHERE s.delivered_to_carrier_at > i.shipping_limit_at) AS late,
                     count(*) FILTER (WHERE s.delivered_to_carrier_at IS NOT NULL AND i.shipping_limit_at IS NOT NULL) AS known,
                     any_value(CAST(trunc((epoch(s.delivered_to_carrier_at) - epoch(s.purchased_at)) / 86400) AS INTEGER)) AS days
              FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id GROUP BY 1, 2)
SELECT seller_id, sum(items)::BIGINT AS items, sum(late)::BIGINT AS late_items,
       sum(late) * 100.0::DOUBLE / nullif(sum(known), 0) AS late_item_pct, avg(days) AS mean_days_to_carrier
FROM per_order GROUP BY seller_id
"""

REVIEW_RESPONSE_BY_STATE_SQL = BASE + """,
r AS (SELECT f.*, c.customer_state FROM fct_reviews f
      LEFT JOIN fct_orders o ON f.order_id = o.order_id
      LEFT JOIN customers c ON o.customer_id = c.customer_id)
SELECT customer_state, count(*) AS reviews, avg(review_score) AS mean_score,
       quantile_cont(response_days, 0.5) AS median_response_days, avg(response_days) AS mean_response_days
FROM r GROUP BY customer_state
"""

CUSTOMER_ADDRESS_HISTORY_SQL = f"""
WITH o AS (SELECT c.*, o.order_id, o.purchased_at FROM ({wh.STG_ORDERS_SQL}) o JOIN customers c ON c.customer_id = o.customer_id
           WHERE c.customer_unique_id IS NOT NULL AND o.purchased_at IS NOT NULL),
marked AS (SELECT *, row_number() OVER w = 1 OR customer_zip_code_prefix IS DISTINCT FROM lag(customer_zip_code_prefix) OVER w AS moved
           FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at, order_id COLLATE "binary")),
numbered AS (SELECT *, count(*) FILTER (WHERE moved) OVER (
               PARTITION BY customer_unique_id ORDER BY purchased_at, order_id COLLATE "binary" ROWS UNBOUNDED PRECEDING) AS period
             FROM marked),
counted AS (SELECT *, count(*) OVER (PARTITION BY customer_unique_id, period) AS orders FROM numbered)
SELECT customer_unique_id, period::INTEGER AS period, customer_zip_code_prefix, customer_city, customer_state,
       purchased_at AS valid_from, lead(purchased_at) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, orders
FROM counted WHERE moved
"""

OPEN_ORDERS_DAILY_SQL = f"""
WITH o AS (SELECT * FROM ({wh.STG_ORDERS_SQL}) s WHERE purchased_at IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
           AND NOT (order_status = 'delivered' AND delivered_to_customer_at IS NULL)),
days AS (SELECT d::DATE AS date, d + INTERVAL 1 DAY AS midnight FROM range(DATE '2017-01-01', DATE '2018-09-01', INTERVAL 1 DAY) t(d))
SELECT date, count(order_id) AS open_orders, count(order_id) FILTER (WHERE delivered_to_carrier_at < midnight) AS in_transit,
       count(order_id) FILTER (WHERE estimated_delivery_at < midnight) AS overdue
FROM days LEFT JOIN o ON purchased_at < midnight AND (delivered_to_customer_at IS NULL OR delivered_to_customer_at >= midnight)
GROUP BY date
"""

SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH reviews AS (SELECT order_id, review_score, try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS answered_at FROM order_reviews),
first_answers AS (SELECT * FROM reviews WHERE answered_at IS NOT NULL AND review_score IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY answered_at, review_score) = 1),
parts AS (SELECT i.seller_id, o.*, r.answered_at, r.review_score
          FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) i
          JOIN ({wh.STG_ORDERS_SQL}) o ON o.order_id = i.order_id AND o.purchased_at IS NOT NULL
          LEFT JOIN first_answers r ON r.order_id = i.order_id)
SELECT p.order_id, p.seller_id, count(e.order_id) AS prior_orders,
       count(*) FILTER (WHERE e.delivered_to_customer_at < p.purchased_at) AS prior_deliveries,
       count(*) FILTER (WHERE e.delivered_to_customer_at < p.purchased_at AND e.delivered_to_customer_at > e.estimated_delivery_at) * 100.0::DOUBLE
           / nullif(count(*) FILTER (WHERE e.delivered_to_customer_at < p.purchased_at AND e.estimated_delivery_at IS NOT NULL), 0) AS prior_late_pct,
       count(*) FILTER (WHERE e.answered_at < p.purchased_at) AS prior_scores,
       avg(e.review_score) FILTER (WHERE e.answered_at < p.purchased_at) AS prior_mean_score
FROM parts p LEFT JOIN parts e ON e.seller_id = p.seller_id AND e.purchased_at < p.purchased_at
GROUP BY 1, 2
"""

DELIVERY_PROMISE_BY_ROUTE_SQL = BASE + """,
trips AS (SELECT DISTINCT se.seller_state, c.customer_state, s.order_id, s.is_late,
                 (epoch(s.estimated_delivery_at) - epoch(s.purchased_at)) / 86400.0::DOUBLE AS promised,
                 (epoch(s.delivered_to_customer_at) - epoch(s.purchased_at)) / 86400.0::DOUBLE AS actual
          FROM sales s JOIN fct_order_items i ON i.order_id = s.order_id
          LEFT JOIN sellers se ON se.seller_id = i.seller_id LEFT JOIN customers c ON c.customer_id = s.customer_id
          WHERE s.delivered_to_customer_at IS NOT NULL AND s.estimated_delivery_at IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS deliveries, median(promised) AS median_promised_days,
       median(actual) AS median_actual_days, count(*) FILTER (WHERE is_late) * 100.0::DOUBLE / count(*) AS late_pct,
       list_sort(list(ceil(actual)::INTEGER))[count(*) - count(*) // 20] AS safe_promise_days
FROM trips GROUP BY 1, 2
"""

RETENTION_BY_FIRST_DELIVERY_SQL = BASE + """,
known AS (SELECT * FROM all_sales WHERE customer_unique_id IS NOT NULL AND purchased_at IS NOT NULL),
firsts AS (SELECT * FROM known QUALIFY row_number() OVER (
             PARTITION BY customer_unique_id ORDER BY purchased_at, order_id COLLATE "binary") = 1),
buyers AS (SELECT CASE WHEN f.is_late IS NULL THEN 'unknown' WHEN NOT f.is_late THEN 'on_time'
                       WHEN f.days_late <= 3 THEN 'late_0_3' WHEN f.days_late <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS band,
                  c.order_score <= 2 AS low_score,
                  EXISTS (SELECT 1 FROM known k WHERE k.customer_unique_id = f.customer_unique_id
                          AND k.order_date - f.order_date BETWEEN 1 AND 180) AS returned
           FROM firsts f LEFT JOIN scores c ON c.order_id = f.order_id
           WHERE f.order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' - 180)
SELECT band, low_score, count(*) AS buyers, count(*) FILTER (WHERE returned) AS returned,
       count(*) FILTER (WHERE returned) * 100.0::DOUBLE / count(*) AS return_pct
FROM buyers GROUP BY 1, 2
"""
