"""Independent DuckDB SQL for the business marts, over the raw tables as views, with the default
analysis window 2017-01-01 to 2018-08-31 and recency measured at 2018-09-01."""

from emporium.plans.warehouse import sql as wh

BASE = f"""
WITH fct_orders AS ({wh.FCT_ORDERS_SQL}),
fct_order_items AS ({wh.FCT_ORDER_ITEMS_SQL}),
fct_reviews AS ({wh.FCT_REVIEWS_SQL}),
dim_products AS ({wh.DIM_PRODUCTS_SQL}),
all_sales AS (SELECT * FROM fct_orders WHERE order_status NOT IN ('canceled', 'unavailable')),
sales AS (SELECT * FROM all_sales WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'),
scores AS (SELECT order_id, avg(review_score) AS order_score FROM fct_reviews WHERE order_id IS NOT NULL GROUP BY order_id),
months AS (SELECT strftime(m, '%Y-%m') AS year_month, year(m) * 12 + month(m) - 1 AS month_index
           FROM range(DATE '2017-01-01', DATE '2018-09-01', INTERVAL 1 MONTH) t(m))
"""

MART_GROWTH_SQL = BASE + """,
monthly AS (SELECT m.month_index, m.year_month, count(s.order_id) AS sales,
                   coalesce(sum(s.order_value::DECIMAL(18,2)), 0) AS gmv
            FROM months m LEFT JOIN sales s ON strftime(s.order_date, '%Y-%m') = m.year_month
            GROUP BY 1, 2)
SELECT a.year_month, a.sales, a.gmv::DOUBLE AS gmv,
       CASE WHEN a.sales > 0 THEN a.gmv::DOUBLE / a.sales END AS avg_order_value,
       CASE WHEN b.gmv <> 0 THEN (a.gmv - b.gmv)::DOUBLE / b.gmv::DOUBLE * 100.0 END AS gmv_change_pct
FROM monthly a LEFT JOIN monthly b ON b.month_index = a.month_index - 1
"""

MART_ORDER_FUNNEL_SQL = BASE + """,
w AS (SELECT * FROM fct_orders WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'),
c AS (SELECT count(purchased_at) AS s0, count(approved_at) AS s1, count(delivered_to_carrier_at) AS s2,
             count(delivered_to_customer_at) AS s3 FROM w)
SELECT 'purchased' AS stage, 1 AS stage_order, s0 AS orders, NULL::DOUBLE AS pct_of_previous FROM c
UNION ALL SELECT 'approved', 2, s1, s1 * 100.0::DOUBLE / nullif(s0, 0) FROM c
UNION ALL SELECT 'delivered_to_carrier', 3, s2, s2 * 100.0::DOUBLE / nullif(s1, 0) FROM c
UNION ALL SELECT 'delivered_to_customer', 4, s3, s3 * 100.0::DOUBLE / nullif(s2, 0) FROM c
"""

ROLLING_SALES_7D_SQL = BASE + """,
days AS (SELECT d::DATE AS date FROM range(DATE '2017-01-01', DATE '2018-09-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT d.date, count(s.order_id) AS sales, coalesce(sum(s.order_value::DECIMAL(18,2)), 0) AS gmv
          FROM days d LEFT JOIN sales s ON s.order_date = d.date GROUP BY 1)
SELECT a.date, a.sales, a.gmv::DOUBLE AS gmv, sum(b.gmv)::DOUBLE AS gmv_7d
FROM daily a JOIN daily b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.sales, a.gmv
"""

MART_RFM_SQL = BASE + """,
people AS (SELECT customer_unique_id, date_diff('day', max(order_date), DATE '2018-09-01')::INTEGER AS recency_days,
                  count(*) AS frequency, sum(order_value::DECIMAL(18,2))::DOUBLE AS monetary
           FROM sales WHERE customer_unique_id IS NOT NULL GROUP BY 1),
cuts AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM people),
scored AS (
  SELECT p.*,
         CASE WHEN recency_days <= r[1] THEN 5 WHEN recency_days <= r[2] THEN 4 WHEN recency_days <= r[3] THEN 3
              WHEN recency_days <= r[4] THEN 2 ELSE 1 END AS r_score,
         least(frequency, 5)::INTEGER AS f_score,
         CASE WHEN monetary <= m[1] THEN 1 WHEN monetary <= m[2] THEN 2 WHEN monetary <= m[3] THEN 3
              WHEN monetary <= m[4] THEN 4 ELSE 5 END AS m_score
  FROM people p, cuts)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score::INTEGER AS r_score, f_score, m_score::INTEGER AS m_score,
       CASE WHEN r_score >= 3 AND frequency >= 2 THEN 'champion' WHEN r_score >= 3 THEN 'new'
            WHEN frequency >= 2 THEN 'at_risk' ELSE 'lost' END AS segment
FROM scored
"""

_COHORT_BASE = BASE + """,
firsts AS (SELECT customer_unique_id, min(order_date) AS first_date FROM all_sales
           WHERE customer_unique_id IS NOT NULL GROUP BY 1),
cohorts AS (SELECT customer_unique_id, year(first_date) * 12 + month(first_date) - 1 AS cohort_index FROM firsts
            WHERE first_date >= DATE '2017-01-01' AND year(first_date) * 12 + month(first_date) - 1 <= 2018 * 12 + 7),
sizes AS (SELECT cohort_index, count(*) AS cohort_size FROM cohorts GROUP BY 1),
activity AS (SELECT c.cohort_index, c.customer_unique_id,
                    year(s.order_date) * 12 + month(s.order_date) - 1 - c.cohort_index AS months_since,
                    s.order_value
             FROM sales s JOIN cohorts c ON s.customer_unique_id = c.customer_unique_id)
"""

MART_COHORTS_SQL = _COHORT_BASE + """
SELECT printf('%04d-%02d', a.cohort_index // 12, a.cohort_index % 12 + 1) AS cohort_month, a.months_since::INTEGER AS months_since,
       z.cohort_size, count(DISTINCT a.customer_unique_id) AS active_people,
       count(DISTINCT a.customer_unique_id)::DOUBLE / z.cohort_size AS retention
FROM activity a JOIN sizes z ON a.cohort_index = z.cohort_index
GROUP BY a.cohort_index, a.months_since, z.cohort_size
"""

MART_LTV_SQL = _COHORT_BASE + """,
grid AS (SELECT z.cohort_index, z.cohort_size, g.m AS months_since
         FROM sizes z, range(0, 2018 * 12 + 7 - z.cohort_index + 1) g(m)),
monthly AS (SELECT cohort_index, months_since, sum(order_value::DECIMAL(18,2)) AS gmv FROM activity GROUP BY 1, 2)
SELECT printf('%04d-%02d', g.cohort_index // 12, g.cohort_index % 12 + 1) AS cohort_month, g.months_since::INTEGER AS months_since,
       g.cohort_size, coalesce(sum(m.gmv), 0)::DOUBLE AS cumulative_gmv,
       coalesce(sum(m.gmv), 0)::DOUBLE / g.cohort_size AS ltv_per_member
FROM grid g LEFT JOIN monthly m ON m.cohort_index = g.cohort_index AND m.months_since <= g.months_since
GROUP BY g.cohort_index, g.months_since, g.cohort_size
"""

MART_REPEAT_RATE_SQL = BASE + """,
p AS (SELECT customer_unique_id, count(*) AS n FROM sales WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2)::DOUBLE / nullif(count(*), 0) AS repeat_rate
FROM p
"""

REPEAT_PURCHASE_GAPS_SQL = BASE + """,
seq AS (SELECT customer_unique_id, order_id, purchased_at,
               row_number() OVER w AS sale_number, lag(order_id) OVER w AS previous_order_id,
               lag(purchased_at) OVER w AS prev_at
        FROM all_sales WHERE customer_unique_id IS NOT NULL
        WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchased_at ASC NULLS LAST, order_id))
SELECT customer_unique_id, order_id, previous_order_id, sale_number::INTEGER AS sale_number,
       CAST(trunc((epoch(purchased_at) - epoch(prev_at)) / 86400) AS INTEGER) AS gap_days
FROM seq WHERE sale_number >= 2
"""

MART_DELIVERY_SATISFACTION_SQL = BASE + """,
bands AS (SELECT * FROM (VALUES ('on_time'), ('late_0_3'), ('late_4_7'), ('late_8_plus'), ('unknown')) b(band)),
banded AS (SELECT CASE WHEN is_late IS NULL THEN 'unknown' WHEN NOT is_late THEN 'on_time'
                       WHEN days_late <= 3 THEN 'late_0_3' WHEN days_late <= 7 THEN 'late_4_7' ELSE 'late_8_plus' END AS band,
                  s.days_to_deliver, c.order_score
           FROM sales s LEFT JOIN scores c ON s.order_id = c.order_id)
SELECT b.band, count(x.band) AS orders, avg(x.days_to_deliver) AS mean_days_to_deliver, avg(x.order_score) AS mean_score,
       count(*) FILTER (WHERE x.order_score <= 2) * 100.0::DOUBLE / nullif(count(x.order_score), 0) AS low_score_pct
FROM bands b LEFT JOIN banded x ON x.band = b.band GROUP BY b.band
"""

MART_FREIGHT_BY_REGION_SQL = BASE + """
SELECT c.customer_state, count(*) AS orders, sum(s.freight_value::DECIMAL(18,2))::DOUBLE AS freight,
       sum(s.order_value::DECIMAL(18,2))::DOUBLE AS gmv,
       sum(s.freight_value::DECIMAL(18,2))::DOUBLE / nullif(sum(s.order_value::DECIMAL(18,2)), 0)::DOUBLE AS freight_to_gmv,
       quantile_cont(s.days_to_deliver, 0.5) AS median_days_to_deliver,
       count(*) FILTER (WHERE s.is_late) * 100.0::DOUBLE / nullif(count(s.is_late), 0) AS late_pct
FROM sales s LEFT JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_state
"""

SELLER_PERF_SQL = BASE + """,
per_order AS (SELECT i.seller_id, i.order_id, count(*) AS items, sum(i.price::DECIMAL(18,2)) AS gmv,
                     any_value(c.order_score) AS order_score, any_value(s.days_to_deliver) AS days_to_deliver,
                     any_value(s.is_late) AS is_late
              FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id
              LEFT JOIN scores c ON c.order_id = s.order_id
              GROUP BY i.seller_id, i.order_id),
perf AS (SELECT seller_id, count(*) AS sales, sum(items)::BIGINT AS items, sum(gmv)::DOUBLE AS gmv,
                avg(order_score) AS mean_score, avg(days_to_deliver) AS mean_days_to_deliver,
                count(*) FILTER (WHERE is_late) * 100.0::DOUBLE / nullif(count(is_late), 0) AS late_pct
         FROM per_order GROUP BY seller_id)
"""

MART_SELLER_PERF_SQL = SELLER_PERF_SQL + "SELECT * FROM perf"

MART_SELLER_PARETO_SQL = SELLER_PERF_SQL + """,
ranked AS (SELECT seller_id, gmv, row_number() OVER (ORDER BY gmv DESC, seller_id COLLATE "binary" ASC NULLS LAST) AS rank,
                  sum(gmv::DECIMAL(38,2)) OVER (ORDER BY gmv DESC, seller_id COLLATE "binary" ASC NULLS LAST
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
           FROM perf),
total AS (SELECT sum(gmv::DECIMAL(38,2)) AS t FROM perf)
SELECT seller_id, rank, gmv, cum::DOUBLE AS cumulative_gmv, cum::DOUBLE / nullif(t, 0)::DOUBLE AS cumulative_share,
       (cum - gmv::DECIMAL(38,2))::DOUBLE / nullif(t, 0)::DOUBLE < 0.8 AS in_top_80
FROM ranked, total
"""

MART_SELLER_RISK_SQL = SELLER_PERF_SQL + """
SELECT seller_id, sales, mean_score, late_pct,
       sales >= 10 AND (coalesce(mean_score < 3.5, false) OR coalesce(late_pct > 20, false)) AS at_risk
FROM perf
"""

DIM_SELLERS_ENRICHED_SQL = SELLER_PERF_SQL + f"""
SELECT d.*, p.sales, p.items, p.gmv, p.mean_score, p.mean_days_to_deliver, p.late_pct
FROM ({wh.DIM_SELLERS_SQL}) d LEFT JOIN perf p ON d.seller_id IS NOT DISTINCT FROM p.seller_id
"""

SELLER_MONTHLY_RANK_SQL = BASE + """,
monthly AS (SELECT strftime(s.order_date, '%Y-%m') AS year_month, i.seller_id, sum(i.price::DECIMAL(18,2))::DOUBLE AS gmv,
                   count(DISTINCT i.order_id) AS orders
            FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id GROUP BY 1, 2)
SELECT year_month, seller_id, gmv, orders,
       row_number() OVER (PARTITION BY year_month ORDER BY gmv DESC, seller_id COLLATE "binary" ASC NULLS LAST)::INTEGER AS rank
FROM monthly
"""

_CATEGORY_ITEMS = """,
citems AS (SELECT i.*, p.product_category_name_en, c.order_score
           FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id
           LEFT JOIN dim_products p ON i.product_id = p.product_id
           LEFT JOIN scores c ON c.order_id = s.order_id)
"""

MART_CATEGORY_PERF_SQL = BASE + _CATEGORY_ITEMS + """,
per_order AS (SELECT product_category_name_en, order_id, count(*) AS items, sum(price::DECIMAL(18,2)) AS gmv,
                     any_value(order_score) AS order_score FROM citems GROUP BY 1, 2),
cat AS (SELECT product_category_name_en, count(*) AS sales, sum(items)::BIGINT AS items, sum(gmv) AS gmv,
               avg(order_score) AS mean_score FROM per_order GROUP BY 1)
SELECT product_category_name_en, sales, items, gmv::DOUBLE AS gmv,
       gmv::DOUBLE * 100.0 / nullif((SELECT sum(gmv) FROM cat), 0)::DOUBLE AS gmv_share, mean_score
FROM cat
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = BASE + _CATEGORY_ITEMS + """,
per_product AS (SELECT product_category_name_en, product_id, count(*) AS items, sum(price::DECIMAL(18,2))::DOUBLE AS gmv
                FROM citems GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_category_name_en
                                        ORDER BY items DESC, product_id COLLATE "binary" ASC NULLS LAST)::INTEGER AS rank
           FROM per_product)
SELECT product_category_name_en, product_id, items, gmv, rank FROM ranked WHERE rank <= 5
"""

_MART_SQL = {
    "mart_growth": MART_GROWTH_SQL, "mart_order_funnel": MART_ORDER_FUNNEL_SQL, "mart_rfm": MART_RFM_SQL,
    "mart_cohorts": MART_COHORTS_SQL, "mart_ltv": MART_LTV_SQL, "mart_repeat_rate": MART_REPEAT_RATE_SQL,
    "mart_delivery_satisfaction": MART_DELIVERY_SATISFACTION_SQL, "mart_freight_by_region": MART_FREIGHT_BY_REGION_SQL,
    "mart_seller_perf": MART_SELLER_PERF_SQL, "mart_seller_pareto": MART_SELLER_PARETO_SQL,
    "mart_seller_risk": MART_SELLER_RISK_SQL, "mart_category_perf": MART_CATEGORY_PERF_SQL,
    "dim_sellers_enriched": DIM_SELLERS_ENRICHED_SQL,
}

REFRESH_ANALYTICS_MARTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS mart, (SELECT count(*) FROM ({sql}) m) AS rows" for name, sql in _MART_SQL.items())

DASHBOARD_EXTRACT_SQL = BASE + """
SELECT i.order_id, i.order_item_id, s.order_date, s.order_status, s.customer_unique_id, c.customer_state, i.seller_id,
       se.seller_state, i.product_id, p.category AS product_category_name_en, i.price, i.freight_value, s.days_to_deliver,
       s.is_late, r.order_score
FROM fct_order_items i JOIN sales s ON i.order_id = s.order_id
LEFT JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN sellers se ON se.seller_id = i.seller_id
LEFT JOIN (SELECT product_id, min(product_category_name_en COLLATE "binary") AS category FROM dim_products GROUP BY 1) p
  ON p.product_id = i.product_id
LEFT JOIN scores r ON r.order_id = i.order_id
"""
