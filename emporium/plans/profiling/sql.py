"""Independent DuckDB SQL for the raw-data profiles, over the raw tables as views.

Statements that cover every raw table are assembled from the declared schemas.
"""

from emporium.sources.schemas import RAW_SCHEMAS, TIMESTAMP_COLUMNS

TS = "'%Y-%m-%d %H:%M:%S'"


def _lenient(table: str, column: str) -> str:
    if column in TIMESTAMP_COLUMNS.get(table, ()):
        return f"try_strptime({column}, {TS})"
    return column


def _null_test(table: str, column: str) -> str:
    dtype = RAW_SCHEMAS[table][column].dataType.simpleString()
    if dtype == "double":
        return f"({column} IS NULL OR isnan({column}))"
    return f"{_lenient(table, column)} IS NULL"


def _null_counts(tables) -> str:
    parts = []
    for t in tables:
        for f in RAW_SCHEMAS[t].fields:
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) FILTER (WHERE {_null_test(t, f.name)}) AS null_count, count(*) AS rows FROM {t}")
    return "\nUNION ALL ".join(parts)


def _lenient_select(t: str) -> str:
    return ", ".join(f"{_lenient(t, f.name)} AS {f.name}" for f in RAW_SCHEMAS[t].fields)


ALL_TABLES = tuple(RAW_SCHEMAS)
MATRIX_TABLES = tuple(t for t in RAW_SCHEMAS if t != "geolocation")

PROFILE_NULLS_SQL = f"""
SELECT table_name, column_name, null_count,
       round_even(null_count * 100.0::DOUBLE / rows, 2) AS null_pct,
       round_even(null_count * 100.0::DOUBLE / rows, 2) > 5 AS above_threshold
FROM ({_null_counts(ALL_TABLES)}) c
WHERE null_count > 0
"""

PROFILE_DUPLICATES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_lenient_select(t)} FROM {t})))::BIGINT AS duplicate_rows,
        round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_lenient_select(t)} FROM {t}))) * 100.0::DOUBLE / nullif(count(*), 0), 2) AS duplicate_pct
        FROM {t}""" for t in ALL_TABLES)

PROFILE_TABLES_SQL = f"""
SELECT c.table_name, max(rows)::BIGINT AS row_count, count(*)::INTEGER AS column_count,
       count(*) FILTER (WHERE null_count > 0)::INTEGER AS null_columns, max(d.duplicate_rows)::BIGINT AS duplicate_rows
FROM ({_null_counts(ALL_TABLES)}) c JOIN ({PROFILE_DUPLICATES_SQL}) d ON c.table_name = d.table_name
GROUP BY c.table_name
"""

TEMPORAL_COVERAGE_SQL = f"""
SELECT min(t) AS min_purchase, max(t) AS max_purchase, count(*) FILTER (WHERE t IS NULL) AS null_purchases,
       floor((epoch(max(t)) - epoch(min(t))) / 86400)::INTEGER AS span_days
FROM (SELECT try_strptime(order_purchase_timestamp, {TS}) AS t FROM order_headers) o
"""

ORDERS_BY_MONTH_SQL = f"""
SELECT strftime(t, '%Y-%m') AS year_month, count(*) AS orders
FROM (SELECT try_strptime(order_purchase_timestamp, {TS}) AS t FROM order_headers) o
WHERE t IS NOT NULL GROUP BY 1
"""

STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS orders,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM order_headers) AS pct
FROM order_headers WHERE order_status IS NOT NULL GROUP BY order_status
"""

DELIVERY_LATENCY_SQL = f"""
WITH d AS (
  SELECT floor((epoch(try_strptime(order_delivered_customer_date, {TS})) - epoch(try_strptime(order_purchase_timestamp, {TS}))) / 86400) AS days,
         floor((epoch(try_strptime(order_delivered_customer_date, {TS})) - epoch(try_strptime(order_estimated_delivery_date, {TS}))) / 86400) AS late_days
  FROM order_headers WHERE order_status = 'delivered')
SELECT count(*) AS delivered_orders, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days,
       max(days)::INTEGER AS max_days, count(*) FILTER (WHERE late_days > 0) AS late_orders,
       count(*) FILTER (WHERE late_days > 0) * 100.0::DOUBLE / nullif(count(*), 0) AS late_pct
FROM d WHERE days IS NOT NULL
"""

PAYMENT_TYPE_MIX_SQL = """
SELECT payment_type, count(*) AS lines, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM order_payments) AS pct
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

INSTALLMENT_DISTRIBUTION_SQL = """
SELECT payment_installments, lines, row_number() OVER (ORDER BY payment_installments)::INTEGER AS position
FROM (SELECT payment_installments, count(*) AS lines FROM order_payments
      WHERE payment_installments IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 12) s
"""

PAYMENT_MULTIPLICITY_SQL = """
SELECT count(*) FILTER (WHERE n = 1) AS orders_single_line, count(*) FILTER (WHERE n >= 2) AS orders_multi_line
FROM (SELECT order_id, count(*) AS n FROM order_payments GROUP BY order_id) s
"""

PAYMENT_VALUE_STATS_SQL = """
SELECT min(payment_value) AS min_value, quantile_cont(payment_value, 0.5) AS median_value,
       quantile_cont(payment_value, 0.95) AS p95_value, max(payment_value) AS max_value,
       count(*) FILTER (WHERE payment_value <= 0) AS non_positive
FROM order_payments WHERE payment_value IS NOT NULL AND NOT isnan(payment_value)
"""

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS reviews, count(*) * 100.0::DOUBLE / (SELECT count(*) FROM order_reviews) AS pct,
       row_number() OVER (ORDER BY review_score)::INTEGER AS position
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY review_score
"""

REVIEW_SUMMARY_SQL = """
SELECT count(*) AS reviews, avg(review_score) AS mean_score,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)) AS surplus_review_ids
FROM order_reviews
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH d AS (SELECT floor((epoch(try_strptime(review_answer_timestamp, {TS})) - epoch(try_strptime(review_creation_date, {TS}))) / 86400) AS days
           FROM order_reviews)
SELECT count(*) AS answered, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days,
       count(*) FILTER (WHERE days < 0) AS negative_responses
FROM d WHERE days IS NOT NULL
"""

CATEGORY_COVERAGE_SQL = """
SELECT count(DISTINCT product_category_name) AS distinct_categories,
       count(*) FILTER (WHERE product_category_name IS NULL) AS products_without_category,
       count(*) FILTER (WHERE product_category_name IS NULL) * 100.0::DOUBLE / nullif(count(*), 0) AS pct_without_category
FROM products
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, row_number() OVER (ORDER BY product_category_name COLLATE "binary")::INTEGER AS position
FROM (SELECT DISTINCT product_category_name FROM products WHERE product_category_name IS NOT NULL
      EXCEPT SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL) m
"""

PRODUCT_MEASURE_NULLS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) * 100.0::DOUBLE / nullif(count(*), 0) AS null_pct FROM products"
    for c in ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"))

GEOLOCATION_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT geolocation_zip_code_prefix) AS distinct_zips,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)) AS surplus_zip_rows,
       count(*) FILTER (WHERE coalesce(geolocation_lat < -34 OR geolocation_lat > 6 OR geolocation_lng < -74 OR geolocation_lng > -34, false)) AS outside_box
FROM geolocation
"""


def _histogram(values: str, bins: int, count_name: str) -> str:
    return f"""
WITH kept AS ({values}),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM kept),
b AS (SELECT least(floor((v - lo) / (hi - lo) * {bins})::INTEGER + 1, {bins}) AS bin, count(*) AS n FROM kept, r GROUP BY 1)
SELECT s.bin::INTEGER AS bin, lo + (s.bin - 1) * (hi - lo) / {bins} AS lower, lo + s.bin * (hi - lo) / {bins} AS upper,
       coalesce(b.n, 0)::BIGINT AS {count_name}
FROM r, range(1, {bins} + 1) s(bin) LEFT JOIN b ON b.bin = s.bin
WHERE r.lo IS NOT NULL
"""


PAYMENT_HISTOGRAM_SQL = _histogram(
    """SELECT payment_value AS v FROM order_payments
       WHERE payment_value IS NOT NULL AND NOT isnan(payment_value) AND payment_value >= 0
         AND payment_value <= (SELECT quantile_cont(payment_value, 0.99) FROM order_payments
                               WHERE payment_value IS NOT NULL AND NOT isnan(payment_value))""", 50, "lines")

_DURATIONS = f"""SELECT floor((epoch(try_strptime(order_delivered_customer_date, {TS})) - epoch(try_strptime(order_purchase_timestamp, {TS}))) / 86400) AS v FROM order_headers"""

DELIVERY_HISTOGRAM_SQL = f"""
SELECT h.*, (SELECT quantile_cont(v, 0.5) FROM ({_DURATIONS}) a WHERE v IS NOT NULL) AS median_all_days
FROM ({_histogram(f"SELECT v FROM ({_DURATIONS}) d WHERE v BETWEEN 0 AND 90", 45, "orders")}) h
"""

_MATRIX_NAMES = sorted({f.name for t in MATRIX_TABLES for f in RAW_SCHEMAS[t].fields})

NULL_MATRIX_SQL = f"""
WITH c AS (SELECT table_name, column_name, null_count, round_even(null_count * 100.0::DOUBLE / rows, 1) AS null_pct
           FROM ({_null_counts(MATRIX_TABLES)}) x),
names AS (SELECT column_name FROM c GROUP BY 1 HAVING max(null_pct) > 0),
tabs AS (SELECT table_name FROM c GROUP BY 1 HAVING sum(null_count) > 0)
SELECT t.table_name, n.column_name, coalesce(c.null_pct, 0)::DOUBLE AS null_pct
FROM tabs t CROSS JOIN names n LEFT JOIN c ON c.table_name = t.table_name AND c.column_name = n.column_name
"""

TOP_CATEGORIES_SQL = """
SELECT product_category_name_english, products,
       row_number() OVER (ORDER BY products DESC, product_category_name_english COLLATE "binary")::INTEGER AS position
FROM (SELECT t.product_category_name_english, count(*) AS products
      FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
      WHERE t.product_category_name_english IS NOT NULL GROUP BY 1
      ORDER BY products DESC, product_category_name_english COLLATE "binary" LIMIT 10) s
"""
