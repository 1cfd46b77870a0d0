from __future__ import annotations

import os

import pytest

from emporium import jobs
from emporium.plans.profiling import sql as psql
from emporium.plans.quality import sql as qsql
from emporium.plans.quality.suite import rule_count
from tests.conftest import assert_same_rows, data_root, duck

QUERIES = {
    "check_foreign_keys": qsql.CHECK_FOREIGN_KEYS_SQL,
    "check_primary_keys": qsql.CHECK_PRIMARY_KEYS_SQL,
    "check_item_composite_key": qsql.CHECK_ITEM_COMPOSITE_KEY_SQL,
    "check_relationship_rows": qsql.CHECK_RELATIONSHIP_ROWS_SQL,
    "check_delivered_has_date": qsql.CHECK_DELIVERED_HAS_DATE_SQL,
    "check_order_timeline": qsql.CHECK_ORDER_TIMELINE_SQL,
    "check_negative_payments": qsql.CHECK_NEGATIVE_PAYMENTS_SQL,
    "run_quality_suite": qsql.RUN_QUALITY_SUITE_SQL,
    "profile_nulls": psql.PROFILE_NULLS_SQL,
    "profile_duplicates": psql.PROFILE_DUPLICATES_SQL,
    "profile_tables": psql.PROFILE_TABLES_SQL,
    "temporal_coverage": psql.TEMPORAL_COVERAGE_SQL,
    "orders_by_month": psql.ORDERS_BY_MONTH_SQL,
    "status_distribution": psql.STATUS_DISTRIBUTION_SQL,
    "delivery_latency": psql.DELIVERY_LATENCY_SQL,
    "payment_type_mix": psql.PAYMENT_TYPE_MIX_SQL,
    "installment_distribution": psql.INSTALLMENT_DISTRIBUTION_SQL,
    "payment_multiplicity": psql.PAYMENT_MULTIPLICITY_SQL,
    "payment_value_stats": psql.PAYMENT_VALUE_STATS_SQL,
    "review_score_distribution": psql.REVIEW_SCORE_DISTRIBUTION_SQL,
    "review_summary": psql.REVIEW_SUMMARY_SQL,
    "review_response_time": psql.REVIEW_RESPONSE_TIME_SQL,
    "category_coverage": psql.CATEGORY_COVERAGE_SQL,
    "untranslated_categories": psql.UNTRANSLATED_CATEGORIES_SQL,
    "product_measure_nulls": psql.PRODUCT_MEASURE_NULLS_SQL,
    "geolocation_profile": psql.GEOLOCATION_PROFILE_SQL,
    "payment_histogram": psql.PAYMENT_HISTOGRAM_SQL,
    "delivery_histogram": psql.DELIVERY_HISTOGRAM_SQL,
    "null_matrix": psql.NULL_MATRIX_SQL,
    "top_categories": psql.TOP_CATEGORIES_SQL,
}


def test_suite_has_96_rules():
    assert rule_count() == 96


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), QUERIES[name])
