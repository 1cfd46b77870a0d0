"""One flat table of sold items for dashboards and other tools, published as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.marts.common import DEFAULT_WINDOW, AnalysisWindow, order_scores, sale_items, sales
from emporium.session import checkpointed
from emporium.sources.tables import TableStore


def dashboard_items(fct_orders: DataFrame, fct_order_items: DataFrame, fct_reviews: DataFrame, stg_customers: DataFrame,
                    stg_sellers: DataFrame, dim_products: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every item of the window's sales with the attributes of its order, customer, seller and product.

    Orders get their state and score before items join them. Lookups hold one row per key, so no join
    adds or drops items; a product in several categories counts under the first by name.
    """
    orders = (sales(fct_orders, window)
              .join(stg_customers.select("customer_id", "customer_state"), "customer_id", "left")
              .join(order_scores(fct_reviews), "order_id", "left"))
    items = sale_items(orders, fct_order_items, ("order_date", "order_status", "customer_unique_id", "customer_state",
                                                 "days_to_deliver", "is_late", "order_score"))
    # Stored, so that the join stands by itself and Spark can split a product with very many items.
    categories = checkpointed(dim_products.groupBy("product_id").agg(F.min("product_category_name_en").alias("product_category_name_en")))
    return (items.join(stg_sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(categories, "product_id", "left")
            .select("order_id", "order_item_id", "order_date", "order_status", "customer_unique_id", "customer_state",
                    "seller_id", "seller_state", "product_id", "product_category_name_en", "price", "freight_value",
                    "days_to_deliver", "is_late", "order_score"))


def publish_dashboard_extract(items: DataFrame, store: TableStore) -> DataFrame:
    """Publish the rows as the new CSV extract, and return them as a reader of its files sees them."""
    store.publish_csv("dashboard_items", items)
    return store.read_csv("dashboard_items", items.schema)
