"""Full refresh of the warehouse, and a warehouse view that prefers the stored models.

Staging models are published as temporary views; dimensions and facts are stored through a
``TableStore``, so a reader never sees a half-written table and a re-run after a stop writes
the same content again as a new committed version.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emporium.plans.warehouse import dimensions
from emporium.plans.warehouse.models import DIMENSION_MODELS, FACT_MODELS, STAGING_MODELS, Warehouse
from emporium.session import checkpointed
from emporium.sources.tables import TableStore

BUILD_REPORT_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("layer", StringType(), False),
    StructField("materialized", StringType(), False),
    StructField("rows", LongType(), False),
])


# Staging models that a stored model takes over row for row, so one count serves both.
TAKEN_OVER_BY = {"stg_order_items": "fct_order_items", "stg_payments": "fct_payments", "stg_reviews": "fct_reviews",
                 "stg_sellers": "dim_sellers", "stg_products": "dim_products"}


def run_concurrently(tasks: dict[str, Callable[[], int]], workers: int = 4) -> dict[str, int]:
    """Run independent Spark actions from a few driver threads, so that small jobs share the
    cluster instead of queueing; each task returns a row count."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(wh: Warehouse, store: TableStore, workers: int = 4) -> DataFrame:
    """Build all sixteen models in dependency order: staging views first, then the stored
    dimensions and facts, which read only the views and so are written side by side.
    Returns ``model, layer, materialized, rows``.

    The medians per ZIP prefix take the most work of all models. They are built once, for their
    count and for the sellers."""
    for name in STAGING_MODELS:
        wh.model(name).createOrReplaceTempView(name)
    models = {name: wh.model(name) for name in STAGING_MODELS + DIMENSION_MODELS + FACT_MODELS}
    models["stg_geolocation"] = checkpointed(wh.stg_geolocation)
    models["dim_sellers"] = dimensions.dim_sellers(wh.stg_sellers, models["stg_geolocation"])
    tasks: dict[str, Callable[[], int]] = {name: models[name].count for name in STAGING_MODELS if name not in TAKEN_OVER_BY}
    for name in DIMENSION_MODELS + FACT_MODELS:
        tasks[name] = partial(store.replace, name, models[name])
    rows = run_concurrently(tasks, workers)
    rows |= {name: rows[stored] for name, stored in TAKEN_OVER_BY.items()}
    layers = [(n, "staging", "view") for n in STAGING_MODELS] + [(n, "dimension", "table") for n in DIMENSION_MODELS] \
        + [(n, "fact", "table") for n in FACT_MODELS]
    return wh.spark.createDataFrame([(n, layer, kind, rows[n]) for n, layer, kind in layers], BUILD_REPORT_SCHEMA)


class StoredWarehouse(Warehouse):
    """Warehouse models read from the store when a committed version exists, else built."""

    def __init__(self, wh: Warehouse, store: TableStore):
        super().__init__(wh.raw, wh.calendar, wh.box, wh.overrides)
        self.store = store
        self.committed = store.snapshot()
        self._frames: dict[str, DataFrame] = {}

    def _stored_or_built(self, name: str) -> DataFrame:
        if name not in self._frames:
            entry = self.committed.get(name)
            self._frames[name] = (self.spark.read.parquet(entry["path"]) if entry
                                  else getattr(Warehouse, name).func(self))
        return self._frames[name]

    def model(self, name: str) -> DataFrame:
        if name in DIMENSION_MODELS or name in FACT_MODELS:
            return self._stored_or_built(name)
        return super().model(name)

    @property
    def fct_orders(self) -> DataFrame:
        return self.model("fct_orders")

    @property
    def order_metrics(self) -> DataFrame:
        return self.model("fct_orders")

    @property
    def fct_order_items(self) -> DataFrame:
        return self.model("fct_order_items")

    @property
    def fct_reviews(self) -> DataFrame:
        return self.model("fct_reviews")

    @property
    def fct_payments(self) -> DataFrame:
        return self.model("fct_payments")

    @property
    def dim_products(self) -> DataFrame:
        return self.model("dim_products")

    @property
    def dim_sellers(self) -> DataFrame:
        return self.model("dim_sellers")

    @property
    def dim_customers(self) -> DataFrame:
        return self.model("dim_customers")

    @property
    def dim_dates(self) -> DataFrame:
        return self.model("dim_dates")
