"""The model graph: fifteen models built from the raw tables.

Function composition is the dependency graph. Each model is a lazily built
DataFrame; asking for a mart builds one logical plan from the raw scans up,
and Catalyst optimises across the layers (column pruning reaches the scans,
and a roll-up that a mart does not read is dropped from its plan).
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame

from shoplake.functions.columns import unpacked_id, with_packed_ids
from shoplake.operators import marts, orders, staging
from shoplake.operators.quality import SharedModelChecks
from shoplake.sources.raw import RawTables
from shoplake.sources.tables import staged

# Model names by layer, in build order.
STAGING_MODELS = [
    "stg_orders",
    "stg_customers",
    "stg_order_items",
    "stg_order_payments",
    "stg_products",
    "stg_sellers",
    "stg_ad_spend",
    "stg_marketplace_orders",
]
INTERMEDIATE_MODELS = ["int_order_items", "int_order_payments", "int_orders_enriched"]
MART_MODELS = ["fct_sales", "fct_sales_by_channel", "dim_customers", "fct_ad_performance"]
ALL_MODELS = STAGING_MODELS + INTERMEDIATE_MODELS + MART_MODELS

LAYERS = {
    **{m: "staging" for m in STAGING_MODELS},
    **{m: "intermediate" for m in INTERMEDIATE_MODELS},
    **{m: "mart" for m in MART_MODELS},
}

# Order and customer ids of the raw tables.
ID_COLUMNS = {
    "store_orders": ["order_id", "customer_id"],
    "store_customers": ["customer_id", "customer_unique_id"],
    "store_order_items": ["order_id"],
    "store_payments": ["order_id"],
}


class Models:
    """All models over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.store_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.store_customers)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.store_order_items)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw.store_payments)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.store_products, self.raw.category_translation)

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw.store_sellers)

    @cached_property
    def stg_ad_spend(self) -> DataFrame:
        return staging.stg_ad_spend(self.raw.ad_spend)

    @cached_property
    def stg_marketplace_orders(self) -> DataFrame:
        return staging.stg_marketplace_orders(self.raw.marketplace_orders)

    @cached_property
    def int_order_items(self) -> DataFrame:
        return orders.int_order_items(self.stg_order_items)

    @cached_property
    def int_order_payments(self) -> DataFrame:
        return orders.int_order_payments(self.stg_order_payments)

    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return orders.int_orders_enriched(self.stg_orders, self.int_order_items, self.int_order_payments)

    @cached_property
    def with_packed_ids(self) -> dict[str, DataFrame]:
        """The staging and intermediate models with order and customer ids packed.

        They join and group like the others, and shuffle about half as much.
        """
        packed = Models(self.raw.replace(**{
            table: lambda table=table, ids=ids: with_packed_ids(getattr(self.raw, table), *ids) for table, ids in ID_COLUMNS.items()
        }))
        return {name: packed.model(name) for name in STAGING_MODELS + INTERMEDIATE_MODELS}

    @cached_property
    def fct_sales(self) -> DataFrame:
        return marts.fct_sales(self.with_packed_ids["int_orders_enriched"])

    @cached_property
    def fct_sales_by_channel(self) -> DataFrame:
        return marts.fct_sales_by_channel(self.fct_sales, self.stg_marketplace_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        packed = self.with_packed_ids
        dim = marts.dim_customers(packed["stg_customers"], packed["int_orders_enriched"])
        return dim.withColumn("customer_unique_id", unpacked_id("customer_unique_id"))

    @cached_property
    def fct_ad_performance(self) -> DataFrame:
        return marts.fct_ad_performance(self.stg_ad_spend)

    @cached_property
    def customer_order_pairs(self) -> DataFrame:
        return marts.customer_order_pairs(self.stg_customers, self.int_orders_enriched)

    def model(self, name: str) -> DataFrame:
        if name not in LAYERS:
            raise KeyError(f"unknown model {name}")
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.model(name) for name in ALL_MODELS}


class SharedModels(Models):
    """Models for jobs that run at the same time over the same raw tables.

    The marts with large shuffles are worked out once, by the job that needs them
    first, and kept in shared storage for the others. If that fails, the next job
    tries again. The staging and intermediate models, which all jobs read alike, are
    checked once too; each job checks the marts that it stored itself.
    """

    def __init__(self, raw: RawTables):
        super().__init__(raw)
        self._alone = Models(raw)
        self._kept: dict[str, DataFrame] = {}
        self._locks = {name: threading.Lock() for name in ("fct_sales", "dim_customers")}
        self.source_checks = SharedModelChecks(STAGING_MODELS + INTERMEDIATE_MODELS, lambda name: self.with_packed_ids[name])

    def _once(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._kept:
                self._kept[name] = staged(self._alone.model(name), name)
            return self._kept[name]

    @property
    def fct_sales(self) -> DataFrame:
        return self._once("fct_sales")

    @property
    def dim_customers(self) -> DataFrame:
        return self._once("dim_customers")
