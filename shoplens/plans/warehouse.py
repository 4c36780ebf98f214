"""The raw tables at one location and the models derived from them.

A ``Warehouse`` builds every model lazily, once per object, so that reports
asked for together share one logical plan of the staging and enrichment work
(Spark then reuses the identical exchanges instead of recomputing them).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import hot_keys_of
from shoplens.plans import enrich, marts, staging
from shoplens.session import DEFAULT_AS_OF, as_utc, use_utc
from shoplens.sources import read_raw


MODEL_NAMES = (
    "stg_orders", "stg_order_items", "stg_users", "stg_products", "int_order_items_enriched",
    "mart_order_performance", "mart_customer_acquisition", "mart_product_category_returns",
    "mart_customer_lifetime_value",
)


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, as_of: datetime = DEFAULT_AS_OF,
                 active_customer_days: int = 90):
        use_utc(spark)
        self.spark = spark
        self.location = location
        self.as_of = as_utc(as_of)
        self.active_customer_days = active_customer_days

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.location, name)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"), self.as_of)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("order_items"), self.as_of)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stage_users(self.raw("shop_users"), self.as_of)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw("products"), self.as_of)

    @cached_property
    def hot(self) -> dict[str, DataFrame]:
        """Products and customers that hold much of the raw items, counted once for all models."""
        return hot_keys_of(self.raw("order_items").select("product_id", "user_id"), ["product_id", "user_id"])

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_order_items(
            self.stg_order_items, self.stg_products, self.stg_users, self.as_of, hot=self.hot
        )

    @cached_property
    def order_performance(self) -> DataFrame:
        return marts.order_performance(self.enriched)

    @cached_property
    def customer_acquisition(self) -> DataFrame:
        return marts.customer_acquisition(self.enriched, self.stg_users)

    @cached_property
    def product_category_returns(self) -> DataFrame:
        return marts.product_category_returns(self.enriched)

    @cached_property
    def customer_lifetime_value(self) -> DataFrame:
        return marts.customer_lifetime_value(
            self.enriched, self.stg_users, self.as_of, self.active_customer_days
        )

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Expose models as temporary views under their table names, without storing them.

        Views are lazy: a SQL query over them plans the model's lineage like
        any DataFrame query. Returns the registered names.
        """
        chosen = names or list(MODEL_NAMES)
        for name in chosen:
            self.model(name).createOrReplaceTempView(name)
        return chosen

    def model(self, name: str) -> DataFrame:
        """A model by its stored table name."""
        return {
            "stg_orders": lambda: self.stg_orders,
            "stg_order_items": lambda: self.stg_order_items,
            "stg_users": lambda: self.stg_users,
            "stg_products": lambda: self.stg_products,
            "int_order_items_enriched": lambda: self.enriched,
            "mart_order_performance": lambda: self.order_performance,
            "mart_customer_acquisition": lambda: self.customer_acquisition,
            "mart_product_category_returns": lambda: self.product_category_returns,
            "mart_customer_lifetime_value": lambda: self.customer_lifetime_value,
        }[name]()
