"""The enriched order-item fact shared by every report.

Staged items are joined to staged products and staged users (inner joins:
items without a known product or user are dropped) and gain calendar fields,
margin and the three status flags. Products and customers that hold a large
share of the items (a guest checkout account, a best-selling product) are
salted so their rows spread over many tasks (see ``operators.skew``); the
joins are otherwise planned by adaptive execution from measured sizes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import is_cancelled, is_returned, is_revenue_item
from shoplens.operators.skew import hot_keys_of, join_dimension

ENRICHED_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "item_status", "sale_price",
    "item_created_at", "returned_at", "product_name", "product_category", "brand", "department",
    "cost", "retail_price", "acquisition_channel", "country", "city", "state", "gender", "age",
    "user_created_at", "order_month", "order_date", "item_margin", "is_revenue_item",
    "is_returned", "is_cancelled", "warehouse_created_at",
]


def enrich_order_items(
    items: DataFrame,
    products: DataFrame,
    users: DataFrame,
    as_of: datetime,
    hot: dict[str, DataFrame] | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The enriched fact.

    ``hot`` lists popular products and customers counted earlier (see
    ``operators.hot_keys_of``); by default they are counted on ``items``.
    ``carry`` names further columns of the items to keep.
    """
    i = items.select(
        "order_item_id", "order_id", "user_id", "product_id", "item_status", "sale_price",
        "item_created_at", "returned_at", *carry,
    )
    p = products.select(
        "product_id", "product_name", "product_category", "brand", "department", "cost", "retail_price"
    )
    u = users.select(
        "user_id", "acquisition_channel", "country", "city", "state", "gender", "age", "user_created_at"
    )
    # Popular products and customers are counted in one aggregation.
    if hot is None:
        hot = hot_keys_of(i, ["product_id", "user_id"])
    with_products = join_dimension(i, p, "product_id", "order_item_id", hot=hot["product_id"])
    joined = join_dimension(with_products, u, "user_id", "order_item_id", hot=hot["user_id"])
    status = F.col("item_status")
    return joined.select(
        *ENRICHED_COLUMNS[:21],
        F.trunc(F.to_date("item_created_at"), "month").alias("order_month"),
        F.to_date("item_created_at").alias("order_date"),
        (F.col("sale_price") - F.col("cost")).cast("decimal(18,2)").alias("item_margin"),
        is_revenue_item(status).alias("is_revenue_item"),
        is_returned(status).alias("is_returned"),
        is_cancelled(status).alias("is_cancelled"),
        F.lit(as_of).cast("timestamp").alias("warehouse_created_at"),
        *carry,
    )
