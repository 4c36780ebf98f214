"""Declared schemas of the raw landing tables.

Reading with a declared schema means a renamed or retyped source column fails
loudly at the scan instead of flowing silently into the reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _B, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_USERS = _schema(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _L),
    ("gender", _S), ("street_address", _S), ("postal_code", _S), ("city", _S),
    ("state", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
    ("traffic_source", _S), ("created_at", _TS), ("loaded_at", _TS),
)

PRODUCTS = _schema(
    ("id", _L), ("name", _S), ("brand", _S), ("category", _S), ("department", _S),
    ("sku", _S), ("cost", _D), ("retail_price", _D), ("distribution_center_id", _L),
)

SHOP_ORDERS = _schema(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("num_of_item", _L),
    ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("returned_at", _TS),
    ("loaded_at", _TS),
)

ORDER_ITEMS = _schema(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L), ("status", _S),
    ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("returned_at", _TS),
    ("sale_price", _D), ("loaded_at", _TS),
)

ORDER_EXTRACTS = _schema(
    ("order_id", _L), ("extracted_at", _TS), ("is_deleted", _B), ("user_id", _L),
    ("status", _S), ("num_of_item", _L), ("created_at", _TS), ("shipped_at", _TS),
    ("delivered_at", _TS), ("returned_at", _TS),
)

PRODUCT_EXTRACTS = _schema(
    ("id", _L), ("extracted_at", _TS), ("is_deleted", _B), ("name", _S), ("brand", _S),
    ("category", _S), ("department", _S), ("sku", _S), ("cost", _D), ("retail_price", _D),
    ("distribution_center_id", _L),
)

USER_EXTRACTS = _schema(
    ("id", _L), ("extracted_at", _TS), ("is_deleted", _B), ("age", _L), ("gender", _S),
    ("city", _S), ("state", _S), ("country", _S), ("traffic_source", _S), ("created_at", _TS),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_users": SHOP_USERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_extracts": ORDER_EXTRACTS,
    "product_extracts": PRODUCT_EXTRACTS,
    "user_extracts": USER_EXTRACTS,
}
