"""Staging models: cleaned, typed, deduplicated copies of the raw tables.

Each function takes the raw DataFrame (read with its declared schema) and the
run clock, and returns one row per key. Personal and redundant raw columns are
left out by selecting an allow-list, so a new raw column cannot leak through.

Raw rows are dealt out before they are cleaned: keeping one row per key sorts
them, and a table that is stored as one block would be sorted by a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import clean_label, money, trim_outer
from shoplens.operators import asc, deal_out, desc, keep_first, output_order


def _stamp(as_of: datetime | Column):
    return F.lit(as_of).cast("timestamp").alias("warehouse_created_at")


def clean_orders(raw: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Typed and cleaned order rows, before deduplication."""
    return raw.select(
        F.col("order_id").cast("long").alias("order_id"),
        F.col("user_id").cast("long").alias("user_id"),
        clean_label("status").alias("order_status"),
        F.col("num_of_item").cast("long").alias("item_count"),
        F.col("created_at").cast("timestamp").alias("order_created_at"),
        F.col("shipped_at").cast("timestamp").alias("shipped_at"),
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        F.col("returned_at").cast("timestamp").alias("returned_at"),
        _stamp(as_of),
    )


def stage_orders(raw: DataFrame, as_of: datetime | Column, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per order (and value of ``per``): the latest created_at, ties to the smallest output values."""
    rows = clean_orders(deal_out(raw), as_of)
    return keep_first(rows, [*per, "order_id"], output_order(rows.columns, [desc("order_created_at")]))


def clean_order_items(raw: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Typed and cleaned item rows, before deduplication."""
    return raw.select(
        F.col("id").cast("long").alias("order_item_id"),
        F.col("order_id").cast("long").alias("order_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("product_id").cast("long").alias("product_id"),
        clean_label("status").alias("item_status"),
        money(F.col("sale_price")).alias("sale_price"),
        F.col("created_at").cast("timestamp").alias("item_created_at"),
        F.col("shipped_at").cast("timestamp").alias("shipped_at"),
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        F.col("returned_at").cast("timestamp").alias("returned_at"),
        _stamp(as_of),
    )


def latest_items(rows: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per item id (and value of ``per``): latest item_created_at, ties to the smallest output values."""
    return keep_first(rows, [*per, "order_item_id"], output_order(rows.columns, [desc("item_created_at")]))


def stage_order_items(raw: DataFrame, as_of: datetime | Column, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per order item. No status, price or date filter; future rows stay."""
    return latest_items(clean_order_items(deal_out(raw), as_of), per)


def clean_users(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Allow-listed, cleaned user columns; names, contact details and coordinates never appear."""
    return raw.select(
        F.col("id").cast("long").alias("user_id"),
        F.col("age").cast("long").alias("age"),
        clean_label("gender").alias("gender"),
        clean_label("country").alias("country"),
        clean_label("city").alias("city"),
        clean_label("state").alias("state"),
        clean_label("traffic_source").alias("acquisition_channel"),
        F.col("created_at").cast("timestamp").alias("user_created_at"),
        _stamp(as_of),
    )


def stage_users(raw: DataFrame, as_of: datetime) -> DataFrame:
    """One row per user: the latest registration row, ties to the smallest output values."""
    rows = clean_users(deal_out(raw), as_of)
    return keep_first(rows, ["user_id"], output_order(rows.columns, [desc("user_created_at")]))


def clean_products(raw: DataFrame, as_of: datetime) -> DataFrame:
    return raw.select(
        F.col("id").cast("long").alias("product_id"),
        trim_outer("name").alias("product_name"),
        clean_label("brand").alias("brand"),
        clean_label("category").alias("product_category"),
        clean_label("department").alias("department"),
        F.upper(trim_outer("sku")).alias("sku"),
        money(F.col("cost")).alias("cost"),
        money(F.col("retail_price")).alias("retail_price"),
        F.col("distribution_center_id").cast("long").alias("distribution_center_id"),
        _stamp(as_of),
    )


def stage_products(raw: DataFrame, as_of: datetime) -> DataFrame:
    """One row per product: the smallest cleaned SKU (NULL first), then the smallest output values.

    Always built from the full catalogue; the catalogue is small next to the facts.
    """
    rows = clean_products(deal_out(raw), as_of)
    return keep_first(rows, ["product_id"], output_order(rows.columns, [asc("sku", nulls_first=True)]))
