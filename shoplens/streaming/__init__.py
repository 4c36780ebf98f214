"""Streaming jobs over the raw order-item landing folder."""

from shoplens.streaming.items import ItemUpsert, monthly_revenue, read_item_stream, run_item_stream, staged_items

__all__ = ["ItemUpsert", "monthly_revenue", "read_item_stream", "run_item_stream", "staged_items"]
