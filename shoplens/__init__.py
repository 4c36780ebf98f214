"""Retail analytics on Spark.

Turns the raw tables of an online shop (orders, order items, customers,
products and their change extracts) into cleaned staging tables, an enriched
order-item fact, business reports, a metric layer, SCD2 history tables and
data-quality checks. Everything is expressed as DataFrame operations so that
Catalyst plans the work and it scales with the cluster.
"""

from shoplens.session import DEFAULT_AS_OF, use_utc

__all__ = ["DEFAULT_AS_OF", "use_utc"]
