"""Order and item status vocabulary and the revenue flags derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five statuses an order or item may have, after cleaning.
STATUSES = ("Processing", "Shipped", "Complete", "Returned", "Cancelled")
CANCELLED = "Cancelled"
RETURNED = "Returned"

# The three states of a customer in the lifetime-value report.
CUSTOMER_STATUSES = ("active", "lapsed", "never_ordered")


def is_revenue_item(status: Column) -> Column:
    """Neither cancelled nor returned; unknown statuses count; NULL stays NULL."""
    return ~status.isin(CANCELLED, RETURNED)


def is_returned(status: Column) -> Column:
    return status == F.lit(RETURNED)


def is_cancelled(status: Column) -> Column:
    return status == F.lit(CANCELLED)
