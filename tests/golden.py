"""A small hand-made shop whose report values were worked out by hand.

Every row here is made up for the tests. The run clock is 2024-06-30, so the
90-day active window starts on 2024-04-01.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from shoplens.sources.schemas import ORDER_ITEMS, PRODUCTS, SHOP_USERS

AS_OF = datetime(2024, 6, 30, tzinfo=timezone.utc)


def ts(y, m, d, h=0):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


def users(spark: SparkSession):
    rows = [
        # id, first, last, email, age, gender, street, postal, city, state, country, lat, lon, source, created, loaded
        (1, "Ann", "A", "a@example.com", 30, "F", "s", "p", "c", "st", "Germany", 1.0, 1.0, "email",
         ts(2023, 1, 1), ts(2023, 1, 1)),
        (2, "Bob", "B", "b@example.com", 40, "M", "s", "p", "c", "st", "Germany", 1.0, 1.0, "SEARCH",
         ts(2023, 1, 2), ts(2023, 1, 2)),
        (3, "Cy", "C", "c@example.com", 50, "M", "s", "p", "c", "st", "France", 1.0, 1.0, "search",
         ts(2023, 1, 3), ts(2023, 1, 3)),
        (4, "Di", "D", "d@example.com", 60, "F", "s", "p", "c", "st", "France", 1.0, 1.0, "Display",
         ts(2023, 1, 4), ts(2023, 1, 4)),
    ]
    return spark.createDataFrame(rows, SHOP_USERS)


def products(spark: SparkSession):
    rows = [
        (10, "Tee", "b1", "t-shirts", "women", "a1", 4.0, 10.0, 1),
        (10, "Tee", "b1", "t-shirts", "women", "B2", 9.0, 10.0, 1),
        (20, "Coat", "b2", "outerwear", "men", "c3", 60.0, 100.0, 2),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def items(spark: SparkSession):
    def item(i, order, user, product, status, price, created, returned=None):
        return (i, order, user, product, status, created, None, None, returned, price, created)

    rows = [
        item(1, 100, 1, 10, "processing", 10.00, ts(2024, 1, 9)),
        item(1, 100, 1, 10, " complete ", 10.00, ts(2024, 1, 10)),
        item(2, 100, 1, 20, "Returned", 100.00, ts(2024, 1, 10), ts(2024, 1, 20)),
        item(3, 101, 2, 20, "Shipped", 90.00, ts(2024, 2, 15)),
        item(4, 102, 3, 10, "Cancelled", 10.00, ts(2024, 2, 20)),
        item(5, 103, 1, 10, "Complete", 12.505, ts(2024, 4, 1)),
        item(6, 104, 2, 10, "RETURNED", 8.00, ts(2024, 3, 5)),
        item(7, 105, 2, 99, "Complete", 5.00, ts(2024, 3, 6)),
    ]
    return spark.createDataFrame(rows, ORDER_ITEMS)
