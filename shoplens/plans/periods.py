"""Exact order and customer counts for any period, from one stored table of bitmaps.

Distinct counts can't be added up: a customer who buys in two months counts once
in their quarter. The stored table therefore keeps, for every month and value of
a dimension, which ids occurred, as bitmaps of 32,768 ids each. Longer periods
combine the bitmaps of their months and count the bits, without the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators import union_all
from shoplens.plans.marts import revenue_items

PERIOD_DIMENSIONS = ("acquisition_channel", "product_category", "country")
PERIODS = ("month", "quarter", "year", "all")
_GROUP = ["order_month", "dimension", "value", "counted", "bucket"]


def monthly_id_bitmaps(enriched: DataFrame, dimensions: tuple[str, ...] = PERIOD_DIMENSIONS) -> DataFrame:
    """Order and customer ids of revenue items per month and value of each dimension.

    ``counted`` is ``orders`` or ``customers``; dimension ``all`` holds every item.
    """
    values = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))]
    values += [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]
    ids = [F.struct(F.lit(n).alias("counted"), F.col(c).alias("id")) for n, c in (("orders", "order_id"), ("customers", "user_id"))]
    rows = (
        revenue_items(enriched)
        .select("order_month", F.explode(F.array(*values)).alias("v"), F.array(*ids).alias("ids"))
        .select("order_month", "v.*", F.inline("ids"))
        .distinct()
        .withColumn("bucket", F.bitmap_bucket_number("id"))
    )
    # Ids meet before any bitmap is made: a task that saw few ids of each bucket would send mostly empty bitmaps.
    return rows.repartition(*_GROUP).groupBy(*_GROUP).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))


def period_counts(bitmaps: DataFrame) -> DataFrame:
    """Distinct orders and customers per month, quarter, year and overall, for each value."""
    return union_all([_counts(bitmaps, grain) for grain in PERIODS])


def _counts(bitmaps: DataFrame, grain: str) -> DataFrame:
    start = F.lit(None).cast("date") if grain == "all" else F.trunc("order_month", grain)
    rows = bitmaps.withColumn("period_start", start)
    if grain != "month":
        rows = rows.groupBy("period_start", *_GROUP[1:]).agg(F.bitmap_or_agg("ids").alias("ids"))

    def total(counted: str):
        return F.sum(F.when(F.col("counted") == counted, F.bitmap_count("ids")).otherwise(0)).alias(counted)

    counts = rows.groupBy("period_start", "dimension", "value").agg(total("orders"), total("customers"))
    return counts.select(F.lit(grain).alias("grain"), "period_start", "dimension", "value", "orders", "customers")
