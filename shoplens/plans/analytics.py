"""Customer and basket analyses over revenue items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import WIDE_MONEY, fraction
from shoplens.plans.marts import revenue_items


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again N calendar months later.

    Work happens on distinct (user, month) pairs, so a heavy buyer adds at
    most one row per month; the cohort month is a per-user minimum joined back.
    """
    active = revenue_items(enriched).select("user_id", "order_month").distinct()
    cohorts = active.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(F.col("order_month"), F.col("cohort_month")).cast("long")
    counts = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months.alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first",
        F.col("active_customers").cast("long"),
        F.col("cohort_size").cast("long"),
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_size")).alias("retention_pct"),
    )


def product_pairs_bought_together(enriched: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders: support, confidence, lift.

    A pair can only reach ``min_orders`` when both of its products do, so
    baskets are first cut down to products bought in at least that many
    orders (the a-priori rule) before pairs are formed inside each order.
    Pairs are counted with a map-side combined aggregate; an order holding a
    very large basket is split across tasks by adaptive skew handling of the
    self-join.
    """
    baskets = revenue_items(enriched).select("order_id", "product_id").where(
        F.col("product_id").isNotNull()
    ).distinct()
    n_orders = revenue_items(enriched).agg(F.count_distinct("order_id").alias("n_orders"))
    product_orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_with"))
    frequent = product_orders.where(F.col("orders_with") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    fa = product_orders.select(F.col("product_id").alias("product_a"), F.col("orders_with").alias("orders_a"))
    fb = product_orders.select(F.col("product_id").alias("product_b"), F.col("orders_with").alias("orders_b"))
    n = F.col("n_orders").cast("double")
    return (
        pairs.join(fa, "product_a")
        .join(fb, "product_b")
        .crossJoin(n_orders)  # a one-row total
        .select(
            "product_a",
            "product_b",
            F.col("orders_together").cast("long"),
            (F.col("orders_together") / n).alias("support"),
            (F.col("orders_together") / F.col("orders_a").cast("double")).alias("confidence"),
            (
                (F.col("orders_together") / F.col("orders_a").cast("double"))
                / (F.col("orders_b").cast("double") / n)
            ).alias("lift"),
        )
    )


def approx_distinct_buyers_by_month(enriched: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (one small sketch per month)."""
    return (
        revenue_items(enriched)
        .groupBy("order_month")
        .agg(F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("buyers_estimate"))
    )


def approx_sale_price_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 95th percentile sale price per category from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    priced = revenue_items(enriched).where(F.col("sale_price").isNotNull())
    q = F.percentile_approx(F.col("sale_price").cast("double"), [0.5, 0.9, 0.95], accuracy)
    return (
        priced.groupBy("product_category")
        .agg(q.alias("q"))
        .select("product_category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p95"))
    )


def top_products(enriched: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all revenue items, with their item counts.

    Counting per product is a map-side combined aggregate whose state is one
    counter per product, so it is exact at no more cost than a heavy-hitter
    sketch; the reported counts therefore never exceed the true ones.
    """
    rev = revenue_items(enriched)
    total = rev.agg(F.count(F.lit(1)).alias("n"))
    per_product = rev.groupBy("product_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    return (
        per_product.crossJoin(total)  # a one-row total
        .where(F.col("items_estimate") >= F.lit(min_share) * F.col("n"))
        .select("product_id", F.col("items_estimate").cast("long"))
    )


def refund_reserve(enriched: DataFrame, as_of: datetime) -> DataFrame:
    """Per order month: sales, refunds so far, and the refunds still to be expected.

    Recent months have had less time for returns. The share of sales refunded at
    each age in months is measured on all months that are old enough, and a
    month's reserve is its sales times the shares of the ages it has yet to reach.
    All steps after the first aggregation run on a row per month and age.
    """
    last = F.add_months(F.trunc(F.lit(as_of).cast("timestamp").cast("date"), "month"), -1)
    returned = F.trunc(F.to_date("returned_at"), "month")
    age = F.greatest(F.lit(0), F.coalesce(_months(F.col("order_month"), returned), F.lit(0)))
    refund = F.when(F.col("is_returned"), F.col("sale_price"))
    by_age = (
        enriched.where(~F.col("is_cancelled") & (F.col("order_month") <= last))
        .groupBy("order_month", F.when(F.col("is_returned"), age).otherwise(0).alias("age"))
        .agg(F.sum("sale_price").alias("sales"), F.sum(refund).alias("refunds"))
    )
    reached = _months(F.col("order_month"), last)
    months = by_age.groupBy("order_month").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast(WIDE_MONEY).alias("gross_sales"),
        F.coalesce(F.sum(F.when(F.col("age") <= reached, F.col("refunds"))), F.lit(0)).cast(WIDE_MONEY).alias("refunded_to_date"),
    )
    ages = months.select("order_month", "gross_sales", F.explode(F.sequence(F.lit(0), reached)).alias("age"))
    shares = ages.join(by_age.select("order_month", "age", "refunds"), ["order_month", "age"], "left").groupBy("age").agg(
        F.coalesce(fraction(F.sum("refunds"), F.sum("gross_sales")), F.lit(0.0)).alias("share")
    )
    later = Window.orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row per age in months
    to_come = shares.select("age", F.coalesce(F.sum("share").over(later), F.lit(0.0)).alias("to_come"))
    reserve = F.col("gross_sales").cast("double") * F.col("to_come")
    return months.withColumn("age", reached).join(to_come, "age").select(
        "order_month", "gross_sales", "refunded_to_date", reserve.alias("refund_reserve"),
        fraction(F.col("refunded_to_date").cast("double") + reserve, F.col("gross_sales"), 100).alias("expected_refund_pct"),
    )


def _months(start: Column, end: Column) -> Column:
    """Calendar months between two first days of months."""
    return F.months_between(end, start).cast("int")
