"""Business reports built from the enriched fact.

Distinct counts are computed as two aggregations (first per order or per
user and order, then per report key) instead of ``count(distinct)``: both
steps combine map-side, so a month or a guest account that holds a large
share of all rows never sends its raw rows through one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import MONEY, is_cancelled, is_returned, money, pct, ratio
from shoplens.operators import desc, output_order, union_all, with_kept

ORDER_PERFORMANCE_COLUMNS = [
    "order_month", "order_count", "item_count", "gross_revenue", "gross_margin",
    "avg_order_value", "margin_pct", "revenue_mom_change", "revenue_mom_pct_change",
]


def revenue_items(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_revenue_item"))


def monthly_totals(enriched: DataFrame, since=None) -> DataFrame:
    """Per month over revenue items: orders, items, exact revenue and margin sums."""
    rev = revenue_items(enriched)
    if since is not None:
        rev = rev.where(F.col("order_month") >= F.lit(since))
    per_order = rev.groupBy("order_month", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("sale_price").alias("revenue"),
        F.sum("item_margin").alias("margin"),
    )
    return per_order.groupBy("order_month").agg(
        F.count("order_id").alias("order_count"),
        F.sum("items").alias("item_count"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum("margin").alias("gross_margin"),
    )


def _monthly_changes(history: DataFrame) -> DataFrame:
    """What each layer of stored items changed in the totals of each month, over revenue items."""
    turns = F.array(
        F.struct(F.col("added_in").alias("layer"), F.lit(1).alias("n")), F.struct(F.col("replaced_in").alias("layer"), F.lit(-1).alias("n"))
    )
    rows = revenue_items(history).select("order_month", "order_id", "sale_price", "item_margin", F.inline(turns)).where("layer is not null")

    def signed(amount: str) -> list[Column]:
        value = F.col(amount)
        return [F.sum(F.when(F.col("n") > 0, value).otherwise(-value)).alias(amount), F.sum(F.when(value.isNotNull(), F.col("n"))).alias(f"{amount}_n")]

    per_order = rows.groupBy("order_month", "order_id", "layer").agg(F.sum("n").alias("items"), *signed("sale_price"), *signed("item_margin"))
    after = F.sum("items").over(Window.partitionBy("order_month", "order_id").orderBy("layer"))
    came = (F.col("after") > 0).cast("int") - (F.col("after") > F.col("items")).cast("int")
    return per_order.withColumn("after", after).groupBy("order_month", "layer").agg(
        F.sum(F.when(F.col("order_id").isNotNull(), came).otherwise(0)).alias("orders"),
        *[F.sum(c).alias(c) for c in ("items", "sale_price", "sale_price_n", "item_margin", "item_margin_n")],
    )


def order_performance_by_layer(history: DataFrame, last: int) -> DataFrame:
    """``order_performance`` as it was after each layer of stored items up to ``last``, told apart by ``layer``.

    ``history`` holds enriched items with the layers that added (``added_in``) and replaced them (``replaced_in``).
    A layer recomputes the months whose items it changed and takes the others over from the layer before; months
    left without revenue items go. Every item is read once, however many layers there are.
    """
    by_month = Window.partitionBy("order_month").orderBy("layer")

    def total(c: str) -> Column:
        return F.sum(c).over(by_month)

    totals = _monthly_changes(history).select(
        "order_month",
        F.sequence("layer", F.coalesce(F.lead("layer").over(by_month), F.lit(last + 1)) - 1).alias("layers"),
        total("orders").alias("order_count"),
        total("items").alias("item_count"),
        F.when(total("sale_price_n") > 0, total("sale_price")).alias("gross_revenue"),
        F.when(total("item_margin_n") > 0, total("item_margin")).alias("gross_margin"),
    )
    return with_month_over_month(totals.where("item_count > 0").withColumn("layer", F.explode("layers")), per=("layer",))


def with_month_over_month(totals: DataFrame, seed: DataFrame | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Finish the monthly report: ratios and the change against the previous row's month.

    ``seed`` (order_month, gross_revenue) supplies stored months older than
    ``totals``; the newest of them is the predecessor of the oldest month in
    ``totals``, so an incremental rebuild does not blank its change columns.
    ``per`` names columns that tell several reports apart; they come last.
    Otherwise the window has no partition key on purpose: it runs over one row per month.
    """
    rows = totals.select(
        "order_month", "order_count", "item_count", "gross_revenue", "gross_margin", F.lit(False).alias("__seed"), *per
    )
    if seed is not None:
        first = totals.agg(F.min("order_month").alias("__first"))
        prior = (
            seed.join(first, F.col("order_month") < F.col("__first"))
            .orderBy(F.col("order_month").desc())
            .limit(1)
            .select(
                "order_month",
                F.lit(None).cast("long").alias("order_count"),
                F.lit(None).cast("long").alias("item_count"),
                F.col("gross_revenue").cast("decimal(28,2)").alias("gross_revenue"),
                F.lit(None).cast("decimal(28,2)").alias("gross_margin"),
                F.lit(True).alias("__seed"),
            )
        )
        rows = rows.unionByName(prior, allowMissingColumns=False)
    previous = F.lag("gross_revenue").over(Window.partitionBy(*per).orderBy("order_month"))
    change = F.col("gross_revenue") - F.col("__previous")
    return (
        rows.withColumn("__previous", previous)
        .where(~F.col("__seed"))
        .select(
            "order_month",
            F.col("order_count").cast("long"),
            F.col("item_count").cast("long"),
            money(F.col("gross_revenue")).alias("gross_revenue"),
            money(F.col("gross_margin")).alias("gross_margin"),
            ratio(F.col("gross_revenue"), F.col("order_count")).alias("avg_order_value"),
            pct(F.col("gross_margin"), F.col("gross_revenue")).alias("margin_pct"),
            money(change).alias("revenue_mom_change"),
            pct(change, F.col("__previous")).alias("revenue_mom_pct_change"),
            *per,
        )
    )


def order_performance(enriched: DataFrame) -> DataFrame:
    """Monthly order volume, revenue, margin and change against the previous month with revenue."""
    return with_month_over_month(monthly_totals(enriched))


def _per_user(enriched: DataFrame) -> DataFrame:
    """Per user over revenue items: orders, items, revenue, margin, priced items, first and last date."""
    per_order = revenue_items(enriched).groupBy("user_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("sale_price").alias("revenue"),
        F.sum("item_margin").alias("margin"),
        F.count("sale_price").alias("priced"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_order.groupBy("user_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
        F.sum("priced").alias("priced"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
        F.lit(True).alias("has_rows"),
    )


def customer_acquisition(enriched: DataFrame, users: DataFrame) -> DataFrame:
    """Per acquisition channel: registered and buying customers, conversion, orders and revenue.

    Attribution is first-touch: the channel a customer registered through.
    """
    per_user = _per_user(enriched).select("user_id", "orders", "revenue", "margin")
    customers = users.select("user_id", "acquisition_channel").join(per_user, "user_id", "left").select(
        "acquisition_channel",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        F.coalesce("margin", F.lit(0)).alias("margin"),
    )
    by_channel = customers.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("registered_customers"),
        F.count_if(F.col("orders") > 0).alias("purchasing_customers"),
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("margin").alias("total_margin"),
    )
    return by_channel.select(
        "acquisition_channel",
        F.col("registered_customers").cast("long"),
        F.col("purchasing_customers").cast("long"),
        pct(F.col("purchasing_customers"), F.col("registered_customers")).alias("conversion_rate_pct"),
        F.col("total_orders").cast("long"),
        money(F.col("total_revenue")).alias("total_revenue"),
        money(F.col("total_margin")).alias("total_margin"),
        ratio(F.col("total_revenue"), F.col("purchasing_customers")).alias("revenue_per_buyer"),
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc(), F.col("acquisition_channel").asc_nulls_last())


def product_category_returns(enriched: DataFrame) -> DataFrame:
    """Per category over non-cancelled items: return rate and gross, returned and net revenue."""
    kept = enriched.where(F.col("is_cancelled") == F.lit(False))
    returned = F.col("is_returned")
    not_returned = F.col("is_returned") == F.lit(False)
    zero = F.lit(0)
    by_cat = kept.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("fulfilled_items"),
        F.count_if(returned).alias("returned_items"),
        F.coalesce(F.sum("sale_price"), zero).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(returned, F.col("sale_price"))), zero).alias("returned_revenue"),
        F.coalesce(F.sum(F.when(not_returned, F.col("sale_price"))), zero).alias("net_revenue"),
        F.coalesce(F.sum(F.when(not_returned, F.col("item_margin"))), zero).alias("net_margin"),
    )
    return by_cat.select(
        "product_category",
        F.col("fulfilled_items").cast("long"),
        F.col("returned_items").cast("long"),
        pct(F.col("returned_items"), F.col("fulfilled_items")).alias("return_rate_pct"),
        money(F.col("gross_revenue")).alias("gross_revenue"),
        money(F.col("returned_revenue")).alias("returned_revenue"),
        money(F.col("net_revenue")).alias("net_revenue"),
        pct(F.col("net_margin"), F.col("net_revenue")).alias("net_margin_pct"),
    ).orderBy(F.col("return_rate_pct").desc_nulls_last(), F.col("product_category").asc_nulls_last())


def customer_lifetime_value(
    enriched: DataFrame, users: DataFrame, as_of: datetime, active_customer_days: int = 90
) -> DataFrame:
    """Per registered customer: lifetime orders, value, margin, tenure and status.

    Status is ``never_ordered`` without revenue items, ``active`` when the last
    order is on or after the run date minus ``active_customer_days``, else
    ``lapsed``. Tenure runs from the first revenue order to the run date.
    """
    run_date = F.to_date(F.lit(as_of).cast("timestamp"))
    cutoff = F.date_sub(run_date, active_customer_days)
    joined = users.select("user_id", "acquisition_channel", "country", "gender", "age").join(
        _per_user(enriched), "user_id", "left"
    )
    zero = F.lit(0)
    status = (
        F.when(F.col("has_rows").isNull(), F.lit("never_ordered"))
        .when(F.col("last_order_date") >= cutoff, F.lit("active"))
        .otherwise(F.lit("lapsed"))
    )
    return joined.select(
        "user_id",
        "acquisition_channel",
        "country",
        "gender",
        "age",
        F.coalesce("orders", zero).cast("long").alias("total_orders"),
        F.coalesce("items", zero).cast("long").alias("total_items"),
        money(F.coalesce("revenue", zero)).alias("lifetime_value"),
        money(F.coalesce("margin", zero)).alias("lifetime_margin"),
        F.coalesce(ratio(F.col("revenue"), F.col("priced")), F.lit(0).cast(MONEY)).alias("avg_item_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(run_date, F.col("first_order_date")).cast("long").alias("customer_tenure_days"),
        status.alias("customer_status"),
    )


def top_customers(ltv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ties to the smaller user_id.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its best ``k`` rows and only those reach the final merge.
    """
    top = ltv.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("user_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("lifetime_value").desc_nulls_last(), "user_id")).cast("long").alias("rank"),
        "user_id", "lifetime_value", "total_orders", "acquisition_channel", "customer_status",
    )


def active_customers_over_time(enriched: DataFrame, users: DataFrame, as_of: datetime, active_days: int = 90) -> DataFrame:
    """Active, lapsed and never-ordering customers at the end of every month.

    A revenue order keeps its customer active for ``active_days``. Each order day is one spell, cut short by
    the customer's next one; a spell adds 1 in the month it starts and takes 1 away in the month whose end it doesn't reach.
    Summed up along the calendar these give every month's count, without a row per customer and month.
    """
    days = revenue_items(enriched).select("user_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("user_id").orderBy("order_date"))  # a row per day at most
    spells = days.select("order_date", F.least(F.date_add("order_date", active_days), following).alias("until"))
    first = days.groupBy("user_id").agg(F.min("order_date").alias("first_order"))
    known = users.select("user_id", F.to_date("user_created_at").alias("since")).where("since is not null")
    since = known.join(first, "user_id", "left")

    def change(rows: DataFrame, day: str, active: int = 0, bought: int = 0, never: int = 0) -> DataFrame:
        counts = [F.lit(n).alias(c) for c, n in (("active", active), ("bought", bought), ("never", never))]
        return rows.select(F.trunc(day, "month").alias("month"), *counts)

    events = union_all([
        change(spells, "order_date", active=1),
        change(spells, "until", active=-1),
        change(first, "first_order", bought=1),
        change(since, "since", never=1),
        change(since.where("first_order is not null").withColumn("bought", F.greatest("since", "first_order")), "bought", never=-1),
    ]).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("active", "bought", "never")])
    last = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    start = days.agg(F.trunc(F.min("order_date"), "month").alias("start")).where(F.col("start") <= last)
    calendar = start.select(F.explode(F.sequence("start", last, F.expr("interval 1 month"))).alias("month"))
    # A row per month; those before the first order count from the start.
    totals = calendar.join(events, "month", "full_outer")
    running = Window.orderBy("month")
    sums = [F.sum(F.coalesce(c, F.lit(0))).over(running).alias(c) for c in ("active", "bought", "never")]
    return totals.select("month", *sums).join(calendar, "month", "left_semi").select(
        F.col("month").alias("order_month"),
        F.col("active").alias("active_customers"),
        (F.col("bought") - F.col("active")).alias("lapsed_customers"),
        F.col("never").alias("never_ordered_customers"),
    )


def revenue_bridge(cleaned: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """How raw item amounts become reported revenue: rows and amount per month and outcome.

    ``cleaned`` holds every raw item row, cleaned but not deduplicated. Rows are added up by month,
    product, customer and status before known products and customers are looked up, so a
    customer with very many items is looked up a few times only.
    """
    labelled = with_kept(cleaned, ["order_item_id"], output_order(cleaned.columns, [desc("item_created_at")]))
    status = F.col("item_status")
    later = (
        F.when(status.isNull(), "no_status").when(is_cancelled(status), "cancelled").when(is_returned(status), "returned")
        .otherwise("reported")
    )
    kept = F.col("is_kept")
    sums = labelled.groupBy(
        F.trunc(F.to_date("item_created_at"), "month").alias("order_month"),
        F.when(kept, later).otherwise("superseded").alias("outcome"),
        F.when(kept, F.col("product_id")).alias("product_id"),
        F.when(kept, F.col("user_id")).alias("user_id"),
    ).agg(F.count("*").alias("item_rows"), F.sum("sale_price").alias("amount"))
    known = sums.join(products.select("product_id", F.lit(True).alias("product")), "product_id", "left").join(
        users.select("user_id", F.lit(True).alias("user")), "user_id", "left"
    )
    unmatched = (F.col("outcome") != "superseded") & (F.col("product").isNull() | F.col("user").isNull())
    return known.groupBy("order_month", F.when(unmatched, "unmatched").otherwise(F.col("outcome")).alias("outcome")).agg(
        F.sum("item_rows").alias("item_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
