"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler or notebook calls; every one reads
the whole raw tables under ``location`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import streaming
from shoplens.operators import hot_keys, union_all
from shoplens.plans import analytics, enrich, history, marts, models, periods, quality, refresh, staging
from shoplens.plans import metrics as metrics_layer
from shoplens.plans.warehouse import Warehouse
from shoplens.session import work_root
from shoplens.sources import TableStore


def stage_orders_job(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned orders, one row per order (latest version), for the checks."""
    return Warehouse(spark, location).stg_orders


def stage_order_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned order items, one row per item (latest version)."""
    return Warehouse(spark, location).stg_order_items


def stage_users_job(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned customers without personal data, one row per customer."""
    return Warehouse(spark, location).stg_users


def stage_products_job(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned product catalogue, one row per product (smallest SKU)."""
    return Warehouse(spark, location).stg_products


def enrich_order_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Items with product and customer attributes, dates, margin and revenue flags."""
    return Warehouse(spark, location).enriched


def order_performance_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly orders, items, revenue, margin and change against the previous month."""
    return Warehouse(spark, location).order_performance


def customer_acquisition_job(spark: SparkSession, location: str) -> DataFrame:
    """Registered and buying customers, conversion and revenue per first-touch channel."""
    return Warehouse(spark, location).customer_acquisition


def product_category_returns_job(spark: SparkSession, location: str) -> DataFrame:
    """Returns, return rate and gross, returned and net revenue per category."""
    return Warehouse(spark, location).product_category_returns


def customer_lifetime_value_job(spark: SparkSession, location: str) -> DataFrame:
    """Lifetime orders, value, margin, tenure and status per customer."""
    return Warehouse(spark, location).customer_lifetime_value


def active_customers_over_time_job(spark: SparkSession, location: str) -> DataFrame:
    """How many customers were active, lapsed or had never ordered at the end of each month."""
    w = Warehouse(spark, location)
    return marts.active_customers_over_time(w.enriched, w.stg_users, w.as_of, w.active_customer_days)


def source_to_report_revenue_bridge_job(spark: SparkSession, location: str) -> DataFrame:
    """Month by month, what becomes of the raw item amounts on the way to reported revenue."""
    w = Warehouse(spark, location)
    return marts.revenue_bridge(staging.clean_order_items(w.raw("order_items"), w.as_of), w.stg_products, w.stg_users)


def top_customers_by_ltv_job(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime value."""
    return marts.top_customers(Warehouse(spark, location).customer_lifetime_value, k)


# -- data quality -----------------------------------------------------------------


def _models(w: Warehouse) -> quality.ModelSet:
    return quality.ModelSet({name: w.model(name) for name in quality.MODELS})


def check_unique_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """Key values repeated in any of the nine models."""
    return quality.unique_keys(_models(Warehouse(spark, location)))


def check_not_null_job(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of every column declared not-null."""
    return quality.not_null_counts(_models(Warehouse(spark, location)))


def check_accepted_values_job(spark: SparkSession, location: str) -> DataFrame:
    """Status values outside their accepted lists."""
    return quality.accepted_values(_models(Warehouse(spark, location)))


def check_relationships_job(spark: SparkSession, location: str) -> DataFrame:
    """Foreign keys of the staged tables without a parent row."""
    return quality.relationships(_models(Warehouse(spark, location)))


def check_accepted_ranges_job(spark: SparkSession, location: str) -> DataFrame:
    """Counts of values outside their declared ranges."""
    return quality.accepted_ranges(_models(Warehouse(spark, location)))


def check_cancelled_in_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Cancelled items counted as revenue."""
    return quality.cancelled_in_revenue(Warehouse(spark, location).enriched)


def check_returned_in_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Returned items counted as revenue."""
    return quality.returned_in_revenue(Warehouse(spark, location).enriched)


def check_revenue_reconciliation_job(spark: SparkSession, location: str) -> DataFrame:
    """A row when monthly and channel revenue totals differ by more than a cent."""
    w = Warehouse(spark, location)
    return quality.revenue_reconciliation(w.order_performance, w.customer_acquisition)


def check_stale_active_customers_job(spark: SparkSession, location: str) -> DataFrame:
    """Active customers whose last order is older than the active window."""
    w = Warehouse(spark, location)
    return quality.stale_active_customers(w.customer_lifetime_value, w.as_of, w.active_customer_days)


def check_never_ordered_with_value_job(spark: SparkSession, location: str) -> DataFrame:
    """Never-ordered customers that show value or orders."""
    return quality.never_ordered_with_value(Warehouse(spark, location).customer_lifetime_value)


def check_returns_without_date_job(spark: SparkSession, location: str) -> DataFrame:
    """Returned items without a return date (a warning)."""
    return quality.returns_without_date(Warehouse(spark, location).enriched)


def check_future_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Staged items created after the run clock."""
    w = Warehouse(spark, location)
    return quality.future_items(w.stg_order_items, w.as_of)


def check_overpriced_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Items sold more than 20 percent above list price (a warning)."""
    return quality.overpriced_items(Warehouse(spark, location).enriched)


def check_item_count_mismatch_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose recorded item count differs from their staged items."""
    w = Warehouse(spark, location)
    return quality.item_count_mismatch(w.stg_orders, w.stg_order_items)


def data_quality_report_job(spark: SparkSession, location: str) -> DataFrame:
    """Every declared check over the nine models, one status row per check."""
    w = Warehouse(spark, location)
    return quality.quality_report(_models(w), w.as_of, w.active_customer_days)


def source_freshness_job(spark: SparkSession, location: str) -> DataFrame:
    """Age of each raw source's newest row, graded pass, warn or error."""
    w = Warehouse(spark, location)
    return quality.source_freshness({name: w.raw(name) for name in quality.FRESHNESS_SOURCES}, w.as_of)


# -- history ------------------------------------------------------------------------

EXTRACTS = {"snp_orders": "order_extracts", "snp_products": "product_extracts", "snp_users": "user_extracts"}


def _history(spark: SparkSession, location: str, spec: history.SnapshotSpec) -> DataFrame:
    """The history of all extracts, for analyses that need not store it."""
    return history.snapshot(Warehouse(spark, location).raw(EXTRACTS[spec.name]), spec)


def _stored_history(spark: SparkSession, location: str, spec: history.SnapshotSpec, store: TableStore | None) -> DataFrame:
    """The history kept in ``store``, brought up to the newest extract; a new store by default."""
    extracts = Warehouse(spark, location).raw(EXTRACTS[spec.name])
    return history.update_history(store or _fresh_store(spark, spec.name), extracts, spec)


def snapshot_orders_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Order status and fulfilment history as versions with validity intervals."""
    return _stored_history(spark, location, history.ORDERS, store)


def snapshot_products_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Product name, category and price history as versions."""
    return _stored_history(spark, location, history.PRODUCTS, store)


def snapshot_users_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Customer location history as versions."""
    return _stored_history(spark, location, history.USERS, store)


def snapshot_all_sources_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Bring the order, product and customer histories up to date and list what every run changed."""
    store = store or _fresh_store(spark, "snapshot_all_sources")
    logs = []
    for spec in (history.ORDERS, history.PRODUCTS, history.USERS):
        extracts = Warehouse(spark, location).raw(EXTRACTS[spec.name])
        logs.append(history.run_log(history.update_history(store, extracts, spec), extracts, spec))
    return union_all(logs)


def snapshot_catch_up_from_full_sources_job(
    spark: SparkSession,
    location: str,
    store: TableStore | None = None,
    outage_from: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Bring histories that missed all extracts since ``outage_from`` up to date from the complete source tables."""
    store, w = store or _fresh_store(spark, "snapshot_catch_up_from_full_sources"), Warehouse(spark, location)
    changes = []
    for spec, source in ((history.ORDERS, "shop_orders"), (history.PRODUCTS, "products"), (history.USERS, "shop_users")):
        seen = w.raw(EXTRACTS[spec.name]).where(F.col("extracted_at") < F.lit(outage_from))
        history.update_history(store, seen, spec)
        changes.append(history.catch_up(store, w.raw(source), spec, w.as_of))
    return union_all(changes)


def snapshot_orders_latest_run_job(spark: SparkSession, location: str) -> DataFrame:
    """Versions opened or closed by applying the newest order extract."""
    return history.latest_run_changes(Warehouse(spark, location).raw("order_extracts"), history.ORDERS)


def avg_days_to_deliver_job(spark: SparkSession, location: str) -> DataFrame:
    """Mean whole days from order to delivery over current order versions."""
    return history.avg_days_to_deliver(_history(spark, location, history.ORDERS))


def avg_days_to_ship_job(spark: SparkSession, location: str) -> DataFrame:
    """Mean whole days from order to shipment over current order versions."""
    return history.avg_days_to_ship(_history(spark, location, history.ORDERS))


def stuck_orders_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders still processing more than seven days after creation."""
    w = Warehouse(spark, location)
    return history.stuck_orders(_history(spark, location, history.ORDERS), w.as_of)


def time_in_status_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders per status and their mean days spent in it."""
    w = Warehouse(spark, location)
    return history.time_in_status(_history(spark, location, history.ORDERS), w.as_of)


def days_to_return_distribution_job(spark: SparkSession, location: str) -> DataFrame:
    """Orders per whole days between delivery and return."""
    return history.days_to_return_distribution(_history(spark, location, history.ORDERS))


def price_history_job(spark: SparkSession, location: str, product_id: int | None = None) -> DataFrame:
    """Versions of ``product_id``; by default the product revised most often."""
    snp = _history(spark, location, history.PRODUCTS)
    return history.price_history(snp, product_id if product_id is not None else history.most_revised_product(snp))


def price_increases_job(spark: SparkSession, location: str) -> DataFrame:
    """Products whose current price is above their previous version's."""
    return history.price_increases(_history(spark, location, history.PRODUCTS))


def margin_at_sale_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly margin at the cost valid at sale beside margin at today's cost."""
    w = Warehouse(spark, location)
    return history.margin_at_sale(
        w.enriched, history.snapshot(w.raw("product_extracts"), history.PRODUCTS), hot=w.hot["product_id"]
    )


def margin_at_sale_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly margin at the cost valid at sale, per product category."""
    w = Warehouse(spark, location)
    snp = history.snapshot(w.raw("product_extracts"), history.PRODUCTS)
    return history.margin_at_sale(w.enriched, snp, by=("order_month", "product_category"), hot=w.hot["product_id"])


def category_reclassification_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Revenue by category at sale against current category."""
    w = Warehouse(spark, location)
    snp = history.snapshot(w.raw("product_extracts"), history.PRODUCTS)
    return history.category_reclassification_revenue(w.enriched, snp, hot=w.hot["product_id"])


def location_migrations_job(spark: SparkSession, location: str) -> DataFrame:
    """Counts of customer moves between locations."""
    return history.location_migrations(_history(spark, location, history.USERS))


def location_at_order_job(spark: SparkSession, location: str) -> DataFrame:
    """Where each customer lived when each order was placed."""
    w = Warehouse(spark, location)
    snp = history.snapshot(w.raw("user_extracts"), history.USERS)
    return history.location_at_order(w.stg_orders, snp, hot=hot_keys(w.raw("shop_orders"), "user_id"))


# -- metric queries -------------------------------------------------------------------


def metric_query_job(
    spark: SparkSession,
    location: str,
    metrics: list[str] = ("revenue", "orders", "average_order_value", "return_rate"),
    by: list = (metrics_layer.TimeDim("order_day", "quarter", "order_quarter"), "department"),
    where=None,
    keep=None,
) -> DataFrame:
    """Any named metrics by any declared dimensions; the defaults show a quarterly department view."""
    w = Warehouse(spark, location)
    models = {metrics_layer.model_of(m) for m in metrics}
    needs_items = metrics_layer.ITEMS in models
    by_customer = metrics_layer.ITEMS in models and bool(metrics_layer.customer_only(list(by)))
    needs_customers = metrics_layer.CUSTOMERS in models or by_customer
    return metrics_layer.query_metrics(
        list(metrics),
        list(by),
        order_items=w.enriched if needs_items else None,
        customers=w.customer_lifetime_value if needs_customers else None,
        where=where,
        keep=keep,
        hot_customers=w.hot["user_id"] if by_customer else None,
    )


def metric_query_measures_job(spark: SparkSession, location: str) -> DataFrame:
    """Total cost, lifetime value and average tenure for every value of every dimension."""
    w = Warehouse(spark, location)
    return metrics_layer.measures_by_dimension(w.enriched, w.customer_lifetime_value, w.hot["user_id"])


def revenue_by_month_channel_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: monthly revenue by acquisition channel."""
    return metric_query_job(
        spark, location, ["revenue"], [metrics_layer.TimeDim("order_day", "month", "order_month"), "acquisition_channel"]
    )


def return_rate_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: return rate by product category."""
    return metric_query_job(spark, location, ["return_rate"], ["product_category"])


def active_customers_by_cohort_quarter_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: active customers by quarter of first order."""
    return metric_query_job(
        spark, location, ["active_customer_count"],
        [metrics_layer.TimeDim("first_order_date", "quarter", "first_order_quarter")],
    )


def revenue_growth_by_month_channel_job(spark: SparkSession, location: str, channel: str | None = None) -> DataFrame:
    """Metric query: month-over-month revenue growth by channel."""
    return metric_query_job(
        spark, location, ["revenue", "revenue_mom_growth"],
        [metrics_layer.TimeDim("order_day", "month", "order_month"), "acquisition_channel"],
        where=None if channel is None else (F.col("acquisition_channel") == F.lit(channel)),
    )


def return_rate_by_category_country_gender_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: return rate by category, country and gender."""
    return metric_query_job(spark, location, ["return_rate"], ["product_category", "country", "gender"])


def revenue_by_channel_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: revenue by channel and category."""
    return metric_query_job(spark, location, ["revenue"], ["acquisition_channel", "product_category"])


def return_rate_slice_job(
    spark: SparkSession,
    location: str,
    gender: str = "F",
    country: str = "Germany",
    category: str = "Outerwear",
    quarter_start: str = "2024-07-01",
) -> DataFrame:
    """Metric query: return rate for one customer and category slice in one quarter."""
    start = F.to_date(F.lit(quarter_start))
    where = (
        (F.col("gender") == F.lit(gender))
        & (F.col("country") == F.lit(country))
        & (F.col("product_category") == F.lit(category))
        & (F.col("order_date") >= start)
        & (F.col("order_date") < F.add_months(start, 3))
    )
    return metric_query_job(spark, location, ["return_rate"], [], where=where)


def metrics_overall_job(spark: SparkSession, location: str) -> DataFrame:
    """Every non-time metric over the whole business in one row."""
    return metric_query_job(
        spark, location,
        ["revenue", "gross_margin", "margin_rate", "orders", "average_order_value", "items_sold",
         "return_rate", "net_revenue", "active_customer_count", "customer_lifetime_value",
         "revenue_per_customer"],
        [],
    )


def metrics_by_week_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query at week grain: revenue, orders, items sold, order value."""
    return metric_query_job(
        spark, location, ["revenue", "orders", "items_sold", "average_order_value"],
        [metrics_layer.TimeDim("order_day", "week", "order_week")],
    )


def metrics_by_customer_segment_job(spark: SparkSession, location: str) -> DataFrame:
    """Item and customer metrics side by side by channel, country and gender."""
    return metric_query_job(
        spark, location, ["revenue", "active_customer_count", "customer_lifetime_value"],
        ["acquisition_channel", "country", "gender"],
    )


def item_metrics_by_customer_attributes_job(spark: SparkSession, location: str) -> DataFrame:
    """Metric query: what items earn and how many come back, by their customer's status, age and first quarter."""
    return metric_query_job(
        spark, location, ["revenue", "orders", "average_order_value", "return_rate"],
        ["customer_status", "age", metrics_layer.TimeDim("first_order_date", "quarter", "first_order_quarter")],
    )


# -- analyses -------------------------------------------------------------------------


def cohort_retention_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly retention of customers grouped by their first purchase month."""
    return analytics.cohort_retention(Warehouse(spark, location).enriched)


def product_pairs_bought_together_job(spark: SparkSession, location: str, min_orders: int = 3) -> DataFrame:
    """Product pairs often bought together, with support, confidence and lift."""
    return analytics.product_pairs_bought_together(Warehouse(spark, location).enriched, min_orders)


def approx_distinct_buyers_by_month_job(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct buyers per month (within a few percent)."""
    return analytics.approx_distinct_buyers_by_month(Warehouse(spark, location).enriched)


def approx_sale_price_quantiles_by_category_job(spark: SparkSession, location: str) -> DataFrame:
    """Estimated median, 90th and 95th percentile price per category."""
    return analytics.approx_sale_price_quantiles(Warehouse(spark, location).enriched)


def approx_top_products_job(spark: SparkSession, location: str) -> DataFrame:
    """Products holding at least half a percent of revenue items."""
    return analytics.top_products(Warehouse(spark, location).enriched)


def refund_reserve_job(spark: SparkSession, location: str) -> DataFrame:
    """Refunds still to be expected for each order month."""
    w = Warehouse(spark, location)
    return analytics.refund_reserve(w.enriched, w.as_of)


# -- stored and incremental builds ------------------------------------------------------


def _fresh_store(spark: SparkSession, job: str) -> TableStore:
    """A new folder for one run of a job, under the cluster's shared checkpoint folder."""
    return TableStore(spark, f"{work_root(spark)}/{job}/{uuid.uuid4().hex}")


def refresh_all_models_job(spark: SparkSession, location: str) -> DataFrame:
    """Build all nine models into a new store, then refresh it again; report the second run.

    ``published`` tells whether the run passed its checks and so became the
    current one; ``failed_checks`` names those that it failed.
    """
    store = _fresh_store(spark, "refresh_all_models")
    refresh.refresh_all_models(spark, location, store)
    second = refresh.refresh_all_models(spark, location, store)
    return refresh.store_summary(store, second.run_id).select(
        "*",
        F.lit(not second.failed_checks).alias("published"),
        F.lit(", ".join(second.failed_checks)).alias("failed_checks"),
    )


def refresh_with_quality_gate_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Build all models anew, check them, and let readers see them only if nothing blocks; a row per model.

    ``refresh.published`` reads what readers see, ``refresh.blocked_runs`` the reasons of runs held back.
    """
    store = store or _fresh_store(spark, "refresh_with_quality_gate")
    run = refresh.refresh_all_models(spark, location, store, full_refresh=True)
    return refresh.store_summary(store, run.run_id).select(
        "model", "layer", F.col("rows").alias("built_rows"),
        F.lit(len(run.failed_checks)).cast("long").alias("blocking_checks"), F.lit(not run.failed_checks).alias("published"),
    )


def full_refresh_restatement_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every stored model after months of incremental loads and show how the monthly figures change."""
    store, w = store or _fresh_store(spark, "full_refresh_restatement"), Warehouse(spark, location)
    refresh.load_by_load(spark, location, store)
    loaded = store.read(refresh.STAGING, "stg_order_items")
    run = refresh.refresh_all_models(spark, location, store, full_refresh=True, check=False).run_id
    users, products = (store.read_as_of_run(refresh.STAGING, n, run) for n in ("stg_users", "stg_products"))
    before = marts.order_performance(enrich.enrich_order_items(loaded, products, users, w.as_of, hot=w.hot))
    after = store.read_as_of_run(refresh.MARTS, "mart_order_performance", run)
    both = refresh.restatement(before, after, "order_month", {"items": "item_count", "revenue": "gross_revenue"})
    revenue = [F.col(f"revenue_{when}").cast("decimal(38,2)") for when in ("before", "after")]
    return both.select(
        "order_month", "items_before", "items_after", revenue[0].alias("revenue_before"), revenue[1].alias("revenue_after"),
        (revenue[1] - revenue[0]).cast("decimal(38,2)").alias("revenue_change"),
    )


def order_and_customer_counts_by_period_job(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Store which orders and customers each month had, and count them for months, quarters, years and overall."""
    store = store or _fresh_store(spark, "order_and_customer_counts_by_period")
    store.write(refresh.MARTS, "mart_monthly_id_bitmaps", periods.monthly_id_bitmaps(Warehouse(spark, location).enriched))
    return periods.period_counts(store.read(refresh.MARTS, "mart_monthly_id_bitmaps"))


def rerun_after_stop_job(spark: SparkSession, location: str, stop_after: int = 4) -> DataFrame:
    """Stop a refresh after ``stop_after`` models, rerun it, and compare with an uninterrupted run."""
    clean = _fresh_store(spark, "rerun_after_stop")
    refresh.refresh_all_models(spark, location, clean, run_id="run-1", check=False)
    resumed = _fresh_store(spark, "rerun_after_stop")
    try:
        refresh.refresh_all_models(spark, location, resumed, run_id="run-1", stop_after=stop_after)
    except refresh.StoppedRun:
        pass
    refresh.refresh_all_models(spark, location, resumed, run_id="run-1", check=False)
    return refresh.compare_runs(clean, resumed, "run-1")


def incremental_stage_order_items_job(spark: SparkSession, location: str) -> DataFrame:
    """Staged items after replaying every monthly load with the high-water mark."""
    store = _fresh_store(spark, "incremental_stage_order_items")
    refresh.load_by_load(spark, location, store)
    return store.read(refresh.STAGING, "stg_order_items")


def incremental_stage_orders_lookback_job(spark: SparkSession, location: str, lookback_months: int = 3) -> DataFrame:
    """Staged orders after every monthly load, each looking back three months for late rows."""
    store = _fresh_store(spark, "incremental_stage_orders_lookback")
    last = refresh.stage_orders_by_load(spark, location, store, lookback_months)
    return store.read(refresh.STAGING, "stg_orders", last) if last else Warehouse(spark, location).stg_orders


def incremental_order_performance_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly report kept current load by load with a three-month lookback."""
    store = _fresh_store(spark, "incremental_order_performance")
    refresh.load_by_load(spark, location, store, with_monthly_report=True)
    return store.read(refresh.MARTS, "mart_order_performance")


def late_rows_report_job(spark: SparkSession, location: str) -> DataFrame:
    """Raw items a strict high-water mark skips because newer items arrived first."""
    return refresh.late_rows(Warehouse(spark, location).raw("order_items"))


# -- streams ------------------------------------------------------------------------------


def _stream_items(spark: SparkSession, location: str, job: str, monthly: bool) -> TableStore:
    root = f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
    store = TableStore(spark, f"{root}/tables")
    streaming.run_item_stream(
        # A pattern reads the table both as one file and as a folder of part files.
        spark, f"{location.rstrip('/')}/order_items[.]parquet", store, f"{root}/checkpoint", monthly_revenue=monthly
    )
    return store


def stream_order_items_upsert_job(spark: SparkSession, location: str) -> DataFrame:
    """Stage raw items from a stream of landing files, upserting every micro-batch."""
    return streaming.staged_items(_stream_items(spark, location, "stream_order_items_upsert", False))


def stream_monthly_revenue_job(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue of kept items from the raw item stream, retracting replaced versions."""
    return streaming.monthly_revenue(_stream_items(spark, location, "stream_monthly_revenue", True))


# -- learning ------------------------------------------------------------------------------


def return_propensity_model_job(spark: SparkSession, location: str, split: str = "2024-07-01") -> DataFrame:
    """Return probability of items sold from the split date, learned from earlier sales."""
    return models.return_propensity(Warehouse(spark, location).enriched, split)


def lapse_risk_model_job(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each buying customer places no order in the next 90 days."""
    w = Warehouse(spark, location)
    return models.lapse_risk(w.enriched, w.stg_users, w.as_of)


def customer_segments_job(spark: SparkSession, location: str, k: int = 4) -> DataFrame:
    """Recency-frequency-value segments from k-means and their profiles."""
    w = Warehouse(spark, location)
    return models.customer_segments(w.customer_lifetime_value, w.as_of, k)
