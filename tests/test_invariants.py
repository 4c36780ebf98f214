"""Invariants that must hold on any input: the real tables and the odd copy."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalize
from shoplens.plans import history, staging
from shoplens.plans.metrics import query_metrics
from shoplens.plans.warehouse import Warehouse
from shoplens.session import DEFAULT_AS_OF
from shoplens.sources import read_raw


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_revenue_agrees_across_reports_and_metric(spark, request, folder):
    w = Warehouse(spark, request.getfixturevalue(folder))
    monthly = w.order_performance.agg(F.sum("gross_revenue")).first()[0]
    channels = w.customer_acquisition.agg(F.sum("total_revenue")).first()[0]
    customers = w.customer_lifetime_value.agg(F.sum("lifetime_value")).first()[0]
    metric = query_metrics(["revenue"], [], order_items=w.enriched).first().revenue
    assert monthly == channels == customers == metric
    orders = w.order_performance.agg(F.sum("order_count")).first()[0]
    per_customer = w.customer_lifetime_value.agg(F.sum("total_orders")).first()[0]
    distinct_orders = w.enriched.where("is_revenue_item").select("order_id").distinct().count()
    assert per_customer == distinct_orders <= orders


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("spec, table", [(history.ORDERS, "order_extracts"), (history.PRODUCTS, "product_extracts"),
                                         (history.USERS, "user_extracts")])
def test_history_versions_never_overlap(spark, request, folder, spec, table):
    snp = history.snapshot(read_raw(spark, request.getfixturevalue(folder), table), spec)
    w = Window.partitionBy(spec.key).orderBy("valid_from")
    nxt = snp.withColumn("__next", F.lead("valid_from").over(w))
    assert nxt.where(F.col("valid_to").isNull() & F.col("__next").isNotNull()).count() == 0
    assert nxt.where(F.col("__next") < F.col("valid_to")).count() == 0
    assert nxt.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert snp.select("scd_id").distinct().count() == snp.count()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_staging_does_not_depend_on_row_order(spark, request, folder):
    location = request.getfixturevalue(folder)
    raw = read_raw(spark, location, "order_items")
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    a = staging.stage_order_items(raw, DEFAULT_AS_OF).collect()
    b = staging.stage_order_items(shuffled, DEFAULT_AS_OF).collect()
    assert normalize(a) == normalize(b)
    users = read_raw(spark, location, "shop_users")
    c = staging.stage_users(users.orderBy(F.col("id").desc()), DEFAULT_AS_OF).collect()
    d = staging.stage_users(users, DEFAULT_AS_OF).collect()
    assert normalize(c) == normalize(d)
