"""Reports over the hand-made shop in golden.py, against hand-computed values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from shoplens.plans import enrich, marts, quality, staging
from shoplens.plans.metrics import TimeDim, query_metrics


@pytest.fixture(scope="module")
def built(spark):
    as_of = golden.AS_OF
    items = staging.stage_order_items(golden.items(spark), as_of)
    products = staging.stage_products(golden.products(spark), as_of)
    users = staging.stage_users(golden.users(spark), as_of)
    enriched = enrich.enrich_order_items(items, products, users, as_of)
    return {
        "items": items,
        "products": products,
        "users": users,
        "enriched": enriched,
        "ltv": marts.customer_lifetime_value(enriched, users, as_of),
    }


def D(x):
    return None if x is None else Decimal(x)


def test_staging_cleans_and_dedupes(built):
    items = {r.order_item_id: r for r in built["items"].collect()}
    assert items[1].item_status == "Complete"
    assert items[1].item_created_at.day == 10
    assert items[5].sale_price == Decimal("12.51")
    assert items[6].item_status == "Returned"
    products = {r.product_id: r for r in built["products"].collect()}
    assert products[10].sku == "A1" and products[10].cost == Decimal("4.00")
    assert products[10].product_category == "T-Shirts"
    users = {r.user_id: r.acquisition_channel for r in built["users"].collect()}
    assert users == {1: "Email", 2: "Search", 3: "Search", 4: "Display"}


def test_order_performance(built):
    rows = [tuple(r) for r in marts.order_performance(built["enriched"]).orderBy("order_month").collect()]
    assert rows == [
        (date(2024, 1, 1), 1, 1, D("10.00"), D("6.00"), D("10.00"), D("60.00"), None, None),
        (date(2024, 2, 1), 1, 1, D("90.00"), D("30.00"), D("90.00"), D("33.33"), D("80.00"), D("800.00")),
        (date(2024, 4, 1), 1, 1, D("12.51"), D("8.51"), D("12.51"), D("68.03"), D("-77.49"), D("-86.10")),
    ]


def test_customer_acquisition(built):
    rows = [tuple(r) for r in marts.customer_acquisition(built["enriched"], built["users"]).collect()]
    assert rows == [
        ("Search", 2, 1, D("50.00"), 1, D("90.00"), D("30.00"), D("90.00"), D("90.00")),
        ("Email", 1, 1, D("100.00"), 2, D("22.51"), D("14.51"), D("22.51"), D("11.26")),
        ("Display", 1, 0, D("0.00"), 0, D("0.00"), D("0.00"), None, None),
    ]


def test_product_category_returns(built):
    rows = [tuple(r) for r in marts.product_category_returns(built["enriched"]).collect()]
    assert rows == [
        ("Outerwear", 2, 1, D("50.00"), D("190.00"), D("100.00"), D("90.00"), D("33.33")),
        ("T-Shirts", 3, 1, D("33.33"), D("30.51"), D("8.00"), D("22.51"), D("64.46")),
    ]


def test_customer_lifetime_value(built):
    rows = [
        (r.user_id, r.total_orders, r.total_items, r.lifetime_value, r.lifetime_margin, r.avg_item_value,
         r.first_order_date, r.last_order_date, r.customer_tenure_days, r.customer_status)
        for r in built["ltv"].orderBy("user_id").collect()
    ]
    assert rows == [
        (1, 2, 2, D("22.51"), D("14.51"), D("11.26"), date(2024, 1, 10), date(2024, 4, 1), 172, "active"),
        (2, 1, 1, D("90.00"), D("30.00"), D("90.00"), date(2024, 2, 15), date(2024, 2, 15), 136, "lapsed"),
        (3, 0, 0, D("0.00"), D("0.00"), D("0.00"), None, None, None, "never_ordered"),
        (4, 0, 0, D("0.00"), D("0.00"), D("0.00"), None, None, None, "never_ordered"),
    ]


def test_ungrouped_metrics(built):
    names = ["revenue", "gross_margin", "margin_rate", "orders", "average_order_value", "items_sold",
             "return_rate", "net_revenue", "active_customer_count", "customer_lifetime_value",
             "revenue_per_customer"]
    row = query_metrics(names, [], order_items=built["enriched"], customers=built["ltv"]).collect()
    assert len(row) == 1
    got = row[0].asDict()
    expected = {
        "revenue": 112.51, "gross_margin": 44.51, "margin_rate": 39.5609, "orders": 3,
        "average_order_value": 37.5033, "items_sold": 3, "return_rate": 40.0, "net_revenue": 122.51,
        "active_customer_count": 1, "customer_lifetime_value": 28.1275, "revenue_per_customer": 56.255,
    }
    for k, v in expected.items():
        assert float(got[k]) == pytest.approx(v, abs=1e-4), k


def test_month_over_month_growth(built):
    rows = query_metrics(
        ["revenue_mom_growth"], [TimeDim("order_day", "month", "order_month")], order_items=built["enriched"]
    ).orderBy("order_month").collect()
    got = {r.order_month.month: r.revenue_mom_growth for r in rows}
    assert got[1] is None and got[4] is None
    assert got[2] == pytest.approx(800.0)
    assert got[3] == pytest.approx(-100.0)


def test_net_revenue_minus_revenue_is_cancelled_revenue(built):
    row = query_metrics(["net_revenue", "revenue"], [], order_items=built["enriched"]).first()
    cancelled = built["enriched"].where("is_cancelled").agg(F.sum("sale_price")).first()[0]
    assert row.net_revenue - row.revenue == cancelled


def test_checks_fire_on_the_planted_rows(built, spark):
    e = built["enriched"]
    assert [r.order_item_id for r in quality.returns_without_date(e).collect()] == [6]
    over = quality.overpriced_items(e).collect()
    assert [(r.order_item_id, r.pct_above_retail) for r in over] == [(5, D("25.10"))]
    orphans = quality.orphans(built["items"], "product_id", built["products"], "product_id").collect()
    assert [(r.value, r.failing_rows) for r in orphans] == [(99, 1)]
    assert quality.future_items(built["items"], golden.ts(2024, 3, 1)).count() == 3
    assert quality.future_items(built["items"], golden.AS_OF).count() == 0


def test_measures_can_be_asked_for_by_name(built):
    row = query_metrics(["total_cost", "avg_customer_tenure"], [], order_items=built["enriched"],
                        customers=built["ltv"]).first()
    assert float(row.total_cost) == pytest.approx(4.0 + 60.0 + 4.0)
    assert row.avg_customer_tenure == pytest.approx((172 + 136) / 2)


def test_models_can_be_queried_as_views(spark, sf0001):
    from shoplens.plans.warehouse import Warehouse

    w = Warehouse(spark, sf0001)
    assert "mart_order_performance" in w.register_views()
    total = spark.sql("SELECT SUM(gross_revenue) AS r FROM mart_order_performance").first().r
    assert total == w.order_performance.agg(F.sum("gross_revenue")).first()[0]
