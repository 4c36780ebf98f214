"""Approximate and basket analyses against exact brute-force versions."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from shoplens.plans import analytics, history, marts
from shoplens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def revenue_rows(spark, sf001):
    w = Warehouse(spark, sf001)
    rows = marts.revenue_items(w.enriched).select(
        "order_id", "user_id", "product_id", "product_category", "order_month", "sale_price"
    ).collect()
    return w, rows


def test_distinct_buyers_within_five_percent(revenue_rows):
    w, rows = revenue_rows
    exact = {}
    for r in rows:
        exact.setdefault(r.order_month, set()).add(r.user_id)
    got = {r.order_month: r.buyers_estimate for r in analytics.approx_distinct_buyers_by_month(w.enriched).collect()}
    assert set(got) == set(exact)
    for month, users in exact.items():
        assert abs(got[month] - len(users)) <= 0.05 * len(users)


def test_quantiles_within_rank_bounds(revenue_rows):
    w, rows = revenue_rows
    prices = {}
    for r in rows:
        if r.sale_price is not None:
            prices.setdefault(r.product_category, []).append(float(r.sale_price))
    got = {r.product_category: r for r in analytics.approx_sale_price_quantiles(w.enriched).collect()}
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.95, "p95")]:
            v = getattr(got[cat], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, col)
            assert min(abs(rk - target) for rk in ranks) <= 0.005 * n + 1


def test_top_products_bounds(revenue_rows):
    w, rows = revenue_rows
    counts = Counter(r.product_id for r in rows)
    n = len(rows)
    got = {r.product_id: r.items_estimate for r in analytics.top_products(w.enriched).collect()}
    for product, c in counts.items():
        if c >= 0.005 * n:
            assert product in got
        if c < 0.004 * n:
            assert product not in got
    for product, est in got.items():
        assert counts[product] - 0.001 * n <= est <= counts[product]


def test_product_pairs_match_brute_force(revenue_rows):
    w, rows = revenue_rows
    baskets = {}
    for r in rows:
        baskets.setdefault(r.order_id, set()).add(r.product_id)
    n = len(baskets)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    expected = {
        (a, b): (c, c / n, c / single[a], (c / single[a]) / (single[b] / n))
        for (a, b), c in pairs.items() if c >= 3
    }
    got = {
        (r.product_a, r.product_b): (r.orders_together, r.support, r.confidence, r.lift)
        for r in analytics.product_pairs_bought_together(w.enriched).collect()
    }
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][0] == v[0]
        assert got[k][1:] == pytest.approx(v[1:])


def test_cohort_retention_month_zero_is_everyone(revenue_rows):
    w, _ = revenue_rows
    rows = analytics.cohort_retention(w.enriched).where("months_since_first = 0").collect()
    assert rows and all(r.active_customers == r.cohort_size and r.retention_pct == 100.0 for r in rows)


def test_margin_at_sale_counts_every_revenue_item(spark, sf0001):
    w = Warehouse(spark, sf0001)
    snp = history.snapshot(w.raw("product_extracts"), history.PRODUCTS)
    got = history.margin_at_sale(w.enriched, snp).collect()
    assert sum(r.items_without_version for r in got) <= marts.revenue_items(w.enriched).count()
    assert {r.order_month for r in got} == {r.order_month for r in marts.order_performance(w.enriched).collect()}
