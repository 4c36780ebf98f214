"""Item metrics by attributes of the customer, and measures over every dimension."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shoplens.plans.metrics import TimeDim, measures_by_dimension, query_metrics
from shoplens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, sf0001):
    w = Warehouse(spark, sf0001)
    return w.enriched, w.customer_lifetime_value


def test_revenue_by_customer_status(built):
    items, customers = built
    status = {r.user_id: r.customer_status for r in customers.collect()}
    want = defaultdict(int)
    for r in items.collect():
        want[status[r.user_id]] += (r.sale_price or 0) if r.is_revenue_item else 0
    got = query_metrics(["revenue"], ["customer_status"], order_items=items, customers=customers).collect()
    assert {r.customer_status: r.revenue for r in got} == want
    quarter = TimeDim("first_order_date", "quarter", "q")
    by_quarter = query_metrics(["revenue"], [quarter, "age"], order_items=items, customers=customers).collect()
    assert sum(r.revenue or 0 for r in by_quarter) == sum(want.values())
    with pytest.raises(ValueError, match="customers rows"):
        query_metrics(["revenue"], ["customer_status"], order_items=items)


def test_monthly_growth_is_refused_at_other_grains(built):
    with pytest.raises(ValueError, match="month grain"):
        query_metrics(["revenue_mom_growth"], [TimeDim("order_day", "quarter")], order_items=built[0])


def test_measures_add_up_in_every_dimension(built):
    items, customers = built
    cost = sum(r.cost or 0 for r in items.collect() if r.is_revenue_item)
    value = sum(r.lifetime_value for r in customers.collect())
    totals = defaultdict(lambda: [0, None])
    for r in measures_by_dimension(items, customers).collect():
        totals[r.dimension][0] += r.total_cost or 0
        if r.total_lifetime_value is not None:
            totals[r.dimension][1] = (totals[r.dimension][1] or 0) + r.total_lifetime_value
    assert len(totals) == 13 and all(t[0] == cost for t in totals.values())
    shared = {"acquisition_channel", "country", "gender", "first_order_date", "customer_status", "age"}
    assert all(t[1] == (value if d in shared else None) for d, t in totals.items())
