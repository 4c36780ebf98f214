"""History analyses, refunds to come and period counts on small made-up rows whose answers are worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest

from shoplens.plans import history, periods
from shoplens.plans.analytics import refund_reserve
from shoplens.sources import TableStore

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def _rows(spark, columns: str, *rows: str):
    """Rows written as SQL values; instants and days are given as text."""
    kinds = [c.split() for c in columns.split(", ")]
    values = ", ".join(f"({r})" for r in rows)
    return spark.sql(f"select {', '.join(f'cast({n} as {t}) {n}' for n, t in kinds)} from values {values} as t({', '.join(n for n, _ in kinds)})")


def _day(ts) -> int | None:
    return ts and ts.day


def _tuples(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def orders(spark):
    return _rows(
        spark,
        "order_id long, status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, returned_at timestamp, "
        "updated_at timestamp, valid_from timestamp, valid_to timestamp",
        # Delivered after 2 days and 23 hours, shipped within the day, returned 9.5 days later.
        "1, 'Returned', '2024-01-01', '2024-01-01 23:00', '2024-01-03 23:00', '2024-01-13 11:00', null, '2024-01-13', null",
        "1, 'Complete', '2024-01-01', '2024-01-20', '2024-01-30', null, null, '2024-01-03', '2024-01-13'",
        # Delivered and shipped after exactly 4 and 3 days.
        "2, ' complete', '2024-01-01', '2024-01-04', '2024-01-05', null, null, '2024-01-12', null",
        "3, 'Complete', null, '2024-01-04', '2024-01-05', null, null, '2024-01-31', null",
        # 8 days old; 7 days and 23 hours old; written otherwise; no longer current; no creation time.
        "4, 'Processing', '2024-01-24', null, null, null, '2024-01-24', '2024-01-31', null",
        "5, 'Processing', '2024-01-24 01:00', null, null, null, null, '2024-01-31', null",
        "6, 'processing', '2024-01-02', null, null, null, null, '2024-01-31', null",
        "7, 'Processing', '2024-01-02', null, null, null, null, '2024-01-02', '2024-01-05'",
        "8, 'Processing', null, null, null, null, null, '2024-01-31 12:00', null",
        "7, null, '2024-01-02', null, null, null, null, '2024-01-05', '2024-01-06'",
        "7, 'Processing', '2024-01-02', null, null, null, null, '2024-01-06', '2024-01-07'",
    )


def test_days_to_events_count_whole_days_of_current_versions(orders):
    assert _tuples(history.avg_days_to_deliver(orders)) == {(3.0,)}
    assert _tuples(history.avg_days_to_ship(orders)) == {(1.5,)}
    assert _tuples(history.days_to_return_distribution(orders)) == {(9, 1)}


def test_orders_are_stuck_after_more_than_seven_whole_days(orders):
    assert [r.order_id for r in history.stuck_orders(orders, AS_OF).collect()] == [4]


def test_time_in_status_adds_up_the_versions_of_an_order(orders):
    # Complete: 10, 20 and 1 days. Processing: three times 1 day, 3 + 1 days, and half a day.
    found = {r.status: (r.orders, round(r.avg_days, 6)) for r in history.time_in_status(orders, AS_OF).collect()}
    assert found == {"Returned": (1, 19.0), "Complete": (3, 10.333333), "Processing": (5, 1.5), None: (1, 1.0)}


@pytest.fixture(scope="module")
def products(spark):
    return _rows(
        spark, "id long, name string, category string, cost double, retail_price double, valid_from timestamp, valid_to timestamp",
        "1, 'a', 'Jeans', 5, 10, '2024-01-01', '2024-01-10'", "1, 'a', ' socks', 6, 12, '2024-01-10', null",  # dearer
        "2, 'b', 'Jeans', 5, 10, '2024-01-01', '2024-01-10'", "2, 'b2', 'Jeans', 5, 10, '2024-01-10', null",  # as before
        "3, 'c', 'Jeans', 5, null, '2024-01-01', '2024-01-10'", "3, 'c', 'Jeans', 5, 10, '2024-01-10', null",  # no price before
        "4, 'd', 'Jeans', 5, 10, '2024-01-01', '2024-01-10'", "4, 'd', 'Jeans', 5, 11, '2024-01-10', '2024-01-20'",  # gone
        "5, 'e', null, 5, 8, '2024-01-01', '2024-01-05'", "5, 'e', null, 5, 9, '2024-01-20', null",  # back after a gap, dearer
    )


def test_price_history_and_increases(products):
    assert [(r.cost, _day(r.valid_from), _day(r.valid_to)) for r in history.price_history(products, 1).collect()] == [(5, 1, 10), (6, 10, None)]
    found = history.price_increases(products).collect()
    assert {(r.id, r.current_price, r.previous_price, _day(r.valid_from)) for r in found} == {(1, 12, 10, 10), (5, 9, 8, 20)}


def test_revenue_goes_to_the_category_valid_at_the_instant_of_sale(spark, products):
    sold = _rows(
        spark, "product_id long, item_created_at timestamp, sale_price decimal(18,2), is_revenue_item boolean",
        "1, '2024-01-09 23:59:59', 1, true", "1, '2024-01-10', 2, true", "1, '2023-12-31', 4, true", "1, '2024-01-05', 99, false",
        "4, '2024-01-20', 8, true", "4, '2024-01-19', 16, true", "9, '2024-01-19', null, true",
    )
    assert _tuples(history.category_reclassification_revenue(sold, products)) == {
        ("Jeans", "Socks", 1, Decimal(1)), ("Socks", "Socks", 1, Decimal(2)), (None, "Socks", 1, Decimal(4)),
        (None, None, 2, Decimal(8)), ("Jeans", None, 1, Decimal(16)),
    }


def test_moves_and_places_of_customers(spark):
    users = _rows(
        spark, "id long, city string, state string, country string, valid_from timestamp, valid_to timestamp",
        "1, 'Ulm', null, 'Germany', '2024-01-01', '2024-01-10'", "1, 'Bonn', null, 'Germany', '2024-01-10', '2024-01-20'",
        "1, 'Bonn', null, 'Germany', '2024-01-25', null",  # came back to the same place
        "2, 'Ulm', null, 'Germany', '2024-01-03', '2024-01-10'", "2, 'Bonn', null, 'Germany', '2024-01-10', null",
        "3, 'Ulm', null, 'Germany', '2024-01-03', '2024-01-10'", "3, 'Ulm', 'BW', 'Germany', '2024-01-10', null",
    )
    assert _tuples(history.location_migrations(users)) == {
        ("Ulm", None, "Germany", "Bonn", None, "Germany", 2), ("Ulm", None, "Germany", "Ulm", "BW", "Germany", 1)
    }
    placed = _rows(
        spark, "order_id long, user_id long, order_created_at timestamp",
        "1, 1, '2024-01-09 23:59:59'", "2, 1, '2024-01-10'", "3, 1, '2024-01-22'", "4, 2, '2024-01-02'", "5, null, '2024-01-10'",
    )
    assert {(r.order_id, r.city) for r in history.location_at_order(placed, users).collect()} == {
        (1, "Ulm"), (2, "Bonn"), (3, None), (4, None), (5, None)
    }


def test_catching_up_names_what_changed_and_only_once(spark, tmp_path):
    columns = "id long, name string, brand string, category string, department string, sku string, cost double, retail_price double"
    before = _rows(spark, columns, *(f"{i}, 'n', null, null, null, null, 1, {i}" for i in (1, 2, 3)))
    # Product 1 is gone, 2 got dearer, 3 stays (of its two rows the smaller name counts), 4 is new.
    now = _rows(spark, columns, "2, 'n', null, null, null, null, 1, 9", "3, 'z', null, null, null, null, 1, 3", "3, 'n', null, null, null, null, 1, 3", "4, 'n', null, null, null, null, 1, 4")
    store = TableStore(spark, str(tmp_path), buckets=2)
    history.apply_run(store, before, history.PRODUCTS, 1_000_000)
    want = {("snp_products", 1, "missing", 1), ("snp_products", 2, "changed", 1), ("snp_products", 4, "new", None)}
    for _ in range(2):
        found = history.catch_up(store, now, history.PRODUCTS, AS_OF).collect()
        assert {(r.snapshot, r.key, r.change, r.closed_valid_from and 1) for r in found} == want
        assert history.stored_history(store, history.PRODUCTS).count() == 5
    assert history.catch_up(store, now, history.PRODUCTS, datetime(2024, 3, 1, tzinfo=timezone.utc)).count() == 0


def test_refunds_to_come_follow_older_months(spark):
    items = _rows(
        spark, "order_month date, sale_price decimal(18,2), is_returned boolean, is_cancelled boolean, returned_at timestamp",
        "'2023-11-01', 60, false, false, null", "'2023-11-01', 10, true, false, '2023-11-20'", "'2023-11-01', 30, true, false, '2024-01-02'",
        "'2023-12-01', 80, false, false, null", "'2023-12-01', 20, true, false, '2024-01-31'",
        "'2024-01-01', 100, false, false, null", "'2024-01-01', 500, false, true, null", "'2024-02-01', 7, false, false, null",
    )
    # Share refunded at age 1: 20 of 200 (two months are old enough); at age 2: 30 of 100.
    found = {r.order_month.month: tuple(map(float, r[1:])) for r in refund_reserve(items, AS_OF).collect()}
    assert found == {11: (100, 40, 0, 40), 12: (100, 20, pytest.approx(30), pytest.approx(50)), 1: (100, 0, pytest.approx(40), pytest.approx(40))}


def test_period_counts_count_returning_customers_once(spark):
    items = _rows(
        spark, "order_month date, order_id long, user_id long, country string, is_revenue_item boolean",
        "'2024-01-01', 1, 1, 'France', true", "'2024-01-01', 1, 1, null, true", "'2024-02-01', 40000, 1, 'France', true",
        "'2024-04-01', 3, 70000, 'France', true", "'2024-04-01', 4, 2, 'France', false",
    )
    found = periods.period_counts(periods.monthly_id_bitmaps(items, ("country",)))
    got = {(r.grain, r.period_start and r.period_start.month, r.value): (r.orders, r.customers) for r in found.where("dimension = 'country'").collect()}
    assert got[("quarter", 1, "France")] == (2, 1) and got[("month", 1, None)] == (1, 1) and got[("year", 1, "France")] == (3, 2)
    whole = found.where("dimension = 'all' and grain = 'all'").collect()
    assert [(r.orders, r.customers) for r in whole] == [(3, 2)]
