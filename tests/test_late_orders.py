"""Order staging with a lookback against a plain replay of the loads, on made-up orders."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from shoplens.plans import refresh
from shoplens.sources import TableStore
from shoplens.sources.schemas import SHOP_ORDERS

COLUMNS = [f.name for f in SHOP_ORDERS.fields]


def _orders() -> list[dict]:
    draw, rows = random.Random(4), []
    for month in range(9):
        loaded = datetime(2023, 10, 1, tzinfo=timezone.utc) + timedelta(days=31 * month + 3)
        for _ in range(25):
            # Most orders are new, some arrive up to 200 days late, and some ids come again, also with the same time.
            late = draw.choice([0, 0, 0, 5, 40, 100, 200])
            created = (loaded - timedelta(days=late + 1)).replace(hour=draw.randrange(3))
            rows.append({"order_id": draw.randrange(60), "num_of_item": draw.randrange(9), "created_at": created, "loaded_at": loaded})
    return rows


def _replay(rows: list[dict], months_back: int) -> dict[int, tuple]:
    stored: dict[int, tuple] = {}
    for month in sorted({(r["loaded_at"].year, r["loaded_at"].month) for r in rows}):
        load = [r for r in rows if (r["loaded_at"].year, r["loaded_at"].month) == month]
        if stored:
            newest = max(created for created, _, _ in stored.values())
            first = newest.year * 12 + newest.month - 1 - months_back
            load = [r for r in load if r["created_at"].year * 12 + r["created_at"].month - 1 >= first]
        batch = {}
        for r in sorted(load, key=lambda r: (r["created_at"], -r["num_of_item"])):
            batch[r["order_id"]] = (r["created_at"], r["num_of_item"], month)
        for key, row in batch.items():
            if key not in stored or stored[key][0] <= row[0]:
                stored[key] = row
    return stored


def test_loads_equal_a_plain_replay(spark, tmp_path):
    rows = _orders()
    raw = spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], SHOP_ORDERS)
    raw.repartition(3).write.parquet(str(tmp_path / "raw" / "shop_orders.parquet"))
    store = TableStore(spark, str(tmp_path / "store"), buckets=3)
    refresh.stage_orders_by_load(spark, str(tmp_path / "raw"), store)
    stored = store.read(refresh.STAGING, "stg_orders").selectExpr(
        "order_id", "unix_seconds(order_created_at) as at", "item_count", "add_months(date(warehouse_created_at), -1) as load"
    )
    expected = {k: (int(at.timestamp()), n, load) for k, (at, n, load) in _replay(rows, 3).items()}
    assert {r.order_id: (r["at"], r.item_count, (r.load.year, r.load.month)) for r in stored.collect()} == expected
    assert len(store.versions(refresh.STAGING, "stg_orders")) == len({r["loaded_at"] for r in rows})


def test_more_loads_need_no_more_jobs(spark, tmp_path):
    def jobs(loads: int) -> int:
        rows = [r for r in _orders() if r["loaded_at"] < datetime(2023, 10, 1, tzinfo=timezone.utc) + timedelta(days=31 * loads)]
        raw = spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], SHOP_ORDERS)
        raw.coalesce(1).write.parquet(str(tmp_path / str(loads) / "shop_orders.parquet"))
        spark.sparkContext.setJobGroup(f"loads-{loads}", "staging of orders by load")
        try:
            refresh.stage_orders_by_load(spark, str(tmp_path / str(loads)), TableStore(spark, str(tmp_path / f"store-{loads}")))
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"loads-{loads}"))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < jobs(8) <= jobs(3)
