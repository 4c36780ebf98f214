"""Stored refreshes: restart after a stop, append-only increments and load-by-load laws."""

from __future__ import annotations

from datetime import datetime, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalize
from shoplens.plans import enrich, jobs, marts, refresh, staging
from shoplens.plans.warehouse import Warehouse
from shoplens.session import DEFAULT_AS_OF
from shoplens.sources import TableStore, read_raw
from shoplens.sources.schemas import RAW_SCHEMAS


def _tables(store: TableStore, run: str) -> dict[str, list]:
    out = {}
    for name, (layer, _) in refresh.MODELS.items():
        out[name] = normalize(store.read_as_of_run(layer, name, run, refresh.COLUMNS.get(name)).collect())
    return out


@pytest.fixture(scope="module")
def clean(spark, sf0001, tmp_path_factory):
    """A store refreshed twice from the same input (runs r1 and r2)."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("clean")))
    refresh.refresh_all_models(spark, sf0001, store, run_id="r1")
    refresh.refresh_all_models(spark, sf0001, store, run_id="r2")
    return store


def test_full_build_matches_the_pure_models(spark, sf0001, clean):
    w = Warehouse(spark, sf0001)
    for name, (layer, _) in refresh.MODELS.items():
        got = clean.read_as_of_run(layer, name, "r1", refresh.COLUMNS.get(name))
        assert normalize(got.collect()) == normalize(w.model(name).collect()), name


def test_unchanged_rerun_changes_nothing(clean):
    assert _tables(clean, "r1") == _tables(clean, "r2")


def test_restart_after_stop_matches_uninterrupted_run(spark, sf0001, clean, tmp_path):
    resumed = TableStore(spark, str(tmp_path / "resumed"))
    with pytest.raises(refresh.StoppedRun):
        refresh.refresh_all_models(spark, sf0001, resumed, run_id="r1", stop_after=5)
    result = refresh.refresh_all_models(spark, sf0001, resumed, run_id="r1")
    assert len(result.skipped) == 5 and len(result.versions) == 4
    diffs = {r.model: r.differing_rows for r in refresh.compare_runs(clean, resumed, "r1").collect()}
    assert set(diffs.values()) == {0}


def test_two_append_only_runs_equal_one_full_build(spark, sf0001, clean, tmp_path):
    split = datetime(2024, 1, 1, tzinfo=timezone.utc)
    early = tmp_path / "early"
    early.mkdir()
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        if name in ("order_items", "shop_orders"):
            table = table.filter(pc.less(table["created_at"], split))
        pq.write_table(table, early / f"{name}.parquet")
    inc = TableStore(spark, str(tmp_path / "inc"))
    refresh.refresh_all_models(spark, str(early), inc, run_id="r1")
    refresh.refresh_all_models(spark, sf0001, inc, run_id="r2")
    assert _tables(inc, "r2") == _tables(clean, "r1")


def test_repeated_default_runs_pick_up_new_rows(spark, sf0001, tmp_path):
    split = datetime(2024, 6, 1, tzinfo=timezone.utc)
    early = tmp_path / "early"
    early.mkdir()
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        if name == "order_items":
            table = table.filter(pc.less(table["created_at"], split))
        pq.write_table(table, early / f"{name}.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    runs = [refresh.refresh_all_models(spark, str(early), store), refresh.refresh_all_models(spark, sf0001, store)]
    newest = [store.read_as_of_run("staging", "stg_order_items", r.run_id).agg(F.max("item_created_at")).first()[0] for r in runs]
    assert newest[0] < newest[1] and not runs[1].skipped
    # Without the stored state only what the raw tables hold now is left.
    rebuilt = refresh.refresh_all_models(spark, str(early), store, full_refresh=True)
    assert len(rebuilt.versions) == len(refresh.MODELS)
    assert store.read("staging", "stg_order_items").agg(F.max("item_created_at")).first()[0] == newest[0]


def test_runs_build_on_the_last_commit_whatever_their_names(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for run in ("run-9", "run-10"):
        store.write("marts", "t", spark.range(1), run)
    assert store.latest("marts", "t") == "run-10" and store.before_run("marts", "t", "run-10") == "run-9"


def test_load_by_load_laws(spark, sf0001, tmp_path):
    # The loads of the last year and a half, to keep the number of sequential loads small.
    recent = tmp_path / "recent"
    recent.mkdir()
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        if name == "order_items":
            table = table.filter(pc.greater_equal(table["loaded_at"], datetime(2023, 7, 1, tzinfo=timezone.utc)))
        pq.write_table(table, recent / f"{name}.parquet")
    location = str(recent)
    store = TableStore(spark, str(tmp_path / "loads"))
    refresh.load_by_load(spark, location, store, with_monthly_report=True)
    items = store.read("staging", "stg_order_items")
    # Each load keeps rows newer than everything loaded before; the last load that wrote an item wins.
    raw = read_raw(spark, location, "order_items")
    skipped = refresh.late_rows(raw).select("id", "created_at", "loaded_at").distinct()
    accepted = raw.join(skipped, ["id", "created_at", "loaded_at"], "left_anti")
    load_end = F.add_months(F.trunc(F.to_date("loaded_at"), "month"), 1).cast("timestamp")
    staged = staging.latest_items(
        staging.clean_order_items(accepted, DEFAULT_AS_OF).drop("warehouse_created_at").join(
            accepted.select(F.col("id").alias("order_item_id"), F.col("created_at").alias("item_created_at"),
                            load_end.alias("warehouse_created_at")).distinct(),
            ["order_item_id", "item_created_at"],
        ).select(*items.columns)
    )
    assert normalize(items.collect()) == normalize(staged.collect())
    # The monthly report kept current load by load equals the report over the final items.
    products = staging.stage_products(read_raw(spark, location, "products"), DEFAULT_AS_OF)
    users = staging.stage_users(read_raw(spark, location, "shop_users"), DEFAULT_AS_OF)
    final = marts.order_performance(enrich.enrich_order_items(items, products, users, DEFAULT_AS_OF))
    assert normalize(store.read("marts", "mart_order_performance").collect()) == normalize(final.collect())


def test_lookback_recomputes_four_months_and_keeps_the_change_of_the_oldest(spark):
    # Made-up monthly revenue items: one 10.00 item per month from January to June.
    from decimal import Decimal as D
    from datetime import date

    def items(months):
        rows = [(m, 100 + m, D("10.00"), D("4.00"), True, date(2024, m, 1)) for m in months]
        return spark.createDataFrame(
            rows, "month int, order_id long, sale_price decimal(18,2), item_margin decimal(18,2), "
                  "is_revenue_item boolean, order_month date",
        )

    stored = marts.order_performance(items(range(1, 7)))
    stored = spark.createDataFrame(stored.collect(), stored.schema)
    # A new item in June doubles June; the stored January (outside the window) must stay as it was.
    more = items(range(1, 7)).unionByName(items([6]).withColumn("order_id", F.lit(999)))
    recomputed = refresh.recompute_recent_months(stored, more, refresh.report_start(stored))
    got = {r.order_month.month: r for r in recomputed.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[6].gross_revenue == D("20.00") and got[6].order_count == 2
    assert got[3].revenue_mom_change == D("0.00") and got[3].revenue_mom_pct_change == D("0.00")
    assert got[6].revenue_mom_change == D("10.00")
    assert got[1].revenue_mom_change is None
    old = {r.order_month.month: r for r in stored.collect()}
    assert got[1] == old[1] and got[2] == old[2]


def test_a_month_that_loses_a_resent_item_is_computed_anew(spark):
    # Made-up items: one a month; that of January is sent again in June, so January has none left.
    from datetime import date
    from decimal import Decimal as D

    def items(rows):
        frame = spark.createDataFrame([(i, datetime(2024, m, 5, tzinfo=timezone.utc)) for i, m in rows], "order_item_id long, item_created_at timestamp")
        return frame.select(
            "*", F.col("order_item_id").alias("order_id"), F.lit(D("10.00")).alias("sale_price"), F.lit(D("4.00")).alias("item_margin"),
            F.lit(True).alias("is_revenue_item"), F.trunc(F.to_date("item_created_at"), "month").alias("order_month"),
        )

    before, after = items([(m, m) for m in range(1, 7)]), items([(1, 6), *((m, m) for m in range(2, 7))])
    stored = marts.order_performance(before)
    moved = refresh.oldest_replaced_month(before, spark.createDataFrame([(1,)], "order_item_id long"))
    assert moved == date(2024, 1, 1)
    got = refresh.recompute_recent_months(stored, after, refresh.report_start(stored, moved))
    assert normalize(got.collect()) == normalize(marts.order_performance(after).collect())


def test_failed_checks_keep_the_last_good_run(spark, tmp_path, monkeypatch, sf0001):
    store = TableStore(spark, str(tmp_path))
    monkeypatch.setattr(refresh.quality, "blocking", lambda report, freshness: [])
    good = refresh.refresh_all_models(spark, sf0001, store)
    monkeypatch.undo()
    # The shop's raw tables break several rules, such as items without a price.
    bad = refresh.refresh_all_models(spark, sf0001, store)
    assert not good.failed_checks and "not_null:stg_order_items.sale_price" in bad.failed_checks
    assert not set(refresh.quality.WARN_ONLY) & set(bad.failed_checks)
    runs = {r.version for r in store.read(*refresh.RUNS).collect()}
    assert runs == {good.run_id} and refresh.published(store, "stg_orders").count() > 0
    reasons = refresh.blocked_runs(store)
    assert {r.run_id for r in reasons.collect()} == {bad.run_id}
    assert sorted(r.check_name for r in reasons.collect()) == bad.failed_checks


def test_restatement_after_loads(spark, sf0001, tmp_path):
    # The loads of half a year, to keep the number of sequential loads small.
    recent = tmp_path / "recent"
    recent.mkdir()
    for name in RAW_SCHEMAS:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        if name == "order_items":
            table = table.filter(pc.greater_equal(table["loaded_at"], datetime(2024, 7, 1, tzinfo=timezone.utc)))
        pq.write_table(table, recent / f"{name}.parquet")
    store, w = TableStore(spark, str(tmp_path / "store")), Warehouse(spark, str(recent))
    rows = {r.order_month: r for r in jobs.full_refresh_restatement_job(spark, str(recent), store).collect()}
    after = {r.order_month: (r.item_count, r.gross_revenue) for r in w.order_performance.collect()}
    assert {m: (r.items_after, r.revenue_after) for m, r in rows.items() if r.items_after} == after
    loaded = store.read("staging", "stg_order_items", store.versions("staging", "stg_order_items")[-2])
    before = marts.order_performance(enrich.enrich_order_items(loaded, w.stg_products, w.stg_users, w.as_of)).collect()
    assert {m: r.items_before for m, r in rows.items() if r.items_before} == {r.order_month: r.item_count for r in before}
    assert all(r.revenue_change == r.revenue_after - r.revenue_before for r in rows.values())
    assert any(r.items_after > r.items_before for r in rows.values())
    # Rows that the rebuild doesn't yield are gone, and the next load goes on from it.
    assert normalize(store.read("staging", "stg_order_items").collect()) == normalize(w.stg_order_items.collect())
    assert refresh.refresh_all_models(spark, str(recent), store, check=False).versions
    assert normalize(store.read("staging", "stg_order_items").collect()) == normalize(w.stg_order_items.collect())


def test_restated_keys_of_either_side(spark):
    old, new = (spark.createDataFrame(r, "k string, n long") for r in ([("a", 1), ("b", None)], [("b", 2), ("c", 3)]))
    rows = sorted(map(tuple, refresh.restatement(old, new, "k", {"items": "n"}).collect()))
    assert rows == [("a", 1, 0), ("b", 0, 2), ("c", 0, 3)]


def test_differing_rows_are_counted_in_one_pass(spark):
    x = spark.createDataFrame([(1, None), (1, None), (None, 1), (2, 2)], "a int, b int")
    y = spark.createDataFrame([(1, None), (None, 1), (2, 3)], "a int, b int")
    found = refresh.differing_rows(x, y)
    assert tuple(found.first()) == (4, 3, 3) and tuple(refresh.differing_rows(x, x).first()) == (4, 4, 0)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2


def test_months_that_loads_leave_equal_those_found_load_by_load(spark, sf0001):
    raw = read_raw(spark, sf0001, "order_items").where("loaded_at >= '2024-08-01'")
    loads = refresh.with_marks(refresh.load_plan(raw))
    found, stored = refresh.replaced_months(raw, loads), None
    for m, mark in loads:
        load = raw.where((F.col("loaded_at") >= F.lit(m)) & (F.col("loaded_at") < F.lit(refresh.next_month(m))))
        load = load if mark is None else load.where(F.unix_micros("created_at") > mark)
        batch = staging.stage_order_items(load, DEFAULT_AS_OF)
        if stored is not None:
            assert found.get(m) == refresh.oldest_replaced_month(stored, batch.select("order_item_id"))
        stored = refresh.upsert(stored, batch, ["order_item_id"])
        stored = spark.createDataFrame(stored.toArrow())


def test_reports_after_each_layer_equal_reports_over_its_items(spark):
    # Made-up items that are sent again in later layers with other months, orders, prices or statuses.
    import random
    from datetime import date
    from decimal import Decimal as D

    draw, rows = random.Random(5), []
    for item in range(60):
        turns = sorted(draw.sample(range(6), draw.choice([1, 1, 2, 3])))
        for added, replaced in zip(turns, [*turns[1:], None]):
            rows.append((
                draw.choice([None, *range(12)]), draw.choice([None, D("9.50"), D("20.00")]), draw.choice([None, D("1.25")]),
                draw.random() < 0.7, date(2024, draw.randrange(1, 8), 1), added, replaced,
            ))
    history = spark.createDataFrame(
        rows, "order_id long, sale_price decimal(18,2), item_margin decimal(18,2), is_revenue_item boolean, order_month date, added_in int, replaced_in int"
    )
    reports = marts.order_performance_by_layer(history, 5).collect()
    for layer in range(6):
        stored = history.where((F.col("added_in") <= layer) & F.expr(f"coalesce(replaced_in > {layer}, true)"))
        assert normalize([r[:-1] for r in reports if r.layer == layer]) == normalize([tuple(r) for r in marts.order_performance(stored).collect()])
