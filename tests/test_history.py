"""History analyses: a scheduled step on the newest extract agrees with the full replay."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import normalize
from shoplens.plans import history
from shoplens.sources import TableStore, read_raw


def test_latest_run_changes_are_the_difference_between_replays(spark, sf0001):
    extracts = read_raw(spark, sf0001, "order_extracts")
    newest = extracts.agg(F.max("extracted_at")).first()[0]
    before = history.snapshot(extracts.where(F.col("extracted_at") < F.lit(newest)), history.ORDERS)
    after = history.snapshot(extracts, history.ORDERS)
    changes = history.latest_run_changes(extracts, history.ORDERS).collect()
    opened = {r.order_id for r in changes if r.change == "opened"}
    closed = {r.order_id for r in changes if r.change == "closed"}
    new_versions = after.join(before, ["order_id", "valid_from"], "left_anti")
    assert opened == {r.order_id for r in new_versions.collect()}
    newly_closed = after.where(F.col("valid_to") == F.lit(newest))
    assert closed == {r.order_id for r in newly_closed.collect()}
    # The step result itself equals the one-pass replay of every extract.
    step = history.scd2_step(
        before, extracts.where(F.col("extracted_at") == F.lit(newest)), "order_id", history.ORDERS.tracked,
        history.ORDERS.columns, F.lit(newest),
    )
    assert normalize(step.collect()) == normalize(after.collect())


def test_stored_history_follows_new_extracts(spark, sf0001, tmp_path):
    extracts = read_raw(spark, sf0001, "product_extracts")
    store = TableStore(spark, str(tmp_path))
    history.update_history(store, extracts.where("extracted_at < '2024-11-01'"), history.PRODUCTS)
    kept = history.update_history(store, extracts, history.PRODUCTS)
    assert normalize(kept.collect()) == normalize(history.snapshot(extracts, history.PRODUCTS).collect())
    versions = store.versions(history.SNAPSHOTS, "snp_products")
    history.update_history(store, extracts, history.PRODUCTS)
    assert store.versions(history.SNAPSHOTS, "snp_products") == versions and len(versions) == 4


def _products(spark, rows):
    """Made-up catalogue rows: id and price."""
    columns = history.PRODUCTS.columns
    return spark.createDataFrame(rows, "id long, retail_price double").selectExpr(
        *[c if c in ("id", "retail_price") else f"cast(null as {'double' if c == 'cost' else 'string'}) as {c}" for c in columns]
    )


def test_keys_missing_from_a_complete_source_are_closed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=3)
    runs = [[(1, 10.0), (2, 20.0), (3, 30.0)], [(1, 10.0), (3, 31.0)], [(1, 10.0), (3, 31.0)], [(1, 10.0), (2, 20.0), (3, 31.0)]]
    for at, rows in enumerate(runs, 1):
        history.apply_run(store, _products(spark, rows), history.PRODUCTS, at, complete=True)
    found = history.stored_history(store, history.PRODUCTS).selectExpr("id", "unix_micros(valid_from) f", "unix_micros(valid_to) t")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, None), (2, 1, 2), (2, 4, None), (3, 1, 2), (3, 2, None)]


def test_a_run_writes_no_closed_versions_again_and_can_be_repeated(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=3)
    for at, rows in enumerate([[(i, 1.0) for i in range(30)], [(5, 2.0)]], 1):
        history.apply_run(store, _products(spark, rows), history.PRODUCTS, at)
    before = normalize(history.stored_history(store, history.PRODUCTS).collect())
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    # A run that stopped after its closed versions leaves no trace, and the same extract changes nothing.
    store.write(history.SNAPSHOTS, "snp_products_closed", history.stored_history(store, history.PRODUCTS), "3")
    assert normalize(history.stored_history(store, history.PRODUCTS).collect()) == before
    history.apply_run(store, _products(spark, [(5, 2.0)]), history.PRODUCTS, 3)
    assert normalize(history.stored_history(store, history.PRODUCTS).collect()) == before
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
