"""The item streams give the batch results whatever the arrival order, split or restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalize
from shoplens.functions import money
from shoplens.plans import jobs
from shoplens.plans.staging import stage_order_items
from shoplens.session import DEFAULT_AS_OF
from shoplens.sources import TableStore, read_raw
from shoplens.streaming import ItemUpsert, monthly_revenue, run_item_stream, staged_items


def _split_files(source: str, folder, parts: int, seed: int) -> list[str]:
    """Write the raw items as ``parts`` files in shuffled row order; returns the file names."""
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    names = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        name = f"part-{i:03d}.parquet"
        pq.write_table(chunk, folder / name)
        names.append(name)
    return names


def _expected_monthly(raw):
    kept = stage_order_items(raw, DEFAULT_AS_OF)
    rev = kept.where(F.col("item_status").isNotNull() & ~F.col("item_status").isin("Cancelled", "Returned"))
    return rev.groupBy(F.trunc(F.to_date("item_created_at"), "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("revenue_items"), F.coalesce(F.sum(money(F.col("sale_price"))), F.lit(0)).alias("gross_revenue")
    )


@pytest.mark.parametrize("parts, seed", [(1, 0), (5, 1), (7, 2)])
def test_stream_equals_batch_staging(spark, sf0001, tmp_path, parts, seed):
    src = tmp_path / "landing"
    src.mkdir()
    _split_files(f"{sf0001}/order_items.parquet", src, parts, seed)
    store = TableStore(spark, str(tmp_path / "tables"))
    run_item_stream(spark, str(src), store, str(tmp_path / "ckpt"), monthly_revenue=True, max_files_per_trigger=1)
    batch = stage_order_items(read_raw(spark, sf0001, "order_items"), DEFAULT_AS_OF)
    assert normalize(staged_items(store).collect()) == normalize(batch.collect())
    expected = _expected_monthly(read_raw(spark, sf0001, "order_items"))
    assert normalize(monthly_revenue(store).collect()) == normalize(expected.collect())


def test_restart_and_replay_change_nothing(spark, sf0001, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    parked = tmp_path / "later"
    parked.mkdir()
    names = _split_files(f"{sf0001}/order_items.parquet", parked, 4, 9)
    store = TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "ckpt")
    for name in names[:2]:
        (parked / name).rename(src / name)
    run_item_stream(spark, str(src), store, ckpt, monthly_revenue=True, max_files_per_trigger=1)
    for name in names[2:]:
        (parked / name).rename(src / name)
    run_item_stream(spark, str(src), store, ckpt, monthly_revenue=True, max_files_per_trigger=1)
    before = normalize(staged_items(store).collect()), normalize(monthly_revenue(store).collect())
    # Replaying an already committed batch is a no-op.
    replay = spark.read.schema(read_raw(spark, sf0001, "order_items").schema).parquet(str(src / names[0]))
    ItemUpsert(store, monthly_revenue=True)(replay.limit(0), 0)
    ItemUpsert(store, monthly_revenue=True)(replay, 1)
    after = normalize(staged_items(store).collect()), normalize(monthly_revenue(store).collect())
    assert before == after
    batch = stage_order_items(read_raw(spark, sf0001, "order_items"), DEFAULT_AS_OF)
    assert before[0] == normalize(batch.collect())


@pytest.mark.parametrize("as_folder", [False, True])
def test_jobs_read_the_table_as_one_file_and_as_part_files(spark, sf0001, tmp_path, as_folder):
    source = f"{sf0001}/order_items.parquet"
    target = tmp_path / "order_items.parquet"
    if as_folder:
        target.mkdir()
        _split_files(source, target, 3, seed=2)
    else:
        pq.write_table(pq.read_table(source), target)
    raw = read_raw(spark, sf0001, "order_items")
    location = str(tmp_path)
    assert normalize(jobs.stream_order_items_upsert_job(spark, location).collect()) == normalize(stage_order_items(raw, DEFAULT_AS_OF).collect())
    assert normalize(jobs.stream_monthly_revenue_job(spark, location).collect()) == normalize(_expected_monthly(raw).collect())
