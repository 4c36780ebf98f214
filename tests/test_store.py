"""Tables kept in buckets: merges, what they rewrite, and what a stopped one leaves."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.sources import TableStore

SCHEMA = "id long, v string, at timestamp"


def _files(tmp_path) -> set:
    return {p for p in tmp_path.rglob("*.parquet") if "store_bucket=" in str(p)}


def test_merges_equal_a_dictionary(spark, tmp_path):
    store, draw, expected, tag = TableStore(spark, str(tmp_path), buckets=5), random.Random(1), {}, None
    for step in range(5):
        rows = {draw.choice([None, *range(40)]): f"{step}-{i}" for i in range(12 if step != 3 else 0)}
        batch = spark.createDataFrame([(k, v, datetime(2024, 1, 1 + step)) for k, v in rows.items()], SCHEMA)
        tag = store.merge("staging", "t", batch, ["id"], base=tag, track=("at",))
        expected |= rows
        assert {r.id: r.v for r in store.read("staging", "t").collect()} == expected
        newest = store.extremes("staging", "t", tag).agg(F.max("at")).first()[0]
        assert newest == store.read("staging", "t").agg(F.max("at")).first()[0]
    assert len(store.versions("staging", "t")) == 5 and store.read("staging", "t", store.versions("staging", "t")[0]).count() <= 12


def test_a_small_batch_leaves_other_buckets_unwritten(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=8)
    first = store.merge("staging", "t", spark.range(400).select("id", F.lit("a").alias("v")), ["id"])
    before = _files(tmp_path)
    assert len(before) == 8
    one = spark.createDataFrame([(7, "b")], "id long, v string")
    store.merge("staging", "t", one, ["id"], base=first)
    assert len(_files(tmp_path) - before) == 1
    assert store.read("staging", "t").where("v = 'b'").collect() == one.collect() and store.read("staging", "t").count() == 400
    near = store.sharing_buckets("staging", "t", first, one, ["id"])
    assert near.count() < 100 and near.where("id = 7").count() == 1


def test_a_stopped_merge_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=4)
    first = store.merge("staging", "t", spark.range(50).toDF("id"), ["id"])
    with pytest.raises(Exception):
        fails = spark.range(90).select(F.when(F.col("id") == 80, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
        store.merge("staging", "t", fails, ["id"], "next", base=first)
    assert store.versions("staging", "t") == [first] and store.read("staging", "t").count() == 50
    store.merge("staging", "t", spark.range(90).toDF("id"), ["id"], "next", base=first)
    assert store.latest("staging", "t") == "next" and store.read("staging", "t").count() == 90


def test_schema_follows_the_batch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=3)
    tag = store.write("staging", "t", spark.createDataFrame([(i, "x", i) for i in range(20)], "id int, gone string, n int"))  # a plain version
    tag = store.merge("staging", "t", spark.createDataFrame([(3, 30)], "id int, n int"), ["id"], base=tag)
    tag = store.merge("staging", "t", spark.createDataFrame([(4, 40, "new")], "id int, n int, more string"), ["id"], base=tag)
    rows = {r.id: (r.n, r.more) for r in store.read("staging", "t").collect()}
    assert len(rows) == 20 and rows[3] == (30, None) and rows[4] == (40, "new") and rows[5] == (5, None)
    store.merge("staging", "t", spark.createDataFrame([(5, 2**40, None)], "id int, n long, more string"), ["id"], base=tag)
    rows = {r.id: (r.n, r.more) for r in store.read("staging", "t").collect()}
    assert len(rows) == 20 and rows[5] == (2**40, None) and rows[4] == (40, "new")


def test_layers_equal_a_dictionary_and_hold_only_their_batch(spark, tmp_path):
    for by in (None, "at"):
        store, draw, expected, tag = TableStore(spark, str(tmp_path / str(by))), random.Random(2), {}, None
        store.most_layers = 3
        for step in range(6):
            rows = {draw.choice([None, *range(30)]): (f"{step}-{i}", datetime(2024, 1, draw.randrange(1, 9))) for i in range(10 if step != 2 else 0)}
            tag = store.extend("staging", "t", spark.createDataFrame([(k, *r) for k, r in rows.items()], SCHEMA), ["id"], base=tag, by=by)
            expected |= {k: r for k, r in rows.items() if not by or k not in expected or expected[k][1] <= r[1]}
            assert {r.id: (r.v, r["at"]) for r in store.read("staging", "t").collect()} == expected
            if step in (1, 4):  # steps 0 and 3 begin a table anew
                assert spark.read.parquet(f"{tmp_path}/{by}/staging/t/version={tag}").count() == len(rows)
        grown = spark.createDataFrame([(99, "x", datetime(2024, 2, 1), 5)], f"{SCHEMA}, more int")
        store.extend("staging", "t", grown, ["id"], base=tag, by=by)
        assert {r.id: r.more for r in store.read("staging", "t").collect()} == dict.fromkeys(expected) | {99: 5}


def test_batches_written_together_equal_those_written_in_turn(spark, tmp_path):
    for by in (None, "at"):
        draw, one, both = random.Random(3), TableStore(spark, str(tmp_path / f"one-{by}")), TableStore(spark, str(tmp_path / f"both-{by}"))
        one.most_layers = both.most_layers = 3
        base = other = None
        for tags in (["a", "b"], ["c", "d", "e"]):
            rows = [(k, f"{t}{k}", datetime(2024, 1, draw.randrange(1, 9)), t) for t in tags if t != "b" for k in [None, *draw.sample(range(20), 8)]]
            batches = spark.createDataFrame(rows, f"{SCHEMA}, turn string")
            found = both.extend_in_turn("staging", "t", batches, "turn", tags, ["id"], other, by)
            for tag, got in zip(tags, found):
                base = one.extend("staging", "t", batches.where(F.col("turn") == tag).drop("turn"), ["id"], tag, base, by)
                assert sorted(map(str, both.read("staging", "t", got).collect())) == sorted(map(str, one.read("staging", "t", base).collect()))
            other = found[-1]
        assert both.versions("staging", "t") == one.versions("staging", "t") == ["a", "b", "c", "d", "e"]


def test_a_first_merge_keeps_no_copy_of_its_batch(spark, tmp_path, monkeypatch):
    batch = spark.range(30).toDF("id")
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("kept a copy"))
    store = TableStore(spark, str(tmp_path), buckets=3)
    store.merge("staging", "t", batch, ["id"])
    assert store.read("staging", "t").count() == 30


def test_partitions_have_few_files_however_many_tasks_write_them(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 600, 1, 12).select("id", (F.col("id") % 3).alias("month"))
    tag = store.write("l", "t", rows, partition_by=["month"])
    assert len(list(tmp_path.glob(f"l/t/version={tag}/month=*/*.parquet"))) == 3
    assert sorted(tuple(r) for r in store.read("l", "t").collect()) == [(i, i % 3) for i in range(600)]
