"""Generic operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import normalize
from shoplens.operators import as_of_join, asc, deal_out, desc, hot_keys, hot_keys_of, keep_first, newer_than, sync_columns, upsert
from shoplens.operators.scd2 import scd2_replay, scd2_step


def test_keep_first_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [
        (rnd.randint(1, 20), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"]), rnd.randint(0, 3))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "k long, t long, s string, x long")
    got = keep_first(df, ["k"], [desc("t", nulls_first=False), asc("s"), asc("x")]).collect()

    def sort_key(r):
        t_missing, s_missing = r[1] is None, r[2] is None
        return (t_missing, -(r[1] or 0), s_missing, r[2] or "", r[3])

    expected = {}
    for r in sorted(rows, key=sort_key):
        expected.setdefault(r[0], r)
    assert normalize(got) == normalize(expected.values())
    assert df.columns == keep_first(df, ["k"], [asc("x")]).columns


def test_upsert_replaces_inserts_keeps_and_matches_null_keys(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "null-old")], "k long, v string")
    batch = spark.createDataFrame([(1, "new"), (3, "insert"), (None, "null-new")], "k long, v string")
    got = sorted(upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, "new"), (2, "keep"), (3, "insert"), (None, "null-new")]
    assert upsert(None, batch, ["k"]).count() == 3


def test_sync_columns_follows_the_new_schema(spark):
    target = spark.createDataFrame([(1, 5, "gone")], "k long, n int, old string")
    like = spark.createDataFrame([(2, 7, "x")], "k long, n long, added string")
    got = sync_columns(target, like)
    assert got.columns == ["k", "n", "added"]
    assert dict(got.dtypes)["n"] == "bigint"
    assert tuple(got.first()) == (1, 5, None)


def test_newer_than_uses_the_stored_maximum(spark):
    target = spark.createDataFrame([(1, 10)], "k long, t long")
    batch = spark.createDataFrame([(2, 9), (3, 10), (4, 11)], "k long, t long")
    assert [r.k for r in newer_than(batch, target, "t", "t").collect()] == [4]
    empty = target.limit(0)
    assert newer_than(batch, empty, "t", "t").count() == 3
    assert newer_than(batch, None, "t", "t").count() == 3


def _ts(day: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)


def test_as_of_join_matches_brute_force(spark):
    rnd = random.Random(11)
    versions = []
    for key in range(1, 8):
        day = rnd.randint(0, 20)
        while day < 200:
            length = rnd.randint(1, 70)
            end = day + length if rnd.random() < 0.85 else None
            versions.append((key, _ts(day), _ts(end) if end is not None else None, f"v{key}-{day}"))
            if end is None:
                break
            day = end + rnd.choice([0, 0, 0, 5])  # sometimes a gap
    facts = [(i, rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, None]), _ts(rnd.randint(-10, 230))) for i in range(600)]
    # facts exactly on version boundaries
    facts += [(1000 + i, v[0], v[1]) for i, v in enumerate(versions)]
    vdf = spark.createDataFrame(versions, "id long, valid_from timestamp, valid_to timestamp, label string")
    fdf = spark.createDataFrame(facts, "fact long, key long, t timestamp")
    got = as_of_join(fdf, vdf, "key", "t", "id", ["label"]).select("fact", "label").collect()

    def find(key, t):
        for k, start, end, label in versions:
            if k == key and start <= t and (end is None or t < end):
                return label
        return None

    expected = [(f, find(k, t)) for f, k, t in facts]
    assert normalize(got) == normalize(expected)
    hot = hot_keys(fdf, "key", hot_share=0.12, max_salts=16)
    assert 0 < hot.count() < 8
    salted = as_of_join(fdf, vdf, "key", "t", "id", ["label"], hot=hot)
    assert salted.columns == ["fact", "key", "t", "valid_from", "label"]
    assert normalize(salted.select("fact", "label").collect()) == normalize(expected)


def _extracts(spark, rows):
    return spark.createDataFrame(rows, "id long, extracted_at timestamp, is_deleted boolean, v string, u string")


def test_scd2_replay_equals_run_by_run(spark):
    rnd = random.Random(5)
    rows = []
    for run in range(12):
        for key in range(1, 15):
            if rnd.random() < 0.5:
                if rnd.random() < 0.15:
                    rows.append((key, _ts(run * 7), True, None, None))
                else:
                    rows.append((key, _ts(run * 7), False, rnd.choice(["a", "b", "B", None]), rnd.choice(["x", "y"])))
    extracts = _extracts(spark, rows)
    replayed = scd2_replay(extracts, "id", ["v"], ["id", "v", "u"])
    history = None
    for run in range(12):
        batch = extracts.where(F.col("extracted_at") == F.lit(_ts(run * 7)))
        history = scd2_step(history, batch, "id", ["v"], ["id", "v", "u"], F.lit(_ts(run * 7)))
        history = spark.createDataFrame(history.collect(), history.schema)
    assert normalize(replayed.collect()) == normalize(history.collect())


def test_scd2_versions_do_not_overlap_and_unchanged_rerun_is_a_no_op(spark):
    rows = [
        (1, _ts(0), False, "a", "x"),
        (1, _ts(7), False, "a", "changed only untracked"),
        (1, _ts(14), False, None, "x"),
        (1, _ts(21), True, None, None),
        (1, _ts(35), False, None, "x"),
        (2, _ts(0), False, "q", "x"),
    ]
    extracts = _extracts(spark, rows)
    hist = scd2_replay(extracts, "id", ["v"], ["id", "v", "u"]).orderBy("id", "valid_from").collect()
    spans = [(r.id, r.v, r.valid_from, r.valid_to) for r in hist]
    assert spans == [
        (1, "a", _ts(0).replace(tzinfo=None), _ts(14).replace(tzinfo=None)),
        (1, None, _ts(14).replace(tzinfo=None), _ts(21).replace(tzinfo=None)),
        (1, None, _ts(35).replace(tzinfo=None), None),
        (2, "q", _ts(0).replace(tzinfo=None), None),
    ]
    assert len({r.scd_id for r in hist}) == len(hist)
    last = extracts.where(F.col("extracted_at") == F.lit(_ts(35)))
    history = scd2_replay(extracts, "id", ["v"], ["id", "v", "u"])
    again = scd2_step(history, last.withColumn("extracted_at", F.lit(_ts(42))), "id", ["v"], ["id", "v", "u"],
                      F.lit(_ts(42)))
    assert normalize(again.collect()) == normalize(history.collect())


def test_salted_dimension_join_equals_a_plain_join(spark):
    from shoplens.operators import join_dimension

    # Made-up skewed fact: key 1 holds about a third of the rows, some keys are missing or NULL.
    rnd = random.Random(21)
    facts = [(i, 1 if i % 3 == 0 else rnd.choice([2, 3, 4, 5, 6, 7, 99, None])) for i in range(3000)]
    dims = [(k, f"name-{k}") for k in range(1, 8)]
    fact = spark.createDataFrame(facts, "row long, k long")
    dim = spark.createDataFrame(dims, "k long, name string")
    hot = hot_keys(fact, "k", hot_share=0.1, max_salts=32).collect()
    assert [(r["k"], r["__salts"]) for r in hot] == [(1, 11)]
    got = join_dimension(fact, dim, "k", "row", hot_share=0.1, max_salts=32).select("row", "k", "name")
    plain = fact.join(dim, "k").select("row", "k", "name")
    assert normalize(got.collect()) == normalize(plain.collect())


def test_hot_keys_of_an_even_or_empty_table_are_none(spark):
    even = spark.range(100).selectExpr("id as a", "cast(id as string) as b")
    for fact in (even, even.limit(0)):
        hot = hot_keys_of(fact, ["a", "b"], hot_share=0.5)
        assert [hot["a"].dtypes[0], hot["b"].dtypes[0]] == [("a", "bigint"), ("b", "string")]
        assert hot["a"].count() == hot["b"].count() == 0


def test_reports_read_each_raw_table_once(spark, sf0001, capsys):
    from shoplens.plans.warehouse import Warehouse

    Warehouse(spark, sf0001).order_performance.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 3  # items, products and customers


def test_rows_read_by_one_task_are_dealt_out_even_if_keys_are_equal(spark):
    one = spark.range(4000).select("id", F.lit(1).alias("k")).coalesce(1)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        rows = deal_out(one).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(r.id for r in rows) == list(range(4000))
    tasks = [r.task for r in rows]
    assert len(set(tasks)) > 1 and max(map(tasks.count, set(tasks))) < 1000
