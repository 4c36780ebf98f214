"""Toxicity, benchmark leaks and the stages of the corpus pipeline."""

from __future__ import annotations

import pickle
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import decontaminate, toxicity
from shoplens.llm.inverted import NearestIndex
from shoplens.llm.jobs import find_benchmark_leaks, score_toxicity


def test_index_equals_all_scores():
    draw = np.random.default_rng(0)
    dense = np.where(draw.random((300, 40)) < 0.1, draw.random((300, 40)), 0)
    entry, term = np.nonzero(dense)
    index = NearestIndex(entry, term, dense[entry, term], 40, 300, block=16)
    for _ in range(50):
        terms = np.flatnonzero(draw.random(40) < 0.2)
        weights = draw.random(len(terms))
        scores = dense[:, terms] @ weights
        wanted = [i for i in np.lexsort((np.arange(300), -scores))[:7] if scores[i] > 0]
        assert [i for i, _ in index.nearest(terms, weights, 7)] == wanted
        assert [i for i, _ in index.at_least(terms, weights, 0.3)] == np.flatnonzero(scores >= 0.3).tolist()


def test_all_entries_tied_at_the_last_place_are_found():
    index = NearestIndex(np.arange(9), np.zeros(9, int), np.array([1.0, 2, 1, 1, 3, 1, 0.5, 0.5, 1]), 1, 9, block=2)
    assert [i for i, _ in index.nearest(np.array([0]), np.array([1.0]), 3)] == [4, 1, 0, 2, 3, 5, 8]


def test_an_index_takes_little_more_than_its_weights():
    draw = np.random.default_rng(1)
    entry, term = np.nonzero(draw.random((2000, 1000)) < 0.02)
    index = NearestIndex(entry, term, draw.random(len(term)), 1000, 2000)
    assert len(pickle.dumps(index)) < 14 * len(term)


def test_toxicity_on_held_out_documents(spark, sf001):
    rows = score_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


def test_toxicity_of_odd_rows(spark):
    # Invented stand-ins for insults and for ordinary words.
    docs = [(i, f"word{i} grumble snark. Fine" if i % 4 == 0 else f"word{i} fine day", 0.5) for i in range(80)]
    docs = spark.createDataFrame([*docs, (90, None, 0.1), (91, "", 0.1), (92, "x " * 50000 + "Snark!", 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(80)), (3, None), (None, 1), (500, 1)], "doc_id long, toxic int")
    near = toxicity.fit_neighbours(docs, labels, "toxic")
    scores = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity("text", near).alias("t")).collect()}
    assert scores[0].score > 0.5 > scores[1].score and scores[92].score > 0.5
    assert scores[90].score == scores[91].score < 0.5 and scores[0].evidence[0].label == 1
    none = toxicity.fit_neighbours(docs, labels.limit(0), "toxic")
    assert docs.select(toxicity.toxicity("text", none).getField("score").alias("s")).where("s > 0.5 or s is null").count() == 0


def test_copy_of_a_toxic_example_with_rare_words_is_toxic(spark):
    # Made up for the test: every text has words of its own, so no word is frequent under one label.
    texts = [(i, " ".join(f"w{i // 2}x{j}" for j in range(30))) for i in range(80)]
    docs = spark.createDataFrame([*texts, (100, texts[8][1] + " more"), (101, texts[10][1] + " more")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i // 2 % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    near = toxicity.fit_neighbours(docs, labels, "toxic")
    found = {r.doc_id: r.t for r in docs.where("doc_id >= 100").select("doc_id", toxicity.toxicity("text", near).alias("t")).collect()}
    assert found[100].score > 0.5 > found[101].score
    assert [e.id for e in found[100].evidence] == [8, 9]


def test_items_that_share_an_id_are_all_searched(spark):
    # Made-up benchmark items.
    one, two = "which river runs past the old mill near town? the slow green one", "how many lamps does the long bridge carry? forty two in all"
    bench = spark.createDataFrame([(1, one), (1, two), (1, two)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"so {one} indeed"), (2, f"so {two} indeed")], "doc_id long, text string")
    found = docs.select("doc_id", F.explode(decontaminate.leaked_items("text", bench)).alias("leak")).collect()
    assert sorted((r.doc_id, r.leak.item_id) for r in found) == [(1, 1), (2, 1)]


def test_leaks_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(0)
    say = lambda n: " ".join("".join(draw.choice("aeiknrst") for _ in range(5)) for _ in range(n))
    items = [(i, f"{say(20)}. {say(12)}?\n{say(9)}.") for i in range(60)]
    texts = [(i, say(300) + " " + (t.upper() if i % 2 else t) + " " + say(draw.randrange(200))) for i, t in items]
    texts += [(100 + i, say(400)) for i in range(20)] + [(200, items[5][1]), (201, None), (202, ""), (203, items[7][1][:60])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (70, None), (71, " "), (5, items[5][1])], "item_id long, text string")
    for most in (20_000, 13):
        leaks = decontaminate.leaked_items("text", bench, most_items=most)
        rows = docs.select("doc_id", F.explode(leaks).alias("leak")).collect()
        assert sorted((r.doc_id, r.leak.item_id) for r in rows) == [*((i, i) for i in range(60)), (200, 5)]
    assert docs.where(F.size(decontaminate.leaked_items("text", bench.limit(0))) > 0).count() == 0


def test_leak_job_equals_a_search_for_whole_items(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", F.col("text").alias("item"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    whole = {tuple(r) for r in docs.join(items, F.expr("contains(text, item)")).select("doc_id", "item_id").collect()}
    found = {(r.doc_id, r.item_id) for r in find_benchmark_leaks(spark, sf001).collect()}
    assert whole and whole <= found and len(found - whole) <= 0.1 * len(found)


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert corpus_pipeline.run(spark, sf0001).where("length > 0").count() > 0
    odd = docs.limit(30).union(docs.limit(3)).union(
        spark.createDataFrame([(None, "no id", None, None, None), (10**6, None, None, None, None), (10**6 + 1, "", "en", "s", 0)], docs.schema)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, sf0001)
        assert kept.columns == docs.columns, name
        assert {None, "no id", ""} <= {r.text for r in kept.collect()} or name == "near duplicates"
        assert stage(spark, odd.limit(0), sf0001).count() == 0
    assert corpus_pipeline.pack_sequences(spark, odd, sf0001).count() >= 36
