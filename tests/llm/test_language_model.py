"""The language model against counts by hand and on held-out documents."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_model
from shoplens.llm.jobs import score_language


def _words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "<end>"]


def test_counts_and_gain_on_held_out_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in _words(t))
    total, room = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    rows = score_language(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = _words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / room) for w in words))
    gain = [(r.score - r.base_score) / r.n_tokens for r in rows if r.held_out]
    assert np.mean(gain) > 0.05


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "a b " * 20000, 0), (3, "a b " * 20000, 0), (None, "unseen", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = language_model.score_texts(docs, F.col("doc_id") > 1, group_docs=2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found) == [(0, 2, 1), (1, 1, 1), (2, 1, 1), (3, 40001, 40001), (3, 40001, 40001)]
    assert all(math.isfinite(r.score) and r.score <= 0 and r.train_tokens == 80003 for r in found)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_probabilities_of_classes_add_up():
    draw = np.random.default_rng(0)
    classes = draw.integers(0, language_model.CLASSES, 500)
    rows = language_model.features(classes, np.array([0, 100, 101]))
    weights = draw.normal(size=(4096, language_model.CLASSES)).astype(np.float32)
    assert np.exp(language_model.class_scores(weights, rows)).sum(1) == pytest.approx(np.ones(500), abs=1e-4)
    assert (rows[:, 100] == rows[:, 0]).all() and (rows[:, 101] == rows[:, 0]).all()
