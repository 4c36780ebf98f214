"""Repeated passages against brute force over all windows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import substrings
from shoplens.llm.jobs import cut_repeated_passages


def _brute_force(texts: dict[int, str], window: int) -> dict[int, bytes]:
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - window + 1):
            part = data[at : at + window]
            if part in seen:
                gone[at : at + window] = b"\1" * window
            seen.add(part)
        kept[i] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def _texts(seed: int) -> dict[int, str]:
    draw = random.Random(seed)
    say = lambda n: "".join(draw.choice("ab é") for _ in range(n))
    shared = [say(n) for n in (25, 40, 90, 300)]
    texts = {i: "".join(draw.choice([*shared, say(15), say(60)]) for _ in range(draw.randrange(6))) for i in range(120)}
    return texts | {200: texts[3], 201: texts[3], 202: "x" * 500, 203: "xy" * 99, 204: None, 205: "", 206: "x" * 29}


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("small_batches, crowd", [(True, 256), (False, 256), (True, 1)])
def test_equals_brute_force(spark, seed, small_batches, crowd):
    texts = _texts(seed)
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, kept string").repartition(5)
    if small_batches:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = substrings.remove_repeats(docs, 30, crowd=crowd).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: bytes(r.kept) for r in rows} == _brute_force(texts, 30)
    for r in rows:
        assert r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


def test_long_texts_are_cut_into_overlapping_parts():
    text = bytes(range(256)) * 10000
    parts = list(substrings._pieces(text, 100))
    assert len(parts) == 5 and sum(len(p) - 99 for _, p in parts) == len(text) - 99
    assert all(text[a : a + len(p)] == p for a, p in parts)


def test_different_texts_around_one_common_gram_stay(spark):
    # Random letters around the same 32 bytes; the first two agree in half of a 64-bit hash.
    texts = [
        "necjidveqwntuqlllcnzsnqubngxbrkfbunokczjhyabgbfprotantrftaqpthbwhthyoiehtskatexdhvtianbaxkpzkdpeppgs",
        "trzkckbivimgeukbslhsepuwkmbecwgqlrnokczjhyabgbfprotantrftaqpthbwhteruxvdmvzoxbmljlnccwhnscnfvainzhwo",
    ]
    draw = random.Random(3)
    say = lambda n: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    texts += [say(34) + texts[0][34:66] + say(60) for _ in range(3000)]
    texts += [texts[7], texts[8][:120] + "more", say(50) + texts[9][10:112]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    kept = {r.doc_id: bytes(r.kept) for r in substrings.remove_repeats(docs, 100).collect()}
    assert kept == _brute_force(dict(enumerate(texts)), 100)
    assert sum(not k for k in kept.values()) == 1


def test_odd_rows(spark):
    long = "The very same sentence stands here again and again, so it must go."
    rows = [(None, long), (1, long), (1, long), (2, "Other words that stand nowhere else at all."), (2, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, len(r.kept)) for r in substrings.remove_repeats(docs, 40).collect()))
    assert found == [(0, len(long)), (1, 0), (1, 0), (2, 0), (2, 43)]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_whole_characters_stay_valid(spark):
    texts = _texts(5)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in substrings.remove_repeats(docs, 30, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_job(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    wanted = {i: hashlib.sha256(k).hexdigest() for i, k in _brute_force(texts, 100).items()}
    rows = cut_repeated_passages(spark, sf0001)
    assert {r.doc_id: r.kept_sha256 for r in rows.collect()} == wanted
    assert rows.where(F.col("n_removed") > 0).count() > 0
