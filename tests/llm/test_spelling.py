"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shoplens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    found = {}
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, counts[word], len(near[word]), counts[form[word]] if word in form else None)
    return found


@pytest.mark.parametrize("common", [1000, 3, 0])
def test_equals_all_pairs(spark, common):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 9))) for _ in range(500)}
    counts = {w: draw.choice([3, 4, 8, 9, 20, 50, 200]) for w in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(df, common=common).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain(counts) and len(found) == len(counts)


def test_chain_of_forms_ends_at_its_root(spark):
    chain = ["a" * i + "bcdefgh" for i in range(12)]
    df = spark.createDataFrame([(w, 3 << i) for i, w in enumerate(chain)], "word string, n long")
    rows = {r.word: r for r in spelling.spelling_variants(df).collect()}
    assert {rows[w].root for w in chain} == {chain[-1]} and rows[chain[0]].form == chain[1]


def test_words_of_odd_texts(spark):
    texts = [None, "", "Hello, HÉLLO x2y don't", "Ünder " * 3 + "straße", "日本 123"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    words = df.select(F.explode(spelling.words_in(F.col("text"))).alias("word"))
    assert [r.word for r in words.collect()] == ["hello", "hÉllo", "x", "y", "don", "t", "Ünder", "Ünder", "Ünder", "straße"]
    counts = spelling.word_counts(words)
    assert [tuple(r) for r in counts.collect()] == [("Ünder", 3)]
    assert [tuple(r) for r in spelling.spelling_variants(counts).collect()] == [("Ünder", None, "Ünder", 3, 0, None)]
    assert spelling.spelling_variants(counts.limit(0)).count() == 0
