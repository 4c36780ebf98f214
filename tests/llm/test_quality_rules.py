"""Quality rules against counts made in plain Python."""

from __future__ import annotations

import collections
import random
import re

import pytest

from shoplens.llm import quality_rules


def plain(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:]))
    times = collections.Counter(runs)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_stop_words": sum(w in quality_rules.STOP_WORDS for w in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}),
    }


@pytest.mark.parametrize("place_bits", [24, 61, 2])  # 61 leaves 3 bits of a hash, so they clash; 2 has no room for places
def test_measures_equal_plain_counts(spark, monkeypatch, place_bits):
    monkeypatch.setattr(quality_rules, "_PLACE_BITS", place_bits)
    draw = random.Random(2)
    texts = [None, "", " \n\n", "a b", "a b c a b c", "a a a a", "é€😀 the | |\r\n\x0b\x85x", "the same old line\n" * 3000]
    texts += ["".join(draw.choice("abc  \n#é") for _ in range(draw.randrange(1, 200))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string").repartition(4)
    for r in df.select("n_words", quality_rules.measures("text").alias("m")).collect():
        assert r.m.asDict() == plain(texts[r.n_words]), texts[r.n_words]


def test_verdicts(spark):
    # Made-up texts, one for each rule.
    words = [f"{a}{b}{c}" for a in "bcdf" for b in "aeiou" for c in "lmnr"]
    good = " ".join(w + " the" if i % 3 == 0 else w for i, w in enumerate(words))
    cases = {
        good: [],
        "too short": ["few words", "stop words"],
        " ".join(["again and again the"] * 30): ["repeated passages"],
        " ".join(w + "#" for w in words): ["symbols", "stop words"],
        " ".join(w * 7 + " the" for w in words): [],
        " ".join(w * 9 for w in words): ["word length", "stop words"],
        good + "\nsame\nsame\nsame\nsame": ["repeated lines"],
    }
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    for r in df.select("text", quality_rules.judge("text").alias("j")).collect():
        assert r.j.broken == cases[r.text], r.text
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(quality_rules.judge("text").alias("j")).collect()
    assert [r.j.broken for r in empty] == [["few words"]] * 2
    own = [quality_rules.Rule("one line", "n_lines", high=1)]
    assert df.select(quality_rules.judge("text", own).alias("j")).where("size(j.broken) > 0").count() == 1
