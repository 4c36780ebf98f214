"""Spelling variants: words one edit apart, led to the most frequent form.

A word cut into two disjoint chunks keeps one of them whole when a single letter is
added, lost or changed. A kept first chunk stays in place, and a kept last one moves
by the difference in length, so by one place at most. So one side of the join gives
its two chunks and the other all its grams at the places where a partner's chunk can
be; only pairs that share one are compared letter by letter. Chunks are half a word
long, which makes them rare. Where very many words share one, the rest of the word
has to keep one of its own two chunks as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(word: Column) -> Column:
    """Lower case for A-Z alone; words without other letters take the fast way."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def word_counts(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(``word``, ``n``) for the words in column ``word`` that are long and frequent enough."""
    long = words.where(F.length("word") >= least_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def words_in(text: Column) -> Column:
    """All runs of Latin letters in a text, with A-Z in lower case; none in a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0)), lower_ascii)


def _split(word: Column, length: Column, chunk_of: Column) -> list[Column]:
    """A word of ``length`` letters against a partner of ``chunk_of`` letters: its gram at either end, and the rest."""
    half = F.floor(chunk_of / 2).cast("int")
    ends = ((F.lit(1), half + 1), (length - half + 1, F.lit(1)))
    return [
        F.struct(
            F.lit(end).alias("end"), chunk_of.alias("letters"),
            F.substring(word, gram, half).alias("gram"), F.substring(word, rest, length - half).alias("rest"),
        )
        for end, (gram, rest) in enumerate(ends)
    ]


def _chunks(word: Column) -> Column:
    return F.array(*_split(word, F.length(word), F.length(word)))


def _grams(word: Column) -> Column:
    length = F.length(word)
    return F.array(*[s for other in (length - 1, length, length + 1) for s in _split(word, length, other)])


_KEY = ["end", "letters", "gram"]


def near_words(counts: DataFrame, common: int = 1000) -> DataFrame:
    """(``word``, ``other``, ``other_n``) for all words of ``counts`` that are one edit apart, in both directions.

    Chunks that more than ``common`` words share are joined together with a chunk of the rest.
    """
    chunks = counts.select("word", F.inline(_chunks(F.col("word"))))
    grams = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(_grams(F.col("word"))))
    crowded = chunks.groupBy(*_KEY).agg(F.count("*").alias("size")).where(F.col("size") > common).drop("size")
    crowded = crowded.withColumn("crowded", F.lit(True))

    def narrowed(side: DataFrame, cut) -> DataFrame:
        """Rows of crowded chunks once for each chunk or gram of their rest, others once."""
        whole = F.array(F.struct(F.lit(-1).alias("end"), F.lit(0).alias("letters"), F.lit("").alias("gram"), F.lit("").alias("rest")))
        inner = F.inline(F.when(F.col("crowded"), cut(F.col("rest"))).otherwise(whole)).alias("end2", "letters2", "gram2", "rest2")
        return side.join(crowded, _KEY, "left").select(*[c for c in side.columns if c != "rest"], inner).drop("rest2")

    pairs = narrowed(chunks, _chunks).join(narrowed(grams, _grams), [*_KEY, "end2", "letters2", "gram2"])
    # The distance is -1 beyond one edit and 0 between equal words.
    return pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "other", "other_n").distinct()


def spelling_variants(counts: DataFrame, ratio: int = 2, common: int = 1000) -> DataFrame:
    """Lead every word of ``counts`` (``word``, ``n``) to the form it is probably a variant of.

    A word's ``form`` is the most frequent word one edit away (the first in code-point order among
    equals), if it is at least ``ratio`` times as frequent; ``root`` is where forms of forms end, the word
    itself if it has none. Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``. Words must be distinct and
    not null; without words the result is empty.
    """
    counts = stored(counts)
    best = near_words(counts, common).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    leads = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        counts.join(best, "word", "left").select(
            "word", F.when(leads, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts at least double from form to form, so doubling the steps ends after a few rounds.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            break
    roots = formed.join(steps, "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
