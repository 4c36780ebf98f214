"""Find benchmark items inside training texts.

The items form a BM25 index. Every passage of every text is a query: passages
overlap so far that any item lies whole in one of them. Items that reach a share
of the score they would give themselves are candidates, and candidates count
once their words are there in order: five-word shingles of the question and of
the answer, its last sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.inverted import BlockMaxIndex
from shoplens.llm.words import Memo, bare, small_batches

_SENTENCE_END = re.compile(r"(?<=[.!?。？！])\s+")


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence is the answer; a text of one sentence is a question alone."""
    *question, answer = _SENTENCE_END.split(text.strip())
    return (" ".join(question), answer) if question else (answer, "")


class BenchmarkItems:
    def __init__(self, ids: list[int], texts: list[str], least_score: float = 0.5, overlap: float = 0.8, shingle: int = 5):
        """``least_score`` is the share of an item's own BM25 score that makes a passage worth a closer look."""
        self.ids, self.least_score, self.overlap, self.shingle = ids, least_score, overlap, shingle
        parts = [[self.split(p) for p in question_and_answer(t)] for t in texts]
        words = [q + a for q, a in parts]
        self.terms = {w: i for i, w in enumerate(sorted({w for item in words for w in item}))}
        self.parts = [tuple([self.terms[w] for w in p] for p in item) for item in parts]
        seen = Counter(w for item in words for w in set(item))
        mean = sum(map(len, words)) / max(len(words), 1) or 1
        entry, term, weight = [], [], []
        for i, item in enumerate(words):
            room = 1.2 * (0.25 + 0.75 * len(item) / mean)
            own = {w: np.log(1 + (len(words) - seen[w] + 0.5) / (seen[w] + 0.5)) * n * 2.2 / (n + room) for w, n in Counter(item).items()}
            for w, value in own.items():
                entry.append(i)
                term.append(self.terms[w])
                weight.append(value / sum(own.values()))
        self.index = BlockMaxIndex(np.array(entry, int), np.array(term, int), np.array(weight), len(self.terms), len(ids), block=8)
        self.most = np.append(self.index.peak, 0)  # the last one is for all other words
        self.span = max([32, *map(len, words)])

    @staticmethod
    def split(text: str) -> list[str]:
        return [w for w in map(bare, text.split()) if w]

    def shingles(self, words: list[int]) -> set[tuple[int, ...]]:
        size = min(self.shingle, len(words))
        return set(zip(*(words[i:] for i in range(size)))) if size else set()

    def _held(self, part: list[int], passage: list[int], shingles: set) -> float:
        """Share of a part's shingles in the passage; a part of fewer words is one shingle."""
        wanted = self.shingles(part)
        if not wanted:
            return 1.0
        if len(part) < self.shingle:
            shingles = set(zip(*(passage[i:] for i in range(len(part)))))
        return len(wanted & shingles) / len(wanted)

    def leaks(self, words: np.ndarray) -> list[dict]:
        """Items found in a text of numbered words, each once, where it is most complete."""
        found: dict[int, dict] = {}
        bound = np.concatenate([[0], np.cumsum(self.most[words])])
        starts = np.arange(0, max(len(words) - self.span, 1), self.span)
        ends = np.minimum(starts + 2 * self.span, len(words))
        for start, end in zip(starts, ends):
            if bound[end] - bound[start] < self.least_score - 1e-9:
                continue  # even with all of its words in the item where they weigh most
            passage = words[start:end]
            terms = np.unique(passage)
            terms = terms[terms < len(self.terms)]
            for i, score in self.index.at_least(terms, np.ones(len(terms)), self.least_score):
                passage_words = passage.tolist()
                shingles = self.shingles(passage_words) if len(passage_words) >= self.shingle else set()
                question, answer = (self._held(p, passage_words, shingles) for p in self.parts[i])
                whole = self._held(sum(self.parts[i], []), passage_words, shingles)
                if (whole >= self.overlap or min(question, answer) >= self.overlap) and whole > found.get(i, {}).get("overlap", 0):
                    found[i] = {"item_id": self.ids[i], "word": int(start), "score": score, "overlap": whole, "question": question, "answer": answer}
        return [found[i] for i in sorted(found)]


_KIND = pa.list_(
    pa.struct([("item_id", pa.int64()), ("word", pa.int64()), *((n, pa.float64()) for n in ("score", "overlap", "question", "answer"))])
)


def _leaks(text: Column | str, items: BenchmarkItems) -> Column:
    @F.arrow_udf("array<struct<item_id:long,word:long,score:double,overlap:double,question:double,answer:double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        other = len(items.terms)

        def number(word: str) -> int:
            word = bare(word)
            return items.terms.get(word, other) if word else -1

        known = Memo(number)
        for texts in batches:
            out = []
            for t in texts:
                words = np.array(list(map(known.__getitem__, (t.as_py() or "").split())), int)
                out.append(items.leaks(words[words >= 0]))
            yield pa.array(out, _KIND)

    return find(text)


def leaked_items(
    text: Column | str, items: DataFrame, id_col: str = "item_id", text_col: str = "text", most_items: int = 1_000
) -> Column:
    """Array of the benchmark items that a text holds, empty for clean, null and empty texts.

    Items without a text or id are skipped and repeated ones count once; another text
    under the same id is another item. More than
    ``most_items`` are searched in several indexes, so that none outgrows a worker.
    """
    small_batches(items.sparkSession)
    rows = items.where(F.col(id_col).isNotNull() & (F.length(F.trim(text_col)) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).distinct()
    parts = -(-rows.count() // most_items)
    found = []
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        found.append(_leaks(text, BenchmarkItems([r.id for r in own], [r.text for r in own])))
    return F.concat(*found) if found else F.array().cast("array<struct<item_id:long,word:long,score:double,overlap:double,question:double,answer:double>>")
