"""Score texts for toxicity by their nearest labelled examples.

Texts become TF-IDF vectors over all words of the examples, in which words count
for more the better they tell the two labels apart. The examples with the highest
cosine vote with a weight that grows as the distance shrinks, and the vote is
calibrated on the examples themselves, each judged by the others. Where all are far,
the vote falls back to the share of toxic examples. A text that shares no word with them has no neighbours; its score is the share of toxic texts
among the examples without words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.inverted import NearestIndex
from shoplens.llm.words import Memo, bare, release_memory, small_batches

_TOGETHER = 32  # texts compared at once


def term_counts(text: Column | str) -> Column:
    """The words of a text, lower-cased and without marks, with their counts."""

    @F.arrow_udf("array<struct<term:string,n:int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Memo(bare)
        for texts in batches:
            counts = (Counter(map(known.__getitem__, (t.as_py() or "").split())) for t in texts)
            yield pa.array(
                [[{"term": w, "n": n} for w, n in c.items() if w] for c in counts],
                pa.list_(pa.struct([("term", pa.string()), ("n", pa.int32())])),
            )

    return count(text)


class Neighbours:
    """Labelled examples as vectors, searched exactly."""

    def __init__(self, terms: dict[str, int], weights: np.ndarray, ids: list, labels: list[int], counts: list[tuple[np.ndarray, np.ndarray]], k: int = 15):
        """``terms`` are numbered from 0 and have ``weights``; ``counts`` are the terms of each example and how often they stand there."""
        self.k, self.terms, self.weights, self.examples = k, terms, weights, len(ids)
        vectors = [self.vector(*c) for c in counts]
        empty = [y for y, (own, _) in zip(labels, vectors) if not len(own)]
        self.base = (sum(empty) + sum(labels) / max(len(labels), 1)) / (len(empty) + 1)
        heaviest = [own[np.argsort(-w, kind="stable")[:8]].tolist() for own, w in vectors]
        kept = sorted((own, i) for i, own in enumerate(heaviest) if own)  # like with like
        self.ids, self.labels = [ids[i] for _, i in kept], np.array([labels[i] for _, i in kept], float)
        vectors = [vectors[i] for _, i in kept]
        sizes = [len(own) for own, _ in vectors]
        none = [np.array([], int)]
        self.index = NearestIndex(
            np.repeat(np.arange(len(vectors)), sizes),
            np.concatenate([t for t, _ in vectors] or none),
            np.concatenate([w for _, w in vectors] or [np.array([])]),
            len(self.terms),
            len(vectors),
        )
        self.share = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(vectors)

    def vector(self, terms: np.ndarray, n: np.ndarray, unseen: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Weights of a text's terms at length 1; words that are ``unseen`` in the examples only add to the length."""
        weights = (1 + np.log(n)) * self.weights[terms]
        return terms, weights / max(np.sqrt((weights**2).sum() + unseen * np.log(1 + self.examples) ** 2), 1e-300)

    def _vote(self, near: list[tuple[int, float]]) -> float:
        """Log-odds of the vote. A vote counts for more the nearer it is, and for nothing at cosine 0.

        One more vote for the share of toxic examples decides where all neighbours are far.
        """
        cosines = np.minimum([c for _, c in near], 1)
        weights = cosines / (1.05 - cosines)
        toxic = (weights * self.labels[[i for i, _ in near]]).sum() + self.share
        return float(np.log(toxic / (weights.sum() + 1 - toxic)))

    def _calibrate(self, vectors: list) -> None:
        """Fit a logistic curve to votes in which no example judges itself."""
        votes = []
        for start in range(0, len(vectors), _TOGETHER):
            found = self.index.nearest_of_each(vectors[start : start + _TOGETHER], self.k + 1)
            votes += [self._vote([x for x in near if x[0] != i]) for i, near in enumerate(found, start)]
        if not votes:
            return
        x = np.column_stack([votes, np.ones(len(votes))])
        fit = np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            pull = x.T @ (self.labels - p) - 0.5 * (fit - [1, 0])
            fit = fit + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), pull)
        self.slope, self.offset = max(fit[0], 0.05), fit[1]

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray, int]]) -> list[tuple[float, list[dict]]]:
        """Score and evidence of texts given as terms, their counts and the number of unseen words."""
        vectors = [self.vector(*text) for text in texts]
        return [self._judge(near) for near in self.index.nearest_of_each(vectors, self.k)]

    def _judge(self, near: list[tuple[int, float]]) -> tuple[float, list[dict]]:
        if not near:
            return self.base, []
        odds = np.clip(self.slope * self._vote(near) + self.offset, -30, 30)
        evidence = [{"id": self.ids[i], "label": int(self.labels[i]), "cosine": min(c, 1.0)} for i, c in near[:3]]
        return float(1 / (1 + np.exp(-odds))), evidence


def _texts_with(texts: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """In how many of all texts each term stands, then the number of texts."""
    every = len(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Memo(lambda word: terms.get(bare(word), every)), np.zeros(every + 1, np.int64)
        for batch in batches:
            for t in batch.column(0):
                total[[*{every, *map(known.__getitem__, (t.as_py() or "").split())}]] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    found = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(every + 1, np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most_examples: int = 8_000
) -> Neighbours:
    """Build the index from at most ``most_examples`` labelled texts, with all their words.

    The examples are those whose hashed ids come first, an even sample of all
    labelled rows. A word weighs by its rarity among all ``docs``, and up to many
    times more if its share differs between the labels by more than chance.
    Labels other than 0 and 1, and rows without a text, teach nothing.
    """
    small_batches(docs.sparkSession)
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    usable = usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id").limit(most_examples)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    counts = texts.join(F.broadcast(chosen), "id").select("id", "label", term_counts("text").alias("c"))
    examples = counts.select("id", "label", F.col("c.term").alias("term"), F.col("c.n").alias("n")).toArrow().combine_chunks().sort_by("id")
    ids, label = examples.column("id").to_pylist(), examples.column("label").to_numpy().astype(int)
    words = pa.chunked_array([c.flatten() for c in examples.column("term").chunks], pa.string()).combine_chunks().dictionary_encode()
    terms = {w: i for i, w in enumerate(words.dictionary.to_pylist())}
    term = words.indices.to_numpy().astype(int)
    n = np.concatenate([np.array([], int), *(c.flatten().to_numpy() for c in examples.column("n").chunks)])
    sizes = np.diff(examples.column("n").combine_chunks().offsets.to_numpy()).astype(int) if ids else np.array([], int)
    del examples, words  # the index below needs the room
    pa.default_memory_pool().release_unused()

    found, found1 = np.bincount(term, minlength=len(terms)), np.bincount(term, np.repeat(label, sizes), len(terms))
    toxic, clean = label.sum(), (1 - label).sum()
    share1, share0 = (found1 + 0.5) / (toxic + 1), (found - found1 + 0.5) / (clean + 1)
    telling = (share1 - share0) ** 2 / ((share1 + share0) * (1 / (toxic + 1) + 1 / (clean + 1)))
    texts_with = _texts_with(texts, terms)
    weights = np.log(1 + texts_with[-1] / np.maximum(texts_with[:-1], 1)) * (1 + telling)
    edges = np.cumsum(sizes)[:-1]
    return Neighbours(terms, weights, ids, label.tolist(), [*zip(np.split(term, edges), np.split(n, edges))] if ids else [])


def toxicity(text: Column | str, neighbours: Neighbours) -> Column:
    """``score`` from 0 to 1 and ``evidence``, the three nearest examples, for whole texts.

    Null and empty texts have no terms and get the score of texts without any.
    The examples are broadcast, so that a worker holds them once and for all its tasks.
    """
    shared = SparkSession.active().sparkContext.broadcast(neighbours)
    release_memory()  # of what fitting and broadcasting left behind
    kind = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))

    @F.arrow_udf("struct<score:double,evidence:array<struct<id:long,label:int,cosine:double>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        neighbours = shared.value

        def number(word: str) -> int:
            """Place of a word among the terms; unseen ones get numbers below 0, and bare marks one of their own."""
            word = bare(word)
            return neighbours.terms.get(word, -2 - zlib.crc32(word.encode("utf-8", "surrogatepass"))) if word else -1

        term = Memo(number)
        for texts in batches:
            found = []
            for start in range(0, len(texts), _TOGETHER):
                counts = []
                for t in texts[start : start + _TOGETHER]:
                    own, n = np.unique(np.array([*map(term.__getitem__, (t.as_py() or "").split())], int), return_counts=True)
                    counts.append((own[own >= 0], n[own >= 0], int((own < -1).sum())))
                found += neighbours.scores(counts)
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], kind)],
                names=["score", "evidence"],
            )

    return score(text)
