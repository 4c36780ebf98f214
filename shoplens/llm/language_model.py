"""Log-probabilities of texts under a hashed maximum-entropy model.

A word's probability is that of its class after the words before it, times its
share of the class. Classes are hashed word endings, which tell languages and
kinds of text apart. The class comes from a softmax over hashed features: the
classes of the last words one by one, which skips those in between, and of the
last two together. Tasks run gradient steps on their own texts, and the weights
are averaged after each round; every training text is used in one round.

Exact word counts meet the texts in blocks: texts are dealt into groups by their
id, each group sends its distinct words to where that part of the vocabulary is
counted, and gets their totals back. Neither the vocabulary nor a hot word is
ever in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Memo, stored

CLASSES = 64  # class 0 is the end of a text
_BACK = 5
_ROWS = 4096
_STEP = 2048  # words per gradient or scoring step; their class scores fit the processor's cache
_END = 0


def _word(word: bytes) -> int:
    """A hash with the word's class in its low bits."""
    own = xxhash.xxh3_64_intdigest(word) >> 1
    return own - own % CLASSES + 1 + zlib.crc32(word[-3:]) % (CLASSES - 1)


def tokens(text: str | None, known: Memo) -> np.ndarray:
    """Hashed words of a text, A-Z lower-cased, then its end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter((*map(known.__getitem__, words), _END), np.int64, len(words) + 1)


def features(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each place, from the classes before it in the same text."""
    n = len(classes)
    since = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    out = np.empty((_BACK + 1, n), np.int64)
    before = []
    for back in range(1, _BACK + 1):
        own = np.zeros(n, np.int64)
        own[back:] = classes[:-back] if back < n else 0
        before.append(np.where(since >= back, own, 0))
        out[back - 1] = (back - 1) * CLASSES + before[-1]
    pair = (before[0] * CLASSES + before[1]) * 40503 >> 4
    out[_BACK] = _BACK * CLASSES + pair % (_ROWS - _BACK * CLASSES)
    return out


def _class_sums(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Unscaled scores of all classes at each place, at most 0."""
    out = weights.take(rows[0], 0)
    more = np.empty_like(out)
    for row in rows[1:]:
        out += np.take(weights, row, 0, more, "clip")  # with a mode, numpy writes straight into ``more``
    out -= out.max(1, keepdims=True)
    return out


def class_shares(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities of all classes at each place."""
    out = _class_sums(weights, rows)
    np.exp(out, out=out)
    out /= out.sum(1, keepdims=True)
    return out


def class_scores(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray | None = None) -> np.ndarray:
    """Log-probabilities (natural) of all classes at each place, or only of the one given for it."""
    out = _class_sums(weights, rows)
    own = out.copy() if classes is None else out[np.arange(len(classes)), classes][:, None]
    np.exp(out, out=out)
    own -= np.log(out.sum(1, keepdims=True))
    return own if classes is None else own[:, 0]


def train(weights: np.ndarray, rows: np.ndarray, classes: np.ndarray, squares: np.ndarray, rate: float = 0.05) -> None:
    """One gradient step on a batch, scaled per weight by the slopes seen so far."""
    slope = class_shares(weights, rows)
    slope[np.arange(len(classes)), classes] -= 1
    ordered = np.empty_like(slope)
    for row in rows.astype(np.int16):  # short integers are sorted by their digits
        order = np.argsort(row, kind="stable")
        row = row[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        own = row[first]
        total = np.add.reduceat(np.take(slope, order, 0, ordered, "clip"), first, axis=0) / len(classes)
        squares[own] += total**2
        weights[own] -= rate * total / (np.sqrt(squares[own]) + 1e-6)


def _joined(texts: pa.Array, known: Memo) -> tuple[np.ndarray, np.ndarray]:
    parts = [tokens(t.as_py(), known) for t in texts]
    return np.concatenate(parts), np.cumsum([0, *(len(p) for p in parts[:-1])])


def _slices(texts: pa.Array, most: int = 512) -> Iterator[pa.Array]:
    for at in range(0, len(texts), most):
        yield texts.slice(at, most)


def fit_classes(docs: DataFrame, sizes: np.ndarray, rounds: int = 2, blocks: int = 16) -> np.ndarray:
    """Weights (feature rows by classes) learned from all ``text`` of ``docs``, which has an ``id``.

    They start from the ``sizes`` of the classes, so training only has to learn what the words before add.
    """
    weights = np.zeros((_ROWS, CLASSES), np.float32)
    weights[:CLASSES] = np.log((sizes + 1) / (sizes + 1).sum())
    for turn in range(rounds):
        start = weights

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, known, seen = start.copy(), np.zeros_like(start), Memo(_word), 0
            for batch in batches:
                for texts in _slices(batch.column(0)):
                    words, starts = _joined(texts, known)
                    classes = words % CLASSES
                    rows = features(classes, starts)
                    for at in range(0, len(words), _STEP):
                        train(own, rows[:, at : at + _STEP], classes[at : at + _STEP], squares)
                    seen += len(words)
            if seen:
                parts = [p.tobytes() for p in np.split(own, blocks)]
                yield pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int64()), pa.array([seen] * blocks, pa.int64()), pa.array(parts)], names=["block", "seen", "part"])

        def average(table: pa.Table) -> pa.Table:
            seen = table.column("seen").to_numpy().astype(float)
            total = sum(n * np.frombuffer(p.as_py(), np.float32) for n, p in zip(seen, table.column("part")))
            return pa.table({"block": table.column("block").slice(0, 1), "part": pa.array([(total / seen.sum()).astype(np.float32).tobytes()])})

        own = docs.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).select("text")
        learned = own.mapInArrow(learn, "block long, seen long, part binary").groupBy("block").applyInArrow(average, "block long, part binary")
        parts = sorted(learned.collect())
        if parts:
            weights = np.frombuffer(b"".join(p.part for p in parts), np.float32).reshape(_ROWS, CLASSES)
    return weights


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", group_docs: int = 4096) -> DataFrame:
    """Score all texts with what the rows where ``learns`` is true teach.

    Returns the id, ``learned`` (whether the row taught), ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 under smoothed word counts alone) and ``score`` (log10 under the model).
    Null texts are empty; rows that repeat an id are texts of their own.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learned"))
    groups = -(-docs.count() // group_docs) or 1
    source = source.withColumn("g", F.pmod(F.xxhash64("id"), F.lit(groups)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Memo(_word)
        for batch in batches:
            group, learned = batch.column("g").to_numpy(), batch.column("learned").to_numpy(zero_copy_only=False)
            parts = [tokens(t.as_py(), known) for t in batch.column("text")]
            for g in np.unique(group):
                at = np.flatnonzero(group == g)
                words, place = np.unique(np.concatenate([parts[i] for i in at]), return_inverse=True)
                n = np.bincount(place, np.repeat(learned[at], [len(parts[i]) for i in at]), len(words)).astype(np.int64)
                part = words // CLASSES % groups
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(groups + 1))
                cut = [(b, order[a:z]) for b, (a, z) in enumerate(zip(edges, edges[1:])) if a < z]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b for b, _ in cut], pa.int64()),
                        pa.array([g] * len(cut), pa.int64()),
                        pa.array([words[o].tobytes() for _, o in cut]),
                        pa.array([n[o].astype(np.int32).tobytes() for _, o in cut]),
                    ],
                    names=["b", "g", "words", "n"],
                )

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x.as_py(), np.int64) for x in table.column("words")]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in table.column("n")])
        words, place = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(place, counts, len(words)).astype(np.int64)
        seen = total > 0
        sizes = np.stack([np.bincount(words % CLASSES, w, CLASSES) for w in (total, seen)]).astype(np.int64)
        by_group: dict[int, list[int]] = {}
        for i, g in enumerate(table.column("g").to_pylist()):
            by_group.setdefault(g, []).append(i)
        edges = np.cumsum([0, *map(len, asked)])
        out = [(-1, b"", sizes.tobytes())]
        for g, own in by_group.items():
            at = np.unique(np.concatenate([place[edges[i] : edges[i + 1]] for i in own]))
            at = at[seen[at]]
            out.append((g, words[at].tobytes(), total[at].tobytes()))
        return pa.table({"g": pa.array([r[0] for r in out], pa.int64()), "words": [r[1] for r in out], "n": [r[2] for r in out]})

    asked = source.select("g", "learned", "text").mapInArrow(ask, "b long, g long, words binary, n binary")
    answers = stored(asked.groupBy("b").applyInArrow(answer, "g long, words binary, n binary"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CLASSES, np.int64)
        for batch in batches:
            for sizes in batch.column(0):
                total += np.frombuffer(sizes.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * CLASSES)), pa.array(total)], names=["k", "n"])

    sums = answers.where("g < 0").select("n").mapInArrow(add, "k long, n long").groupBy("k").agg(F.sum("n").alias("n")).collect()
    sizes = np.zeros(2 * CLASSES, np.int64)
    for k, n in sums:
        sizes[k] = n
    in_class, distinct = sizes.reshape(2, CLASSES)
    all_tokens, vocabulary = int(in_class.sum()), int(distinct.sum())
    weights = fit_classes(source.where("learned"), in_class)
    id_type = source.schema["id"].dataType.simpleString()

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        none = np.array([], np.int64)
        words = np.concatenate([none, *(np.frombuffer(x.as_py(), np.int64) for x in totals.column("words"))])
        counts = np.concatenate([none, *(np.frombuffer(x.as_py(), np.int64) for x in totals.column("n"))])
        order = np.argsort(words)
        words, counts = np.append(words[order], -1), np.append(counts[order], 0)
        known, columns = Memo(_word), []
        for part in texts.column("text").chunks:
            for some in _slices(part):
                found, starts = _joined(some, known)
                at = np.searchsorted(words[:-1], found)
                count = np.where(words[at] == found, counts[at], 0)
                classes = found % CLASSES
                rows = features(classes, starts)
                model = np.log((count + 1) / (in_class + distinct + 1)[classes])
                for i in range(0, len(found), _STEP):
                    cut = slice(i, i + _STEP)
                    model[cut] += class_scores(weights, rows[:, cut], classes[cut])
                base = np.log10((count + 1) / (all_tokens + vocabulary + 1))
                columns.append(
                    (np.diff(np.append(starts, len(found))), np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(base, starts), np.add.reduceat(model, starts) / np.log(10))
                )
        n, seen, base, model = (np.concatenate(c) for c in zip(*columns)) if columns else (none,) * 4
        return pa.table(
            {"id": texts.column("id"), "learned": texts.column("learned"), "n_tokens": n, "n_known": seen, "train_tokens": np.full(len(n), all_tokens), "base_score": base.astype(float), "score": model.astype(float)}
        )

    schema = f"id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = source.groupBy("g").cogroup(answers.where("g >= 0").groupBy("g")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_col)
