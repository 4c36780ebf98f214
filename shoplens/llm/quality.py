"""Score whole texts for quality by the passages that matter.

Labels exist for documents only. Every passage is encoded on its own from its
words and its mix of characters, a gated attention learned from those labels
weighs the passages, and the weighted sum decides. One ruined passage can so
outweigh pages of ordinary ones.

Words are hashed into a table of vectors that is trained with the rest, so the
model needs no vocabulary and knows good from poor wording of the same letters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Memo

PASSAGE = 1024  # bytes at most
WORD_ROWS = 1 << 14


def _kinds() -> np.ndarray:
    """What each byte counts as: other, small and capital letters, digits, spaces, line ends, marks, beyond ASCII."""
    kind = np.zeros(256, np.int64)
    for at, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'!?\"()-", range(128, 256)), 1):
        kind[list(members)] = at
    return kind


_KIND = _kinds()
FEATURES = 12


def _cuts(data: bytes) -> list[int]:
    """Where passages start, then the end; they are cut at spaces where there are any."""
    cuts = [0]
    while len(data) - cuts[-1] > PASSAGE:
        start = cuts[-1]
        space = data.rfind(b" ", start + 1, start + PASSAGE)
        cuts.append(start + PASSAGE if space < 0 else space)
    return [*cuts, len(data)]


def word_rows() -> Memo:
    """Remembers the row of each word in the table of word vectors."""
    return Memo(lambda word: zlib.crc32(word) % WORD_ROWS)


class Passages:
    """Encoder input of a text: a row of character statistics and the hashed words of each passage."""

    def __init__(self, mix: np.ndarray, words: np.ndarray, sizes: np.ndarray):
        self.mix, self.words, self.sizes = mix, words, sizes

    @classmethod
    def of(cls, text: str | None, rows: Memo) -> Passages:
        """An empty text is one empty passage."""
        data = (text or "").encode("utf-8", "replace")
        cuts = _cuts(data)
        parts = [data[a:z] for a, z in zip(cuts, cuts[1:])]
        size = np.diff(cuts)
        kinds = _KIND[np.frombuffer(data, np.uint8)]
        cells = np.bincount(np.repeat(np.arange(len(parts)) * 8, size) + kinds, minlength=8 * len(parts)).reshape(-1, 8)
        packed = np.array([len(zlib.compress(part, 1)) for part in parts])
        mix = np.empty((len(parts), FEATURES), np.float32)
        mix[:, :8] = cells / np.maximum(size, 1)[:, None]
        mix[:, 8] = packed / (size + 20)
        mix[:, 9] = np.log1p(size)
        mix[:, 10] = np.log1p((size - cells[:, 4] - cells[:, 5]) / (cells[:, 4] + cells[:, 5] + 1))
        mix[:, 11] = np.log1p(len(data))
        words = [part.lower().split() for part in parts]
        sizes = np.array([len(w) for w in words], np.int32)
        found = np.fromiter((rows[w] for part in words for w in part), np.int16, int(sizes.sum()))
        return cls(mix, found, sizes)

    def parts(self) -> tuple[bytes, bytes, bytes]:
        return self.mix.tobytes(), self.words.tobytes(), self.sizes.tobytes()

    @classmethod
    def read(cls, mix: bytes, words: bytes, sizes: bytes) -> Passages:
        return cls(np.frombuffer(mix, np.float32).reshape(-1, FEATURES), np.frombuffer(words, np.int16), np.frombuffer(sizes, np.int32))

    @classmethod
    def joined(cls, texts: list[Passages]) -> Passages:
        return cls(*(np.concatenate([getattr(t, name) for t in texts]) for name in ("mix", "words", "sizes")))

    def word_sums(self, table: np.ndarray) -> np.ndarray:
        """The sum of each passage's word vectors, divided by the root of their number."""
        out = np.zeros((len(self.sizes), table.shape[1]), table.dtype)
        some = self.sizes > 0
        if some.any():
            starts = (np.cumsum(self.sizes) - self.sizes)[some]
            out[some] = np.add.reduceat(table[self.words], starts) / np.sqrt(self.sizes[some])[:, None]
        return out


class PassageAttention:
    """Encoder, gated attention and classifier, trained together on documents as bags of passages."""

    def __init__(self, texts: list[Passages], labels: list[int], hidden: int = 16, steps: int = 300, batch: int = 256, seed: int = 0):
        draw = np.random.default_rng(seed)
        rows = np.concatenate([t.mix for t in texts]) if texts else np.zeros((1, FEATURES))
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        shapes = {"w": (FEATURES, hidden), "b": (hidden,), "v": (hidden, hidden), "u": (hidden, hidden), "a": (hidden,), "c": (hidden,), "d": ()}
        self.p = {k: draw.normal(0, 0.3, s) if len(s) else np.zeros(s) for k, s in shapes.items()}
        self.p["words"] = np.zeros((WORD_ROWS, hidden), np.float32)
        rate = (sum(labels) + 0.5) / (len(labels) + 1)
        self.p["d"] = np.array(np.log(rate / (1 - rate)))
        if len(set(labels)) > 1:
            self._train(texts, np.array(labels, float), steps, batch, draw)
        else:  # nothing to tell apart
            self.p["c"][:] = 0

    def _forward(self, mix: np.ndarray, sums: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        p = self.p
        h = np.tanh((mix - self.mean) / self.scale @ p["w"] + sums + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-h @ p["u"]))
        s = (t * g) @ p["a"]
        e = np.exp(s - np.maximum.reduceat(s, starts)[bag])
        weight = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(weight[:, None] * h, starts)
        return h, t, g, weight, z, 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["d"], -30, 30)))

    def _train(self, texts: list[Passages], labels: np.ndarray, steps: int, batch: int, draw: np.random.Generator) -> None:
        p, order = self.p, np.array([], np.int64)
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            if len(order) < min(batch, len(texts)):
                order = draw.permutation(len(texts))
            chosen, order = order[:batch], order[batch:]
            own, y = [texts[i] for i in chosen], labels[chosen]
            starts, bag = _bags(own)
            x = Passages.joined(own)
            h, t, g, weight, z, out = self._forward(x.mix, x.word_sums(p["words"]), starts, bag)
            d_out = (out - y) / len(y)
            d_z = (d_out[:, None] * p["c"])[bag]
            d_weight = (d_z * h).sum(1)
            d_s = weight * (d_weight - np.add.reduceat(weight * d_weight, starts)[bag])
            d_t = d_s[:, None] * p["a"] * g * (1 - t**2)
            d_g = d_s[:, None] * p["a"] * t * g * (1 - g)
            d_h = (weight[:, None] * d_z + d_t @ p["v"].T + d_g @ p["u"].T) * (1 - h**2)
            scaled = (x.mix - self.mean) / self.scale
            slope = {"w": scaled.T @ d_h, "b": d_h.sum(0), "v": h.T @ d_t, "u": h.T @ d_g, "a": (t * g).T @ d_s, "c": z.T @ d_out, "d": d_out.sum()}
            per_word = d_h / np.sqrt(np.maximum(x.sizes, 1))[:, None]
            passage = np.repeat(np.arange(len(x.sizes)), x.sizes)
            slope["words"] = np.stack([np.bincount(x.words, column[passage], WORD_ROWS) for column in per_word.T], 1)
            rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
            for k, value in slope.items():
                value = (value + 1e-4 * p[k]).astype(p[k].dtype)
                first[k] = 0.9 * first[k] + 0.1 * value
                second[k] = 0.99 * second[k] + 0.01 * value**2
                p[k] = p[k] - (rate / 10 if k == "words" else rate) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)

    def score(self, texts: list[str | None], rows: Memo) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score and the passage that weighed most."""
        mixes, sums = [], []
        for text in texts:  # one text's words at a time
            own = Passages.of(text, rows)
            mixes.append(own.mix)
            sums.append(own.word_sums(self.p["words"]))
        starts, bag = _bags(mixes)
        *_, weight, _, out = self._forward(np.concatenate(mixes), np.concatenate(sums), starts, bag)
        return out, np.array([w.argmax() for w in np.split(weight, starts[1:])])


def _bags(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """The first passage of each text, and the text of each passage."""
    sizes = [len(t.mix if isinstance(t, Passages) else t) for t in texts]
    return np.cumsum([0, *sizes[:-1]]), np.repeat(np.arange(len(texts)), sizes)


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most_examples: int = 4_000
) -> PassageAttention:
    """Train on the at most ``most_examples`` labelled texts whose hashed ids come first.

    Labels other than 0 and 1 teach nothing. Without both labels every text gets the share of label 1.
    """

    @F.arrow_udf("struct<mix:binary,words:binary,sizes:binary>")
    def passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_rows()
        for texts in batches:
            found = [Passages.of(t.as_py(), known).parts() for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.binary()) for i in range(3)], names=["mix", "words", "sizes"])

    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    usable = usable.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("id"), "id").limit(most_examples))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    rows = texts.select("id", "label", passages("text").alias("f")).orderBy("id", "f").collect()
    return PassageAttention([Passages.read(*r.f) for r in rows], [r.label for r in rows])


def quality(text: Column | str, model: PassageAttention) -> Column:
    """``score`` from 0 to 1 and ``passage``, the number of the passage that weighed most; null texts are empty."""

    @F.arrow_udf("struct<score:double,passage:long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_rows()
        for texts in batches:
            scores, heaviest = [np.array([])], [np.array([], np.int64)]
            for at in range(0, len(texts), 256):
                found = model.score([t.as_py() for t in texts[at : at + 256]], known)
                scores.append(found[0])
                heaviest.append(found[1])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(np.concatenate(heaviest))], names=["score", "passage"])

    return score(text)
