"""Pack tokenized documents into as few fixed-length sequences as best fit can.

``token_pieces`` turns texts into token ids and cuts only what is longer than a
sequence. ``pack`` then places the pieces, longest first, each into the fullest
sequence that still has room for it.

The placement runs in supersteps, one per piece length from long to short. All
pieces of a length are equal to the packer, so a superstep matches them in bulk:
the smallest gaps that are large enough take pieces in order of rank, as many
as fit, then the next larger gaps, and what finds no gap opens new sequences.
The gaps that took pieces go back as smaller ones. A superstep handles runs of
equal pieces and equal gaps, of which there are only as many as a sequence has
tokens, whatever the size of the corpus. The pieces themselves stay distributed:
a range sort gives each its rank, and every task finds the runs that its pieces
fell into by successor search.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Memo, byte_letters, small_batches, stored

# Texts with these are tokenized whole: special strings, and controls that only some tools call white space.
_WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


# Usual words are Latin letters, which lower-case and normalize one by one, then marks.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]*")
_MARKS = '-.,;:!?#*$%&|()"'


class WordTokens:
    """Token ids of texts for vocabularies that drop white space, word by word from memory."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.piece = self.tokenizer.model.tokenize
        self.known = Memo(self.word, limit=600_000)  # large corpora hold many rare words

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a word; usual ones go to the merge model at once, which takes one letter per byte."""
        letters = word.rstrip(_MARKS)
        if not (letters.isascii() and letters.isalpha() or _LETTERS.fullmatch(letters)):
            return self.encode(word)
        if letters and letters != word:
            return self.known[letters] + self.known[word[len(letters) :]]
        letters = word.lower() if word.isascii() else byte_letters(word.lower())
        ids = [token.id for token in self.piece(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if any(map(text.__contains__, _WHOLE)):  # far quicker than a pattern
            return self.encode(text)
        return b"".join(map(self.known.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _word_tokens(definition: str) -> WordTokens:
    return WordTokens(definition)


def token_pieces(
    docs: DataFrame,
    vocabulary_file: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces of at most ``max_tokens``.

    Returns the id column, ``piece`` (from 0), ``start`` (ids before the piece),
    ``length`` and ``ids`` (binary, unsigned 32-bit little-endian). A null text is
    an empty one, which leaves the end token alone. Rows that repeat an id are
    documents of their own. The vocabulary must drop white space between words.
    """
    small_batches(docs.sparkSession)
    definition = Path(vocabulary_file).read_text(encoding="utf-8")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = "piece int, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _word_tokens(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, rows = batch.column(0), []
            for at, text in enumerate(batch.column(1)):
                data = tokens.ids(text.as_py() or "") + end
                for piece, first in enumerate(range(0, len(data), 4 * max_tokens)):
                    part = data[first : first + 4 * max_tokens]
                    rows.append((at, piece, first // 4, len(part) // 4, part))
            at, piece, start, length, data = zip(*rows) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(at, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(data, pa.binary()),
                ],
                names=["id", "piece", "start", "length", "ids"],
            )

    return source.mapInArrow(cut, f"id {source.schema['id'].dataType.simpleString()}, {fields}").withColumnRenamed(
        "id", id_col
    )


def best_fit_runs(lengths: dict[int, int], max_tokens: int) -> np.ndarray:
    """Place ``lengths[n]`` pieces of each length n; one row per run of equally placed pieces.

    The columns are: length, rank of the run's first piece among those of its
    length, first sequence, pieces that each sequence takes, offset of the first.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[int] = []  # sizes in order
    open_at: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of sequences (first, count)
    sequences = 0

    def put_back(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in open_at:
                insort(gaps, gap)
                open_at[gap] = []
            open_at[gap].append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, pieces = 0, lengths[length]
        while rank < pieces:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:
                gap, first = max_tokens, sequences
                count = -(-(pieces - rank) // (gap // length))
                sequences += count
            each = gap // length
            taken = min(pieces - rank, each * count)
            runs.append((length, rank, first, each, max_tokens - gap))
            full, rest = divmod(taken, each)
            put_back(gap - each * length, first, full)
            if rest:
                put_back(gap - rest * length, first + full, 1)
                full += 1
            put_back(gap, first + full, count - full)
            rank += taken
    return np.array(runs, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, max_tokens: int = 4096, order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``max_tokens``.

    Every sequence is filled without gaps from offset 0. Ties between pieces of
    one length go by ``order_by``. An empty table stays empty.
    """
    columns = pieces.columns
    pieces = stored(pieces)  # a range sort reads its input twice, and tokenizing is the costly part
    ranked = pieces.repartitionByRange("length", *order_by).sortWithinPartitions("length", *order_by)
    schema = pieces.schema

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, last, seen = TaskContext.get().partitionId(), -1, 0
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            if not len(lengths):
                continue
            new = np.flatnonzero(np.diff(lengths, prepend=lengths[0] - 1))
            base = np.repeat(new, np.diff(np.append(new, len(lengths))))
            place = np.arange(len(lengths)) - base
            if lengths[0] == last:
                place[base == 0] += seen
            last, seen = lengths[-1], place[-1] + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int64)), pa.array(place.astype(np.int64))],
                names=[*columns, "_part", "_place"],
            )

    with_rank = type(schema)(list(schema.fields)).add("_part", "long").add("_place", "long")
    ranked = stored(ranked.mapInArrow(rank, with_rank))
    # The sort leaves a length to neighbouring parts: there are at most max_tokens more counts than parts.
    counts = sorted(tuple(r) for r in ranked.groupBy("length", "_part").agg(F.count("*").alias("n")).collect())
    lengths: dict[int, int] = {}
    before = []
    for length, part, n in counts:
        before.append((length, part, lengths.get(length, 0)))
        lengths[length] = lengths.get(length, 0) + n
    runs = best_fit_runs(lengths, max_tokens)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    before = np.array(before, np.int64).reshape(-1, 3)

    def key(length: np.ndarray, place: np.ndarray) -> np.ndarray:
        out = np.empty(len(length), [("length", np.int64), ("place", np.int64)])
        out["length"], out["place"] = length, place
        return out

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, firsts = key(before[:, 0], before[:, 1]), key(runs[:, 0], runs[:, 1])
        for batch in batches:
            length = batch.column("length").to_numpy()
            part, within = batch.column("_part").to_numpy(), batch.column("_place").to_numpy()
            rank = within + before[np.searchsorted(starts, key(length, part)), 2]
            _, first_rank, sequence, each, offset = runs[np.searchsorted(firsts, key(length, rank), "right") - 1].T
            turn = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in columns),
                    pa.array(sequence + turn // each),
                    pa.array(offset + turn % each * length),
                ],
                names=[*columns, "sequence_id", "offset"],
            )

    placed = type(schema)(list(schema.fields)).add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, placed)
