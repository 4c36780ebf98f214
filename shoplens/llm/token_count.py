"""Count byte-pair tokens without producing them.

A word starts as its UTF-8 bytes. Merging repeatedly joins the adjacent pair
with the lowest merge rank, the leftmost first among equals, until no known
pair is left. A heap holds the pairs and a linked list the neighbours, so a
word of n bytes costs O(n log n) however long it is. Each merge leaves one
symbol less: the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm.words import Memo, byte_letters

# White space next to a space: there the split into words depends on more than one gap.
_WIDE_GAP = re.compile(r"\s |^ | \s| $|[\x1c-\x1f\x85]")


_SPACE = byte_letters(" ")
_MARKS = ".,;:!?#*$%&|()-\""
_BITS = 20  # enough for the ids of any vocabulary
_ID = (1 << _BITS) - 1


class TokenCounter:
    """Counts the tokens of texts for a byte-level vocabulary in the JSON format of ``tokenizers``."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)
        vocabulary = model["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        # (left, right) -> (rank, joined symbol), each pair as one number, which hashes and compares fast
        self.joined = {
            vocabulary[a] << _BITS | vocabulary[b]: rank << _BITS | vocabulary[a + b]
            for rank, (a, b) in enumerate(merges)
        }
        self.ids = {c: i for c, i in vocabulary.items() if len(c) == 1}
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.pieces = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self.word = Memo(self.merged)
        self.spaced = Memo(self.after_space, limit=1_000_000)  # about 100 MB; most words outside it are seen once

    def merged(self, piece: str) -> int:
        """Tokens of one pre-token, given with one character per byte."""
        symbols = list(map(self.ids.__getitem__, piece))
        n = left = len(symbols)
        if n < 2:
            return n
        find, push, pop = self.joined.get, heapq.heappush, heapq.heappop
        pairs = [find(a << _BITS | b, -1) for a, b in zip(symbols, symbols[1:])]  # by their left symbol's place
        pairs.append(-1)
        heap = [pair * n + i for i, pair in enumerate(pairs) if pair >= 0]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            pair, i = divmod(pop(heap), n)
            if pairs[i] != pair:
                continue  # one of the two has been merged since
            j = after[i]
            after[i] = k = after[j]
            symbols[i] = new = pair & _ID
            pairs[i] = pairs[j] = -1
            left -= 1
            if k < n:
                before[k] = i
                pairs[i] = found = find(new << _BITS | symbols[k], -1)
                if found >= 0:
                    push(heap, found * n + i)
            h = before[i]
            if h >= 0:
                pairs[h] = found = find(symbols[h] << _BITS | new, -1)
                if found >= 0:
                    push(heap, found * n + h)
        return left

    def after_space(self, rest: str) -> int:
        """Tokens of a space and what follows it up to the next space."""
        letters = rest.rstrip(_MARKS)
        if letters.isalpha():  # the usual word: letters, then perhaps marks, which are a pre-token of their own
            if marks := rest[len(letters):]:
                return self.spaced[letters] + self.word[marks]
            return self.merged(_SPACE + (letters if letters.isascii() else byte_letters(letters)))
        return self.plain(" " + rest)

    def plain(self, text: str) -> int:
        """Tokens of a text without special strings, split into pre-tokens by the library's own rule."""
        return sum(map(self.word.__getitem__, [piece for piece, _ in self.pieces(text)]))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special and (cut := self.special.split(text))[1:]:
            return len(cut) - 1 + sum(map(self.count, cut))
        if _WIDE_GAP.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + sum(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column | str, vocabulary_file: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    Strings of special tokens inside a text count as that one token, as the
    library reads them. Whole texts are counted, whatever their length.
    """
    definition = Path(vocabulary_file).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition)
        for texts in batches:
            yield pa.array((counter.count(t.as_py()) for t in texts), pa.int64())

    return count(text)
