"""Token counts and packing against the tokenizer library and the rules of packing."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.jobs import count_tokens, pack_documents
from shoplens.llm.packing import WordTokens, best_fit_runs, pack, token_pieces
from shoplens.llm.token_count import TokenCounter, token_count

TEXTS = [
    "", " ", "  ", "a", "a  b", "a   b \n c", "\n\n x", " x", "x ", "it's we'll  don't", "l'été, naïve... (yes)!",
    "<|endoftext|>a<|endoftext|>", "a <|endoftext|> b", "é" * 300, "aaaa" * 700, "日本語 テスト", "a\x1cb !\x1c? c",
    "x\r\n\r\ny  ", "👩‍👩‍👧 ok", "\t\tx y\tz", "1234 5678,90", "\"quoted\" -- dash", "ŞİŞLİ ΟΔΟΣ é ́x",
]


def test_counts_equal_the_library(vocabularies):
    path = str(vocabularies / "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), TokenCounter(open(path, encoding="utf-8").read())
    for text in TEXTS:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_count_of_null_and_extra_columns(spark, vocabularies):
    docs = spark.createDataFrame([(1, None, 5), (2, "two words", 6), (2, "two words", 6)], "doc_id long, text string, n_tokens int")
    rows = docs.select("doc_id", token_count("text", str(vocabularies / "byte_bpe_50k.json")).alias("n")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 0), (2, 2), (2, 2)]
    assert docs.limit(0).select(token_count("text", str(vocabularies / "byte_bpe_50k.json"))).count() == 0


def test_count_job_covers_the_table(spark, sf0001, vocabularies):
    library = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = count_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 1024)


def test_pieces_hold_the_library_ids(spark, vocabularies):
    path = str(vocabularies / "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    found: dict[int, list] = {}
    for r in token_pieces(docs, path, max_tokens=50).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4) and r.length <= 50
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert found.pop(99) == [1]
    for at, text in enumerate(TEXTS):
        assert found[at] == [*library.encode(text, add_special_tokens=False).ids, 1], text


def _best_fit_decreasing(lengths: list[int], room: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps[gaps.index(min(fits))] -= n
        else:
            gaps.append(room - n)
    return len(gaps)


def _check_packed(rows, room: int) -> int:
    at: dict[int, list] = {}
    for r in rows:
        at.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in at.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
    return len(at)


@pytest.mark.parametrize("seed", range(4))
def test_packing_equals_best_fit_decreasing(spark, seed):
    draw = np.random.default_rng(seed)
    lengths = [int(n) for n in np.minimum(100, draw.geometric(0.04, 700))] + [7] * 300
    docs = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, rank string")
    rows = pack(docs, 100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    assert _check_packed(rows, 100) == _best_fit_decreasing(lengths, 100)


def test_packing_nothing(spark):
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0
    assert best_fit_runs({}, 10).shape == (0, 5)


def test_pack_job(spark, sf0001, vocabularies):
    library = Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))
    rows = pack_documents(spark, sf0001).collect()
    _check_packed(rows, 4096)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    for d in spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id") < 40).collect():
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            r, part = pieces[d.doc_id, piece], np.array(ids[start : start + 4096], "<u4")
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))


def test_rare_words_stay_remembered(vocabularies):
    tokens, made = WordTokens((vocabularies / "word_bpe_49k.json").read_text(encoding="utf-8")), []
    tokens.known.make = lambda word: made.append(word) or b""
    text = " ".join(map(str, range(400_000)))
    tokens.ids(text)
    tokens.ids(text)
    assert len(made) == 400_000
