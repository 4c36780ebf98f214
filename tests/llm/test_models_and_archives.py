"""Quality scores, similar vectors and WARC archives."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import quality, vectors, warc
from shoplens.llm.jobs import archive_pages, link_similar_vectors, score_quality


def test_quality_on_held_out_documents(spark, sf001):
    rows = score_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.93 * len(rows)


def test_quality_tells_wording_of_the_same_letters_apart():
    draw = np.random.default_rng(1)
    good = ["".join(draw.choice(list("abcdefghijklmnop"), 5)) for _ in range(300)]  # made-up words
    wording = [[w[::-1] for w in good], good]
    texts = [" ".join(draw.choice(wording[i % 2], draw.integers(20, 600))) for i in range(400)]
    labels, rows = [i % 2 for i in range(400)], quality.word_rows()
    model = quality.PassageAttention([quality.Passages.of(t, rows) for t in texts[:300]], labels[:300], steps=150)
    found, _ = model.score(texts[300:], rows)
    assert ((found >= 0.5) == labels[300:]).mean() >= 0.97


def test_passages_hold_every_byte_and_word():
    rows = quality.word_rows()
    for text in ("", "word " * 1000, "x" * 5000, "é" * 3000, " " * 3000, "a" * 1023 + " b"):
        own, data = quality.Passages.of(text, rows), text.encode()
        cuts = quality._cuts(data)
        assert cuts[0] == 0 and cuts[-1] == len(data) and all(0 < z - a <= quality.PASSAGE for a, z in zip(cuts, cuts[1:]) if data)
        assert len(own.mix) == len(own.sizes) == len(cuts) - 1 and own.sizes.sum() == len(own.words)
        if " " in text.strip():
            assert own.words.tolist() == [rows[w] for w in data.split()]


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "a plain text " * 9000, 0), (3, "a plain text " * 9000, 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (9, 0), (3, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = docs.select("doc_id", quality.quality("text", quality.fit_quality(docs, known, "quality")).alias("q")).collect()
        assert len(scores) == 4 and all(0 <= r.q.score <= 1 for r in scores)
        assert scores[0].q.score == scores[1].q.score


def _brute_force(rows: dict, cosine: float) -> dict:
    usable = {i: np.array(v, float) for i, v in rows.items() if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = sorted(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    for _ in ids:
        lowest = np.where(linked, root, 2**60).min(1)
        if (lowest >= root).all():
            break
        root = np.minimum(root, lowest)
    found = {i: (int(n), int(r)) for i, n, r in zip(ids, linked.sum(1), root)}
    return {i: found.get(i, (0, i)) for i in rows}


def test_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 20))
    near = (centres[draw.integers(0, 60, 900)] + draw.normal(size=(900, 20)) * draw.uniform(0, 0.4, (900, 1))).astype(np.float32)
    rows = {i: v.tolist() for i, v in enumerate(near)}
    rows |= {1000: rows[5], 1001: rows[5], 1002: None, 1003: [0.0] * 20, 1004: [float("nan")] * 20, 1005: [None] * 20}
    table = spark.createDataFrame([(i, v, 1) for i, v in rows.items()], "vec_id long, embedding array<float>, n_links int")
    wanted = _brute_force(rows, 0.9)
    for cell_rows in (60, 32_768):
        found = vectors.similar_vectors(table, 0.9, cell_rows=cell_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == wanted and len(found) == len(rows)
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_groups_hold_together_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_TILE", 4)
    draw = np.random.default_rng(5)
    turn = np.linspace(0, 6, 120)  # each vector is linked to its neighbours on an arc alone
    rows = dict(enumerate(draw.permutation(np.stack([np.cos(turn), np.sin(turn)], 1)).tolist()))
    table = spark.createDataFrame([*rows.items()], "vec_id long, embedding array<double>")
    found = vectors.similar_vectors(table, float(np.cos(0.06))).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _brute_force(rows, np.cos(0.06))

    label = np.arange(8)
    for links in ([(3, 4), (1, 5)], [(3, 6), (2, 6), (2, 7), (0, 7)], [(4, 5)]):
        vectors._merge(label, *np.array(links).T)
    assert label.tolist() == [0, 0, 0, 0, 0, 0, 0, 0]


def test_what_is_written_grows_with_the_vectors(spark, monkeypatch):
    written = []

    def stored(df):
        out = keep(df)
        written.append(out.count())
        return out

    keep = vectors.stored
    monkeypatch.setattr(vectors, "stored", stored)
    rows = np.random.default_rng(8).normal(size=(2000, 16)).tolist()  # hardly any two are near
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    assert vectors.similar_vectors(table, 0.95, cell_rows=50).count() == 2000
    assert sum(written) < 3 * 2000


def test_vectors_of_each_length_are_linked(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, [2.0, 0.0]), (4, [0.0, 1.0, 0.0]), (5, [0.0, 1.0, 0.01]), (6, [1.0]), (7, [])]
    found = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 4), (5, 1, 4), (6, 0, 6), (7, 0, 7)]


def test_vector_job(spark, sf001):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    found = {r.vec_id: r for r in link_similar_vectors(spark, sf001).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == _brute_force(rows, 0.95)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/ 3\n", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\nx\0\0" * 3), (6, "u", "z" * 200_000), (None, "n", "own")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, first string").repartition(3)
    warc.write_archives(pages, str(tmp_path / "w"))
    records = warc.read_records(spark, str(tmp_path / "w"))
    assert records.count() == 3 * len(rows)
    found = {r.capture_id: r for r in warc.captures(records).collect()}
    assert len(found) == len(rows)
    for i, url, html in rows:
        payload, r = (html or "").encode(), found[i]
        assert r.response.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and r.response.bytes == len(payload)
        assert r.request.url == r.metadata.url == (" ".join(url.split()) if url else None)
        assert r.response.refers_to == {2: 1, 4: 3}.get(i)
        assert r.response.payload == (None if i in (2, 4) else payload)
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))


def test_archive_job(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    found = archive_pages(spark, sf0001)
    assert found.count() == pages.count()
    sizes = pages.select("page_id", F.octet_length("html").cast("long").alias("payload_bytes"))
    assert found.select("page_id", "payload_bytes").exceptAll(sizes).count() == 0
