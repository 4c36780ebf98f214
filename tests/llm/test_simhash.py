"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash
from shoplens.llm.components import connected_components
from shoplens.llm.jobs import simhash_groups


def _roots(nodes, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_random_links(spark):
    draw = random.Random(1)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(500, 560)]
    rows = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    wanted = _roots({n for e in links for n in e}, links)
    assert sorted(tuple(r) for r in rows) == sorted((n, root) for n, root in wanted.items() if n != root)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "_CROWD", crowd)
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(30)]
    values = {c ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(4))) & (2**64 - 1) for c in centres for _ in range(12)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), distance).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= distance for r in links)
    assert _roots(signed, [tuple(r) for r in links]) == _roots(signed, near)


def test_odd_documents(spark):
    rows = [(5, None), (3, ""), (4, " \n"), (9, "Two words"), (8, "two\tWORDS"), (7, "x " * 5000), (6, "x " * 5000), (6, "x " * 5000), (None, "x " * 5000)]
    docs = spark.createDataFrame([(i, t, "f") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(
        [(5, 3), (3, 3), (4, 3), (9, 8), (8, 8), (7, 6), (6, 6), (6, 6), (None, 6)], key=str
    )
    assert {r.fingerprint for r in found if r.doc_id in (3, 4, 5)} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_job_equals_brute_force(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where(F.length("text") < 30000).collect()}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    rows = {r.doc_id: r for r in simhash_groups(spark, sf0001).collect()}
    assert {i: int(rows[i].fingerprint, 16) for i in prints} == prints
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == _roots(prints, near)
