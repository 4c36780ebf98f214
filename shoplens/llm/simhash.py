"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A search by the generalised pigeonhole principle: the 64 bits are dealt into
groups, each with a threshold of its own, so that two fingerprints within the
maximum distance are within the threshold of at least one group. Bits that
agree or differ together share a group, which leaves the other groups more
telling; the thresholds are the cheapest by the number of candidates that the
bits' joint frequencies lead to expect.

Equal texts are one fingerprint from the start. Where very many different
fingerprints still agree on a group of bits, pairing them would cost the square
of their number. Two fingerprints that differ in at most two bits are both within
one bit of some common point, so those are looked up by the points around them
instead: at most 65 fingerprints meet at a point and all of them are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import small_batches, stored

BITS = 64
_CROWD = 64  # fingerprints that agree on a group of bits and are still compared pair by pair


def fingerprint_of(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as an unsigned number.

    A-Z are lower-cased and words are what white space separates. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def simhash(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """``fingerprint_of`` a column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint_of(t.as_py(), words, seed) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return fingerprint(text)


def bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """Over all fingerprints, how often each two bits are both set; the last row and column count the rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            for at in range(0, len(values), 65536):
                part = values[at : at + 65536]
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                bits = np.hstack([bits, np.ones((len(part), 1), np.uint8)]).astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "n"])

    out = np.zeros((BITS + 1, BITS + 1))
    for i, j, n in fingerprints.mapInArrow(count, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        out[i, j] = n
    return out


def group_bits(both: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits into equal groups, each grown from a free bit by those most correlated with it."""
    n = max(both[-1, -1], 1)
    share = both[-1, :BITS] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both[:BITS, :BITS] / n - np.outer(share, share)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        start = max(free, key=lambda b: related[b, free].sum())
        group = [start]
        free.remove(start)
        while len(group) < size:
            group.append(nearest := max(free, key=lambda b: related[b, group].sum()))
            free.remove(nearest)
        out.append(group)
    return out


def expected_share(both: np.ndarray, group: list[int], most: int) -> list[float]:
    """Expected share of fingerprint pairs that differ in at most 0, 1, .. ``most`` bits of a group.

    Each bit's difference depends on that of the bit before it, as their joint counts say.
    """
    n = max(both[-1, -1], 1)
    one = both[-1, :BITS] / n
    same = one**2 + (1 - one) ** 2
    state = np.zeros((most + 1, 2))  # differing bits so far, and whether the last bit differs
    state[0, 0] = same[group[0]]
    if most:
        state[1, 1] = 1 - same[group[0]]
    for last, bit in zip(group, group[1:]):
        p11 = both[last, bit] / n
        cells = np.array([p11, one[last] - p11, one[bit] - p11, 1 - one[last] - one[bit] + p11])
        agree = (cells**2).sum()
        joint = np.array([[agree, same[last] - agree], [same[bit] - agree, 1 - same[last] - same[bit] + agree]])
        step = np.clip(joint, 0, None) / np.maximum(joint.sum(1, keepdims=True), 1e-12)
        after = np.zeros_like(state)
        after[:, 0] = state @ step[:, 0]
        after[1:, 1] = (state @ step[:, 1])[:-1]
        state = after
    return np.cumsum(state.sum(1)).tolist()


def allot(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds per group, from -1 (not searched), that add up to ``total`` at the least cost.

    ``costs[g][t + 1]`` is the cost of threshold t in group g.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for so_far, (spent, chosen) in best.items():
            for t, c in enumerate(cost, -1):
                if so_far + t not in new or spent + c < new[so_far + t][0]:
                    new[so_far + t] = (spent + c, [*chosen, t])
        best = new
    return best[total][1]


def search_plan(both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups to search and their thresholds, for the number of groups that costs least."""
    n, plans = both[-1, -1], []
    for groups in range(1, distance + 2):
        dealt, costs = group_bits(both, groups), []
        for group in dealt:
            pairs = expected_share(both, group, min(distance, 1))
            probes = [1, 1 + len(group)]
            costs.append([0.0, *(n * p + n * n * s / 2 for p, s in zip(probes, pairs))])
        total = distance - groups + 1
        if total <= groups:  # a group is searched within one bit at most
            thresholds = allot(costs, total)
            spent = sum(c[t + 1] for c, t in zip(costs, thresholds))
            plans.append((spent, [(g, t) for g, t in zip(dealt, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``f`` within ``distance`` bits (0 to 2).

    Fingerprints that many others surround are linked through the smallest one at
    a common point, so not every pair is a row, but no connection is lost.
    """
    if not 0 <= distance <= 2:
        raise ValueError("distance must be 0, 1 or 2")
    plan = search_plan(bit_counts(fingerprints), distance)
    f, flips = F.col("f"), [_mask([b]) for b in range(BITS)]
    keys = []
    for at, (bits, threshold) in enumerate(plan):
        own = f.bitwiseAND(F.lit(_mask(bits)))
        around = [own.bitwiseXOR(F.lit(flips[b])) for b in bits] if threshold else []
        keys += [F.struct(F.lit(at).alias("g"), k.alias("v"), F.lit(i == 0).alias("own")) for i, k in enumerate([own, *around])]
    probes = fingerprints.select("f", F.explode(F.array(*keys)).alias("k")).select("f", "k.*")
    crowded = probes.groupBy("g", "v").agg(F.count("*").alias("n")).where(F.col("n") > _CROWD).drop("n")
    quiet = probes.join(crowded, ["g", "v"], "left_anti")
    pairs = (
        quiet.where("own").select("g", "v", F.col("f").alias("a"))
        .join(quiet.select("g", "v", F.col("f").alias("b")), ["g", "v"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    points = F.array(f, *(f.bitwiseXOR(F.lit(flip)) for flip in flips))
    near = probes.join(crowded, ["g", "v"], "left_semi").select("f").distinct()
    if distance == 2:
        met = near.select("f", F.explode(points).alias("point"))
        first = met.groupBy("point").agg(F.min("f").alias("a"), F.collect_set("f").alias("all")).where(F.size("all") > 1)
        met = first.select("a", F.explode("all").alias("b")).where("a != b")
    else:
        around = near.select("f", F.explode(points if distance else F.array(f)).alias("b"))
        met = around.join(near.select(F.col("f").alias("b")), "b").where("f != b").select(F.col("f").alias("a"), "b")
    return pairs.union(met)


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id that a chain of fingerprints within
    ``distance`` bits reaches. Null and empty texts have fingerprint 0 and link
    like any other. Rows without an id have no component of their own: they come
    back with the smallest id of their group, or null. Repeated rows stay.
    """
    small_batches(docs.sparkSession)
    marked = stored(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), words).alias("f")))
    distinct = stored(marked.groupBy("f").agg(F.min("id").alias("first")))
    links = linked_fingerprints(distinct.select("f"), distance)
    joined = connected_components(links)
    groups = distinct.join(joined, distinct.f == joined.node, "left").select(
        "f", "first", F.coalesce("component", "f").alias("root")
    )
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "root").select("f", "component_id")
    return marked.join(groups, "f").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )
