"""All pairs of vectors above a cosine, compared tile by tile.

Vectors that lie near each other are packed into one tile, a few thousand to a row.
On unit vectors a cosine is a squared distance, so two tiles whose bounding boxes are
farther apart than that can hold no link and are not compared. The others meet as pairs
of rows, read again from where the tiles are stored: nothing is copied for it, and what
is written grows with the vectors, not with the pairs. Equal vectors are one from the
start. Links leave a task as counts and as a spanning forest, never as all pairs of a
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import stored

_TILE = 1024  # rows multiplied at once
_TILE_BYTES = 2**21
_SAMPLE = 10_000


class Cells:
    """Numbers points so that near ones have near numbers: halves them again and again at the median of the widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.cuts: list[tuple[int, float]] = []
        boxes = [points]
        for _ in range(depth):
            halves = []
            for inside in boxes:
                axis = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) else 0
                cut = float(np.median(inside[:, axis])) if len(inside) else 0.0
                self.cuts.append((axis, cut))
                left = inside[:, axis] < cut
                halves += [inside[left], inside[~left]]
            boxes = halves

    def of(self, points: np.ndarray) -> np.ndarray:
        at, first = np.zeros(len(points), int), 0
        if not self.depth:
            return at
        axes, cuts = (np.array([c[i] for c in self.cuts]) for i in (0, 1))
        for level in range(self.depth):
            node = first + at
            at = 2 * at + (points[np.arange(len(points)), axes[node].astype(int)] >= cuts[node])
            first += 1 << level
        return at


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two tiles of unit vectors that reach the cosine; single precision only rules out."""
    near = a.astype(np.float32) @ b.astype(np.float32).T >= np.float32(cosine - 1e-4)
    if not near.any():
        return np.array([], int), np.array([], int)
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    i, j = np.nonzero(a[rows] @ b[columns].T >= cosine)
    return rows[i], columns[j]


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of linked rows under their smallest row; every row's label is its group's root before and after."""
    while len(i):
        a, b = label[i], label[j]
        if (a == b).all():
            return
        low = np.minimum(a, b)
        for roots in (a, b):
            np.minimum.at(label, roots, low)
        while (label[label] != label).any():
            label[:] = label[label]


def similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = 4096,
) -> DataFrame:
    """``n_links`` (vectors linked directly) and ``component_id`` (smallest id reachable) of every vector.

    Only vectors of the same length are compared. Those that are null, zero, or hold
    nulls or non-finite numbers link with nothing. Rows that repeat an id are vectors
    of their own for the counts. Ids are whole numbers; rows without one come back
    without a component. ``cell_rows`` limits the vectors of a tile.
    """
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            out = []
            for row in rows:
                values = row.as_py()
                v = np.array(values if values and None not in values else [0.0], float)
                good = np.isfinite(v).all() and v.any()
                out.append((v / np.abs(v).max()).tobytes() if good else None)
            yield pa.array(out, pa.binary())

    packed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = stored(source.select("id", F.arrow_udf(packed, "binary")("v").alias("v")))
    distinct = stored(rows.where("v is not null and id is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    wide = (F.octet_length("v") / 8).cast("int")
    lengths = sorted(distinct.groupBy(wide.alias("wide")).count().where("count > 1").collect()) or [(1, 0)]
    parts = [_links(distinct.where(wide == n), n, total, cosine, cell_rows).withColumn("wide", F.lit(n)) for n, total in lengths]
    judged = distinct.withColumn("wide", wide).join(reduce(DataFrame.union, parts), ["id", "wide"], "left").select(
        "v", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(judged, "v", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _links(distinct: DataFrame, wide: int, total: int, cosine: float, cell_rows: int) -> DataFrame:
    """``id``, ``links`` and ``component`` of those of ``total`` distinct vectors with ``wide`` components that link with others."""
    most = max(1, min(cell_rows, _TILE_BYTES // (8 * max(wide, 1))))
    tiles = -(-total // most) or 1

    def units(data: list[bytes]) -> np.ndarray:
        v = np.frombuffer(b"".join(data), float).reshape(len(data), -1)
        return v / np.sqrt((v**2).sum(1, keepdims=True))

    # The sample only tells which vectors share a tile.
    sample = [bytes(r.v) for r in distinct.orderBy(F.xxhash64("v")).select("v").limit(_SAMPLE).collect()] if tiles > 1 else []
    cells = Cells(units(sample), min(tiles.bit_length(), 10)) if sample else Cells(np.zeros((0, 1)), 0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = cells.of(units(batch.column("v").to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), *batch.columns], names=["cell", "v", "id", "n"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tile(rows: pa.Table) -> pa.RecordBatch:
            v = units(rows.column("v").to_pylist())
            own = [rows.column(c).to_numpy().astype(np.int64).tobytes() for c in ("id", "n")]
            return pa.RecordBatch.from_pylist([{"v": v.tobytes(), "id": own[0], "n": own[1], "low": v.min(0).tolist(), "high": v.max(0).tolist()}])

        waiting, rows = [], 0
        for batch in batches:
            waiting, rows = [*waiting, batch], rows + batch.num_rows
            if rows >= most:
                table = pa.Table.from_batches(waiting)
                full = rows - rows % most
                yield from (tile(table.slice(at, most)) for at in range(0, full, most))
                waiting, rows = table.slice(full).to_batches(), rows - full
        if rows:
            yield tile(pa.Table.from_batches(waiting))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                yield _links_of_tiles({c: batch.column(c)[pair].as_buffer() for c in ("v", "id", "n", "v2", "id2", "n2")}, batch.column("same")[pair].as_py(), wide, cosine)

    parts = min(tiles, max(16, tiles // 8))
    placed = distinct.select("v", "id", "n").mapInArrow(place, "cell long, v binary, id long, n long")
    sorted_rows = placed.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id")
    packed = sorted_rows.mapInArrow(pack, "v binary, id binary, n binary, low array<double>, high array<double>")
    one = stored(packed.withColumn("tile", F.monotonically_increasing_id())).coalesce(parts)  # every two partitions make a task
    two = one.select(*[F.col(c).alias(f"{c}2") for c in one.columns])

    def above(low: str, high: str) -> Column:
        return F.zip_with(low, high, lambda x, y: x - y)

    gaps = F.zip_with(above("low", "high2"), above("low2", "high"), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    reach = 2 - 2 * cosine + 1e-9
    pairs = one.join(two.hint("shuffle_replicate_nl"), (F.col("tile") <= F.col("tile2")) & (apart <= reach))
    pairs = pairs.select("v", "id", "n", "v2", "id2", "n2", (F.col("tile") == F.col("tile2")).alias("same"))
    found = stored(pairs.mapInArrow(join, "id long, links long, root long"))
    groups = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(groups, "id", "left").select("id", "links", "component")


def _links_of_tiles(pair: dict[str, pa.Buffer], same: bool, wide: int, cosine: float) -> pa.RecordBatch:
    """Links between two tiles, or within one: how many each vector has there, and the smallest id of its group."""
    ends = ("",) if same else ("", "2")
    turned = np.concatenate([np.frombuffer(pair[f"v{e}"], float).reshape(-1, wide) for e in ends])
    ids, n = (np.concatenate([np.frombuffer(pair[c + e], np.int64) for e in ends]) for c in ("id", "n"))
    middle = 0 if same else len(pair["id"]) // 8
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, middle or len(ids), _TILE):
        end = min(i + _TILE, middle or len(ids))
        for j in range(middle or i, len(ids), _TILE):
            a, b = _linked(turned[i:end], turned[j : j + _TILE], cosine)
            a, b = a + i, b + j
            if i == j:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, n[b])
            np.add.at(links, b, n[a])
            _merge(label, a, b)
    touched = np.flatnonzero(links)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    return pa.RecordBatch.from_arrays([pa.array(ids[touched]), pa.array(links[touched]), pa.array(least[label[touched]])], names=["id", "links", "root"])
