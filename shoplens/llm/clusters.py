"""k-means over whole numbers, with distances to fixed pivots to rule out centroids.

Every vector's distances to a few pivots are computed once and stored with it. By
the triangle inequality the difference between a vector's and a centroid's distance
to a pivot can't exceed the distance between the two, so each round only centroids
whose bound leaves them a chance get an exact distance. Arithmetic on whole numbers
makes every result independent of how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import written

_LARGEST = 1 << 27  # keeps squared distances of up to 128 components within 64 bits
_SLICE = 1 << 14


def whole_vectors(rows: DataFrame, vector: str, components: int, scale: int) -> DataFrame:
    """Rows whose vector has so many finite components, with ``vector`` as floor(scale * component).

    Vectors that are null, of another length or hold a null, NaN or infinite component are left out.
    Components beyond 2^27 after scaling are held at that limit, as distances wouldn't fit 64 bits.
    """
    def is_number(x: Column) -> Column:
        x = x.cast("double")
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.greatest(F.least(x.cast("double") * scale, F.lit(float(_LARGEST))), F.lit(-float(_LARGEST)))
        return F.floor(scaled).cast("int")

    fits = (F.size(vector) == components) & F.forall(vector, is_number)
    return rows.where(fits).withColumn(vector, F.transform(vector, whole))


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the vectors, each the farthest from those chosen before it."""
    chosen = [0]
    nearest = ((vectors - vectors[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(vectors)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return vectors[chosen]


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(1) for p in pivots], 1).astype(float))


def nearest_centroids(vectors: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the smallest number among equals.

    ``known`` holds the vectors' distances to the pivots. The bounds are rounded down a
    little, so that floating point never rules out a centroid that is as near as the best.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for own, theirs in zip(known.T, to_pivots(centroids, pivots).T):
        np.maximum(bound, np.abs(own[:, None] - theirs), out=bound)
    bound = np.maximum(bound * (1 - 1e-9) - 1e-6, 0) ** 2
    number = bound.argmin(1)
    best = ((vectors - centroids[number]) ** 2).sum(1)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, c] <= best) & (number != c))
        apart = ((vectors[rows] - centroid) ** 2).sum(1)
        wins = (apart < best[rows]) | ((apart == best[rows]) & (c < number[rows]))
        best[rows[wins]], number[rows[wins]] = apart[wins], c
    return number, best


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width).astype(kind)


def _slices(batches: Iterator[pa.RecordBatch], width: int, pivots: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE):
            part = batch.slice(start, _SLICE)
            yield part, _matrix(part.column("_vector"), width, np.int64), _matrix(part.column("_known"), pivots, float)


def _totals(rows: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid that is nearest to some vector: vectors, their summed distance and summed components."""
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, apart, sums = (np.zeros((len(centroids), n), np.int64) for n in (1, 1, width))
        for _, vectors, known in _slices(batches, width, len(pivots)):
            number, distance = nearest_centroids(vectors, known, centroids, pivots)
            np.add.at(count[:, 0], number, 1)
            np.add.at(apart[:, 0], number, distance)
            for c in np.unique(number):
                sums[c] += vectors[number == c].sum(0)
        used = np.flatnonzero(count[:, 0])
        columns = [pa.array(used), *(pa.array(c[used]) for c in np.hstack([count, apart, sums]).T)]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["cluster", "n", "apart", *(f"s{i}" for i in range(width))]
    parts = rows.select("_vector", "_known").mapInArrow(add, ", ".join(f"{n} long" for n in names))
    exact = [F.sum(F.col(n).cast("decimal(20,0)")).alias(n) for n in names[1:]]
    # One row per centroid comes back.
    return {r[0]: (int(r[1]), int(r[2]), [int(x) for x in r[3:]]) for r in parts.groupBy("cluster").agg(*exact).collect()}


def cluster(
    rows: DataFrame,
    start_order: Column,
    vector: str = "vector",
    clusters: int = 8,
    rounds: int = 10,
    pivots: int = 8,
    pivot_sample: int = 512,
) -> DataFrame:
    """Assign every row's vector of whole numbers to one of ``clusters`` centroids.

    The first centroids are the vectors that come first by ``start_order`` (equal ones by their
    components, nulls last). Each round moves every centroid to the floor of its vectors' mean; one without vectors
    stays. Pivots are chosen among the first ``pivot_sample`` vectors; they affect speed only.

    Returns all columns of ``rows`` and a struct ``cluster``: ``number``, ``distance`` (squared),
    ``inertia`` (of its cluster), ``total_inertia`` and ``centroid`` (array). With fewer rows than clusters there
    are fewer centroids; without rows the result is empty. Repeated rows count as often as they occur.
    """
    first = rows.select(F.col(vector).alias("_vector")).orderBy(start_order.asc_nulls_last(), F.col(vector)).limit(pivot_sample)
    sample = np.array([r[0] for r in first.collect()], np.int64)
    if not len(sample):
        sample = np.zeros((1, 1), np.int64)
    centroids, fixed = sample[:clusters], spread_out(sample, pivots)
    width = sample.shape[1]
    everything = F.struct(*[F.col(c) for c in rows.columns]).alias("_row")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                known = to_pivots(_matrix(part.column("_vector"), width, np.int64), fixed)
                lists = pa.ListArray.from_arrays(np.arange(len(known) + 1, dtype=np.int32) * len(fixed), known.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "_known"])

    source = rows.select(everything, F.col(vector).alias("_vector"))
    kept = source.schema["_row"].dataType.simpleString()
    table = written(source.mapInArrow(measure, f"_row {kept}, _vector array<int>, _known array<double>"))
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, _, sums) in _totals(table, centroids, fixed).items():
            moved[c] = [s // n for s in sums]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    inertia = {c: apart for c, (_, apart, _) in _totals(table, centroids, fixed).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors, known in _slices(batches, width, len(fixed)):
            number, distance = nearest_centroids(vectors, known, centroids, fixed)
            yield pa.RecordBatch.from_arrays(
                [part.column("_row"), pa.array(number, pa.int32()), pa.array(distance)], names=["_row", "number", "distance"]
            )

    summary = rows.sparkSession.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), x.tolist()) for c, x in enumerate(centroids)],
        "number int, inertia long, total_inertia long, centroid array<long>",
    )
    assigned = table.mapInArrow(assign, f"_row {kept}, number int, distance long")
    # One row per centroid, so the broadcast never grows.
    joined = assigned.join(F.broadcast(summary), "number")
    found = F.struct("number", "distance", "inertia", "total_inertia", "centroid").alias("cluster")
    return joined.select("_row", found).select("_row.*", "cluster")


def start_hash(seed: int, key: Column) -> Column:
    """A fixed random order of rows by their key."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
