"""Remove passages that already stand earlier in the corpus, wherever they begin.

Every run of ``window`` bytes is a suffix cut at that depth, and those that are
equal are the repeated passages. They are found by a radix sort with the most
significant digit first, in which a suffix drops out as soon as its digits are
unlike all others'. The first digit is a short gram chosen from the window's own
bytes, the one with the smallest hash, so neighbouring windows mostly share it
and travel as one row for dozens of suffixes:

1. rows are sorted by that gram; grams that occur once end here;
2. then by a 128-bit digest of the bytes that the row's windows cover; equal rows
   after the first are repeats as a whole;
3. only where different surroundings meet at a gram are their bytes brought together
   and compared window by window. A gram with very many surroundings is spread by the
   windows themselves, so that no task holds more than a few of them.

Copies within a batch are settled before the shuffle, so that a text with very
many copies sends a few rows per batch and not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches, written

_FIRST = -(2**63)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_CHUNK = 1 << 19  # bytes handled at once; places in a chunk fit into 24 bits
_PLACE = np.uint64((1 << 24) - 1)
_CHECK_BITS = 16


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from every place, from running sums modulo 2^64."""
    n = len(data)
    down = np.cumprod(np.full(n, _UNBASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * down)])
    up = np.cumprod(np.full(n, _BASE))
    return _mixed((sums[size:] - sums[:-size]) * up[: n - size + 1])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from every place."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def _runs(texts: list[bytes], window: int, gram: int) -> tuple[np.ndarray, ...]:
    """For runs of windows with one gram: gram hash, digest of the bytes covered in two halves, text, first window, windows."""
    joined = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    begins = ends - [len(t) for t in texts]
    if len(joined) < window:
        return (np.array([], np.int64),) * 6
    hashes = _gram_hashes(np.frombuffer(joined, np.uint8), gram)
    places = np.arange(len(hashes), dtype=np.uint64)
    lowest = _lowest((hashes & ~_PLACE) | places, window - gram + 1)
    last = np.maximum(ends - window + 1, begins)  # no window of a text starts from here on
    inside = np.zeros(len(lowest) + 1, np.int8)
    some = last > begins
    np.add.at(inside, begins[some], 1)
    np.add.at(inside, last[some], -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(starts):
        return (np.array([], np.int64),) * 6
    chosen = (lowest[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, count = starts[new], np.diff(np.append(new, len(starts)))
    view = memoryview(joined)
    covered = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(first.tolist(), (first + count + window - 1).tolist())]
    high, low = np.frombuffer(b"".join(covered), np.int64).reshape(-1, 2).T
    text = np.searchsorted(ends, first, "right")
    return hashes[chosen[new]].view(np.int64), high, low, text, first - begins[text], count


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts of at most about ``_CHUNK`` bytes at a time; longer texts come alone."""
    ids, texts = batch.column(0).to_numpy(), batch.column(1)
    start, size, held = 0, 0, []
    for at in range(len(ids)):
        text = (texts[at].as_py() or "").encode("utf-8", "surrogatepass")
        if held and size + len(text) > _CHUNK:
            yield ids[start:at], held
            start, size, held = at, 0, []
        held.append(text)
        size += len(text)
    if held:
        yield ids[start:], held


def _check(text: bytes) -> int:
    """Tells texts apart that come under one id."""
    return xxhash.xxh3_64_intdigest(text) & ((1 << _CHECK_BITS) - 1)


def _pieces(text: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """Overlapping parts of a very long text that hold each of its windows once."""
    for start in range(0, max(len(text) - window + 1, 1), _CHUNK):
        yield start, text[start : start + _CHUNK + window - 1]


_ROW = "g long, e long, f long, id long, at long, n int"


def _rows(g: np.ndarray, e: np.ndarray, f: np.ndarray, ids: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Settle repeats within the batch: those get a negative count and a key of their own."""
    order = np.lexsort((at, ids, f, e, g))
    g, e, f, ids, at, n = (x[order] for x in (g, e, f, ids, at, n))
    new = np.append(True, (g[1:] != g[:-1]) | (e[1:] != e[:-1]) | (f[1:] != f[:-1]))[: len(g)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(g)), 0))
    repeat = (ids != ids[lead]) | (at != at[lead])
    own = _mixed((ids * 31 + at).view(np.uint64)).view(np.int64)
    columns = (np.where(repeat, own, g), e, f, ids, at, np.where(repeat, -n, n).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["g", "e", "f", "id", "at", "n"])


def _found(ids: np.ndarray, at: np.ndarray, n: np.ndarray, g: np.ndarray | None = None) -> pa.RecordBatch:
    grams = pa.nulls(len(ids), pa.int64()) if g is None else pa.array(g, pa.int64())
    columns = [pa.array(ids, pa.int64()), pa.array(at, pa.int64()), pa.array(n, pa.int32()), grams]
    return pa.RecordBatch.from_arrays(columns, names=["id", "at", "n", "g"])


def _settle(rows: DataFrame) -> DataFrame:
    """Sort rows by their digits; return the repeats and, with their gram ``g``, those left to compare in detail."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = waiting = None  # digits and first row of the group that the last batch ended in
        for batch in batches:
            g, e, f, ids, at, n = (c.to_numpy() for c in batch.columns)
            known = n < 0
            yield _found(ids[known], at[known], -n[known])
            g, e, f, ids, at, n = (x[~known] for x in (g, e, f, ids, at, n))
            if not len(g):
                continue
            new_g = np.append(last is None or g[0] != last[0], g[1:] != g[:-1])
            new = new_g | np.append(last is None or (e[0], f[0]) != last[1:], (e[1:] != e[:-1]) | (f[1:] != f[:-1]))
            lead = np.maximum.accumulate(np.where(new, np.arange(len(g)), -1))
            lead_id, lead_at = ids[lead], at[lead]
            if first is not None:
                lead_id, lead_at = np.where(lead < 0, first[0], lead_id), np.where(lead < 0, first[1], lead_at)
            again = ~new & ((ids != lead_id) | (at != lead_at))
            yield _found(ids[again], at[again], n[again])
            heads = np.flatnonzero(new)
            if len(heads):
                opens = new_g[heads]
                if waiting is not None and not opens[0]:
                    yield _found(*([x] for x in waiting))
                left = heads[~opens | np.append(~opens[1:], False)]
                yield _found(ids[left], at[left], n[left], g[left])
                waiting = tuple(x[heads[-1]] for x in (ids, at, n, g)) if opens[-1] else None
            last, first = (g[-1], e[-1], f[-1]), (lead_id[-1], lead_at[-1])

    ordered = rows.repartition("g").sortWithinPartitions("g", "e", "f", "id", "at")
    return ordered.mapInArrow(sweep, "id long, at long, n int, g long")


def _compare(parts: DataFrame, window: int) -> DataFrame:
    """Repeats among the windows of ``part`` under one ``key``, told apart by their bytes."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = {}, None
        for batch in batches:
            found = []
            for key, own, at, part in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "at", "part"))):
                if key != last:
                    seen, last = {}, key
                for start in range(len(part) - window + 1):
                    place = own, at + (start << _CHECK_BITS)
                    if seen.setdefault(part[start : start + window], place) != place:
                        found.append((*place, 1))
            yield _found(*(np.array(c, np.int64) for c in zip(*found))) if found else _found(*[np.array([], np.int64)] * 3)

    ordered = parts.repartition("key").sortWithinPartitions("key", "id", "at")
    return ordered.mapInArrow(sweep, "id long, at long, n int, g long")


def _by_document(found: DataFrame, *fields: str) -> DataFrame:
    return found.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("at", "n", *fields)).alias("runs"))


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    carry: tuple[str, ...] = (),
    crowd: int = 256,
) -> DataFrame:
    """Cut every byte that lies in a run of ``window`` bytes that also starts earlier.

    Earlier is a smaller id, or the same document further ahead; runs may overlap
    and never cross documents. Returns the id, ``n_bytes``, ``spans`` (start and
    end of each maximal run removed) and ``kept`` (binary). With
    ``whole_characters`` a character is removed only if all its bytes are, so that
    ``kept`` stays valid UTF-8. Columns named in ``carry`` come along. Null texts are empty. Rows without an id count as
    the earliest; rows that repeat id and text are one document, returned as often.
    Ids are whole numbers. Grams with over ``crowd`` different surroundings are compared
    in many small groups instead of one; the result is the same.
    """
    small_batches(docs.sparkSession)
    gram = min(32, max(1, window // 3))
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST)).alias("_id"),
        F.col(text_col).alias("_text"),
        F.struct(F.lit(None).cast("int").alias("_none"), *carry).alias("_rest"),
    )

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _batches(batch):
                parts = [(i, start, part) for i, t in enumerate(texts) for start, part in _pieces(t, window)]
                owner, offset = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
                check = np.array([_check(t) for t in texts], np.int64)
                for at in range(0, len(parts), 1 if len(texts) == 1 else len(parts)):
                    own = parts[at:] if len(texts) > 1 else parts[at : at + 1]
                    *keys, text, start, n = _runs([p[2] for p in own], window, gram)
                    if len(text):
                        text = text + at
                        place = (start + offset[text]) << _CHECK_BITS | check[owner[text]]
                        yield _rows(*keys, ids[owner[text]], place, n)

    found = written(_settle(source.select("_id", "_text").mapInArrow(digits, _ROW)))
    texts = source.repartition("_id")
    unlike = found.where("g is not null")
    crowded = unlike.groupBy("g").agg(F.count("*").alias("size")).where(F.col("size") > crowd).select("g", F.lit(True).alias("crowded"))
    open_runs = _by_document(unlike.join(crowded, "g", "left"), "g", "crowded")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, text, runs in zip(*(batch.column(c) for c in ("_id", "_text", "runs"))):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                own, check = own.as_py(), _check(data)
                for run in runs.as_py():
                    if run["at"] & ((1 << _CHECK_BITS) - 1) != check:
                        continue
                    start = run["at"] >> _CHECK_BITS
                    if not run["crowded"]:
                        out.append((run["g"], own, run["at"], data[start : start + run["n"] + window - 1]))
                    else:
                        for at in range(start, start + run["n"]):
                            part = data[at : at + window]
                            key = int.from_bytes(xxhash.xxh3_64_digest(part), "big", signed=True)
                            out.append((key, own, at << _CHECK_BITS | check, part))
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["key", "id", "at", "part"])
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["key", "id", "at", "part"])

    parts = texts.join(open_runs, "_id").mapInArrow(surroundings, "key long, id long, at long, part binary")
    repeats = found.where("g is null").union(_compare(parts, window))
    marked = texts.join(_by_document(repeats), "_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column("_text"), batch.column("runs")):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                spans = repeated_spans(data, runs.as_py() or [], window, whole_characters)
                edges = [0, *(x for s in spans for x in s), len(data)]
                out.append((len(data), spans, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            sizes, spans, kept = zip(*out) if out else ([], [], [])
            pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pair),
                    pa.array(kept, pa.binary()),
                    batch.column("_rest"),
                ],
                names=["_id", "n_bytes", "spans", "kept", "_rest"],
            )

    rest = source.schema["_rest"].dataType.simpleString()
    columns = "_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    done = marked.mapInArrow(cut, f"{columns}, _rest {rest}")
    own = F.when(F.col("_id") != _FIRST, F.col("_id")).cast(docs.schema[id_col].dataType)
    return done.select(own.alias(id_col), "n_bytes", "spans", "kept", *(f"_rest.{c}" for c in carry))


def repeated_spans(data: bytes, runs: list[dict], window: int, whole_characters: bool) -> list[tuple[int, int]]:
    """Maximal runs of bytes under the repeated windows of one text."""
    check, spans = _check(data) if runs else 0, []
    for start, end in sorted(
        (at, at + r["n"] + window - 1)
        for r in runs
        if r["at"] & ((1 << _CHECK_BITS) - 1) == check
        for at in [r["at"] >> _CHECK_BITS]
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    if whole_characters:
        inner = []
        for start, end in spans:
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
            if start < end:
                inner.append((start, end))
        return inner
    return spans
