"""Keep one row per key by an explicit ordering.

Implemented as ``groupBy(key).agg(min(struct(rank, row)))`` rather than a
``row_number`` window: an aggregate combines rows map-side before the
shuffle, so a key that repeats millions of times is reduced to one row per
partition before it moves, and the same expression runs unchanged as a
stateful streaming aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort key: column name, direction and where NULLs go."""

    name: str
    descending: bool = False
    nulls_first: bool = False


def asc(name: str, nulls_first: bool = False) -> Order:
    return Order(name, False, nulls_first)


def desc(name: str, nulls_first: bool = False) -> Order:
    return Order(name, True, nulls_first)


def _rank_value(col: Column, dtype: T.DataType, descending: bool) -> Column:
    if not descending:
        return col
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.NumericType):
        return -col
    if isinstance(dtype, T.BooleanType):
        return ~col
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def ranking_struct(df: DataFrame, order: list[Order]) -> Column:
    """A struct whose natural ascending order is the requested order."""
    parts = []
    for i, o in enumerate(order):
        c = F.col(o.name)
        # false sorts before true: nulls last unless asked otherwise
        flag = c.isNotNull() if o.nulls_first else c.isNull()
        parts.append(flag.alias(f"n{i}"))
        parts.append(_rank_value(c, df.schema[o.name].dataType, o.descending).alias(f"v{i}"))
    return F.struct(*parts)


def keep_first(df: DataFrame, keys: list[str], order: list[Order]) -> DataFrame:
    """The first row of every key under ``order``; columns keep their order."""
    # The key is constant within a group, so it never decides the order.
    order = [o for o in order if o.name not in keys]
    # Ascending sort keys hold their column as it is, so it isn't shuffled a second time.
    place = {o.name: f"__best.r.v{i}" for i, o in enumerate(order) if not o.descending}
    rest = [c for c in df.columns if c not in keys and c not in place]
    place |= {c: f"__best.p.{c}" for c in rest} | {k: k for k in keys}
    parts = [ranking_struct(df, order).alias("r")] if order else []
    parts += [F.struct(*rest).alias("p")] if rest else []
    if not parts:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    return picked.select(*[F.col(place[c]).alias(c) for c in df.columns])


def with_kept(df: DataFrame, keys: list[str], order: list[Order], name: str = "is_kept") -> DataFrame:
    """All rows, with a flag on the one that ``keep_first`` keeps of each key; of equal rows one is flagged."""
    order = [o for o in order if o.name not in keys]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(ranking_struct(df, order)))
    return df.withColumn(name, place == 1)


def output_order(columns: list[str], first: list[Order] | None = None) -> list[Order]:
    """``first``, then every column ascending with NULLs last, as a full tie-break."""
    lead = list(first or [])
    taken = {o.name for o in lead}
    return lead + [asc(c) for c in columns if c not in taken]
