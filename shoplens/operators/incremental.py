"""Incremental building blocks: high-water mark, lookback, upsert, schema sync."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.dedupe import desc, keep_first


def high_water_mark(target: DataFrame | None, column: str):
    """Largest value of ``column`` in ``target`` as a literal column, or None.

    One tiny aggregate runs on the cluster and only the scalar comes back, so
    the bound reaches the Parquet scan of the batch as a pushed filter.
    """
    if target is None:
        return None
    dtype = target.schema[column].dataType
    if isinstance(dtype, T.TimestampType):
        micros = target.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
        return None if micros is None else F.timestamp_micros(F.lit(micros))
    value = target.agg(F.max(column)).first()[0]
    return None if value is None else F.lit(value)


def newer_than(
    batch: DataFrame, target: DataFrame | None, batch_col: str, target_col: str, lookback_days: int = 0
) -> DataFrame:
    """Rows of ``batch`` strictly later than the target's maximum, less ``lookback_days`` for late rows.

    A missing or empty target loads everything.
    """
    mark = high_water_mark(target, target_col)
    if mark is None:
        return batch
    return batch.where(F.col(batch_col) > (mark - F.make_dt_interval(F.lit(lookback_days)) if lookback_days else mark))


def lookback_start(target: DataFrame | None, month_col: str, months: int = 3) -> date | None:
    """First month to recompute: ``months`` before the newest stored month."""
    if target is None:
        return None
    return target.agg(F.add_months(F.max(month_col), -months)).first()[0]


def sync_columns(target: DataFrame, like: DataFrame) -> DataFrame:
    """Reshape ``target`` to the schema of ``like``.

    New columns appear as NULL, dropped columns disappear and changed types
    are cast, so a stored table follows its model's current schema.
    """
    present = set(target.columns)
    return target.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in like.schema.fields
        ]
    )


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``: replace matches, insert the rest.

    Nothing is deleted. Keys match NULL-safely, so a NULL key is replaced
    rather than duplicated. The result is the next state of the table; the
    caller stores it as a new version.
    """
    if target is None:
        return batch
    current = sync_columns(target, batch)
    incoming = batch.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).distinct()
    cond = [current[k].eqNullSafe(incoming[f"__key{i}"]) for i, k in enumerate(keys)]
    kept = current.join(incoming, on=cond, how="left_anti")
    return kept.unionByName(batch)


def upsert_unless_older(target: DataFrame, batch: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``, except where the stored row has a later ``by``.

    With equal values the batch wins. Both sides have at most one row per key, and nothing is deleted.
    """
    stored = sync_columns(target, batch).withColumn("__new", F.lit(False))
    rows = stored.unionByName(batch.withColumn("__new", F.lit(True)))
    return keep_first(rows, keys, [desc(by), desc("__new")]).drop("__new")
