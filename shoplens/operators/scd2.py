"""Slowly changing dimension, type 2: versions with validity intervals.

Two ways to build the same history:

* ``scd2_step`` applies one run (one extract, or one complete source state)
  to a stored history. This is what a scheduled job does every run.
* ``scd2_replay`` builds the history of many runs at once from all change
  extracts. A version starts where a key's listed row differs from the row
  listed before it, so one window pass over each key's rows in time order
  gives every version without looping over runs. It is the backfill path and
  equals applying ``scd2_step`` run by run.

Every version carries the raw values it opened with, ``valid_from`` and
``updated_at`` set to the opening run's clock, ``valid_to`` set to the
closing run's clock (NULL while open) and a unique ``scd_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def scd_id(key: Column, valid_from: Column) -> Column:
    """Version identity: hash of the key and the opening instant."""
    return F.sha2(F.concat_ws("|", key.cast("string"), F.unix_micros(valid_from).cast("string")), 256)


def _differs(cols: list[str], left, right) -> Column:
    """Any tracked column differs, NULL equal to NULL, values compared raw."""
    return reduce(lambda a, b: a | b, [~left(c).eqNullSafe(right(c)) for c in cols])


def scd2_replay(
    extracts: DataFrame,
    key: str,
    tracked: list[str],
    columns: list[str],
    clock: str = "extracted_at",
    deleted: str = "is_deleted",
) -> DataFrame:
    """History after applying every extract in clock order.

    ``extracts`` lists, per run, the keys that are new, changed or removed
    (``deleted`` true); keys not listed are unchanged. ``columns`` are the
    raw columns the history keeps, key first.
    """
    w = Window.partitionBy(key).orderBy(clock)
    prev_deleted = F.lag(deleted).over(w)
    changed = _differs(tracked, F.col, lambda c: F.lag(c).over(w))
    opens = ~F.col(deleted) & (prev_deleted.isNull() | prev_deleted | changed)
    marked = extracts.select(key, clock, deleted, *[c for c in columns if c != key], opens.alias("__opens"))
    # Rows that open or close a version; the next such row ends the version.
    events = marked.where(F.col("__opens") | F.col(deleted))
    ends = F.lead(clock).over(Window.partitionBy(key).orderBy(clock))
    versions = events.withColumn("__valid_to", ends).where("__opens")
    return versions.select(
        *[F.col(c) for c in columns],
        scd_id(F.col(key), F.col(clock)).alias("scd_id"),
        F.col(clock).alias("updated_at"),
        F.col(clock).alias("valid_from"),
        F.col("__valid_to").alias("valid_to"),
    )


def scd2_step(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    tracked: list[str],
    columns: list[str],
    run_at: Column,
    deleted: str | None = "is_deleted",
    complete: bool = False,
) -> DataFrame:
    """History after one run at ``run_at``.

    ``source`` holds at most one row per key. With ``complete`` it is the
    whole source state and a key missing from it is closed; otherwise it is a
    change extract where only listed keys change and rows flagged ``deleted``
    close their key. Unchanged keys leave the history untouched, so an
    unchanged rerun is a no-op.
    """
    src = source
    if deleted is not None and deleted in src.columns:
        removed = src.where(F.col(deleted)).select(key)
        src = src.where(~F.col(deleted))
    else:
        removed = src.limit(0).select(key)
    src = src.select(*columns)
    if history is None:
        return _open(src, key, columns, run_at)

    is_open = F.col("valid_to").isNull()
    closed_before = history.where(~is_open)
    open_now = history.where(is_open)

    o = open_now.alias("o")
    s = src.alias("s")
    joined = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    has_o = F.col(f"o.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    changed = has_o & has_s & _differs(tracked, lambda c: F.col(f"o.{c}"), lambda c: F.col(f"s.{c}"))

    gone = (has_o & ~has_s) if complete else F.lit(False)

    # Open versions: closed when changed (or gone), kept otherwise.
    close_now = changed | gone
    old_versions = joined.where(has_o).select(
        *[F.col(f"o.{c}").alias(c) for c in columns],
        F.col("o.scd_id").alias("scd_id"),
        F.col("o.updated_at").alias("updated_at"),
        F.col("o.valid_from").alias("valid_from"),
        F.when(close_now, run_at).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    new_rows = joined.where(has_s & (~has_o | changed)).select(*[F.col(f"s.{c}").alias(c) for c in columns])
    result = closed_before.unionByName(old_versions).unionByName(_open(new_rows, key, columns, run_at))

    if not complete:
        # Keys listed as removed close their open version.
        r = removed.distinct().withColumn("__removed", F.lit(True))
        result = result.join(r, key, "left").select(
            *[F.col(c) for c in columns],
            "scd_id",
            "updated_at",
            "valid_from",
            F.when(F.col("__removed") & F.col("valid_to").isNull(), run_at)
            .otherwise(F.col("valid_to"))
            .alias("valid_to"),
        )
    return result


def _open(rows: DataFrame, key: str, columns: list[str], run_at: Column) -> DataFrame:
    return rows.select(
        *[F.col(c) for c in columns],
        scd_id(F.col(key), run_at).alias("scd_id"),
        run_at.alias("updated_at"),
        run_at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def latest_listed(extracts: DataFrame, key: str, clock: str = "extracted_at") -> DataFrame:
    """Each key's newest listed row: the source state after the last extract."""
    w = Window.partitionBy(key).orderBy(F.col(clock).desc())
    return extracts.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
