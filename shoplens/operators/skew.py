"""Joining a large fact to a dimension when a few keys hold much of the fact.

A shuffle join sends every row of one key to one task, so a key holding a
third of the fact (a guest checkout account, a best-selling product) would
leave one task with a third of the work. Hot keys are salted instead:

* hot keys are those holding at least ``hot_share`` of the fact's rows; there
  can be at most ``1 / hot_share`` of them, so the list has a size bound and
  is broadcast;
* a hot key gets a number of salts proportional to its share (at most
  ``max_salts``); each of its fact rows takes the salt given by a hash of the
  row's own id, so a retried task assigns the same salts;
* the dimension row of a hot key is repeated once per salt (at most about
  ``max_salts`` extra rows in all), every other row keeps salt 0;
* one shuffle join on (key, salt) then spreads a hot key over its salts while
  the fact is read once.

The dimension must have at most one row per key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def deal_out(df: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly over tasks by their place in the input, so that equal keys spread as well.

    A file that can't be split is read by one task; what follows then no longer runs in that task alone.
    """
    return df.repartition(F.monotonically_increasing_id())


def hot_keys(fact: DataFrame, key: str, hot_share: float = 0.001, max_salts: int = 1024) -> DataFrame:
    """Keys holding at least ``hot_share`` of the rows, with their salt counts (bounded list)."""
    return hot_keys_of(fact, [key], hot_share, max_salts)[key]


def hot_keys_of(
    fact: DataFrame, keys: list[str], hot_share: float = 0.001, max_salts: int = 1024
) -> dict[str, DataFrame]:
    """Hot keys of several columns, counted now in one pass; one small local frame per column.

    Which keys are hot only decides how rows are spread, never which rows
    join, so the counts may come from any form of the fact, for example the
    raw rows before deduplication. At most ``1 / hot_share`` keys of a column
    can be hot, which bounds what is collected. Joins that use the frames
    don't read the fact again, and an empty frame drops out of their plans.
    """
    counts = fact.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.grouping(k).alias(f"__g_{k}") for k in keys]
    )
    # Every row is counted once per column.
    total = counts.agg((F.sum("__rows") / len(keys)).alias("__total"))
    share = F.col("__rows") / F.col("__total")
    found = (
        counts.crossJoin(F.broadcast(total))  # a one-row total
        .where(share >= F.lit(hot_share))
        .withColumn("__salts", F.least(F.lit(max_salts), F.ceil(share * F.lit(max_salts))).cast("int"))
        .collect()
    )
    out = {}
    for k in keys:
        mine = [r for r in found if r[f"__g_{k}"] == 0 and r[k] is not None]
        schema = T.StructType([T.StructField(k, fact.schema[k].dataType), T.StructField("__salts", T.IntegerType())])
        rows = pa.table({c: [r[c] for r in mine] for c in schema.names})  # Spark keeps Arrow rows inside the plan
        out[k] = fact.sparkSession.createDataFrame(rows, schema)
    return out


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    row_id: str,
    hot: DataFrame | None = None,
    hot_share: float = 0.001,
    max_salts: int = 1024,
) -> DataFrame:
    """Inner join of ``fact`` with a dimension unique on ``key``, spreading hot keys over salts.

    ``row_id`` identifies fact rows (it decides each row's salt). ``hot`` may
    be given when the hot keys were counted on an earlier form of the fact.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(fact, key, hot_share, max_salts))
    salted_fact = (
        fact.join(hot, key, "left")
        .withColumn(
            "__salt",
            F.when(F.col("__salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(row_id), F.col("__salts"))),
        )
        .drop("__salts")
    )
    salted_dim = (
        dim.join(hot, key, "left")
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__salts"), F.lit(1)) - 1)))
        .drop("__salts")
    )
    return salted_fact.join(salted_dim, [key, "__salt"], "inner").drop("__salt")
