"""Point-in-time join: attach to each fact the version valid at its timestamp.

Spark has no native interval join. Joining facts to every version of their
key and filtering would multiply a popular key's facts by its versions and
send them all to one task. Instead the work is split by calendar month:

1. The distinct (key, month) pairs the facts need are collected; a popular
   key has at most one row per month here, however many facts it has.
2. For each pair the candidate versions are the one already valid at the
   start of the month (found by carrying the latest version start forward in
   time order per key) and those starting later inside the month.
3. Facts are equi-joined to the candidates on (key, month) and the interval
   ``valid_from <= ts < valid_to`` (open end when NULL) picks at most one.

No fact is paired with more than a handful of candidates. Facts of hot keys
are spread over salts in step 3, and the few candidates of those keys are
repeated once per salt (see ``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month(c: Column) -> Column:
    """Start of the UTC calendar month, as a timestamp."""
    return F.date_trunc("month", c)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_ts: str,
    version_key: str,
    payload: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    prefix: str = "",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left join: every fact row, plus ``payload`` columns of its version (NULL when none).

    Versions of one key must not overlap. Output payload columns are named
    ``prefix + name``; ``valid_from`` of the matched version comes back as
    ``prefix + 'valid_from'``. ``hot`` lists the values of ``fact_key`` that hold
    much of the facts, with their salts (see ``operators.hot_keys_of``).
    """
    ver = versions.select(
        F.col(version_key).alias("__k"),
        F.col(valid_from).alias("__vf"),
        F.col(valid_to).alias("__vt"),
        *[F.col(p).alias(f"__p_{p}") for p in payload],
    )
    need = (
        facts.where(F.col(fact_key).isNotNull() & F.col(fact_ts).isNotNull())
        .select(F.col(fact_key).alias("__k"), month(F.col(fact_ts)).alias("__m"))
        .distinct()
    )

    version_struct = F.struct("__vf", "__vt", *[f"__p_{p}" for p in payload])
    struct_type = ver.select(version_struct.alias("v")).schema["v"].dataType
    # Versions sort before month markers at the same instant, so a version
    # starting exactly at a month start counts as valid at that instant.
    timeline = ver.select(
        "__k", F.col("__vf").alias("__t"), F.lit(0).alias("__kind"), version_struct.alias("__v")
    ).unionByName(
        need.select(
            "__k", F.col("__m").alias("__t"), F.lit(1).alias("__kind"), F.lit(None).cast(struct_type).alias("__v")
        )
    )
    upto = (
        Window.partitionBy("__k")
        .orderBy("__t", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = timeline.withColumn("__c", F.last("__v", ignorenulls=True).over(upto))
    at_start = carried.where(
        (F.col("__kind") == 1)
        & F.col("__c").isNotNull()
        & (F.col("__c.__vt").isNull() | (F.col("__c.__vt") > F.col("__t")))
    ).select("__k", F.col("__t").alias("__m"), F.col("__c").alias("__v"))
    # A version starting exactly at the month start is already the one valid at it.
    inside = (
        ver.withColumn("__m", month(F.col("__vf")))
        .where(F.col("__vf") > F.col("__m"))
        .join(need, ["__k", "__m"], "left_semi")
        .select("__k", "__m", version_struct.alias("__v"))
    )
    candidates = at_start.unionByName(inside).select(
        F.col("__k").alias("__ck"),
        F.col("__m").alias("__cm"),
        F.col("__v.__vf").alias("__vf"),
        F.col("__v.__vt").alias("__vt"),
        *[F.col(f"__v.__p_{p}").alias(f"{prefix}{p}") for p in payload],
    )
    if hot is None:
        facts, candidates = facts.withColumn("__fs", F.lit(0)), candidates.withColumn("__cs", F.lit(0))
    else:
        hot = F.broadcast(hot.select(F.col(hot.columns[0]).alias("__hk"), "__salts"))
        salt = F.coalesce(F.pmod(F.xxhash64(*facts.columns), F.col("__salts")), F.lit(0))
        salts = F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)
        facts = facts.join(hot, F.col(fact_key) == F.col("__hk"), "left").withColumn("__fs", salt).drop("__hk", "__salts")
        candidates = candidates.join(hot, F.col("__ck") == F.col("__hk"), "left").withColumn("__cs", F.explode(salts))
        candidates = candidates.drop("__hk", "__salts")
    ts = F.col(fact_ts)
    cond = (
        (F.col(fact_key) == F.col("__ck"))
        & (month(ts) == F.col("__cm"))
        & (F.col("__fs") == F.col("__cs"))
        & (F.col("__vf") <= ts)
        & (F.col("__vt").isNull() | (ts < F.col("__vt")))
    )
    joined = facts.join(candidates, cond, "left")
    return joined.withColumnRenamed("__vf", f"{prefix}valid_from").drop("__ck", "__cm", "__vt", "__fs", "__cs")
