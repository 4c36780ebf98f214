"""Generic column checks. Each returns the violations as a DataFrame; none means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once: value, occurrences."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def outside_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct values outside ``values`` (exact match, NULL passes) with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with their child row counts.

    Child rows are counted per key first (combined map-side), so the anti-join
    sees one row per key however many rows a popular key has.
    """
    parents = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull())
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("failing_rows"))
    )
    return counted.join(parents, F.col("value") == F.col("__parent"), "left_anti")


def out_of_range(column: str, low=None, high=None):
    """Predicate for values outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond
