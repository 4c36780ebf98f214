"""Compare each period with the same slice one calendar period earlier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_prior_period(
    agg: DataFrame, period: str, dims: list[str], value: str, months: int = 1, alias: str = "prior"
) -> DataFrame:
    """Add ``alias`` = ``value`` of the same ``dims`` (NULL matching NULL) ``months`` earlier.

    A left self-join on the shifted period, so a slice whose previous period
    has no row gets NULL rather than an older period's value.
    """
    prior = agg.select(
        F.add_months(F.col(period), months).alias("__period"),
        *[F.col(d).alias(f"__d_{d}") for d in dims],
        F.col(value).alias(alias),
    )
    conds = [F.col(period) == F.col("__period")] + [F.col(d).eqNullSafe(F.col(f"__d_{d}")) for d in dims]
    cond = reduce(lambda a, b: a & b, conds)
    return agg.join(prior, cond, "left").drop("__period", *[f"__d_{d}" for d in dims])
