"""Reusable DataFrame operators: dedupe, incremental merge, SCD2, as-of join, checks."""

from shoplens.operators.asof import as_of_join
from shoplens.operators.combine import union_all
from shoplens.operators.checks import null_rows, orphans, out_of_range, outside_values, repeated_values
from shoplens.operators.dedupe import Order, asc, desc, keep_first, output_order, with_kept
from shoplens.operators.incremental import high_water_mark, lookback_start, newer_than, sync_columns, upsert, upsert_unless_older
from shoplens.operators.offset import with_prior_period
from shoplens.operators.scd2 import scd2_replay, scd2_step
from shoplens.operators.skew import deal_out, hot_keys, hot_keys_of, join_dimension

__all__ = [
    "Order",
    "as_of_join",
    "asc",
    "deal_out",
    "desc",
    "high_water_mark",
    "hot_keys",
    "hot_keys_of",
    "join_dimension",
    "keep_first",
    "lookback_start",
    "newer_than",
    "null_rows",
    "orphans",
    "out_of_range",
    "output_order",
    "outside_values",
    "repeated_values",
    "scd2_replay",
    "scd2_step",
    "sync_columns",
    "union_all",
    "upsert",
    "upsert_unless_older",
    "with_kept",
    "with_prior_period",
]
