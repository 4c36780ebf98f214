"""Scalar column expressions: text cleaning, money, ratios, durations, flags."""

from shoplens.functions.numeric import (
    MONEY,
    WIDE_MONEY,
    elapsed_days,
    elapsed_hours,
    fraction,
    money,
    pct,
    ratio,
    sum_if,
    whole_days,
)
from shoplens.functions.status import (
    CUSTOMER_STATUSES,
    STATUSES,
    is_cancelled,
    is_returned,
    is_revenue_item,
)
from shoplens.functions.text import clean_label, title_case, trim_outer

__all__ = [
    "CUSTOMER_STATUSES",
    "MONEY",
    "STATUSES",
    "WIDE_MONEY",
    "clean_label",
    "elapsed_days",
    "elapsed_hours",
    "fraction",
    "is_cancelled",
    "is_returned",
    "is_revenue_item",
    "money",
    "pct",
    "ratio",
    "sum_if",
    "title_case",
    "trim_outer",
    "whole_days",
]
