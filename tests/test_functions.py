"""Scalar expressions against plain-Python expectations."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions import clean_label, money, pct, ratio, title_case, trim_outer, whole_days


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("  t-shirts\n", "T-Shirts"),
        ("\tHATS & CAPS ", "Hats & Caps"),
        ("côte d'ivoire", "Côte D'ivoire"),
        ("levi's", "Levi's"),
        ("ESPAÑA  ", "España"),
        ("são paulo", "São Paulo"),
        ("dorka-sur-corhüil", "Dorka-Sur-Corhüil"),
        ("st. louis", "St. Louis"),
        ("2nd hand", "2nd Hand"),
        ("", ""),
        ("   ", ""),
        (None, None),
    ],
)
def test_clean_label(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(clean_label("s").alias("c")).first().c
    assert got == expected


def test_trim_keeps_inner_space_and_case(spark):
    row = spark.createDataFrame([(" \t Big  Coat \n",)], "s string").select(trim_outer("s").alias("t")).first()
    assert row.t == "Big  Coat"


def test_title_case_keeps_separators(spark):
    row = spark.createDataFrame([("a--b  c",)], "s string").select(title_case("s").alias("t")).first()
    assert row.t == "A--B  C"


# A double that reads 12.505 rounds up; one that reads less than a half cent does not.
@pytest.mark.parametrize(
    "value, expected",
    [(12.505, "12.51"), (12.504, "12.50"), (-1.005, "-1.01"), (1.0049999999, "1.00"), (1.00499, "1.00"),
     (3.0, "3.00"), (None, None)],
)
def test_money_rounds_half_away_from_zero(spark, value, expected):
    got = spark.createDataFrame([(value,)], "x double").select(money(F.col("x")).alias("m")).first().m
    assert got == (None if expected is None else Decimal(expected))


def test_ratio_rounds_once_from_the_exact_quotient(spark):
    df = spark.createDataFrame([(23, 160, 0), (1, 3, 0), (2, 3, 0)], "a long, b long, z long")
    rows = df.select(
        pct(F.col("a"), F.col("b")).alias("p"),
        ratio(F.col("a"), F.col("b")).alias("r"),
        ratio(F.col("a"), F.col("z")).alias("zero"),
    ).collect()
    assert [r.p for r in rows] == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67")]
    assert [r.r for r in rows] == [Decimal("0.14"), Decimal("0.33"), Decimal("0.67")]
    assert [r.zero for r in rows] == [None, None, None]


def test_whole_days_truncates_toward_zero(spark):
    t0 = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
    rows = [(t0, datetime(2024, 1, 3, 11, 59, tzinfo=timezone.utc)), (t0, datetime(2023, 12, 30, 13, tzinfo=timezone.utc))]
    got = spark.createDataFrame(rows, "a timestamp, b timestamp").select(whole_days(F.col("a"), F.col("b")).alias("d"))
    assert [r.d for r in got.collect()] == [1, -1]


def test_percentage_of_large_amounts_rounds_once(spark):
    row = spark.createDataFrame([("15550000.00", "200000000.01")], "a string, b string").select(pct(F.col("a"), F.col("b")).alias("p"))
    assert row.first().p == Decimal("7.77")
