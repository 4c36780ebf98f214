"""Scans of the raw landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import RAW_SCHEMAS


def raw_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw table under ``location``, read with its declared schema.

    Only the columns a job selects are read from Parquet, and its filters are
    pushed into the scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(location, name))
