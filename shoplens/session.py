"""Session-level conventions shared by every job."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

# The source tables describe the shop as of this instant; it is the default
# run clock so that results do not depend on when a job happens to run.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0, tzinfo=timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """All months and dates are UTC calendar units."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=timezone.utc)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; jobs that keep state between
    runs refuse to start without it rather than fall back to a machine-local
    folder that executors on other hosts cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
