"""Structured Streaming over the raw order-item landing folder.

Both streams read the raw items with their declared schema and hand each
micro-batch to a ``foreachBatch`` handler that merges it into stored tables:

* ``ItemUpsert`` keeps the staged item table current. For the ids a batch
  touches, the stored row and the batch rows compete under the staging rule
  (latest created_at, then smallest output values), so a version that
  arrives late but was created earlier never replaces a newer one, and the
  result does not depend on arrival order or batch split.
* With ``monthly_revenue`` it also keeps monthly revenue of kept revenue
  items: the batch's effect is the difference between the new kept rows and
  the rows they replace, so a month's figures are retracted when a newer
  version moves an item to another month or re-flags it.

Exactly once: the file source records processed files in the checkpoint, and
every table version written for a batch is tagged with the batch id. A batch
replayed after a restart finds its versions committed and is skipped, or
rebuilds them from the versions before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import MONEY, is_revenue_item
from shoplens.plans.staging import clean_order_items, latest_items
from shoplens.session import DEFAULT_AS_OF, as_utc, use_utc
from shoplens.sources import TableStore
from shoplens.sources.schemas import ORDER_ITEMS

STAGING, MARTS = "staging", "marts"
ITEMS_TABLE = "stg_order_items"
MONTHLY_TABLE = "stream_monthly_revenue"


def read_item_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw items arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(ORDER_ITEMS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def monthly_contribution(kept: DataFrame, sign: int) -> DataFrame:
    """What kept rows add to monthly revenue: one item and its rounded price per revenue row."""
    status = F.col("item_status")
    return kept.where(status.isNotNull() & is_revenue_item(status)).select(
        F.trunc(F.to_date("item_created_at"), "month").alias("order_month"),
        F.lit(sign).cast("long").alias("items"),
        (F.coalesce(F.col("sale_price"), F.lit(0).cast(MONEY)) * F.lit(sign)).alias("revenue"),
    )


def apply_monthly_delta(stored: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Stored monthly figures plus a delta; months left without items disappear."""
    d = delta.groupBy("order_month").agg(F.sum("items").alias("d_items"), F.sum("revenue").alias("d_revenue"))
    if stored is None:
        merged = d.select("order_month", F.col("d_items").alias("revenue_items"), F.col("d_revenue").alias("gross_revenue"))
    else:
        merged = stored.join(d, "order_month", "full_outer").select(
            "order_month",
            (F.coalesce("revenue_items", F.lit(0)) + F.coalesce("d_items", F.lit(0))).alias("revenue_items"),
            (F.coalesce("gross_revenue", F.lit(0)) + F.coalesce("d_revenue", F.lit(0))).alias("gross_revenue"),
        )
    return merged.where(F.col("revenue_items") > 0).select(
        "order_month", F.col("revenue_items").cast("long"), F.col("gross_revenue").cast(MONEY)
    )


class ItemUpsert:
    """``foreachBatch`` handler merging raw item batches into stored tables."""

    def __init__(self, store: TableStore, as_of: datetime = DEFAULT_AS_OF, monthly_revenue: bool = False):
        self.store = store
        self.as_of = as_utc(as_of)
        self.monthly_revenue = monthly_revenue

    def _tables(self) -> list[tuple[str, str]]:
        tables = [(STAGING, ITEMS_TABLE)]
        if self.monthly_revenue:
            tables.append((MARTS, MONTHLY_TABLE))
        return tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        pending = [t for t in self._tables() if not self.store.committed(*t, tag)]
        if not pending:
            return
        base_tag = self.store.latest(STAGING, ITEMS_TABLE, before=tag)
        cleaned = clean_order_items(batch, self.as_of).persist()
        try:
            touched = cleaned.select("order_item_id").distinct()
            replaced = None
            if base_tag:
                near = self.store.sharing_buckets(STAGING, ITEMS_TABLE, base_tag, touched, ["order_item_id"])
                replaced = near.join(touched, "order_item_id", "left_semi")
            contenders = cleaned if replaced is None else replaced.unionByName(cleaned)
            kept = latest_items(contenders)
            if (STAGING, ITEMS_TABLE) in pending:
                self.store.merge(STAGING, ITEMS_TABLE, kept, ["order_item_id"], tag, base=base_tag)
            if (MARTS, MONTHLY_TABLE) in pending:
                delta = monthly_contribution(kept, 1)
                if replaced is not None:
                    delta = delta.unionByName(monthly_contribution(replaced, -1))
                month_tag = self.store.latest(MARTS, MONTHLY_TABLE, before=tag)
                months = self.store.read(MARTS, MONTHLY_TABLE, month_tag) if month_tag else None
                self.store.write(MARTS, MONTHLY_TABLE, apply_monthly_delta(months, delta), tag)
        finally:
            cleaned.unpersist()


def run_item_stream(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    file_pattern: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    monthly_revenue: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every item file available now, then stop; rerun to pick up new files."""
    use_utc(spark)
    query = (
        read_item_stream(spark, folder, file_pattern, max_files_per_trigger)
        .writeStream.foreachBatch(ItemUpsert(store, as_of, monthly_revenue))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def staged_items(store: TableStore) -> DataFrame | None:
    return store.read(STAGING, ITEMS_TABLE)


def monthly_revenue(store: TableStore) -> DataFrame | None:
    return store.read(MARTS, MONTHLY_TABLE)
