"""History snapshots (SCD2) and the analyses they make possible.

The snapshots keep the raw values of each source row; only the tracked
columns open a new version. They are built from the weekly or monthly
change extracts, so every version starts at the extract that first showed it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import WIDE_MONEY, clean_label, elapsed_days, money, whole_days
from shoplens.operators import as_of_join, scd2_replay, scd2_step, upsert
from shoplens.operators.dedupe import desc, keep_first, output_order
from shoplens.operators.scd2 import SCD_COLUMNS
from shoplens.session import as_utc
from shoplens.sources import TableStore

SNAPSHOTS = "snapshots"


class SnapshotSpec:
    """Key, tracked columns and kept raw columns of one history table."""

    def __init__(self, name: str, key: str, tracked: list[str], columns: list[str]):
        self.name, self.key, self.tracked, self.columns = name, key, tracked, columns

    @property
    def output_columns(self) -> list[str]:
        return self.columns + list(SCD_COLUMNS)


ORDERS = SnapshotSpec(
    "snp_orders", "order_id",
    ["status", "shipped_at", "delivered_at", "returned_at"],
    ["order_id", "user_id", "status", "num_of_item", "created_at", "shipped_at", "delivered_at", "returned_at"],
)
PRODUCTS = SnapshotSpec(
    "snp_products", "id",
    ["name", "category", "cost", "retail_price"],
    ["id", "name", "brand", "category", "department", "sku", "cost", "retail_price"],
)
# No personal columns: location, demographics and channel only.
USERS = SnapshotSpec(
    "snp_users", "id",
    ["city", "state", "country"],
    ["id", "age", "gender", "city", "state", "country", "traffic_source", "created_at"],
)


def snapshot(extracts: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """History after every extract, built in one pass (see ``scd2_replay``)."""
    return scd2_replay(extracts, spec.key, spec.tracked, spec.columns)


def snapshot_run(history: DataFrame | None, extract: DataFrame, spec: SnapshotSpec, run_at: datetime) -> DataFrame:
    """History after one more extract, for a scheduled run that keeps the table between runs."""
    return scd2_step(
        history, extract, spec.key, spec.tracked, spec.columns, F.lit(run_at).cast("timestamp")
    ).select(*spec.output_columns)


def _closed(spec: SnapshotSpec) -> str:
    return f"{spec.name}_closed"


def stored_history(store: TableStore, spec: SnapshotSpec) -> DataFrame | None:
    """All versions of a stored history; None before its first run."""
    done = store.latest(SNAPSHOTS, spec.name)
    if done is None:
        return None
    current = store.read(SNAPSHOTS, spec.name, done)
    return current.unionByName(store.read_runs(SNAPSHOTS, _closed(spec), current.schema, done))


def apply_run(store: TableStore, source: DataFrame, spec: SnapshotSpec, run_at: int, complete: bool = False) -> None:
    """Apply one run (``run_at`` in epoch microseconds) to a stored history.

    Open versions lie in buckets of their key, and every run adds the versions that it closes to a
    table of their own. So a run reads and writes only the buckets of the keys it lists, and closed
    versions are never touched again. With ``complete`` the source is the whole table, and keys
    missing from it are closed. The open versions are written last: a run stopped before that left no trace.
    A run that is already stored changes nothing.
    """
    if store.committed(SNAPSHOTS, spec.name, str(run_at)):
        return
    clock, done = F.timestamp_micros(F.lit(run_at)), store.latest(SNAPSHOTS, spec.name)
    if done is None:
        stored = None
    elif complete:
        stored = store.read(SNAPSHOTS, spec.name, done)
    else:
        listed = source.select(spec.key).distinct()
        stored = store.sharing_buckets(SNAPSHOTS, spec.name, done, listed, [spec.key]).join(listed, spec.key, "left_semi")
    step = scd2_step(stored, source, spec.key, spec.tracked, spec.columns, clock, complete=complete)
    step = step.select(*spec.output_columns).persist()
    try:
        closed = step.where("valid_to is not null")
        opened = open_versions(step).where(F.col("valid_from") == clock)
        gone = closed.join(opened.select(spec.key), spec.key, "left_anti")
        store.write(SNAPSHOTS, _closed(spec), closed, str(run_at))
        store.merge(
            SNAPSHOTS, spec.name, opened.unionByName(gone), [spec.key], str(run_at), base=done,
            combine=lambda current, batch: open_versions(upsert(current, batch, [spec.key])),
        )
    finally:
        step.unpersist()


def update_history(store: TableStore, extracts: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Bring the stored history up to the newest extract and return it.

    A stored version is tagged with the instant of the last extract in it. The
    first call builds the history in one pass; later ones apply each newer
    extract in turn, and without a newer one nothing is written.
    """
    done = store.latest(SNAPSHOTS, spec.name)
    if done is None:
        newest = extracts.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
        if newest is None:
            return snapshot(extracts, spec)
        built = snapshot(extracts, spec).persist()
        try:
            store.write(SNAPSHOTS, _closed(spec), built.where("valid_to is not null"), str(newest))
            store.merge(SNAPSHOTS, spec.name, open_versions(built), [spec.key], str(newest))
        finally:
            built.unpersist()
        return stored_history(store, spec)
    last = F.timestamp_micros(F.lit(int(done.split(".")[0])))
    newer = extracts.where(F.col("extracted_at") > last).select(F.unix_micros("extracted_at").alias("at")).distinct()
    for run in sorted(r["at"] for r in newer.collect()):  # one value per extract
        apply_run(store, extracts.where(F.col("extracted_at") == F.timestamp_micros(F.lit(run))), spec, run)
    return stored_history(store, spec)


def catch_up(store: TableStore, source: DataFrame, spec: SnapshotSpec, run_at: datetime) -> DataFrame:
    """Apply a complete raw source table to a stored history and list the keys that changed.

    This is how a history recovers from missed extracts. Of rows with the same key the latest
    created one counts, then the one whose kept values sort first. ``change`` is ``new`` (a version
    was opened), ``changed`` (one was closed for another) or ``missing`` (the key is gone).
    """
    newest = [desc("created_at")] if "created_at" in spec.columns else []
    rows = keep_first(source.select(*spec.columns), [spec.key], output_order(spec.columns, newest))
    run = round(as_utc(run_at).timestamp() * 1_000_000)
    apply_run(store, rows, spec, run, complete=True)
    clock = F.timestamp_micros(F.lit(run))
    opened = store.read_as_of_run(SNAPSHOTS, spec.name, str(run)).where(F.col("valid_from") == clock)
    closed = store.read_as_of_run(SNAPSHOTS, _closed(spec), str(run))
    ends = opened.select(spec.key, F.lit(True).alias("opened"), F.lit(None).cast("timestamp").alias("closed_from")).unionByName(
        closed.select(spec.key, F.lit(False).alias("opened"), F.col("valid_from").alias("closed_from"))
    )
    found = ends.groupBy(F.col(spec.key).alias("key")).agg(F.bool_or("opened").alias("opened"), F.max("closed_from").alias("closed_valid_from"))
    change = F.when(~F.col("opened"), "missing").when(F.col("closed_valid_from").isNull(), "new").otherwise("changed")
    return found.select(F.lit(spec.name).alias("snapshot"), "key", change.alias("change"), "closed_valid_from")


def run_log(versions: DataFrame, extracts: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """What every run changed: versions opened and closed, and how many were open after it."""
    runs = extracts.select(F.col("extracted_at").alias("run_at")).distinct()
    opened = versions.groupBy(F.col("valid_from").alias("run_at")).agg(F.count("*").alias("opened"))
    closed = versions.where("valid_to is not null").groupBy(F.col("valid_to").alias("run_at")).agg(F.count("*").alias("closed"))
    rows = runs.join(opened, "run_at", "left").join(closed, "run_at", "left").fillna(0)
    so_far = Window.partitionBy("snapshot").orderBy("run_at")  # one row per run
    return rows.select(F.lit(spec.name).alias("snapshot"), "run_at", "opened", "closed").withColumn(
        "open_versions", F.sum(F.col("opened") - F.col("closed")).over(so_far)
    )


def open_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


# -- order history ------------------------------------------------------------------


def avg_days_to(snp_orders: DataFrame, event: str, name: str) -> DataFrame:
    """Mean whole days from creation to ``event`` over current versions where it happened."""
    rows = open_versions(snp_orders).where(F.col(event).isNotNull() & F.col("created_at").isNotNull())
    return rows.agg(F.avg(whole_days(F.col("created_at"), F.col(event))).cast("double").alias(name))


def avg_days_to_deliver(snp_orders: DataFrame) -> DataFrame:
    return avg_days_to(snp_orders, "delivered_at", "avg_days_to_deliver")


def avg_days_to_ship(snp_orders: DataFrame) -> DataFrame:
    return avg_days_to(snp_orders, "shipped_at", "avg_days_to_ship")


def stuck_orders(snp_orders: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Current versions still exactly 'Processing' more than ``days`` whole days after creation."""
    clock = F.lit(as_of).cast("timestamp")
    return (
        open_versions(snp_orders)
        .where((F.col("status") == "Processing") & (whole_days(F.col("created_at"), clock) > days))
        .select("order_id", "created_at", "updated_at")
    )


def time_in_status(snp_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Per cleaned status: orders that had it, and their mean total days in it."""
    clock = F.lit(as_of).cast("timestamp")
    lasted = elapsed_days(F.col("valid_from"), F.coalesce(F.col("valid_to"), clock))
    per_order = (
        snp_orders.select("order_id", clean_label("status").alias("status"), lasted.alias("days"))
        .groupBy("order_id", "status")
        .agg(F.sum("days").alias("days"))
    )
    return per_order.groupBy("status").agg(
        F.count("order_id").cast("long").alias("orders"), F.avg("days").cast("double").alias("avg_days")
    )


def days_to_return_distribution(snp_orders: DataFrame) -> DataFrame:
    rows = open_versions(snp_orders).where(F.col("delivered_at").isNotNull() & F.col("returned_at").isNotNull())
    return (
        rows.select(whole_days(F.col("delivered_at"), F.col("returned_at")).alias("days_to_return"))
        .groupBy("days_to_return")
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
    )


# -- product history ----------------------------------------------------------------


def most_revised_product(snp_products: DataFrame) -> DataFrame:
    """The product with the most versions (smallest id on ties), as a one-row frame."""
    counts = snp_products.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return counts.orderBy(F.col("versions").desc(), F.col("id")).limit(1).select("id")


def price_history(snp_products: DataFrame, product: int | DataFrame) -> DataFrame:
    """Every version of one product, oldest first."""
    if isinstance(product, DataFrame):
        rows = snp_products.join(product.select("id"), "id", "left_semi")
    else:
        rows = snp_products.where(F.col("id") == F.lit(product))
    return rows.select("id", "name", "cost", "retail_price", "valid_from", "valid_to").orderBy("valid_from")


def price_increases(snp_products: DataFrame) -> DataFrame:
    """Current versions priced above the version just before them (closed ones included)."""
    w = Window.partitionBy("id").orderBy("valid_from")
    withprev = snp_products.withColumn("previous_price", F.lag("retail_price").over(w))
    return withprev.where(
        F.col("valid_to").isNull()
        & F.col("retail_price").isNotNull()
        & F.col("previous_price").isNotNull()
        & (F.col("retail_price") > F.col("previous_price"))
    ).select("id", "name", F.col("retail_price").alias("current_price"), "previous_price", "valid_from")


def margin_at_sale(enriched: DataFrame, snp_products: DataFrame, by: tuple[str, ...] = ("order_month",),
                   hot: DataFrame | None = None) -> DataFrame:
    """Margin at the cost valid when each revenue item sold, beside margin at today's cost.

    Grouped by month, or by any columns of the enriched fact given in ``by``.
    ``hot`` lists the most sold products (see ``operators.hot_keys_of``).
    """
    items = enriched.where(F.col("is_revenue_item")).select(
        *by, "product_id", "item_created_at", "sale_price", "item_margin"
    )
    joined = as_of_join(items, snp_products, "product_id", "item_created_at", "id", ["cost"], prefix="v_", hot=hot)
    at_sale = F.col("sale_price") - money(F.col("v_cost"))
    return joined.groupBy(*by).agg(
        F.sum("sale_price").cast(WIDE_MONEY).alias("revenue"),
        F.sum("item_margin").cast(WIDE_MONEY).alias("margin_current_cost"),
        F.coalesce(F.sum(at_sale), F.lit(0)).cast(WIDE_MONEY).alias("margin_at_sale_cost"),
        F.count_if(F.col("v_valid_from").isNull()).cast("long").alias("items_without_version"),
    )


def category_reclassification_revenue(
    enriched: DataFrame, snp_products: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Revenue by category at the time of sale against the product's current category."""
    items = enriched.where(F.col("is_revenue_item")).select("product_id", "item_created_at", "sale_price")
    at_sale = as_of_join(items, snp_products, "product_id", "item_created_at", "id", ["category"], prefix="sale_", hot=hot)
    # One row per product and category at sale is left for the second join, however often a product sold.
    sold = at_sale.groupBy("product_id", "sale_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").cast(WIDE_MONEY).alias("revenue")
    )
    current = open_versions(snp_products).select(F.col("id").alias("product_id"), F.col("category").alias("now_category"))
    joined = sold.join(current, "product_id", "left")
    return joined.groupBy(
        clean_label("sale_category").alias("category_at_sale"), clean_label("now_category").alias("current_category")
    ).agg(F.sum("n").cast("long").alias("items"), F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))


# -- customer history -----------------------------------------------------------------

LOCATION = ["city", "state", "country"]


def location_migrations(snp_users: DataFrame) -> DataFrame:
    """Counts of moves between locations; a move is a version whose location differs from the one before."""
    w = Window.partitionBy("id").orderBy("valid_from")
    prev = {c: F.lag(c).over(w) for c in LOCATION}
    has_prev = F.lag("valid_from").over(w).isNotNull()
    differs = ~F.col("city").eqNullSafe(prev["city"]) | ~F.col("state").eqNullSafe(prev["state"]) | ~F.col(
        "country"
    ).eqNullSafe(prev["country"])
    moves = snp_users.select(
        *[prev[c].alias(f"from_{c}") for c in LOCATION],
        *[F.col(c).alias(f"to_{c}") for c in LOCATION],
        (has_prev & differs).alias("__move"),
    ).where("__move")
    return moves.groupBy(*[f"from_{c}" for c in LOCATION], *[f"to_{c}" for c in LOCATION]).agg(
        F.count(F.lit(1)).cast("long").alias("moves")
    )


def location_at_order(stg_orders: DataFrame, snp_users: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Where each customer lived when each order was placed."""
    orders = stg_orders.select("order_id", "user_id", "order_created_at")
    joined = as_of_join(orders, snp_users, "user_id", "order_created_at", "id", LOCATION, hot=hot)
    return joined.select("order_id", "user_id", "order_created_at", *LOCATION)


def latest_run_changes(extracts: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """The newest extract applied as a scheduled run would apply it.

    The history of all earlier extracts is built in one pass, the newest
    extract is merged with the run-by-run step, and the versions that run
    opened or closed are returned: key, change ('opened' or 'closed'),
    tracked values, valid_from, valid_to.
    """
    newest = extracts.agg(F.max(F.unix_micros("extracted_at"))).first()[0]
    clock = F.timestamp_micros(F.lit(newest))
    earlier = extracts.where(F.col("extracted_at") < clock)
    latest = extracts.where(F.col("extracted_at") == clock)
    before = snapshot(earlier, spec)
    after = scd2_step(before, latest, spec.key, spec.tracked, spec.columns, clock)
    change = (
        F.when(F.col("valid_from") == clock, F.lit("opened"))
        .when(F.col("valid_to") == clock, F.lit("closed"))
    )
    return after.select(spec.key, change.alias("change"), *spec.tracked, "valid_from", "valid_to").where(
        F.col("change").isNotNull()
    )
