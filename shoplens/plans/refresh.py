"""Stored, incremental builds of the models.

``refresh_all_models`` builds the nine models in dependency order into their
layers (``staging`` for staging and the enriched fact, ``marts`` for the
reports). Each model's new state is written as a new version tagged with the
run id; a model already committed under the run id is skipped, so a refresh
stopped part-way is finished by running it again with the same run id and
ends exactly as an uninterrupted run would.

Incremental rules:

* staging tables of orders, items and users load only raw rows created after
  the stored maximum (all rows when nothing is stored) and merge on their key,
  which rewrites only the buckets that new rows fall into;
* the product catalogue is always read in full and merged;
* the enriched fact loads only items created after its stored maximum;
* the monthly report recomputes months from three months before the newest
  stored month, or from the oldest month that a re-sent item has left, seeded
  with the stored month before that window;
* the channel, category and customer reports are recomputed in full and
  merged on their key, never deleting.

A finished run is checked (column and rule checks, source freshness) and becomes
the current one only if no blocking check fails. Until then ``published`` keeps
returning the tables of the last run that passed.

``load_by_load`` replays the raw items month of arrival by month of arrival,
which is how the landing table was filled, and stores the staged items and the
monthly report as they are after each load.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators import hot_keys_of, lookback_start, newer_than, sync_columns, union_all, upsert
from shoplens.plans import enrich, marts, quality, staging
from shoplens.session import DEFAULT_AS_OF, as_utc, use_utc
from shoplens.sources import TableStore, read_raw

STAGING, MARTS = "staging", "marts"
RUNS = ("runs", "published")  # layer and name of the table that lists what each passed run built
BLOCKED = ("runs", "blocked")  # each run that failed its checks adds their names

# The enriched fact is stored by month, so the monthly report's lookback window
# reads only its recent partitions.
PARTITIONS = {"int_order_items_enriched": ["order_month"]}
COLUMNS = {"int_order_items_enriched": enrich.ENRICHED_COLUMNS}

# Model name -> (layer, merge key), in dependency order.
MODELS = {
    "stg_orders": (STAGING, "order_id"),
    "stg_order_items": (STAGING, "order_item_id"),
    "stg_users": (STAGING, "user_id"),
    "stg_products": (STAGING, "product_id"),
    "int_order_items_enriched": (STAGING, "order_item_id"),
    "mart_order_performance": (MARTS, "order_month"),
    "mart_customer_acquisition": (MARTS, "acquisition_channel"),
    "mart_product_category_returns": (MARTS, "product_category"),
    "mart_customer_lifetime_value": (MARTS, "user_id"),
}


class StoppedRun(RuntimeError):
    """Raised when a refresh is told to stop after a number of models."""


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


@dataclass
class RefreshResult:
    run_id: str
    versions: dict[str, str] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)
    failed_checks: list[str] = field(default_factory=list)


def refresh_all_models(
    spark: SparkSession,
    location: str,
    store: TableStore,
    as_of: datetime = DEFAULT_AS_OF,
    full_refresh: bool = False,
    run_id: str | None = None,
    active_customer_days: int = 90,
    stop_after: int | None = None,
    lookback_days: int = 0,
    check: bool = True,
) -> RefreshResult:
    """Build the nine models for one run into ``store``.

    Every call is a run of its own that builds on the last one, unless ``run_id``
    names a stopped run to finish. ``full_refresh`` ignores stored state and
    rebuilds from all raw rows. ``lookback_days`` also loads rows that many days
    older than the newest stored one, to pick up those that arrived late.
    With ``check`` the run is published if it passes the quality checks;
    otherwise the result's ``failed_checks`` names what blocked it.
    ``stop_after`` aborts the run after that many models were written (to
    exercise recovery); rerunning with the same ``run_id`` finishes it.
    """
    use_utc(spark)
    as_of = as_utc(as_of)
    run = run_id or new_run_id()
    result = RefreshResult(run)
    built: dict[str, DataFrame] = {}

    def previous(name: str) -> DataFrame | None:
        if full_refresh:
            return None
        layer = MODELS[name][0]
        tag = store.before_run(layer, name, run)
        return store.read(layer, name, tag, COLUMNS.get(name)) if tag else None

    def current(name: str) -> DataFrame:
        return built[name]

    def save(name: str, make, merge_into: str | None = None, track: tuple[str, ...] = ()) -> None:
        """Store a model's new state, or with ``track`` merge its new rows into the version before."""
        layer, key = MODELS[name]
        done = store.read_as_of_run(layer, name, run, COLUMNS.get(name))
        if done is not None:
            result.skipped.append(name)
            built[name] = done
            return
        if stop_after is not None and len(result.versions) >= stop_after:
            raise StoppedRun(f"stopped before {name}")
        if track:
            tag = store.merge(layer, name, make(), [key], run, base=merge_into, track=track)
        else:
            tag = store.write(layer, name, make(), run, PARTITIONS.get(name))
        result.versions[name] = tag
        built[name] = store.read(layer, name, tag, COLUMNS.get(name))

    def raw(name: str) -> DataFrame:
        return read_raw(spark, location, name)

    def staged(name: str, raw_name: str, stored_col: str, build) -> None:
        layer, _ = MODELS[name]
        before = None if full_refresh else store.before_run(layer, name, run)
        newest = store.extremes(layer, name, before) if before else None
        batch = newer_than(raw(raw_name), newest, "created_at", stored_col, lookback_days)
        save(name, lambda: build(batch, as_of), before, (stored_col,))

    staged("stg_orders", "shop_orders", "order_created_at", staging.stage_orders)
    staged("stg_order_items", "order_items", "item_created_at", staging.stage_order_items)
    staged("stg_users", "shop_users", "user_created_at", staging.stage_users)
    save("stg_products", lambda: upsert(
        previous("stg_products"), staging.stage_products(raw("products"), as_of), ["product_id"]))

    def enriched() -> DataFrame:
        prev = previous("int_order_items_enriched")
        items = newer_than(current("stg_order_items"), prev, "item_created_at", "item_created_at", lookback_days)
        batch = enrich.enrich_order_items(items, current("stg_products"), current("stg_users"), as_of)
        return upsert(prev, batch, ["order_item_id"])

    save("int_order_items_enriched", enriched)

    def monthly() -> DataFrame:
        prev = previous("mart_order_performance")
        before = previous("int_order_items_enriched")
        moved = None
        if before is not None:
            newer = newer_than(current("stg_order_items"), before, "item_created_at", "item_created_at", lookback_days)
            moved = oldest_replaced_month(before, newer.select("order_item_id"))
        return recompute_recent_months(prev, current("int_order_items_enriched"), report_start(prev, moved))

    save("mart_order_performance", monthly)
    save("mart_customer_acquisition", lambda: upsert(
        previous("mart_customer_acquisition"),
        marts.customer_acquisition(current("int_order_items_enriched"), current("stg_users")),
        ["acquisition_channel"]))
    save("mart_product_category_returns", lambda: upsert(
        previous("mart_product_category_returns"),
        marts.product_category_returns(current("int_order_items_enriched")),
        ["product_category"]))
    save("mart_customer_lifetime_value", lambda: upsert(
        previous("mart_customer_lifetime_value"),
        marts.customer_lifetime_value(
            current("int_order_items_enriched"), current("stg_users"), as_of, active_customer_days),
        ["user_id"]))
    if check:
        sources = {name: raw(name) for name in quality.FRESHNESS_SOURCES}
        report = quality.quality_report(quality.ModelSet(built), as_of, active_customer_days)
        result.failed_checks = quality.blocking(report, quality.source_freshness(sources, as_of))
        if result.failed_checks:
            store.write(*BLOCKED, spark.createDataFrame([(run, c) for c in result.failed_checks], "run_id string, check_name string"), run)
        else:
            publish(spark, store, run)
    return result


def blocked_runs(store: TableStore) -> DataFrame:
    """Every run that was kept from readers, with the checks that blocked it (``run_id``, ``check_name``)."""
    schema = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("check_name", T.StringType())])
    return store.read_runs(*BLOCKED, schema)


def publish(spark: SparkSession, store: TableStore, run_id: str) -> None:
    """Make the tables of a run the current ones."""
    rows = []
    for name, (layer, _) in MODELS.items():
        tags = [v for v in store.versions(layer, name) if v.split(".")[0] == run_id]
        rows.append((name, layer, tags[-1]))
    store.write(*RUNS, spark.createDataFrame(rows, "model string, layer string, version string"))


def published(store: TableStore, name: str) -> DataFrame | None:
    """A model as of the last run that passed its checks; None before the first."""
    runs = store.read(*RUNS)
    row = runs.where(F.col("model") == name).first() if runs is not None else None
    return store.read(row.layer, name, row.version, COLUMNS.get(name)) if row else None


def oldest_replaced_month(stored_items: DataFrame, ids: DataFrame) -> date | None:
    """Oldest month among stored items that rows with the same ``order_item_id`` are about to replace."""
    replaced = stored_items.join(ids, "order_item_id", "left_semi")
    return replaced.agg(F.min(F.trunc(F.to_date("item_created_at"), "month"))).first()[0]


def report_start(stored: DataFrame | None, moved_from: date | None = None, months_back: int = 3) -> date | None:
    """First month of the monthly report to recompute; None for all of them.

    A re-sent item counts in its new month only, so its old month
    (``moved_from``) is recomputed however long ago it was.
    """
    start = lookback_start(stored, "order_month", months_back)
    return min(start, moved_from) if start and moved_from else start


def recompute_recent_months(stored: DataFrame | None, enriched: DataFrame, start: date | None) -> DataFrame:
    """Monthly report with the months from ``start`` on computed anew; months left without revenue items go."""
    totals = marts.monthly_totals(enriched, since=start)
    if stored is None or start is None:
        return marts.with_month_over_month(totals)
    older = stored.where(F.col("order_month") < F.lit(start))
    fresh = marts.with_month_over_month(totals, older.select("order_month", "gross_revenue"))
    return sync_columns(older, fresh).unionByName(fresh)


def store_summary(store: TableStore, run_id: str) -> DataFrame:
    """One row per model of a run: layer, model, version, rows."""
    parts = []
    for name, (layer, _) in MODELS.items():
        tags = [v for v in store.versions(layer, name) if v.split(".")[0] == run_id]
        if tags:
            parts.append(store.read(layer, name, tags[-1]).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("model"), F.lit(tags[-1]).alias("version"), "rows"))
    return union_all(parts)


def restatement(before: DataFrame, after: DataFrame, key: str, measures: dict[str, str]) -> DataFrame:
    """Two states of a report side by side, a row per key found in either; what is missing or NULL counts as 0.

    ``measures`` maps a short name to the column compared, which gives ``{name}_before`` and ``{name}_after``.
    """
    def side(df: DataFrame, when: str) -> DataFrame:
        return df.select(key, *[F.col(c).alias(f"{name}_{when}") for name, c in measures.items()])

    both = side(before, "before").join(side(after, "after"), key, "full_outer")
    return both.select(key, *[F.coalesce(f"{n}_{w}", F.lit(0)).alias(f"{n}_{w}") for n in measures for w in ("before", "after")])


def compare_runs(a: TableStore, b: TableStore, run_id: str) -> DataFrame:
    """Per model: rows in each store's version of the run and rows present in only one of them."""
    parts = []
    for name, (layer, _) in MODELS.items():
        sides = [s.read_as_of_run(layer, name, run_id, COLUMNS.get(name)).drop("warehouse_created_at") for s in (a, b)]
        parts.append(differing_rows(*sides).select(F.lit(layer).alias("layer"), F.lit(name).alias("model"), "*"))
    return union_all(parts)


def differing_rows(x: DataFrame, y: DataFrame) -> DataFrame:
    """``rows`` of ``x``, ``rows_after_restart`` of ``y`` and ``differing_rows``, those that only one of them has, repeats counted.

    Rows meet as 128-bit digests of their values, in one pass over both sides.
    """
    def digests(df: DataFrame, side: str) -> DataFrame:
        values = [F.col(c) for c in x.columns]
        blanks = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])  # a hash passes over NULLs
        return df.select(F.xxhash64(blanks, *values).alias("h"), F.xxhash64(*reversed(values), blanks).alias("g"), F.lit(side).alias("side"))

    n = {side: F.count_if(F.col("side") == side) for side in "xy"}
    per_row = digests(x, "x").unionByName(digests(y, "y")).groupBy("h", "g").agg(n["x"].alias("x"), n["y"].alias("y"))

    def total(count) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    return per_row.agg(total("x").alias("rows"), total("y").alias("rows_after_restart"), total(F.abs(F.col("x") - F.col("y"))).alias("differing_rows"))


# -- load-by-load replay of the landing table --------------------------------------


def load_plan(raw_items: DataFrame) -> list[tuple[datetime, int]]:
    """The UTC months in which raw items arrived, oldest first, with each load's newest created_at.

    One small aggregate (a row per month); the newest created_at is in epoch microseconds.
    """
    per_load = raw_items.groupBy(F.date_trunc("month", "loaded_at").alias("m")).agg(
        F.max(F.unix_micros("created_at")).alias("newest")
    )
    return [(as_utc(r.m), r.newest) for r in per_load.orderBy("m").collect()]


def next_month(m: datetime) -> datetime:
    return m.replace(year=m.year + (m.month // 12), month=m.month % 12 + 1)


def load_by_load(
    spark: SparkSession,
    location: str,
    store: TableStore,
    with_monthly_report: bool = False,
    as_of: datetime = DEFAULT_AS_OF,
) -> None:
    """Replay every monthly load of raw items into ``store``.

    Each load becomes a version of the staged items that holds the merged state; with
    ``with_monthly_report`` the monthly report is then refreshed for each of them
    (see ``report_by_load``).

    The stored maximum item_created_at is read once; after that it is the
    running maximum of the loads' newest created_at, because a load either
    adds its newest row or has nothing newer than the mark. So what each load takes
    is known beforehand, and one pass over the raw items stages all loads.
    """
    use_utc(spark)
    raw_items = read_raw(spark, location, "order_items")
    tag = store.latest(STAGING, "stg_order_items")
    loads = with_marks(load_plan(raw_items), _newest_stored(store, "stg_order_items", tag, "item_created_at"))
    if not loads:
        return
    batches = staging.stage_order_items(newer_in_load(raw_items, loads), _load_end(), per=("warehouse_created_at",)).withColumn("load", _load_tag())
    done = store.extend_in_turn(STAGING, "stg_order_items", batches, "load", [f"{m:%Y%m}" for m, _ in loads], ["order_item_id"], base=tag)
    if with_monthly_report:
        report_by_load(spark, location, store, done, as_of)


def report_by_load(spark: SparkSession, location: str, store: TableStore, loads: list[str], as_of: datetime) -> None:
    """Store the monthly report as it was after each of ``loads``, which are versions of the stored items.

    Products and users are staged once from their full tables, and all items that were ever stored are enriched once.
    Each report takes over the months that its load left as they were (see ``marts.order_performance_by_layer``).
    """
    store.write(STAGING, "stg_products", staging.stage_products(read_raw(spark, location, "products"), as_of), "base")
    store.write(STAGING, "stg_users", staging.stage_users(read_raw(spark, location, "shop_users"), as_of), "base")
    products, users = store.read(STAGING, "stg_products"), store.read(STAGING, "stg_users")
    # Popular products and customers, counted once on all raw items.
    hot = hot_keys_of(read_raw(spark, location, "order_items").select("product_id", "user_id"), ["product_id", "user_id"])
    runs: list[dict[str, int]] = []  # loads whose layers lie on each other
    for tag in loads:
        at = store.top_layer(STAGING, "stg_order_items", tag)
        if not runs or not at:
            runs.append({})
        runs[-1][tag] = at
    for run in runs:
        *_, (last, top) = run.items()
        items = store.history(STAGING, "stg_order_items", last)
        enriched = enrich.enrich_order_items(items, products, users, as_of, hot=hot, carry=("added_in", "replaced_in"))
        reports = marts.order_performance_by_layer(enriched, top)
        version = F.element_at(F.array(*map(F.lit, run)), F.col("layer") - min(run.values()) + 1)
        reports = reports.where(F.col("layer") >= min(run.values())).withColumn("load", version)
        store.write_in_turn(MARTS, "mart_order_performance", reports.drop("layer"), "load", list(run), ["order_month"])


def newer_in_load(raw: DataFrame, loads: list[tuple[datetime, int | None]]) -> DataFrame:
    """Raw rows that are newer than all loaded before them."""
    return _with_marks_of(raw, loads).where(F.col("mark").isNull() | (F.unix_micros("created_at") > F.col("mark")))


def _with_marks_of(raw: DataFrame, loads: list[tuple[datetime, int | None]]) -> DataFrame:
    """Raw rows with ``load``, the month in which they arrived, and ``mark``, the newest created_at before it."""
    marks = raw.sparkSession.createDataFrame(loads, "load timestamp, mark long")
    return raw.withColumn("load", F.date_trunc("month", "loaded_at")).join(F.broadcast(marks), "load")


def _load_end() -> Column:
    return F.add_months(F.to_date("load"), 1).cast("timestamp")


def _load_tag() -> Column:
    """The version that a staged row belongs to, by the end of its load."""
    return F.date_format(F.add_months(F.to_date("warehouse_created_at"), -1), "yyyyMM")


def _newest_stored(store: TableStore, name: str, tag: str | None, column: str) -> int | None:
    return store.extremes(STAGING, name, tag).agg(F.max(F.unix_micros(column))).first()[0] if tag else None


def with_marks(plan: list[tuple[datetime, int]], mark: int | None = None) -> list[tuple[datetime, int | None]]:
    """Each load of a plan with the newest created_at stored before it, in epoch microseconds."""
    out = []
    for m, newest in plan:
        out.append((m, mark))
        mark = max((x for x in (mark, newest) if x is not None), default=None)
    return out


def replaced_months(raw_items: DataFrame, loads: list[tuple[datetime, int | None]], stored: DataFrame | None = None) -> dict[datetime, date]:
    """For each load the oldest month that its re-sent items leave (see ``oldest_replaced_month``), for all loads in one pass."""
    if not loads:
        return {}
    taken = newer_in_load(raw_items, loads)
    sent = taken.groupBy(F.col("id").cast("long").alias("id"), "load").agg(F.max("created_at").alias("at"))
    if stored is not None:
        first = F.lit(datetime(1, 1, 2, tzinfo=timezone.utc)).cast("timestamp")
        sent = sent.unionByName(stored.select(F.col("order_item_id").alias("id"), first.alias("load"), F.col("item_created_at").alias("at")))
    before = F.lag("at").over(Window.partitionBy("id").orderBy("load"))
    left = sent.select("load", F.trunc(F.to_date(before), "month").alias("month")).where("month is not null")
    return {as_utc(r.load): r.month for r in left.groupBy("load").agg(F.min("month").alias("month")).collect()}


def stage_orders_by_load(spark: SparkSession, location: str, store: TableStore, lookback_months: int = 3) -> str | None:
    """Replay every monthly load of raw orders into ``store``, looking back for late ones; returns the last version.

    A load takes rows created in or after the month ``lookback_months`` before the newest stored order's, so
    late orders and status changes of that time are picked up and older ones are skipped for good. An order
    that arrives again replaces the stored one unless that was created later. Each load adds a layer to the table;
    one pass over the raw orders stages them all.
    """
    use_utc(spark)
    raw = read_raw(spark, location, "shop_orders")
    tag = store.latest(STAGING, "stg_orders")
    loads = with_marks(load_plan(raw), _newest_stored(store, "stg_orders", tag, "order_created_at"))
    if not loads:
        return tag
    since = F.add_months(F.trunc(F.to_date(F.timestamp_micros("mark")), "month"), -lookback_months).cast("timestamp")
    taken = _with_marks_of(raw, loads).where(F.col("mark").isNull() | (F.col("created_at") >= since))
    batches = staging.stage_orders(taken, _load_end(), per=("warehouse_created_at",)).withColumn("load", _load_tag())
    tags = [f"{m:%Y%m}" for m, _ in loads]
    return store.extend_in_turn(STAGING, "stg_orders", batches, "load", tags, ["order_id"], base=tag, by="order_created_at")[-1]


def late_rows(raw_items: DataFrame) -> DataFrame:
    """Raw items not newer than everything loaded before their load, which a strict high-water mark skips.

    The mark before a load is the largest created_at of all earlier loads, a
    running maximum over one row per load month; rows are then compared with
    the mark of their own load.
    """
    per_load = raw_items.groupBy(F.date_trunc("month", "loaded_at").alias("__load")).agg(
        F.max("created_at").alias("__load_max")
    )
    earlier = Window.orderBy("__load").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select("__load", F.max("__load_max").over(earlier).alias("high_water_mark"))
    rows = raw_items.select("id", "created_at", "loaded_at", F.date_trunc("month", "loaded_at").alias("__load"))
    return rows.join(marks, "__load").where(F.col("created_at") <= F.col("high_water_mark")).select(
        "id", "created_at", "loaded_at", "high_water_mark"
    )
