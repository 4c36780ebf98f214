"""Data-quality checks over the built models and the raw sources.

Column checks are declared once in the tables below and evaluated with as few
passes as possible: every NULL count and range count of one model comes out
of a single aggregate, uniqueness is one ``groupBy`` per model, and
relationships are anti-joins. Rule checks return the violating rows; an
empty result means pass. ``quality_report`` reduces everything to one status
row per check, and ``assert_quality`` raises when a blocking check fails.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import CUSTOMER_STATUSES, MONEY, STATUSES, elapsed_hours, money, pct
from shoplens.operators import union_all, orphans, out_of_range, outside_values, repeated_values

MODELS = [
    "stg_orders", "stg_order_items", "stg_users", "stg_products", "int_order_items_enriched",
    "mart_order_performance", "mart_customer_acquisition", "mart_product_category_returns",
    "mart_customer_lifetime_value",
]

NOT_NULL = {
    "stg_orders": ["order_id", "user_id", "order_status"],
    "stg_order_items": ["order_item_id", "order_id", "product_id", "user_id", "item_status", "sale_price"],
    "stg_users": ["user_id", "acquisition_channel"],
    "stg_products": ["product_id", "product_category", "cost", "retail_price"],
    "int_order_items_enriched": [
        "order_item_id", "order_id", "user_id", "product_id", "sale_price", "item_status",
        "product_category", "acquisition_channel", "is_revenue_item", "is_returned", "is_cancelled",
    ],
    "mart_order_performance": ["order_month", "order_count", "gross_revenue"],
    "mart_customer_acquisition": ["acquisition_channel", "registered_customers", "total_revenue"],
    "mart_product_category_returns": ["product_category", "return_rate_pct", "net_revenue"],
    "mart_customer_lifetime_value": ["user_id", "lifetime_value", "customer_status", "total_orders"],
}

ACCEPTED_VALUES = [
    ("stg_orders", "order_status", list(STATUSES)),
    ("stg_order_items", "item_status", list(STATUSES)),
    ("int_order_items_enriched", "item_status", list(STATUSES)),
    ("mart_customer_lifetime_value", "customer_status", list(CUSTOMER_STATUSES)),
]

RELATIONSHIPS = [
    ("stg_orders", "user_id", "stg_users", "user_id"),
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
    ("stg_order_items", "user_id", "stg_users", "user_id"),
]

ACCEPTED_RANGES = [
    ("stg_products", "cost", 0, None),
    ("stg_products", "retail_price", 0, None),
    ("int_order_items_enriched", "sale_price", 0, None),
    ("mart_order_performance", "order_count", 1, None),
    ("mart_order_performance", "gross_revenue", 0, None),
    ("mart_order_performance", "margin_pct", 0, 100),
    ("mart_customer_acquisition", "registered_customers", 1, None),
    ("mart_customer_acquisition", "conversion_rate_pct", 0, 100),
    ("mart_customer_acquisition", "total_revenue", 0, None),
    ("mart_product_category_returns", "return_rate_pct", 0, 100),
    ("mart_customer_lifetime_value", "lifetime_value", 0, None),
    ("mart_customer_lifetime_value", "total_orders", 0, None),
]

# Rule checks that only warn; every other check blocks a refresh.
WARN_ONLY = ("check_returns_without_date", "check_overpriced_items")


@dataclass
class ModelSet:
    """The nine built models, by stored name."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


# -- column checks ---------------------------------------------------------------


def unique_keys(models: ModelSet) -> DataFrame:
    """Repeated first-column values per model: model, column_name, value, occurrences."""
    parts = []
    for m in MODELS:
        df = models[m]
        key = df.columns[0]
        is_date = isinstance(df.schema[key].dataType, T.DateType)
        text = F.date_format(F.col("value"), "yyyy-MM-dd") if is_date else F.col("value").cast("string")
        parts.append(
            repeated_values(df, key).select(
                F.lit(m).alias("model"), F.lit(key).alias("column_name"), text.alias("value"),
                F.col("occurrences").cast("long"),
            )
        )
    return union_all(parts)


def _per_model_counts(models: ModelSet, checks: dict[str, list[tuple[str, object]]]) -> DataFrame:
    """One aggregate per model counting each (column, predicate) pair; unpivoted to rows."""
    parts = []
    for m, preds in checks.items():
        aggs = [F.count_if(p).cast("long").alias(f"c{i}") for i, (_, p) in enumerate(preds)]
        counted = models[m].agg(*aggs)
        stacked = counted.select(
            F.explode(F.array(*[
                F.struct(F.lit(col).alias("column_name"), F.col(f"c{i}").alias("failing_rows"))
                for i, (col, _) in enumerate(preds)
            ])).alias("r")
        )
        parts.append(stacked.select(F.lit(m).alias("model"), "r.column_name", "r.failing_rows"))
    return union_all(parts)


def not_null_counts(models: ModelSet) -> DataFrame:
    """NULL count per declared not-null column: model, column_name, failing_rows."""
    return _per_model_counts(models, {m: [(c, F.col(c).isNull()) for c in cols] for m, cols in NOT_NULL.items()})


def accepted_values(models: ModelSet) -> DataFrame:
    """Values outside the accepted lists: model, column_name, value, failing_rows."""
    parts = [
        outside_values(models[m], col, values).select(
            F.lit(m).alias("model"), F.lit(col).alias("column_name"), F.col("value").cast("string"),
            F.col("failing_rows").cast("long"),
        )
        for m, col, values in ACCEPTED_VALUES
    ]
    return union_all(parts)


def relationships(models: ModelSet) -> DataFrame:
    """Child keys without a parent: model, column_name, value, failing_rows."""
    parts = [
        orphans(models[child], col, models[parent], field).select(
            F.lit(child).alias("model"), F.lit(col).alias("column_name"), F.col("value").cast("long"),
            F.col("failing_rows").cast("long"),
        )
        for child, col, parent, field in RELATIONSHIPS
    ]
    return union_all(parts)


def accepted_ranges(models: ModelSet) -> DataFrame:
    """Values outside inclusive bounds per declared instance: model, column_name, failing_rows."""
    checks: dict[str, list] = {}
    for m, col, lo, hi in ACCEPTED_RANGES:
        checks.setdefault(m, []).append((col, out_of_range(col, lo, hi)))
    return _per_model_counts(models, checks)


# -- rule checks ---------------------------------------------------------------
# Each rule is a predicate over one model; the rule's query returns the rows
# where it holds, and the report counts them.


def _cutoff(as_of: datetime, active_customer_days: int) -> Column:
    return F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), active_customer_days)


def _cancelled_in_revenue() -> Column:
    return (F.col("item_status") == "Cancelled") & F.col("is_revenue_item")


def _returned_in_revenue() -> Column:
    return (F.col("item_status") == "Returned") & F.col("is_revenue_item")


def _stale_active(as_of: datetime, active_customer_days: int) -> Column:
    return (F.col("customer_status") == "active") & (F.col("last_order_date") < _cutoff(as_of, active_customer_days))


def _never_ordered_with_value() -> Column:
    return (F.col("customer_status") == "never_ordered") & (
        (F.col("lifetime_value") != 0) | (F.col("total_orders") != 0)
    )


def _returns_without_date() -> Column:
    return (F.col("item_status") == "Returned") & F.col("returned_at").isNull()


def _future(as_of: datetime) -> Column:
    return F.col("item_created_at") > F.lit(as_of).cast("timestamp")


def _overpriced(factor: float) -> Column:
    sale, retail = F.col("sale_price"), F.col("retail_price")
    return (retail > 0) & (sale > retail * F.lit(factor).cast("decimal(10,4)"))


def cancelled_in_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.where(_cancelled_in_revenue()).select("order_item_id", "item_status", "is_revenue_item", "sale_price")


def returned_in_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.where(_returned_in_revenue()).select("order_item_id", "item_status", "is_revenue_item", "sale_price")


def revenue_reconciliation(order_performance: DataFrame, acquisition: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row when the monthly and channel revenue totals differ by more than ``tolerance``."""
    a = order_performance.agg(money(F.sum("gross_revenue")).alias("order_performance_revenue"))
    b = acquisition.agg(money(F.sum("total_revenue")).alias("channel_revenue"))
    both = a.crossJoin(b)  # two one-row aggregates
    gap = F.abs(F.col("order_performance_revenue") - F.col("channel_revenue")).cast(MONEY)
    return both.select("order_performance_revenue", "channel_revenue", gap.alias("discrepancy")).where(
        F.col("discrepancy") > F.lit(tolerance)
    )


def stale_active_customers(ltv: DataFrame, as_of: datetime, active_customer_days: int = 90) -> DataFrame:
    return ltv.where(_stale_active(as_of, active_customer_days)).select(
        "user_id", "customer_status", "last_order_date", _cutoff(as_of, active_customer_days).alias("cutoff_date")
    )


def never_ordered_with_value(ltv: DataFrame) -> DataFrame:
    return ltv.where(_never_ordered_with_value()).select("user_id", "customer_status", "lifetime_value", "total_orders")


def returns_without_date(enriched: DataFrame) -> DataFrame:
    return enriched.where(_returns_without_date()).select(
        "order_item_id", "item_status", "returned_at", "item_created_at"
    )


def future_items(stg_items: DataFrame, as_of: datetime) -> DataFrame:
    clock = F.lit(as_of).cast("timestamp")
    return stg_items.where(_future(as_of)).select(
        "order_item_id", "order_id", "item_created_at", clock.alias("checked_at")
    )


def overpriced_items(enriched: DataFrame, factor: float = 1.20) -> DataFrame:
    over = pct(F.col("sale_price") - F.col("retail_price"), F.col("retail_price"))
    return enriched.where(_overpriced(factor)).select(
        "order_item_id", "product_id", "product_name", "sale_price", "retail_price", over.alias("pct_above_retail")
    )


def item_count_mismatch(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Orders whose recorded item count differs from the number of staged items they have.

    Items are counted per order first, so the join sees one row per order.
    """
    counted = stg_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("staged_items"))
    joined = stg_orders.select("order_id", "item_count").join(counted, "order_id", "left")
    staged = F.coalesce(F.col("staged_items"), F.lit(0)).cast("long")
    return joined.where(F.col("item_count").isNotNull() & (F.col("item_count") != staged)).select(
        "order_id", "item_count", staged.alias("staged_items")
    )


def rule_predicates(as_of: datetime, active_customer_days: int = 90) -> dict[str, tuple[str, Column]]:
    """Row-level rule checks: name -> (model, predicate marking a violating row)."""
    return {
        "check_cancelled_in_revenue": ("int_order_items_enriched", _cancelled_in_revenue()),
        "check_returned_in_revenue": ("int_order_items_enriched", _returned_in_revenue()),
        "check_stale_active_customers": ("mart_customer_lifetime_value", _stale_active(as_of, active_customer_days)),
        "check_never_ordered_with_value": ("mart_customer_lifetime_value", _never_ordered_with_value()),
        "check_returns_without_date": ("int_order_items_enriched", _returns_without_date()),
        "check_future_items": ("stg_order_items", _future(as_of)),
        "check_overpriced_items": ("int_order_items_enriched", _overpriced(1.20)),
    }


# -- the report ----------------------------------------------------------------


def quality_report(models: ModelSet, as_of: datetime, active_customer_days: int = 90) -> DataFrame:
    """One row per declared check: check_name, failures, severity, status.

    Column checks are named ``kind:model.column``; uniqueness counts repeated
    values, the others count violating rows. Rule checks carry their own name.
    Every check of a model except relationships (uniqueness, not-null,
    accepted values, ranges and row-level rules) comes out of one aggregation
    over that model, so a model is read and shuffled once for all of them and
    the plan stays small.
    """
    counted: dict[str, list[tuple[str, Column]]] = {m: [] for m in MODELS}
    for m, cols in NOT_NULL.items():
        counted[m] += [(f"not_null:{m}.{c}", F.col(c).isNull()) for c in cols]
    for m, c, values in ACCEPTED_VALUES:
        counted[m].append((f"accepted_values:{m}.{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    for m, c, lo, hi in ACCEPTED_RANGES:
        counted[m].append((f"accepted_range:{m}.{c}", out_of_range(c, lo, hi)))
    for name, (m, pred) in rule_predicates(as_of, active_customer_days).items():
        counted[m].append((name, pred))

    parts = []
    for m, checks in counted.items():
        # One pass per model: group by its key, count rows and violations per key,
        # then total; keys seen more than once are the uniqueness failures.
        key = models[m].columns[0]
        per_key = models[m].groupBy(key).agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(p).alias(f"__v{i}") for i, (_, p) in enumerate(checks)],
        )
        row = per_key.agg(
            F.count_if((F.col("__rows") > 1) & F.col(key).isNotNull()).alias("c0"),
            *[F.sum(f"__v{i}").alias(f"c{i + 1}") for i in range(len(checks))],
        )
        parts.append(_unstack(row, [f"unique:{m}.{key}"] + [name for name, _ in checks]))
    for child, col, parent, field in RELATIONSHIPS:
        missing = orphans(models[child], col, models[parent], field).agg(F.sum("failing_rows").alias("c0"))
        parts.append(_unstack(missing, [f"relationships:{child}.{col}"]))
    rec = revenue_reconciliation(models["mart_order_performance"], models["mart_customer_acquisition"])
    parts.append(_unstack(rec.agg(F.count(F.lit(1)).alias("c0")), ["check_revenue_reconciliation"]))

    every = union_all(parts)
    severity = F.when(F.col("check_name").isin(*WARN_ONLY), F.lit("warn")).otherwise(F.lit("error"))
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return every.withColumn("severity", severity).withColumn("status", status).select(
        "check_name", "failures", "severity", "status"
    )


def _unstack(row: DataFrame, names: list[str]) -> DataFrame:
    """A one-row frame of counts c0..cN to one (check_name, failures) row per count."""
    pairs = [
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(f"c{i}"), F.lit(0)).cast("long").alias("failures"))
        for i, n in enumerate(names)
    ]
    return row.select(F.explode(F.array(*pairs)).alias("r")).select("r.check_name", "r.failures")


def blocking(report: DataFrame, freshness: DataFrame) -> list[str]:
    """Names of the failed checks and stale sources that keep a run from being published; warnings don't."""
    failed = report.where(F.col("status") == "fail").select("check_name")
    stale = freshness.where(F.col("status") == "error").select(F.concat(F.lit("freshness:"), "source_table"))
    return sorted(r[0] for r in failed.union(stale).collect())


def assert_quality(report: DataFrame) -> None:
    """Raise when any blocking check failed; warnings pass."""
    failed = [r.check_name for r in report.where(F.col("status") == "fail").select("check_name").collect()]
    if failed:
        raise AssertionError(f"blocking data-quality checks failed: {', '.join(sorted(failed))}")


# -- source freshness -------------------------------------------------------------

FRESHNESS_SOURCES = ("shop_orders", "order_items", "shop_users")


def source_freshness(
    sources: dict[str, DataFrame], as_of: datetime, warn_after_hours: float = 24, error_after_hours: float = 72
) -> DataFrame:
    """Age of each source's newest created_at, graded pass, warn or error.

    An empty source has no age and is graded error.
    """
    clock = F.lit(as_of).cast("timestamp")
    parts = [
        df.agg(F.max("created_at").alias("max_created_at")).select(F.lit(name).alias("source_table"), "max_created_at")
        for name, df in sources.items()
    ]
    ages = union_all(parts).withColumn("age_hours", elapsed_hours(F.col("max_created_at"), clock))
    status = (
        F.when(F.col("age_hours").isNull(), F.lit("error"))
        .when(F.col("age_hours") <= warn_after_hours, F.lit("pass"))
        .when(F.col("age_hours") <= error_after_hours, F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return ages.select("source_table", "max_created_at", F.col("age_hours").cast("double"), status.alias("status"))
