"""Metric layer: consistently defined metrics sliceable by declared dimensions.

Two semantic models sit on built tables: ``order_items`` on the enriched
fact and ``customers`` on the lifetime-value report. Measures are aggregate
expressions; metrics are measures or formulas over aggregated measures,
optionally compared with the previous calendar period. ``query_metrics``
turns a request into one ``groupBy(...).agg(...)`` per semantic model over
item-level rows, so every metric is computed at the requested grain and
non-additive counts (distinct orders, distinct buyers) are never re-added.
Requests that mix both models aggregate each side separately and align the
results on the shared dimensions with a NULL-safe full outer join. Item
metrics can also be sliced by attributes of the customer who bought.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import WIDE_MONEY, fraction
from shoplens.operators import with_prior_period
from shoplens.operators.skew import join_dimension

ITEMS, CUSTOMERS = "order_items", "customers"


def _sum_when(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


# Measures: aggregate expressions over one semantic model's rows.
MEASURES: dict[str, tuple[str, Callable[[], Column]]] = {
    "total_revenue": (ITEMS, lambda: _sum_when(F.col("is_revenue_item"), F.col("sale_price"))),
    "total_cost": (ITEMS, lambda: _sum_when(F.col("is_revenue_item"), F.col("cost"))),
    "total_margin": (ITEMS, lambda: _sum_when(F.col("is_revenue_item"), F.col("item_margin"))),
    "total_items_sold": (ITEMS, lambda: _sum_when(F.col("is_revenue_item"), F.lit(1))),
    "total_items_returned": (ITEMS, lambda: _sum_when(F.col("is_returned"), F.lit(1))),
    "total_non_cancelled_items": (ITEMS, lambda: _sum_when(~F.col("is_cancelled"), F.lit(1))),
    "order_count": (ITEMS, lambda: F.count_distinct(F.when(F.col("is_revenue_item"), F.col("order_id")))),
    "customer_count": (ITEMS, lambda: F.count_distinct(F.when(F.col("is_revenue_item"), F.col("user_id")))),
    "gross_revenue_all": (ITEMS, lambda: F.sum("sale_price")),
    "returned_revenue": (ITEMS, lambda: _sum_when(F.col("is_returned"), F.col("sale_price"))),
    "total_customers": (CUSTOMERS, lambda: F.count("user_id")),
    "active_customers": (CUSTOMERS, lambda: _sum_when(F.col("customer_status") == "active", F.lit(1))),
    "total_lifetime_value": (CUSTOMERS, lambda: F.sum("lifetime_value")),
    "avg_lifetime_value": (CUSTOMERS, lambda: F.avg("lifetime_value")),
    "avg_customer_tenure": (CUSTOMERS, lambda: F.avg("customer_tenure_days")),
}


@dataclass(frozen=True)
class Metric:
    """A named formula over aggregated measures; ``prior`` measures come from the previous period."""

    name: str
    model: str
    measures: tuple[str, ...]
    formula: Callable[[dict[str, Column]], Column]
    prior: tuple[str, ...] = field(default=())
    offset_months: int = 1


METRICS: dict[str, Metric] = {
    m.name: m
    for m in [
        Metric("revenue", ITEMS, ("total_revenue",), lambda c: c["total_revenue"].cast(WIDE_MONEY)),
        Metric("gross_margin", ITEMS, ("total_margin",), lambda c: c["total_margin"].cast(WIDE_MONEY)),
        Metric("margin_rate", ITEMS, ("total_margin", "total_revenue"),
               lambda c: fraction(c["total_margin"], c["total_revenue"], 100)),
        Metric("orders", ITEMS, ("order_count",), lambda c: c["order_count"].cast("long")),
        Metric("average_order_value", ITEMS, ("total_revenue", "order_count"),
               lambda c: fraction(c["total_revenue"], c["order_count"])),
        Metric("items_sold", ITEMS, ("total_items_sold",), lambda c: c["total_items_sold"].cast("long")),
        Metric("revenue_mom_growth", ITEMS, ("total_revenue",),
               lambda c: fraction(c["total_revenue"] - c["prior_total_revenue"], c["prior_total_revenue"], 100),
               prior=("total_revenue",)),
        Metric("return_rate", ITEMS, ("total_items_returned", "total_non_cancelled_items"),
               lambda c: fraction(c["total_items_returned"], c["total_non_cancelled_items"], 100)),
        Metric("net_revenue", ITEMS, ("gross_revenue_all", "returned_revenue"),
               lambda c: (c["gross_revenue_all"] - c["returned_revenue"]).cast(WIDE_MONEY)),
        Metric("active_customer_count", CUSTOMERS, ("active_customers",),
               lambda c: c["active_customers"].cast("long")),
        Metric("customer_lifetime_value", CUSTOMERS, ("avg_lifetime_value",),
               lambda c: c["avg_lifetime_value"].cast("double")),
        Metric("revenue_per_customer", ITEMS, ("total_revenue", "customer_count"),
               lambda c: fraction(c["total_revenue"], c["customer_count"])),
    ]
}


def model_of(name: str) -> str:
    """The semantic model a metric or measure is computed on."""
    return METRICS[name].model if name in METRICS else MEASURES[name][0]


def _measure_as_metric(name: str) -> Metric:
    """A measure asked for by name is reported as aggregated, unrounded."""
    return Metric(name, MEASURES[name][0], (name,), lambda c: c[name])


@dataclass(frozen=True)
class TimeDim:
    """A time dimension rolled up to ``grain`` (day, week, month, quarter, year)."""

    name: str
    grain: str = "day"
    alias: str | None = None

    @property
    def output(self) -> str:
        return self.alias or f"{self.name}__{self.grain}"


# Dimensions: name -> expression, per semantic model. Time dimensions are days.
DIMENSIONS: dict[str, dict[str, Callable[[], Column]]] = {
    ITEMS: {
        "order_day": lambda: F.col("order_date"),
        "item_status": lambda: F.col("item_status"),
        "is_revenue_item": lambda: F.col("is_revenue_item").cast("string"),
        "is_returned": lambda: F.col("is_returned").cast("string"),
        "product_category": lambda: F.col("product_category"),
        "brand": lambda: F.col("brand"),
        "department": lambda: F.col("department"),
        "acquisition_channel": lambda: F.col("acquisition_channel"),
        "country": lambda: F.col("country"),
        "gender": lambda: F.col("gender"),
    },
    CUSTOMERS: {
        "first_order_date": lambda: F.col("first_order_date"),
        "acquisition_channel": lambda: F.col("acquisition_channel"),
        "country": lambda: F.col("country"),
        "gender": lambda: F.col("gender"),
        "customer_status": lambda: F.col("customer_status"),
        "age": lambda: F.col("age").cast("string"),
    },
}
TIME_DIMENSIONS = {ITEMS: "order_day", CUSTOMERS: "first_order_date"}
GRAINS = ("day", "week", "month", "quarter", "year")


def customer_only(dims: list[str | TimeDim]) -> list[str]:
    """Names of the dimensions that items have only through their customer."""
    names = [d.name if isinstance(d, TimeDim) else d for d in dims]
    return [n for n in names if n not in DIMENSIONS[ITEMS] and n in DIMENSIONS[CUSTOMERS]]


def with_customer(
    order_items: DataFrame, customers: DataFrame, attributes: list[str], hot: DataFrame | None = None
) -> DataFrame:
    """Items with ``attributes`` of their customer's row in the lifetime-value report.

    ``hot`` lists the customers with most items (see ``operators.hot_keys_of``); by default they are counted on the items.
    """
    wanted = list(dict.fromkeys(attributes))
    own = customers.select("user_id", *wanted)
    return join_dimension(order_items.drop(*wanted), own, "user_id", "order_item_id", hot=hot)


def _expression(model: str, name: str) -> Column:
    for known in (model, CUSTOMERS) if model == ITEMS else (model,):
        if name in DIMENSIONS[known]:
            return DIMENSIONS[known][name]()
    raise ValueError(f"{name} is not a dimension of {model}")


def _dimension(model: str, dim: str | TimeDim) -> Column:
    if isinstance(dim, TimeDim):
        if dim.grain not in GRAINS:
            raise ValueError(f"unknown grain {dim.grain!r}; use one of {GRAINS}")
        day = _expression(model, dim.name)
        rolled = day if dim.grain == "day" else F.date_trunc(dim.grain, day).cast("date")
        return rolled.alias(dim.output)
    return _expression(model, dim).alias(dim)


def _name(dim: str | TimeDim) -> str:
    return dim.output if isinstance(dim, TimeDim) else dim


def _model_query(rows: DataFrame, model: str, metrics: list[Metric], by: list, where: Column | None) -> DataFrame:
    needed = sorted({m for metric in metrics for m in metric.measures + metric.prior})
    names = [_name(d) for d in by]
    src = rows if where is None else rows.where(where)
    grouped = src.groupBy(*[_dimension(model, d) for d in by]).agg(*[MEASURES[m][1]().alias(m) for m in needed])
    priors = sorted({(p, m.offset_months) for m in metrics for p in m.prior})
    if priors:
        time_dims = [d for d in by if isinstance(d, TimeDim)]
        if len(time_dims) != 1:
            raise ValueError("period-over-period metrics need exactly one time dimension")
        if time_dims[0].grain != "month":
            raise ValueError(f"month-over-month metrics need the month grain, not {time_dims[0].grain!r}")
        period = time_dims[0].output
        others = [n for n in names if n != period]
        for measure, months in priors:
            grouped = with_prior_period(grouped, period, others, measure, months, alias=f"prior_{measure}")
    cols = {c: F.col(c) for c in grouped.columns}
    return grouped.select(*names, *[m.formula(cols).alias(m.name) for m in metrics])


def query_metrics(
    metrics: list[str],
    by: list[str | TimeDim] = (),
    order_items: DataFrame | None = None,
    customers: DataFrame | None = None,
    where: Column | None = None,
    keep: Column | None = None,
    hot_customers: DataFrame | None = None,
) -> DataFrame:
    """Compute named ``metrics`` grouped by ``by`` from item-level rows, on demand.

    ``metrics`` may also name measures (for example ``total_cost``). ``order_items``
    is the enriched fact and ``customers`` the lifetime-value report; pass the
    ones the metrics need. Item metrics by a customer attribute, such as
    ``customer_status``, need both. ``where`` restricts rows before
    aggregating; ``keep`` picks result rows afterwards, which is how a time
    window is applied to period-over-period metrics without losing the
    predecessor of its first period. Without ``by`` the result is one row.
    ``hot_customers`` saves a count of the items when they are joined to customers.
    """
    by = list(by)
    unknown = [m for m in metrics if m not in METRICS and m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown metrics or measures: {unknown}")
    per_model: dict[str, list[Metric]] = {}
    for name in metrics:
        metric = METRICS.get(name) or _measure_as_metric(name)
        per_model.setdefault(metric.model, []).append(metric)
    tables = {ITEMS: order_items, CUSTOMERS: customers}
    parts = []
    for model, ms in per_model.items():
        if tables[model] is None:
            raise ValueError(f"metrics {[m.name for m in ms]} need the {model} rows")
        rows = tables[model]
        if model == ITEMS and (attributes := customer_only(by)):
            if customers is None:
                raise ValueError(f"dimensions {attributes} need the {CUSTOMERS} rows")
            rows = with_customer(rows, customers, attributes, hot_customers)
        parts.append(_model_query(rows, model, ms, by, where))
    names = [_name(d) for d in by]
    if len(parts) == 1:
        result = parts[0]
    elif not names:
        result = reduce(lambda a, b: a.crossJoin(b), parts)  # one-row aggregates
    else:
        result = reduce(lambda a, b: _align(a, b, names), parts)
    result = result.select(*names, *metrics)
    return result if keep is None else result.where(keep)


def measures_by_dimension(order_items: DataFrame, customers: DataFrame, hot_customers: DataFrame | None = None) -> DataFrame:
    """Total cost, total lifetime value and average tenure for every value of every dimension.

    One pass per model: each row gives one (dimension, value) pair per
    dimension, which are summed before they are shuffled. Customer measures
    are NULL for dimensions that only items have.
    """

    def pairs(model: str, names: list[str]) -> Column:
        return F.explode(F.array(*[
            F.struct(F.lit(n).alias("dimension"), _expression(model, n).cast("string").alias("value")) for n in names
        ]))

    shared = list(DIMENSIONS[CUSTOMERS])
    items = with_customer(order_items, customers, customer_only(shared), hot_customers)
    cost = F.when(F.col("is_revenue_item"), F.col("cost")).otherwise(F.lit(0))
    by_item = (
        items.select(pairs(ITEMS, list(dict.fromkeys([*DIMENSIONS[ITEMS], *shared]))).alias("d"), cost.alias("cost"))
        .groupBy("d.dimension", "d.value")
        .agg(F.sum("cost").cast(WIDE_MONEY).alias("total_cost"))
    )
    by_customer = (
        customers.select(pairs(CUSTOMERS, shared).alias("d"), "lifetime_value", "customer_tenure_days")
        .groupBy("d.dimension", "d.value")
        .agg(
            F.sum("lifetime_value").cast(WIDE_MONEY).alias("total_lifetime_value"),
            F.avg("customer_tenure_days").cast("double").alias("avg_customer_tenure"),
        )
    )
    return _align(by_item, by_customer, ["dimension", "value"])


def _align(a: DataFrame, b: DataFrame, names: list[str]) -> DataFrame:
    """Full outer join on the shared dimensions, NULL matching NULL."""
    bb = b.select(*[F.col(n).alias(f"__r_{n}") for n in names], *[c for c in b.columns if c not in names])
    cond = reduce(lambda x, y: x & y, [a[n].eqNullSafe(bb[f"__r_{n}"]) for n in names])
    joined = a.join(bb, cond, "full_outer")
    return joined.select(
        *[F.coalesce(a[n], bb[f"__r_{n}"]).alias(n) for n in names],
        *[c for c in a.columns if c not in names],
        *[c for c in b.columns if c not in names],
    )
