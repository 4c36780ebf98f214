"""Every check reports a planted fault, and the report grades checks correctly."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans import quality
from shoplens.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def models(spark, sf0001):
    w = Warehouse(spark, sf0001)
    built = {name: w.model(name) for name in quality.MODELS}
    # Persisted so that corrupting one model below does not rebuild the others.
    return w, {k: spark.createDataFrame(v.collect(), v.schema) for k, v in built.items()}


def _with(models, name, df):
    tables = dict(models)
    tables[name] = df
    return quality.ModelSet(tables)


def test_report_has_one_row_per_declared_check(models):
    w, m = models
    report = quality.quality_report(quality.ModelSet(m), w.as_of).collect()
    names = [r.check_name for r in report]
    assert len(names) == len(set(names)) == 68 + 8
    assert sum(n.startswith("not_null:") for n in names) == 39
    assert sum(n.startswith("accepted_range:") for n in names) == 12
    severities = {r.check_name: r.severity for r in report}
    assert severities["check_overpriced_items"] == "warn"
    assert severities["check_returns_without_date"] == "warn"
    for r in report:
        assert r.status == ("pass" if r.failures == 0 else ("warn" if r.severity == "warn" else "fail"))


def test_planted_faults_are_caught(models):
    w, m = models
    enriched = m["int_order_items_enriched"]
    ltv = m["mart_customer_lifetime_value"]
    first = enriched.limit(1)
    bad_revenue = enriched.unionByName(
        first.withColumn("order_item_id", F.lit(-1)).withColumn("item_status", F.lit("Cancelled"))
        .withColumn("is_revenue_item", F.lit(True))
    )
    assert quality.cancelled_in_revenue(bad_revenue).count() == 1
    bad_returned = enriched.unionByName(
        first.withColumn("order_item_id", F.lit(-2)).withColumn("item_status", F.lit("Returned"))
        .withColumn("is_revenue_item", F.lit(True))
    )
    assert quality.returned_in_revenue(bad_returned).count() == 1
    stale = ltv.where("customer_status = 'lapsed'").limit(1).withColumn("customer_status", F.lit("active"))
    assert quality.stale_active_customers(stale, w.as_of).count() == 1
    never = ltv.where("customer_status = 'active'").limit(1).withColumn("customer_status", F.lit("never_ordered"))
    assert quality.never_ordered_with_value(never).count() == 1
    perf = m["mart_order_performance"]
    shifted = perf.withColumn("gross_revenue", F.col("gross_revenue") + F.lit(Decimal("0.02")))
    rec = quality.revenue_reconciliation(shifted.limit(1), m["mart_customer_acquisition"]).collect()
    assert len(rec) == 1 and rec[0].discrepancy > 0
    assert quality.revenue_reconciliation(perf, m["mart_customer_acquisition"]).count() == 0

    dup_users = m["stg_users"].unionByName(m["stg_users"].limit(1))
    keys = quality.unique_keys(_with(m, "stg_users", dup_users)).collect()
    assert [(r.model, r.occurrences) for r in keys] == [("stg_users", 2)]
    bad_status = m["stg_orders"].unionByName(
        m["stg_orders"].limit(1).withColumn("order_id", F.lit(-5)).withColumn("order_status", F.lit("On Hold"))
    )
    values = quality.accepted_values(_with(m, "stg_orders", bad_status)).where("model = 'stg_orders'").collect()
    assert ("On Hold", 1) in [(r.value, r.failing_rows) for r in values]
    neg = m["stg_products"].withColumn("cost", F.lit(Decimal("-1.00")).cast("decimal(18,2)"))
    ranges = {(r.model, r.column_name): r.failing_rows for r in quality.accepted_ranges(_with(m, "stg_products", neg)).collect()}
    assert ranges[("stg_products", "cost")] == m["stg_products"].count()
    nulls = m["stg_users"].withColumn("acquisition_channel", F.lit(None).cast("string"))
    nn = {(r.model, r.column_name): r.failing_rows for r in quality.not_null_counts(_with(m, "stg_users", nulls)).collect()}
    assert nn[("stg_users", "acquisition_channel")] == m["stg_users"].count()


def test_assert_quality_blocks_only_on_errors(spark):
    ok = spark.createDataFrame([("a", 3, "warn", "warn"), ("b", 0, "error", "pass")], "check_name string, failures long, severity string, status string")
    quality.assert_quality(ok)
    bad = spark.createDataFrame([("c", 1, "error", "fail")], "check_name string, failures long, severity string, status string")
    with pytest.raises(AssertionError):
        quality.assert_quality(bad)


def test_freshness_grades(spark):
    from datetime import datetime, timedelta, timezone

    now = datetime(2025, 1, 1, tzinfo=timezone.utc)
    def src(hours):
        return spark.createDataFrame([(now - timedelta(hours=hours),)], "created_at timestamp")
    empty = spark.createDataFrame([], "created_at timestamp")
    got = quality.source_freshness({"a": src(23), "b": src(25), "c": src(73), "d": empty, "e": src(-2)}, now).collect()
    assert {r.source_table: r.status for r in got} == {"a": "pass", "b": "warn", "c": "error", "d": "error", "e": "pass"}
    assert {r.source_table: r.age_hours for r in got}["b"] == pytest.approx(25.0)


def test_report_counts_agree_with_the_individual_checks(models):
    w, m = models
    ms = quality.ModelSet(m)
    report = {r.check_name: r.failures for r in quality.quality_report(ms, w.as_of).collect()}
    for r in quality.not_null_counts(ms).collect():
        assert report[f"not_null:{r.model}.{r.column_name}"] == r.failing_rows
    for r in quality.accepted_ranges(ms).collect():
        assert report[f"accepted_range:{r.model}.{r.column_name}"] == r.failing_rows
    values = {}
    for r in quality.accepted_values(ms).collect():
        values[f"accepted_values:{r.model}.{r.column_name}"] = values.get(f"accepted_values:{r.model}.{r.column_name}", 0) + r.failing_rows
    for name in [n for n in report if n.startswith("accepted_values:")]:
        assert report[name] == values.get(name, 0)
    rel = {}
    for r in quality.relationships(ms).collect():
        rel[f"relationships:{r.model}.{r.column_name}"] = rel.get(f"relationships:{r.model}.{r.column_name}", 0) + r.failing_rows
    for name in [n for n in report if n.startswith("relationships:")]:
        assert report[name] == rel.get(name, 0)
    enriched, ltv = m["int_order_items_enriched"], m["mart_customer_lifetime_value"]
    assert report["check_overpriced_items"] == quality.overpriced_items(enriched).count()
    assert report["check_returns_without_date"] == quality.returns_without_date(enriched).count()
    assert report["check_future_items"] == quality.future_items(m["stg_order_items"], w.as_of).count()
    assert report["check_stale_active_customers"] == quality.stale_active_customers(ltv, w.as_of).count()
