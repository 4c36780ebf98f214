"""Learning jobs: held-out quality against simple references."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens.plans import models
from shoplens.plans.warehouse import Warehouse


def test_return_model_beats_category_rates_on_later_sales(spark, sf001):
    w = Warehouse(spark, sf001)
    truth = w.enriched.select("order_item_id", F.col("is_returned").cast("double").alias("label")).where(
        "label IS NOT NULL"
    )
    scored = models.return_propensity(w.enriched)
    test_rows = w.enriched.where("is_cancelled = false AND order_date >= DATE'2024-07-01'").count()
    assert scored.count() == test_rows
    assert scored.where("return_probability < 0 OR return_probability > 1").count() == 0
    ev = BinaryClassificationEvaluator(rawPredictionCol="return_probability", labelCol="label")
    model_auc = ev.evaluate(scored.join(truth, "order_item_id"))
    base_auc = ev.evaluate(models.category_rate_baseline(w.enriched).join(truth, "order_item_id"))
    assert model_auc >= base_auc


def test_lapse_model_ranks_better_than_chance(spark, sf001):
    w = Warehouse(spark, sf001)
    scored = models.lapse_risk(w.enriched, w.stg_users, w.as_of)
    ev = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="y")
    assert ev.evaluate(scored.withColumn("y", F.col("lapsed").cast("double"))) > 0.6


def test_segments_cover_every_buyer(spark, sf0001):
    w = Warehouse(spark, sf0001)
    seg = models.customer_segments(w.customer_lifetime_value, w.as_of, k=4).collect()
    buyers = w.customer_lifetime_value.where("total_orders > 0").count()
    assert sorted(r.segment for r in seg) == [1, 2, 3, 4]
    assert sum(r.customers for r in seg) == buyers
    values = [r.avg_lifetime_value for r in sorted(seg, key=lambda r: r.segment)]
    assert values == sorted(values, reverse=True)
