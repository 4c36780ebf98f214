"""Predictive jobs trained with Spark ML on the enriched fact.

Features are built with DataFrame expressions and aggregates; training and
scoring are Spark ML estimators, so both scale out with the data. Time-based
splits keep every feature strictly before the period it predicts.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import WIDE_MONEY, fraction
from shoplens.plans.marts import revenue_items

SEED = 7


def _target_rate(train: DataFrame, key: str, label: str, prior_weight: float = 20.0) -> DataFrame:
    """Smoothed training rate of ``label`` per ``key`` (shrunk toward the overall rate)."""
    overall = train.agg(F.avg(F.col(label).cast("double")).alias("__p"))
    per_key = train.groupBy(key).agg(F.sum(F.col(label).cast("double")).alias("__s"), F.count(F.lit(1)).alias("__n"))
    return per_key.crossJoin(overall).select(  # one-row overall rate
        key, ((F.col("__s") + prior_weight * F.col("__p")) / (F.col("__n") + prior_weight)).alias(f"{key}_rate")
    )


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# -- return propensity ---------------------------------------------------------------

RETURN_CATEGORICAL = ["product_category", "department", "acquisition_channel", "country", "gender"]


def return_features(enriched: DataFrame) -> DataFrame:
    """Non-cancelled items with features known at the time of sale."""
    rows = enriched.where(F.col("is_cancelled") == F.lit(False))
    sale, retail, cost = (F.col(c).cast("double") for c in ("sale_price", "retail_price", "cost"))
    tenure = F.datediff(F.col("order_date"), F.to_date("user_created_at")).cast("double")
    return rows.select(
        "order_item_id", "order_date", "is_returned", "brand",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in RETURN_CATEGORICAL],
        F.coalesce(sale, F.lit(0.0)).alias("f_sale_price"),
        F.coalesce(retail, F.lit(0.0)).alias("f_retail_price"),
        F.coalesce(F.try_divide(sale, retail), F.lit(1.0)).alias("f_price_ratio"),
        F.coalesce(F.try_divide(sale - cost, sale), F.lit(0.0)).alias("f_margin_ratio"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("f_age"),
        F.col("age").isNull().cast("double").alias("f_age_missing"),
        F.coalesce(tenure, F.lit(0.0)).alias("f_tenure_days"),
        F.month("order_date").cast("double").alias("f_month"),
    )


def return_propensity(enriched: DataFrame, split: str = "2024-07-01") -> DataFrame:
    """Probability that each item sold on or after ``split`` is returned.

    A logistic regression learns from items sold before ``split`` with their
    return outcome. Return rates differ by category and by price, so the
    features are the category's smoothed training return rate, the log of the
    sale price and the sale price relative to the list price. Customer
    attributes were tried and only added noise.
    """
    rows = return_features(enriched).withColumn("f_log_price", F.log1p("f_sale_price"))
    cutoff = F.to_date(F.lit(split))
    label = F.col("is_returned").cast("double")
    train = rows.where((F.col("order_date") < cutoff) & F.col("is_returned").isNotNull())
    test = rows.where(F.col("order_date") >= cutoff)
    category_rate = _target_rate(train, "product_category", "is_returned")
    overall = train.agg(F.avg(label).alias("__p"))

    def with_rate(df: DataFrame) -> DataFrame:
        joined = df.join(category_rate, "product_category", "left").crossJoin(overall)  # one-row overall rate
        return joined.withColumn("f_category_rate", F.coalesce("product_category_rate", "__p"))

    assembler = VectorAssembler(inputCols=["f_category_rate", "f_log_price", "f_price_ratio"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(with_rate(train).withColumn("label", label))
    scored = model.transform(with_rate(test))
    return scored.select("order_item_id", _probability(scored).alias("return_probability"))


def category_rate_baseline(enriched: DataFrame, split: str = "2024-07-01") -> DataFrame:
    """Each test item scored by its category's training return rate (a reference to beat)."""
    rows = return_features(enriched)
    cutoff = F.to_date(F.lit(split))
    train = rows.where((F.col("order_date") < cutoff) & F.col("is_returned").isNotNull())
    test = rows.where(F.col("order_date") >= cutoff)
    plain = train.groupBy("product_category").agg(F.avg(F.col("is_returned").cast("double")).alias("rate"))
    return test.join(plain, "product_category", "left").select(
        "order_item_id", F.coalesce("rate", F.lit(0.0)).alias("return_probability")
    )


# -- lapse risk -------------------------------------------------------------------------


def buyer_features(enriched: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Per customer with a revenue item before ``cutoff``: recency, frequency, value, tenure, profile."""
    before = revenue_items(enriched).where(F.col("order_date") < F.lit(cutoff))
    per_order = before.groupBy("user_id", "order_id").agg(
        F.sum("sale_price").alias("revenue"), F.count(F.lit(1)).alias("items"), F.min("order_date").alias("day")
    )
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.max("day").alias("last_day"),
        F.min("day").alias("first_day"),
        F.count_distinct(F.trunc("day", "month")).alias("active_months"),
    )
    at = F.lit(cutoff)
    return per_user.join(users.select("user_id", "acquisition_channel", "gender", "age"), "user_id", "left").select(
        "user_id",
        F.datediff(at, "last_day").cast("long").alias("recency_days"),
        F.col("orders").cast("long"),
        F.col("revenue").cast(WIDE_MONEY).alias("revenue"),
        F.datediff(at, "first_day").cast("double").alias("f_tenure_days"),
        F.datediff(at, "last_day").cast("double").alias("f_recency_days"),
        F.log1p(F.col("orders").cast("double")).alias("f_log_orders"),
        F.log1p(F.col("items").cast("double")).alias("f_log_items"),
        F.log1p(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))).alias("f_log_revenue"),
        F.col("active_months").cast("double").alias("f_active_months"),
        fraction(F.col("active_months"), F.months_between(at, "first_day") + F.lit(1.0)).alias("f_month_share"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("f_age"),
        F.coalesce("acquisition_channel", F.lit("unknown")).alias("acquisition_channel"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
    )


def lapse_labels(enriched: DataFrame, start: date, days: int = 90) -> DataFrame:
    """Customers with a revenue item in [start, start + days)."""
    end = start + timedelta(days=days)
    return (
        revenue_items(enriched)
        .where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
        .select("user_id")
        .distinct()
        .withColumn("__bought", F.lit(True))
    )


def lapse_risk(enriched: DataFrame, users: DataFrame, as_of: datetime, horizon_days: int = 90) -> DataFrame:
    """Probability that each buying customer places no revenue order in the next ``horizon_days``.

    Scored at ``as_of`` minus the horizon so the real outcome is known and
    reported beside the prediction (``lapsed``); trained one horizon earlier.
    """
    score_at = as_of.date() - timedelta(days=horizon_days)
    train_at = score_at - timedelta(days=horizon_days)

    def labelled(cutoff: date) -> DataFrame:
        feats = buyer_features(enriched, users, cutoff)
        bought = lapse_labels(enriched, cutoff, horizon_days)
        return feats.join(bought, "user_id", "left").withColumn(
            "label", F.col("__bought").isNull().cast("double")
        ).drop("__bought")

    numeric = ["f_tenure_days", "f_recency_days", "f_log_orders", "f_log_items", "f_log_revenue",
               "f_active_months", "f_month_share", "f_age"]
    cats = ["acquisition_channel", "gender"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats] + [
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + numeric, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(labelled(train_at).fillna(0.0, subset=numeric))
    scored = model.transform(labelled(score_at).fillna(0.0, subset=numeric))
    return scored.select(
        "user_id", "recency_days", "orders", "revenue",
        _probability(scored).alias("lapse_probability"),
        (F.col("label") == 1.0).alias("lapsed"),
    )


# -- segments -----------------------------------------------------------------------------


def customer_segments(ltv: DataFrame, as_of: datetime, k: int = 4) -> DataFrame:
    """Group buying customers by recency, frequency and monetary value with k-means.

    The three values are log-scaled and standardised before clustering.
    Segments are numbered by mean lifetime value, highest first.
    """
    run_date = F.lit(as_of.date())
    buyers = ltv.where(F.col("total_orders") > 0).select(
        "user_id",
        F.datediff(run_date, "last_order_date").alias("recency_days"),
        F.col("total_orders").alias("orders"),
        F.col("lifetime_value"),
    )
    feats = buyers.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("r"),
        F.log1p(F.col("orders").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("lifetime_value").cast("double"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=50),
    ])
    clustered = pipeline.fit(feats).transform(feats)
    profile = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("orders").alias("avg_orders"),
        F.avg(F.col("lifetime_value").cast("double")).alias("avg_lifetime_value"),
        F.sum("lifetime_value").cast(WIDE_MONEY).alias("total_lifetime_value"),
    )
    order = Window.orderBy(F.col("avg_lifetime_value").desc(), "cluster")  # one row per segment
    return profile.select(
        F.row_number().over(order).cast("long").alias("segment"),
        "customers", "avg_recency_days", "avg_orders", "avg_lifetime_value", "total_lifetime_value",
    )
