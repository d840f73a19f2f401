"""Churn risk: the chance that a known customer makes no purchase in the next 90 days.

Training examples come from history: behaviour up to a cutoff 90 days before
the latest purchase, labelled by whether the customer bought in the 90 days
after it.  The fitted logistic regression then scores behaviour up to the
latest purchase.  Features are per-customer aggregates computed with
partial aggregation; the model is fitted by MLlib's distributed optimizer.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.scalars import with_scalars
from tillbook.functions.time import MICROS_PER_DAY, elapsed_micros
from tillbook.operators.cleaning import purchases
from tillbook.plans.tables import stored_once

HORIZON_DAYS = 90
FEATURES = ["recency_days", "tenure_days", "orders", "log_spend", "log_order_value", "products", "orders_last_90"]


def behaviour(dated_purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Per-customer features of purchases at or before ``cutoff`` (a column of ``dated_purchases``)."""
    before = dated_purchases.where(F.col("invoicedate") <= cutoff)
    days_before = elapsed_micros("invoicedate", cutoff) / MICROS_PER_DAY
    agg = before.groupBy("customerid").agg(
        F.min(days_before).alias("recency_days"),
        F.max(days_before).alias("tenure_days"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("totalamount").cast("double").alias("_spend"),
        F.count_distinct("stockcode").alias("products"),
        F.count_distinct(F.when(days_before <= HORIZON_DAYS, F.col("invoice"))).alias("orders_last_90"),
    )
    return agg.select(
        "customerid",
        "recency_days",
        "tenure_days",
        F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.col("_spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.col("_spend") / F.greatest(F.col("orders"), F.lit(1)), F.lit(0.0))).alias(
            "log_order_value"
        ),
        F.col("products").cast("double").alias("products"),
        F.col("orders_last_90").cast("double").alias("orders_last_90"),
    )


def training_examples(known: DataFrame) -> DataFrame:
    """Features up to the training cutoff, with label 1 when no purchase follows within 90 days."""
    dated = purchases(known).where(F.col("invoicedate").isNotNull())
    anchor = dated.agg(F.max("invoicedate").alias("_anchor"))
    dated = with_scalars(dated, anchor).withColumn(
        "_cutoff", F.col("_anchor") - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    )
    features = behaviour(dated, F.col("_cutoff"))
    after = dated.where(F.col("invoicedate") > F.col("_cutoff")).select("customerid").distinct()
    return features.join(after.withColumn("_bought", F.lit(1)), "customerid", "left").select(
        *features.columns,
        F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0).alias("label"),
    )


def current_behaviour(known: DataFrame) -> DataFrame:
    """Features of every known customer at the latest purchase.

    A customer without a dated purchase counts as inactive for as long as anyone has been known.
    """
    dated = purchases(known).where(F.col("invoicedate").isNotNull())
    anchor = dated.agg(F.max("invoicedate").alias("_anchor"))
    active = behaviour(with_scalars(dated, anchor), F.col("_anchor"))
    longest = active.agg(F.coalesce(F.max("tenure_days"), F.lit(0.0)).alias("_longest"))
    everyone = known.where(F.col("customerid").isNotNull()).select("customerid").distinct()
    filled = {
        name: F.coalesce(F.col(name), F.col("_longest") if name == "recency_days" else F.lit(0.0)) for name in FEATURES
    }
    return with_scalars(everyone.join(active, "customerid", "left"), longest).withColumns(filled).drop("_longest")


def _pipeline_parts():
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    return assembler, scaler


def fit_churn_model(examples: DataFrame):
    """Fit the scaler and logistic regression; returns (assembler, scaler model, classifier model)."""
    assembler, scaler = _pipeline_parts()
    assembled = assembler.transform(examples)
    scaler_model = scaler.fit(assembled)
    train = scaler_model.transform(assembled).checkpoint(eager=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return assembler, scaler_model, lr.fit(train)


def score(models, features: DataFrame) -> DataFrame:
    assembler, scaler_model, classifier = models
    scored = classifier.transform(scaler_model.transform(assembler.transform(features)))
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_risk_scores(known: DataFrame) -> DataFrame:
    """Per known customer: features at the latest purchase, churn probability and risk band."""
    columns = ["customerid", "invoice", "invoicedate", "stockcode", "totalamount", "is_return"]
    known = stored_once(known.select(*columns), "churn_lines")
    models = fit_churn_model(stored_once(training_examples(known), "churn_examples"))
    scored = score(models, current_behaviour(known))
    p = F.col("churn_probability")
    band = F.when(p >= 0.7, "high").when(p >= 0.4, "medium").otherwise("low")
    return scored.select(
        "customerid",
        "recency_days",
        F.col("orders").cast("long").alias("orders"),
        p.cast("double").alias("churn_probability"),
        band.alias("risk_band"),
    )
