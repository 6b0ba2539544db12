"""Forecast and classification jobs."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import quarter_index
from tillroll.functions.text import clean_method
from tillroll.operators.baskets import leaf_items, parent_items
from tillroll.operators.models import (
    forecast_backtest,
    holdout_auc,
    holdout_flag,
    quarterly_forecast,
    score_refund_model,
    train_refund_model,
)
from tillroll.operators.quality import KNOWN_STATUSES
from tillroll.operators.baskets import is_refund
from tillroll.plans.common import orders_of, period_counts, tables
from tillroll.session import scratch_path, stored


def _quarter_counts_and_cutoff(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Leaf quarter counts and the index of the last complete quarter.

    The quarter holding the latest order time is complete only when that
    time falls on its last day; otherwise the quarter before it is the last
    complete one.
    """
    t = tables(spark, data_dir)
    counts = stored(period_counts(t, "quarter"), "quarter-counts")
    last = int(counts.agg(F.max(quarter_index("year_quarter"))).first()[0])
    last_day = F.last_day(F.make_date(F.lit(last // 4), F.lit(last % 4 * 3 + 3), F.lit(1)))
    # Few orders are of that day: lines of others are dropped first.
    complete = not orders_of(t, orders_filter=F.to_date("order_ts") == last_day).isEmpty()
    cutoff = last if complete else last - 1
    return counts, cutoff


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per leaf forecast for the four quarters after the last complete quarter."""
    counts, cutoff = _quarter_counts_and_cutoff(spark, data_dir)
    hist = counts.where(quarter_index("year_quarter") <= cutoff)
    fc = quarterly_forecast(hist, "leaf", cutoff, 4)
    return fc.select(
        "leaf",
        "year_quarter",
        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        F.greatest(F.col("lower"), F.lit(0.0)).alias("lower"),
        "upper",
    )


def category_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check of the forecast: refit with the last four complete quarters
    held out; mean absolute percentage error of the model and of repeating each
    leaf's last held-in quarter."""
    counts, cutoff = _quarter_counts_and_cutoff(spark, data_dir)
    return forecast_backtest(counts, "leaf", cutoff, 4)


def refund_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf basket of an order with a known status: features
    (leaves, trimmed method, channel), label and the fixed holdout flag."""
    b = orders_of(tables(spark, data_dir), ["payment_method", "payment_status", "channel"]).where(
        F.col("payment_status").isin(*KNOWN_STATUSES)
    )
    return b.select(
        "order_id",
        leaf_items().alias("items"),
        parent_items().alias("parents"),
        F.coalesce(clean_method("payment_method"), F.lit("none")).alias("method"),
        F.col("channel"),
        F.when(is_refund("payment_status"), 1.0).otherwise(0.0).alias("label"),
        holdout_flag("order_id").alias("in_holdout"),
    )


def refund_risk_model_to(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[DataFrame, float]:
    """Train, save the fitted pipeline under ``model_dir`` with its holdout AUC,
    and score every order."""
    ex = stored(refund_examples(spark, data_dir), "refund-examples")
    model = train_refund_model(ex)
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    scored = stored(score_refund_model(model, ex), "refund-scores")
    auc = holdout_auc(scored)
    spark.createDataFrame([(json.dumps({"holdout_auc": auc}),)], "value string").write.mode("overwrite").text(
        os.path.join(model_dir, "metrics")
    )
    return scored, auc


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund probability of every order with a known status, from a model
    trained outside a fixed holdout fifth; the model is saved under the
    checkpoint root."""
    scored, _ = refund_risk_model_to(spark, data_dir, scratch_path(spark, "refund-model"))
    return scored
