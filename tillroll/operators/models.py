"""Learned models: quarterly demand forecasts per category and a refund-risk
classifier.

Forecasting fits one small model per category with ``applyInPandas``: each
group is one category's quarterly history (bounded by the calendar, not by
the data volume), so per-group NumPy least squares is the right tool and the
categories are spread over the executors. The classifier is a Spark ML
pipeline over the whole order table.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import quarter_index, quarter_label
from tillroll.session import stored

# z-value of a central 80% interval of a normal distribution.
Z80 = 1.2815515655446004

FORECAST_SCHEMA = "key string, qidx int, forecast double, lower double, upper double"


def _design(qidx: np.ndarray, t0: int) -> np.ndarray:
    """Intercept, linear trend and three quarter-of-year indicators."""
    t = (qidx - t0).astype(float)
    qoy = qidx % 4
    cols = [np.ones_like(t), t] + [(qoy == k).astype(float) for k in (1, 2, 3)]
    return np.column_stack(cols)


# Strength of the pull of a category's trend and season towards the pooled
# ones, in orders per quarter: a category with far fewer orders than this per
# quarter follows the pooled shape, one with far more follows its own.
PRIOR_ORDERS = 10.0


def pooled_shape(history: pd.DataFrame, t0: int) -> np.ndarray:
    """Trend and quarter-of-year effects of the summed series, by least
    squares on log totals: ``[level, trend, q2, q3, q4]``."""
    q = history["qidx"].to_numpy()
    y = np.log(history["orders"].to_numpy().astype(float))
    x = _design(q, t0)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta


def fit_forecast(
    history: pd.DataFrame, horizon_start: int, horizon: int, t0: int, pooled: np.ndarray
) -> pd.DataFrame:
    """Forecast one category's quarters ``horizon_start .. +horizon-1``.

    ``history`` has ``key, qidx, orders`` (quarters with orders). The model
    is log-linear: log(orders) = level + trend * t + quarter-of-year effect,
    fitted by least squares with the trend and quarter effects pulled towards
    the pooled ones by a ridge term whose strength is ``PRIOR_ORDERS`` over
    the category's mean orders per quarter. (Weighting by counts was tried
    and biases the level upwards when counts are small.) The 80% interval
    comes from the residual spread in log space.
    """
    h = history.sort_values("qidx")
    key = h["key"].iloc[0]
    q = h["qidx"].to_numpy()
    counts = h["orders"].to_numpy().astype(float)
    y = np.log(counts)
    x = _design(q, t0)
    n = len(h)
    t = (q - t0).astype(float)
    spread_t = float(np.var(t)) if n > 1 else 1.0
    # The pull towards the pooled shape weighs PRIOR_ORDERS against the
    # category's mean orders per quarter: thin categories lean on the pool.
    strength = PRIOR_ORDERS / max(float(np.mean(counts)), 1.0)
    penalty = strength * n * np.diag([0.0, max(spread_t, 1.0), 1.0, 1.0, 1.0])
    prior = np.array([0.0, *pooled[1:]])
    beta = np.linalg.solve(x.T @ x + penalty, x.T @ y + penalty @ prior)
    resid = y - x @ beta
    sigma = float(np.sqrt(np.sum(resid**2) / max(n - 1, 1))) if n > 1 else 0.5
    future = np.arange(horizon_start, horizon_start + horizon)
    pred = _design(future, t0) @ beta
    steps = np.arange(1, horizon + 1)
    spread = Z80 * sigma * np.sqrt(1.0 + steps / max(n, 1))
    return pd.DataFrame(
        {
            "key": key,
            "qidx": future.astype("int32"),
            "forecast": np.exp(pred),
            "lower": np.exp(pred - spread),
            "upper": np.exp(pred + spread),
        }
    )


def quarterly_forecast(counts: DataFrame, key_col: str, cutoff_qidx: int, horizon: int = 4) -> DataFrame:
    """Forecast ``horizon`` quarters after ``cutoff_qidx`` per ``key_col``.

    ``counts`` has ``key_col, year_quarter, orders``; only quarters up to the
    cutoff are used. The pooled shape is fitted on the per-quarter totals (one
    row per quarter, bounded by the calendar); each key's model is then
    fitted in its own group. Returns ``key_col, year_quarter, forecast,
    lower, upper``.
    """
    hist = counts.select(
        F.col(key_col).alias("key"), quarter_index("year_quarter").cast("int").alias("qidx"), F.col("orders")
    ).where(F.col("qidx") <= cutoff_qidx)
    totals = hist.groupBy("qidx").agg(F.sum("orders").alias("orders")).toPandas()
    start = cutoff_qidx + 1
    if totals.empty:
        return counts.sparkSession.createDataFrame(
            [], f"{key_col} string, year_quarter string, forecast double, lower double, upper double"
        )
    t0 = int(totals["qidx"].min())
    pooled = pooled_shape(totals, t0) if len(totals) >= 5 else np.zeros(5)
    # Ship this module's code with the task so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = hist.groupBy("key").applyInPandas(lambda pdf: fit_forecast(pdf, start, horizon, t0, pooled), FORECAST_SCHEMA)
    return out.select(
        F.col("key").alias(key_col), quarter_label("qidx").alias("year_quarter"), "forecast", "lower", "upper"
    )


def forecast_backtest(counts: DataFrame, key_col: str, cutoff_qidx: int, holdout: int = 4) -> DataFrame:
    """Refit with the last ``holdout`` quarters before the cutoff held out and
    compare mean absolute percentage errors: ``model_mape, naive_mape, n``.
    The naive forecast repeats each category's last held-in quarter."""
    train_end = cutoff_qidx - holdout
    fc = quarterly_forecast(counts, key_col, train_end, holdout)
    actual = counts.select(key_col, "year_quarter", "orders").where(
        (quarter_index("year_quarter") > train_end) & (quarter_index("year_quarter") <= cutoff_qidx)
    )
    last_seen = (
        counts.where(quarter_index("year_quarter") <= train_end)
        .groupBy(key_col)
        .agg(F.max_by("orders", quarter_index("year_quarter")).alias("naive"))
    )
    j = actual.join(fc, [key_col, "year_quarter"]).join(last_seen, key_col)
    return j.agg(
        F.avg(F.abs(F.col("forecast") - F.col("orders")) / F.col("orders")).alias("model_mape"),
        F.avg(F.abs(F.col("naive") - F.col("orders")) / F.col("orders")).alias("naive_mape"),
        F.count(F.lit(1)).alias("n"),
    )


def holdout_flag(order_id: str = "order_id", share_denominator: int = 5, seed: int = 7):
    """A fixed pseudo-random 1/``share_denominator`` of orders, by order id alone."""
    return F.pmod(F.xxhash64(F.col(order_id), F.lit(seed)), F.lit(share_denominator)) == 0


# Feature sets offered to model selection: every listed feature, and coarser
# views that trade detail for lower variance on small data.
FEATURE_SETS = [
    ["leaf_vec", "parent_vec", "method_vec", "channel_vec"],
    ["parent_vec", "method_vec", "channel_vec"],
    ["parent_vec"],
]


def alike_examples(examples: DataFrame, folds: int, seed: int) -> DataFrame:
    """Equal training rows once each, with their number as ``weight``.

    Features and label are few categories each, so most orders look like many
    others. ``fold`` (0 .. ``folds`` - 1) follows from the order id, and rows of
    different folds stay apart.
    """
    fold = F.pmod(F.xxhash64("order_id", F.lit(seed)), F.lit(folds)).cast("int").alias("fold")
    rows = examples.select("items", "parents", "method", "channel", "label", fold)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def refund_risk_pipeline(reg_param: float = 0.2) -> tuple[Pipeline, VectorAssembler, LogisticRegression]:
    """Binary basket features (leaves, and the parents the leaves belong to),
    one-hot payment method and channel, and a regularised logistic
    regression."""
    assembler = VectorAssembler(inputCols=FEATURE_SETS[0], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg_param, maxIter=100)
    pipe = Pipeline(
        stages=[
            CountVectorizer(inputCol="items", outputCol="leaf_vec", binary=True, minDF=1.0),
            CountVectorizer(inputCol="parents", outputCol="parent_vec", binary=True, minDF=1.0),
            StringIndexer(inputCols=["method", "channel"], outputCols=["method_ix", "channel_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["method_ix", "channel_ix"], outputCols=["method_vec", "channel_vec"], handleInvalid="keep"),
            assembler,
            lr,
        ]
    )
    return pipe, assembler, lr


def train_refund_model(examples: DataFrame, folds: int = 3, seed: int = 11) -> PipelineModel:
    """Fit on the rows outside the holdout, choosing the feature set and the
    regularisation by k-fold cross-validated ROC area on those rows only.

    Equal rows are learned from as one weighted row, which gives the same model."""
    pipe, assembler, lr = refund_risk_pipeline()
    grid = (
        ParamGridBuilder()
        .addGrid(assembler.inputCols, FEATURE_SETS)
        .addGrid(lr.regParam, [0.2, 1.0])
        .build()
    )
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label", weightCol="weight", metricName="areaUnderROC"),
        numFolds=folds,
        foldCol="fold",
        parallelism=4,
    )
    alike = alike_examples(examples.where(~F.col("in_holdout")), folds, seed)
    return cv.fit(stored(alike, "alike-examples")).bestModel


def score_refund_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    scored = model.transform(examples)
    return scored.select(
        "order_id",
        vector_to_array("probability")[1].alias("refund_probability"),
        F.col("label").cast("int").alias("label"),
        "in_holdout",
    )


def holdout_auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="refund_probability", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored.where(F.col("in_holdout")).withColumn("label", F.col("label").cast("double")))
