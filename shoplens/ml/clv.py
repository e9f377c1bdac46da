"""Customer-value model: next-90-day spend from purchase history.

Features are per-customer aggregates up to ``train_end`` (three months
before the latest purchase); the label is the spend after ``train_end``.
Nominal features become 0/1 columns without their alphabetically first
value; every feature is standardised with the population deviation of the
training rows; a ridge regression (penalty alpha) is fitted on log(1 + y).

Spark's normal-equation solver scales its L2 term by the label's standard
deviation when ``standardization`` is off, so ``regParam = alpha / n *
std_pop(y)`` reproduces the textbook objective ``||y - Xb||^2 + alpha
||b||^2`` (intercept not penalised).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .churn import split
from .features import clv_dates, fit_medians, fit_population_scaling
from .stages import FeatureScaler, _Stage
from .store import ModelStore

NUMERIC = ["recency", "frequency", "monetary", "avg_order_value", "std_order_value", "avg_discount", "avg_qty",
           "avg_session", "avg_pages", "avg_rating", "avg_delivery", "age", "is_returning", "clv_q2", "clv_q1",
           "clv_growth"]
NOMINAL = ["top_category", "top_device", "top_payment", "gender"]
WIDE = 1.0e308


class DummyColumns(_Stage):
    """0/1 columns ``{col}__{i}`` for the i-th fitted value of each nominal
    column, the first value excluded (NULL and unseen values give all
    zeros).  Names use the value's index, since raw values may differ only
    in case, which Spark column names do not distinguish."""

    values = Param(Params._dummy(), "values", "fitted values, all columns", typeConverter=TypeConverters.toListString)
    sizes = Param(Params._dummy(), "sizes", "values per column", typeConverter=TypeConverters.toListInt)

    @classmethod
    def fitted(cls, cols: list[str], values: list[list[str]]) -> "DummyColumns":
        s = cls()
        s._set_all(inputCols=cols, values=[v for vs in values for v in vs], sizes=[len(vs) for vs in values])
        return s

    def output_cols(self) -> list[str]:
        flat, sizes, out, start = self.getOrDefault(self.values), self.getOrDefault(self.sizes), [], 0
        for c, n in zip(self.cols(), sizes):
            out += [f"{c}__{i}" for i in range(n)]
            start += n
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        flat, sizes, start, new = self.getOrDefault(self.values), self.getOrDefault(self.sizes), 0, []
        for c, n in zip(self.cols(), sizes):
            for i, v in enumerate(flat[start:start + n]):
                new.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}__{i}"))
            start += n
        return df.select("*", *new)


def fit_dummies(features: DataFrame) -> DummyColumns:
    """Learn each nominal column's sorted values (one row per value) and drop
    the first."""
    kept = []
    for c in NOMINAL:
        vals = sorted(r[0] for r in features.select(c).filter(F.col(c).isNotNull()).distinct().collect())
        kept.append(vals[1:])
    return DummyColumns.fitted(NOMINAL, kept)


def fit_ridge(train: DataFrame, dummies: DummyColumns, alpha: float = 10.0) -> PipelineModel:
    """Fit imputation, standardisation and ridge on ``train`` (features plus
    ``clv_target``)."""
    wide = dummies.transform(train)
    cols = NUMERIC + dummies.output_cols()
    medians = fit_medians(wide, NUMERIC)
    med = [medians.get(c) if medians.get(c) is not None else 0.0 for c in NUMERIC] + [0.0] * (len(cols) - len(NUMERIC))
    imputed = FeatureScaler.fitted(cols, med, [-WIDE] * len(cols), [WIDE] * len(cols), [0.0] * len(cols),
                                   [1.0] * len(cols)).transform(wide)
    stats = fit_population_scaling(imputed, cols)
    scaler = FeatureScaler.fitted(cols, med, [-WIDE] * len(cols), [WIDE] * len(cols), [stats[c][0] or 0.0 for c in cols],
                                  [stats[c][1] or 0.0 for c in cols])
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    prepared = assembler.transform(scaler.transform(wide)).withColumn("label", F.log1p(F.col("clv_target")))
    y = prepared.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).first()
    reg = alpha / y["n"] * (y["sd"] or 1.0)
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="log_prediction", solver="normal",
                          regParam=reg, elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(prepared)
    return PipelineModel(stages=[dummies, scaler, assembler, model])


def predict_clv(model: PipelineModel, features: DataFrame) -> DataFrame:
    """customer_id, predicted_clv_90d = max(exp(x) - 1, 0) rounded to cents."""
    scored = model.transform(features)
    value = F.bround(F.greatest(F.expm1("log_prediction"), F.lit(0.0)), 2)
    return scored.select("customer_id", value.alias("predicted_clv_90d"))


def regression_metrics(pred: DataFrame, truth: str = "clv_target", estimate: str = "predicted") -> dict:
    """MAE, RMSE and R^2 in one aggregate."""
    r = pred.agg(F.avg(F.abs(F.col(truth) - F.col(estimate))).alias("mae"),
                 F.avg((F.col(truth) - F.col(estimate)) ** 2).alias("mse"),
                 F.var_pop(truth).alias("var")).first()
    r2 = 1 - r["mse"] / r["var"] if r["var"] else float("nan")
    return {"mae": r["mae"], "rmse": math.sqrt(r["mse"]) if r["mse"] is not None else None, "r2": r2}


def train_clv(features: DataFrame, training: DataFrame, cutoff: dt.date, store: ModelStore, name: str,
              export_path: str | None = None, alpha: float = 10.0) -> DataFrame:
    """Evaluate on a hashed 20 % hold-out, refit on all labelled customers,
    score every customer of ``features``, export the ranking as CSV and save
    the model with its metadata.  Returns the predictions."""
    # every pass of the fits reads the stored rows instead of aggregating again
    features, training = cut_lineage(features), cut_lineage(training)
    dummies = fit_dummies(features)
    train, test = split(training, "customer_id", 80, 42)
    held = fit_ridge(train, dummies, alpha)
    test_pred = held.transform(test).withColumn("predicted", F.greatest(F.expm1("log_prediction"), F.lit(0.0)))
    metrics = regression_metrics(test_pred)
    model = fit_ridge(training, dummies, alpha)
    preds = predict_clv(model, features)
    if export_path:
        # a global sort writes range-ordered part files: read in name order they are sorted
        preds.orderBy(F.col("predicted_clv_90d").desc(), "customer_id").write.mode("overwrite").option(
            "header", True).csv(export_path)
    summary = preds.agg(F.min("predicted_clv_90d").alias("min"), F.max("predicted_clv_90d").alias("max")).first()
    top = [(r["customer_id"], r["predicted_clv_90d"]) for r in
           preds.orderBy(F.col("predicted_clv_90d").desc(), "customer_id").limit(10).collect()]
    train_end, mid = clv_dates(cutoff)
    meta = {"feature_cols": NUMERIC + dummies.output_cols(), "nominal": NOMINAL, "cutoff": cutoff.isoformat(),
            "train_end": train_end.isoformat(), "mid_point": mid.isoformat(), "alpha": alpha, "metrics": metrics,
            "prediction_min": summary["min"], "prediction_max": summary["max"], "top10": top}
    store.save(name, model, meta)
    return preds


def score_clv(store: ModelStore, name: str, features: DataFrame) -> DataFrame:
    """Score feature rows with the newest saved model; fails when there is
    none or when a feature column it needs is missing."""
    saved = store.load(name)
    missing = [c for c in NUMERIC + saved.meta["nominal"] if c not in features.columns]
    if missing:
        raise ValueError(f"feature columns missing: {missing}")
    return predict_clv(saved.model, features)
