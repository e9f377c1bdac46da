"""Churn classification on purchase rows.

Every purchase carries its customer's churn label (no purchase in the 90
days before the latest purchase date) and profile; a class-balanced
logistic regression is trained on a hashed 75/25 split of the rows.

Preprocessing is fitted on the training rows: numeric NULLs become the
median, price columns are winsorised at the 1.5-IQR fences, numeric columns
are standardised with the population deviation, the rating becomes its rank
among the sorted ratings, and nominal columns are one-hot encoded without
their alphabetically first category (NULL and unseen values give all zeros).

The L2 penalty matches ``C * sum(w_i * loss_i) + ||beta||^2 / 2`` with
balanced weights w = n / (2 n_class): Spark minimises the weighted mean loss
plus ``regParam * ||beta||^2 / 2``, and the weights sum to n, so regParam =
1 / (C * n).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..session import cut_lineage
from .features import fit_iqr_bounds, fit_medians, fit_population_scaling
from .stages import FeatureScaler, _Stage
from .store import ModelStore, SavedModel

NUMERIC = ["age", "quantity", "session_duration_minutes", "pages_viewed", "delivery_time_days"]
OUTLIER = ["unit_price", "discount_amount", "total_amount"]
ORDINAL = ["customer_rating"]
NOMINAL = ["gender", "city", "product_category", "payment_method", "device_type"]
WIDE = 1.0e308


class OrdinalCodes(_Stage):
    """Numeric value -> rank among the fitted sorted values (``{col}_ord``);
    NULL and values not seen in training take the fitted fill rank."""

    values = Param(Params._dummy(), "values", "sorted fitted values", typeConverter=TypeConverters.toListFloat)
    fill = Param(Params._dummy(), "fill", "rank for missing or unseen values", typeConverter=TypeConverters.toFloat)

    @classmethod
    def fitted(cls, col: str, values: list[float], fill: float) -> "OrdinalCodes":
        s = cls()
        s._set_all(inputCols=[col], values=values, fill=fill)
        return s

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.cols()[0]
        vals = self.getOrDefault(self.values)
        m = F.create_map(*[x for i, v in enumerate(vals) for x in (F.lit(float(v)), F.lit(float(i)))])
        code = F.coalesce(m[F.col(c).cast("double")], F.lit(self.getOrDefault(self.fill)))
        return df.withColumn(f"{c}_ord", code)


PURCHASE_COLUMNS = ["quantity", "session_duration_minutes", "pages_viewed", "delivery_time_days", "unit_price",
                    "discount_amount", "total_amount", "customer_rating", "product_category", "payment_method",
                    "device_type"]


def churn_rows(tx: DataFrame, customers: DataFrame, cutoff: dt.date, days: int = 90) -> DataFrame:
    """Purchases with the customer's profile and churn label.  Label and
    profile are combined per customer first, so the purchases meet one
    per-customer table in a single join."""
    labels = tx.groupBy("customer_id").agg(F.max(day_of("transaction_date")).alias("_last"))
    labels = labels.select("customer_id", (F.datediff(F.lit(cutoff), F.col("_last")) > days).cast("int").alias("is_churn"))
    per_customer = labels.join(customers.select("customer_id", "age", "gender", "city"), "customer_id", "left")
    rows = tx.select("transaction_id", "customer_id", *PURCHASE_COLUMNS).join(per_customer, "customer_id", "left")
    return rows.select("transaction_id", "customer_id", "is_churn",
                       *[F.col(c).cast("double").alias(c) for c in NUMERIC + OUTLIER + ORDINAL], *NOMINAL)


def split(rows: DataFrame, key: str, train_pct: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Deterministic hashed split: the same row always lands on the same side,
    whatever the partitioning."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(100))
    return rows.filter(bucket < train_pct), rows.filter(bucket >= train_pct)


def fit_churn_model(train: DataFrame, c_reg: float = 1.0, max_iter: int = 1000) -> PipelineModel:
    num = NUMERIC + OUTLIER
    medians = fit_medians(train, num)
    imputed = train.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) if c in medians else F.col(c)
                             for c in train.columns])
    bounds = fit_iqr_bounds(imputed, OUTLIER)
    lower = [bounds.get(c, (-WIDE, WIDE))[0] for c in num]
    upper = [bounds.get(c, (-WIDE, WIDE))[1] for c in num]
    clip_only = FeatureScaler.fitted(num, [medians[c] for c in num], lower, upper, [0.0] * len(num), [1.0] * len(num))
    stats = fit_population_scaling(clip_only.transform(train), num)
    scaler = FeatureScaler.fitted(num, [medians[c] for c in num], lower, upper, [stats[c][0] for c in num],
                                  [stats[c][1] or 0.0 for c in num])
    ratings = sorted(r[0] for r in train.select("customer_rating").filter(F.col("customer_rating").isNotNull())
                     .distinct().collect())  # one row per distinct rating
    # missing ratings take the rank of the median rating
    median_rating = fit_medians(imputed, ["customer_rating"]).get("customer_rating")
    fill = float(min(range(len(ratings)), key=lambda i: abs(ratings[i] - median_rating))) if ratings else 0.0
    ordinal = OrdinalCodes.fitted("customer_rating", ratings, fill)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
                for c in NOMINAL]
    # the indexers' "unknown" slot is the last one, so dropLast removes it:
    # NULL and unseen values encode as all zeros
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in NOMINAL], outputCols=[f"{c}_ohe" for c in NOMINAL],
                           dropLast=True)
    fitted_index = Pipeline(stages=indexers).fit(train)
    slicers, vectors = [], []
    for c, model in zip(NOMINAL, fitted_index.stages):
        k = len(model.labels)
        if k > 1:  # drop the alphabetically first category; one category leaves nothing
            slicers.append(VectorSlicer(inputCol=f"{c}_ohe", outputCol=f"{c}_vec", indices=list(range(1, k))))
            vectors.append(f"{c}_vec")
    assembler = VectorAssembler(inputCols=num + ["customer_rating_ord"] + vectors,
                                outputCol="features", handleInvalid="keep")
    counts = {r["is_churn"]: r["n"] for r in train.groupBy("is_churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.when(F.col("is_churn") == 1, F.lit(n / (2.0 * counts.get(1, 1)))).otherwise(
        F.lit(n / (2.0 * counts.get(0, 1))))
    lr = LogisticRegression(featuresCol="features", labelCol="is_churn", weightCol="w", regParam=1.0 / (c_reg * n),
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-8)
    prep = Pipeline(stages=[scaler, ordinal, *fitted_index.stages, onehot, *slicers, assembler]).fit(train)
    prepared = prep.transform(train).withColumn("w", weight).withColumn("is_churn", F.col("is_churn").cast("double"))
    model = lr.fit(prepared)
    return PipelineModel(stages=[*prep.stages, model])


def classification_report(pred: DataFrame, label: str = "is_churn", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and
    weighted averages, from one confusion-matrix aggregate."""
    cm = {(int(r[0]), int(r[1])): r[2] for r in pred.groupBy(label, prediction).count().collect()}
    total = sum(cm.values())
    rows, per = [], {}
    for c in (0, 1):
        tp = cm.get((c, c), 0)
        pred_c = sum(v for (a, p), v in cm.items() if p == c)
        true_c = sum(v for (a, p), v in cm.items() if a == c)
        prec = tp / pred_c if pred_c else 0.0
        rec = tp / true_c if true_c else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[c] = (prec, rec, f1, true_c)
        rows.append((str(c), prec, rec, f1, true_c))
    acc = (cm.get((0, 0), 0) + cm.get((1, 1), 0)) / total if total else 0.0
    rows.append(("accuracy", acc, acc, acc, total))
    macro = [sum(per[c][i] for c in per) / 2 for i in range(3)]
    rows.append(("macro avg", *macro, total))
    weighted = [sum(per[c][i] * per[c][3] for c in per) / total if total else 0.0 for i in range(3)]
    rows.append(("weighted avg", *weighted, total))
    return pred.sparkSession.createDataFrame(
        rows, "class string, precision double, recall double, f1 double, support long")


def f1_of(pred: DataFrame, positive: int = 1) -> float:
    r = pred.agg(F.count_if((F.col("is_churn") == positive) & (F.col("prediction") == positive)).alias("tp"),
                 F.count_if(F.col("prediction") == positive).alias("pp"),
                 F.count_if(F.col("is_churn") == positive).alias("ap")).first()
    p = r["tp"] / r["pp"] if r["pp"] else 0.0
    q = r["tp"] / r["ap"] if r["ap"] else 0.0
    return 2 * p * q / (p + q) if p + q else 0.0


def train_churn(tx: DataFrame, customers: DataFrame, cutoff: dt.date, store: ModelStore, name: str) -> DataFrame:
    """Label, split, fit, report on the test rows, and save the fitted model
    with its metadata.  Returns the test classification report."""
    # every pass of the fit reads the stored rows instead of joining again
    rows = cut_lineage(churn_rows(tx, customers, cutoff))
    train, test = split(rows, "transaction_id", 75, 0)
    model = fit_churn_model(train)
    pred_train = model.transform(train)
    pred_test = model.transform(test)
    report = classification_report(pred_test)
    meta = {"cutoff": cutoff.isoformat(), "features": NUMERIC + OUTLIER + ORDINAL + NOMINAL,
            "f1_train": f1_of(pred_train), "f1_test": f1_of(pred_test), "label": "is_churn", "churn_days": 90}
    store.save(name, model, meta)
    return report


def newest_purchases(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's newest purchase (latest time, then greatest id) with
    the customer's profile, as the rows that the model is trained on."""
    newest = F.max_by(F.struct(*PURCHASE_COLUMNS), F.struct("transaction_date", "transaction_id")).alias("p")
    rows = tx.groupBy("customer_id").agg(newest).select("customer_id", "p.*")
    rows = rows.join(customers.select("customer_id", "age", "gender", "city"), "customer_id", "left")
    return rows.select("customer_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC + OUTLIER + ORDINAL], *NOMINAL)


def score_churn(saved: SavedModel, rows: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """The saved model's probability of churn for each customer row.  Missing
    values and ones that training has not seen are scored like its typical ones."""
    scored = saved.model.transform(rows).select("customer_id", vector_to_array("probability")[1].alias("churn_probability"))
    return scored.select("customer_id", F.lit(snapshot_date).alias("snapshot_date"), "churn_probability",
                         (F.col("churn_probability") > 0.5).alias("is_churn_predicted"), F.lit(saved.version).alias("model_version"))
