"""Feature tables and model jobs over a warehouse folder:
``(spark, tables_dir) -> DataFrame``.

Fitted models are saved in a store that outlives the session, by name and
warehouse folder, so that scoring jobs load what a training job has left.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import churn, clv, features, segments
from ..ml.store import ModelStore, SavedModel
from ..operators import warehouse as loads
from ..operators.dashboard import latest_date
from ..session import fresh_dir, lasting_dir, shared_dir, use_utc
from ..sources.tables import Warehouse
from .warehouse import WarehouseTarget, replace_snapshots

# Features that the segments are compared by.
HEATMAP_FEATURES = ["total_transactions", "total_spend", "avg_order_value", "avg_item_price", "avg_session_duration",
                    "avg_pages_viewed", "engagement_score", "avg_customer_rating", "avg_delivery_time",
                    "is_returning_customer", "discount_rate"]


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(use_utc(spark), tables_dir)


def model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, lasting_dir(spark, "models"))


def model_name(kind: str, tables_dir: str) -> str:
    """A model belongs to the warehouse folder that it is trained on."""
    return f"{kind}-{hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:12]}"


def customer_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return features.customer_behavior(wh.transactions, wh.customers)


def derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return features.derived_features(features.customer_behavior(wh.transactions, wh.customers)).select(
        *features.DERIVED_OUTPUT)


def clv_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _wh(spark, tables_dir).transactions
    return features.clv_windows(tx, latest_date(tx))


def clv_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return features.clv_features(wh.transactions, wh.customers, latest_date(wh.transactions))


def clv_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return features.clv_training_set(wh.transactions, wh.customers, latest_date(wh.transactions))


def segmentation_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    shared_dir(spark, "checkpoints")
    return segments.segment_matrix(wh.transactions, wh.customers).scaled


def pca_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    shared_dir(spark, "checkpoints")
    scaled = segments.segment_matrix(wh.transactions, wh.customers).scaled
    return segments.pca_report(spark, segments.fit_components(scaled))


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the three components used for segmentation is made of."""
    wh = _wh(spark, tables_dir)
    scaled = segments.segment_matrix(wh.transactions, wh.customers).scaled
    return segments.pca_loadings(spark, segments.fit_components(scaled))


def pca_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    shared_dir(spark, "checkpoints")
    scaled = segments.segment_matrix(wh.transactions, wh.customers).scaled
    proj = segments.projection(segments.fit_components(scaled), 3)
    return proj.transform(scaled).select("customer_id", *segments.PC_COLS)


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and silhouette of k-means for k = 2..10 on the first three
    principal components, with the elbow and the best-silhouette k flagged
    (the evidence behind the choice of three segments)."""
    wh = _wh(spark, tables_dir)
    shared_dir(spark, "checkpoints")
    scaled = segments.segment_matrix(wh.transactions, wh.customers).scaled
    proj = segments.projection(segments.fit_components(scaled), 3)
    points = segments._checkpointed(proj.transform(scaled).select("customer_id", *segments.PC_COLS))
    return segments.kmeans_sweep(points)


def component_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separation of customers for 3 to 8 principal components and 3 or 4
    clusters, to choose the settings of the segmentation."""
    wh = _wh(spark, tables_dir)
    scaled = segments.segment_matrix(wh.transactions, wh.customers).scaled
    return segments.component_grid(scaled, segments.fit_components(scaled))


def _segmentation(spark: SparkSession, tables_dir: str) -> tuple[SavedModel, DataFrame]:
    """The segmentation model, fitted on the given tables and saved with the
    profile, sizes and shares of its clusters, and the customers' raw feature
    rows it applies to."""
    wh = _wh(spark, tables_dir)
    seg = segments.fit_segmentation(wh.transactions, wh.customers)
    meta = {"names": {str(k): v for k, v in seg.names.items()}, "features": segments.SEGMENT_FEATURES,
            "actions": {str(k): v for k, v in segments.segment_actions(seg.clusters, seg.matrix.raw).items()},
            "components": 3, "k": 3}
    profiles = segments.cluster_profiles(seg.clusters, seg.matrix.clipped, seg.names)
    store, name = model_store(spark), model_name("segmentation", tables_dir)
    return store.load(name, store.save(name, seg.model, meta, {"profiles": profiles})), seg.matrix.raw


def customer_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, segment name and actions per customer, from the fitted
    scaler -> projection -> k-means model (saved as one pipeline)."""
    saved, raw = _segmentation(spark, tables_dir)
    clusters = saved.model.transform(raw).select("customer_id", "cluster")
    names, actions = ({int(k): v for k, v in saved.meta[part].items()} for part in ("names", "actions"))
    return segments.label_segments(clusters, names, actions)


def silhouette_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    saved, raw = _segmentation(spark, tables_dir)
    scored = saved.model.transform(raw).select("customer_id", *segments.PC_COLS, "cluster")
    return segments.silhouette_samples(scored.select("customer_id", *segments.PC_COLS),
                                       scored.select("customer_id", "cluster"))


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, share and mean features of each segment, as saved with the model."""
    saved, _ = _segmentation(spark, tables_dir)
    return spark.read.parquet(f"{saved.path}/profiles")


def segment_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segments' mean features on a common scale from 0 to 1."""
    return segments.segment_heatmap(segment_profiles(spark, tables_dir), HEATMAP_FEATURES)


def churn_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the churn classifier, save it with metadata and return the
    test-set classification report."""
    wh = _wh(spark, tables_dir)
    return churn.train_churn(wh.transactions, wh.customers, latest_date(wh.transactions), model_store(spark),
                             model_name("churn", tables_dir))


def churn_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every customer's newest purchase with the saved churn model,
    write the scores into the newest snapshot of the snapshot table, and
    return them.  Never trains: without a saved model it fails."""
    saved = model_store(spark).load(model_name("churn", tables_dir))
    wh = _wh(spark, tables_dir)
    scores = churn.score_churn(saved, churn.newest_purchases(wh.transactions, wh.customers), latest_date(wh.transactions))
    folder = fresh_dir(spark, "churn-scoring")
    scores.write.parquet(f"{folder}/scores")
    scores = spark.read.schema(scores.schema).parquet(f"{folder}/scores")
    target = WarehouseTarget(spark, f"{folder}/tables")
    target.append("customer_rfm_daily", wh.rfm)
    replace_snapshots(target, lambda snapshots: loads.with_churn_scores(snapshots, scores), scores, f"{folder}/staging")
    return scores


def _trained_clv(spark: SparkSession, tables_dir: str, export_path: str | None = None) -> DataFrame:
    """Train and save the customer-value model; return the features of all customers."""
    wh = _wh(spark, tables_dir)
    cutoff = latest_date(wh.transactions)
    feats = features.clv_features(wh.transactions, wh.customers, cutoff)
    training = features.clv_training_set(wh.transactions, wh.customers, cutoff)
    clv.train_clv(feats, training, cutoff, model_store(spark), model_name("clv", tables_dir), export_path)
    return feats


def clv_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate, refit, export and save the customer-value model;
    return every customer's predicted 90-day spend."""
    export = fresh_dir(spark, "clv-predictions")
    _trained_clv(spark, tables_dir, export)
    return spark.read.option("header", True).schema("customer_id string, predicted_clv_90d double").csv(export)


def clv_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the customer-value model, score all customers with the
    saved model and write the predictions table."""
    feats = _trained_clv(spark, tables_dir)
    out = fresh_dir(spark, "clv-scores")
    clv.score_clv(model_store(spark), model_name("clv", tables_dir), feats).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- SQL twins

def _mode_of(c: str, table: str = "t") -> str:
    """Most frequent non-NULL value of the customer's rows, smallest on ties."""
    return f"""(SELECT {c} FROM {table} x WHERE x.customer_id = g.customer_id AND {c} IS NOT NULL
             GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1)"""


CUSTOMER_BEHAVIOR_SQL = f"""
WITH t AS (SELECT * FROM shop_transactions),
g AS (SELECT customer_id, COUNT(*) AS total_transactions, CAST(SUM(total_amount) AS DOUBLE) AS total_spend,
             CAST(AVG(total_amount) AS DOUBLE) AS avg_order_value, SUM(quantity) AS total_quantity,
             AVG(quantity) AS avg_quantity_per_order, CAST(SUM(discount_amount) AS DOUBLE) AS total_discount,
             CAST(AVG(discount_amount) AS DOUBLE) AS avg_discount_per_order,
             CAST(AVG(session_duration_minutes) AS DOUBLE) AS avg_session_duration,
             AVG(pages_viewed) AS avg_pages_viewed, AVG(customer_rating) AS avg_customer_rating,
             AVG(delivery_time_days) AS avg_delivery_time,
             CAST(CASE WHEN COUNT(*) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_returning_customer
      FROM t GROUP BY customer_id)
SELECT g.customer_id, c.age, c.gender, c.city, total_transactions, total_spend, avg_order_value, total_quantity,
       avg_quantity_per_order, total_discount, avg_discount_per_order, avg_session_duration, avg_pages_viewed,
       avg_customer_rating, avg_delivery_time, is_returning_customer,
       {_mode_of("payment_method")} AS fav_payment_method, {_mode_of("device_type")} AS fav_device_type,
       {_mode_of("product_category")} AS fav_product_category
FROM g LEFT JOIN shop_customers c ON g.customer_id = c.customer_id
"""

DERIVED_FEATURES_SQL = f"""
WITH b AS ({CUSTOMER_BEHAVIOR_SQL})
SELECT customer_id, total_spend, total_discount, total_quantity, total_transactions, avg_session_duration,
       avg_pages_viewed,
       COALESCE(CASE WHEN total_spend + total_discount <> 0 THEN total_discount / (total_spend + total_discount) END, 0.0)
         AS discount_rate,
       avg_session_duration * avg_pages_viewed AS engagement_score,
       CASE WHEN total_quantity <> 0 THEN total_spend / total_quantity ELSE 0.0 END AS avg_item_price,
       total_transactions AS purchase_frequency
FROM b
"""

_CLV_DATES = """t AS (SELECT *, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS d FROM shop_transactions),
dates AS (SELECT MAX(d) AS cutoff, CAST(MAX(d) - INTERVAL 3 MONTH AS DATE) AS train_end,
                 CAST(MAX(d) - INTERVAL 6 MONTH AS DATE) AS mid0 FROM t),
dd AS (SELECT cutoff, train_end, CAST(train_end - INTERVAL 3 MONTH AS DATE) AS mid_point FROM dates)"""

CLV_WINDOWS_SQL = f"""
WITH {_CLV_DATES}
SELECT customer_id, ANY_VALUE(cutoff) AS cutoff, ANY_VALUE(train_end) AS train_end, ANY_VALUE(mid_point) AS mid_point,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE d > train_end), 0) AS DECIMAL(22,2)) AS clv_target,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE d > mid_point AND d <= train_end), 0) AS DECIMAL(22,2)) AS clv_q1,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE d <= mid_point), 0) AS DECIMAL(22,2)) AS clv_q2,
       COUNT(*) FILTER (WHERE d > train_end) > 0 AS has_target
FROM t, dd GROUP BY customer_id
"""

CLV_FEATURES_SQL = f"""
WITH {_CLV_DATES},
h AS (SELECT t.* FROM t, dd WHERE t.d <= dd.train_end),
w AS ({CLV_WINDOWS_SQL}),
g AS (SELECT customer_id, MAX(d) AS last_d, COUNT(DISTINCT transaction_id) AS frequency,
             CAST(SUM(total_amount) AS DOUBLE) AS monetary, CAST(AVG(total_amount) AS DOUBLE) AS avg_order_value,
             COALESCE(STDDEV_SAMP(CAST(total_amount AS DOUBLE)), 0.0) AS std_order_value,
             CAST(AVG(discount_amount) AS DOUBLE) AS avg_discount, AVG(quantity) AS avg_qty,
             CAST(AVG(session_duration_minutes) AS DOUBLE) AS avg_session, AVG(pages_viewed) AS avg_pages,
             AVG(customer_rating) AS avg_rating, AVG(delivery_time_days) AS avg_delivery,
             CAST(CASE WHEN COUNT(*) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_returning
      FROM h GROUP BY customer_id)
SELECT g.customer_id, CAST(dd.train_end - g.last_d AS INTEGER) AS recency, frequency, monetary, avg_order_value,
       std_order_value, avg_discount, avg_qty, avg_session, avg_pages, avg_rating, avg_delivery, c.age, is_returning,
       {_mode_of("product_category", "h")} AS top_category, {_mode_of("device_type", "h")} AS top_device,
       {_mode_of("payment_method", "h")} AS top_payment, c.gender,
       COALESCE(CAST(w.clv_q2 AS DOUBLE), 0.0) AS clv_q2, COALESCE(CAST(w.clv_q1 AS DOUBLE), 0.0) AS clv_q1,
       COALESCE(CAST(w.clv_q1 AS DOUBLE), 0.0) - COALESCE(CAST(w.clv_q2 AS DOUBLE), 0.0) AS clv_growth
FROM g CROSS JOIN dd LEFT JOIN shop_customers c ON g.customer_id = c.customer_id
LEFT JOIN w ON g.customer_id = w.customer_id
"""

CLV_TRAINING_SET_SQL = f"""
WITH f AS ({CLV_FEATURES_SQL}), w AS ({CLV_WINDOWS_SQL})
SELECT f.*, CAST(w.clv_target AS DOUBLE) AS clv_target FROM f JOIN w ON f.customer_id = w.customer_id
WHERE w.has_target
"""
