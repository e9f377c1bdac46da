import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.ml import features
from shoplens.plans import models as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.customer_behavior, plans.CUSTOMER_BEHAVIOR_SQL),
    (plans.derived_features, plans.DERIVED_FEATURES_SQL),
    (plans.clv_windows, plans.CLV_WINDOWS_SQL),
    (plans.clv_features, plans.CLV_FEATURES_SQL),
    (plans.clv_training_set, plans.CLV_TRAINING_SET_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql), rel=1e-9, abs_=1e-9)


def test_value_features_read_each_purchase_once(spark, small_dir):
    for fn, scans in ((plans.clv_features, 1), (plans.clv_training_set, 2)):
        plan = fn(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("total_amount") and sum("Relation" in line and "total_amount" in line for line in plan.splitlines()) == scans


@pytest.fixture(scope="module")
def matrix(spark, small_dir):
    return plans.segmentation_preprocess(spark, small_dir).toPandas()


def test_preprocess_is_standardised(matrix):
    x = matrix.drop(columns=["customer_id"]).to_numpy(dtype=float)
    assert x.shape[1] == 20
    assert np.allclose(x.mean(axis=0), 0.0, atol=1e-9)
    std = x.std(axis=0)
    assert np.all((np.abs(std - 1) < 1e-9) | (std < 1e-12))


def test_pca_matches_numpy(spark, small_dir, matrix):
    x = matrix.drop(columns=["customer_id"]).to_numpy(dtype=float)
    cov = np.cov(x, rowvar=False, ddof=1)
    expected = np.sort(np.linalg.eigvalsh(cov))[::-1]
    report = plans.pca_report(spark, small_dir).toPandas().sort_values("component")
    assert np.allclose(report["eigenvalue"].to_numpy(), np.clip(expected, 0, None), atol=1e-8)
    assert report["eigenvalue"].sum() == pytest.approx(np.trace(cov))
    first = report[report["cumulative_ratio"] >= 0.9].iloc[0]["component"]
    assert report["reaches_90"].sum() == 1
    assert report.loc[report["reaches_90"], "component"].iloc[0] == first
    proj = plans.pca_transform(spark, small_dir).toPandas()
    for i, col in enumerate(["pc1", "pc2", "pc3"]):
        assert proj[col].mean() == pytest.approx(0.0, abs=1e-9)
        assert proj[col].var(ddof=1) == pytest.approx(expected[i], rel=1e-8)


def test_segmentation_laws_and_exact_silhouette(spark, small_dir):
    seg = plans.customer_segmentation(spark, small_dir).toPandas()
    assert sorted(seg["cluster"].unique()) == [0, 1, 2]
    assert seg.groupby("cluster")["segment_name"].nunique().eq(1).all()
    assert seg["segment_name"].nunique() == 3
    assert seg["actions"].map(len).gt(0).all()
    pts = plans.pca_transform(spark, small_dir).toPandas().merge(seg[["customer_id", "cluster"]], on="customer_id")
    sil = plans.silhouette_samples(spark, small_dir).toPandas().merge(pts, on=["customer_id", "cluster"])
    x = sil[["pc1", "pc2", "pc3"]].to_numpy()
    lab = sil["cluster"].to_numpy()
    centres = np.stack([x[lab == c].mean(axis=0) for c in range(3)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert np.array_equal(nearest, lab)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    expect = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        expect[i] = (b - a) / max(a, b)
    assert np.allclose(sil["silhouette"].to_numpy(), expect, rtol=1e-9, atol=1e-12)
    for c in range(3):
        assert sil.loc[lab == c, "cluster_avg"].iloc[0] == pytest.approx(expect[lab == c].mean(), rel=1e-9)
    prof = plans.segment_profiles(spark, small_dir).toPandas()
    sizes = prof.groupby("cluster")["customers"].first()
    assert sizes.sum() == len(seg)
    assert len(prof) == 60


def test_churn_report_is_consistent(spark, small_dir):
    from shoplens.ml import churn
    from shoplens.operators.dashboard import latest_date
    from shoplens.sources.tables import Warehouse

    report = plans.churn_model_training(spark, small_dir).toPandas().set_index("class")
    wh = Warehouse(spark, small_dir)
    rows = wh.transactions.count()
    support = report.loc["0", "support"] + report.loc["1", "support"]
    assert abs(support - rows / 4) < 0.05 * rows
    for col in ["precision", "recall", "f1"]:
        assert report[col].between(0, 1).all()
    model = plans.model_store(spark).load(plans.model_name("churn", small_dir)).model
    test = churn.split(churn.churn_rows(wh.transactions, wh.customers, latest_date(wh.transactions)),
                       "transaction_id", 75, 0)[1]
    pred = model.transform(test)
    acc = pred.agg(F.avg((F.col("is_churn") == F.col("prediction")).cast("double"))).first()[0]
    assert report.loc["accuracy", "f1"] == pytest.approx(acc)


def test_clv_ridge_matches_closed_form(spark, small_dir):
    from shoplens.ml import clv, features
    from shoplens.operators.dashboard import latest_date
    from shoplens.sources.tables import Warehouse

    wh = Warehouse(spark, small_dir)
    cutoff = latest_date(wh.transactions)
    feats = features.clv_features(wh.transactions, wh.customers, cutoff)
    training = features.clv_training_set(wh.transactions, wh.customers, cutoff)
    dummies = clv.fit_dummies(feats)
    model = clv.fit_ridge(training, dummies, 10.0)
    prepared = model.stages[2].transform(model.stages[1].transform(dummies.transform(training)))
    pdf = prepared.select("features", "clv_target").toPandas()
    x = np.stack(pdf["features"].map(lambda v: v.toArray()).to_numpy())
    y = np.log1p(pdf["clv_target"].to_numpy())
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(x.shape[1]), xc.T @ yc)
    # near-collinear features (frequency, returning flag) limit agreement to ~1e-7
    assert np.allclose(model.stages[3].coefficients.toArray(), beta, rtol=1e-5, atol=1e-6)


def test_clv_predictions_and_batch_scoring(spark, small_dir):
    preds = plans.clv_model_training(spark, small_dir).toPandas()
    assert preds["customer_id"].is_unique
    assert (preds["predicted_clv_90d"] >= 0).all()
    assert np.allclose(preds["predicted_clv_90d"], preds["predicted_clv_90d"].round(2))
    feats = plans.clv_features(spark, small_dir).toPandas()
    assert set(preds["customer_id"]) == set(feats["customer_id"])
    merged = preds.merge(feats[["customer_id", "monetary"]], on="customer_id")
    assert merged["predicted_clv_90d"].rank().corr(merged["monetary"].rank()) > 0
    scored = plans.clv_batch_scoring(spark, small_dir).toPandas()
    both = preds.merge(scored, on="customer_id", suffixes=("", "_batch"))
    assert len(both) == len(preds)
    assert (both["predicted_clv_90d"] == both["predicted_clv_90d_batch"]).all()


def plain_silhouettes(x, labels):
    """The definition, one point at a time."""
    values = []
    for i, own in enumerate(labels):
        far = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        others = [far[labels == c].mean() for c in set(labels) - {own}]
        if (labels == own).sum() == 1 or not others:
            values.append(0.0)
            continue
        a, b = far[labels == own].sum() / ((labels == own).sum() - 1), min(others)
        values.append((b - a) / max(a, b))
    return values
