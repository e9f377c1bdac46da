"""Values that are easy to round, cast or select wrongly."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.expressions import pct_change
from shoplens.operators import dashboard
from shoplens.plans import dashboard as dashboard_plans
from shoplens.plans import models, posts


def test_percent_changes_are_rounded_once(spark):
    rows = [("1012349.996", "1000000", 1.23), ("101.235", "100", 1.24), ("0", "50", -100.0), ("5", "0", 0.0), ("-50", "-100", -50.0)]
    df = spark.createDataFrame([(a, b, c) for a, b, c in rows], "cur string, prev string, expected double")
    # thousandths of the amounts, as whole numbers
    exact = [(F.col(c).cast("decimal(20,3)") * 1000).cast("decimal(22,2)") for c in ("cur", "prev")]
    assert all(r.got == r.expected for r in df.select(pct_change(*exact).alias("got"), "expected").collect())


def test_revenue_trend_switches_to_weeks_after_31_days(spark, small_dir):
    found = dashboard_plans.revenue_trend_range(spark, small_dir).collect()
    assert {(r.start_date.day, r.granularity) for r in found} == {(22, "day"), (21, "week")}
    tx = spark.read.parquet(f"{small_dir}/shop_transactions.parquet")
    day = F.to_date("transaction_date")
    total = tx.filter(day.between("2024-11-21", "2024-12-22")).agg(F.sum("total_amount")).first()[0]
    assert sum(r.revenue for r in found if r.granularity == "week") == total
    with pytest.raises(ValueError):
        dashboard.revenue_trend_range(tx, dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_posts_with_any_keyword(spark, small_dir):
    found = posts.posts_any_keyword(spark, small_dir).collect()
    assert found and all({"late_delivery", "refund", "customer_service"} & set(r.keywords) for r in found)
    assert len({(r.tweet_id, r.created_at) for r in found}) == len(found)


def test_loadings_are_unit_vectors(spark, small_dir):
    found = models.pca_loadings(spark, small_dir).collect()
    assert len(found) == 60
    for component in (1, 2, 3):
        weights = [r.loading for r in found if r.component == component]
        assert abs(sum(w * w for w in weights) - 1) < 1e-9 and max(weights, key=abs) > 0
