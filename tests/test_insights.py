import datetime as dt

import pytest

from shoplens.operators import insights as ops
from shoplens.plans import insights as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.risk_segment_migration, plans.RISK_SEGMENT_MIGRATION_SQL),
    (plans.cross_sell_categories, plans.CROSS_SELL_CATEGORIES_SQL),
    (plans.customer_profile_history, plans.CUSTOMER_PROFILE_HISTORY_SQL),
    (plans.sentiment_revenue_lag, plans.SENTIMENT_REVENUE_LAG_SQL),
    (plans.churn_prediction_backtest, plans.CHURN_PREDICTION_BACKTEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql), rel=1e-9, abs_=1e-9)


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_migration_counts_absent_and_unscored_customers(spark):
    rows = [("a", day(0), "high"), ("b", day(0), None), ("a", day(7), "low"), ("c", day(7), "high")]
    snapshots = spark.createDataFrame(rows, "customer_id string, snapshot_date date, risk_segment string")
    assert {tuple(r)[1:] for r in ops.risk_segment_migration(snapshots).collect()} == {
        ("high", "low", 1, 1.0), ("unscored", "absent", 1, 1.0), ("absent", "high", 1, 1.0)}


def test_followers_buy_the_other_category_on_a_later_date(spark):
    rows = [("a", "Toys", day(0)), ("a", "Books", day(0)), ("b", "Toys", day(0)), ("b", "Books", day(1)), ("b", "Books", day(2))]
    tx = spark.createDataFrame(rows, "customer_id string, product_category string, transaction_date date")
    found = {(r.category, r.next_category): tuple(r)[2:] for r in ops.cross_sell_categories(tx).collect()}
    assert found == {("Toys", "Books"): (2, 1, 0.5, 1.0), ("Books", "Toys"): (2, 0, 0.0, None)}


def test_profile_versions_fill_gaps_and_skip_repeats(spark):
    customers = spark.createDataFrame([("a", 30, None)], "customer_id string, age int, city string")
    lines = [("a", "O1", day(1), 30, None), ("a", "O2", day(2), None, "Bern"), ("a", "O3", day(2), None, None),
             ("a", "O4", day(5), 31, "Bern"), ("new", "O5", day(3), None, None), ("new", "O6", day(4), 20, None)]
    feed = spark.createDataFrame(lines, "customer_id string, order_id string, date date, age int, city string")
    found = {(r.customer_id, r.version): tuple(r)[2:] for r in ops.customer_profile_history(customers, feed).collect()}
    assert found == {("a", 1): (30, None, None, day(1)), ("a", 2): (30, "Bern", day(2), day(4)), ("a", 3): (31, "Bern", day(5), None),
                     ("new", 1): (None, None, day(3), day(3)), ("new", 2): (20, None, day(4), None)}


def test_backtest_judges_scores_by_the_days_that_follow(spark):
    rows = [("a", day(0), 0.9, True, "v1"), ("b", day(0), 0.2, None, "v1"), ("c", day(0), 0.2, True, "v1"), ("a", day(50), 0.5, True, "v1")]
    snapshots = spark.createDataFrame(
        rows, "customer_id string, snapshot_date date, churn_probability double, is_churn_predicted boolean, model_version string")
    # a bought on the snapshot date itself and after 91 days, b on the 90th day, c never
    tx = spark.createDataFrame([("a", day(0)), ("a", day(91)), ("b", day(90))], "customer_id string, transaction_date date")
    (row,) = ops.churn_prediction_backtest(snapshots, tx).collect()
    assert tuple(row)[2:8] == (3, 2, 2, 1.0, 1.0, 0.75)
    assert abs(row.brier - (0.1 ** 2 + 0.2 ** 2 + 0.8 ** 2) / 3) < 1e-12
