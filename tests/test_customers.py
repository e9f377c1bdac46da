import datetime as dt

import pytest

from shoplens.operators import customers as ops
from shoplens.plans import customers as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.latest_rfm, plans.LATEST_RFM_SQL, False),
    (plans.customers_list, plans.CUSTOMERS_LIST_SQL, True),
    (plans.high_risk_customers, plans.HIGH_RISK_CUSTOMERS_SQL, True),
    (plans.customers_count, plans.CUSTOMERS_COUNT_SQL, False),
    (plans.customer_detail, plans.CUSTOMER_DETAIL_SQL, False),
    (plans.customer_transactions, plans.CUSTOMER_TRANSACTIONS_SQL, True),
    (plans.customer_rfm, plans.CUSTOMER_RFM_SQL, False),
    (plans.churn_label, plans.CHURN_LABEL_SQL, False),
    (plans.churn_distribution, plans.CHURN_DISTRIBUTION_SQL, False),
    (plans.weekly_risk_summary, plans.WEEKLY_RISK_SUMMARY_SQL, False),
    (plans.rfm_trend_weekly, plans.RFM_TREND_WEEKLY_SQL, False),
    (plans.customer_cohort_retention, plans.CUSTOMER_COHORT_RETENTION_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql, ordered):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql), ordered=ordered)


def test_churn_boundary_is_strict(spark):
    tx = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)), ("b", dt.datetime(2023, 12, 31, tzinfo=dt.timezone.utc)),
         ("c", dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc))],
        "customer_id string, transaction_date timestamp")
    got = {r.customer_id: (r.days_since_last, r.is_churn)
           for r in ops.churn_label(tx, dt.date(2024, 3, 31)).collect()}
    assert got == {"a": (90, 0), "b": (91, 1), "c": (0, 0)}


def test_mode_ties_pick_smallest(spark):
    from decimal import Decimal

    rows = [("a", "Z", "d1", "p1"), ("a", "B", "d1", "p2"), ("a", None, None, None), ("b", None, None, None)]
    tx = spark.createDataFrame(
        [(c, cat, dev, pay, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), Decimal("1.005"), None, 1, 1, 3)
         for c, cat, dev, pay in rows],
        "customer_id string, product_category string, device_type string, payment_method string, "
        "transaction_date timestamp, total_amount decimal(12,3), session_duration_minutes decimal(8,2), "
        "pages_viewed int, delivery_time_days int, customer_rating smallint")
    got = {r.customer_id: r for r in ops.customer_rfm(tx, dt.date(2024, 1, 1)).collect()}
    assert got["a"].preferred_category == "B" and got["a"].preferred_payment == "p1"
    assert got["b"].preferred_category is None and got["b"].avg_session_duration is None


def test_detail_not_found(spark, mid_dir):
    from shoplens.sources.tables import Warehouse

    wh = Warehouse(spark, mid_dir)
    with pytest.raises(ops.NotFound):
        ops.customer_detail(wh.rfm, wh.customers, "no-such-customer")
    with pytest.raises(ops.NotFound):
        ops.customer_transactions(wh.transactions, wh.customers, "no-such-customer")


def test_invalid_segment_rejected(spark, mid_dir):
    from shoplens.sources.tables import Warehouse

    with pytest.raises(ValueError):
        ops.customers_list(Warehouse(spark, mid_dir).rfm, Warehouse(spark, mid_dir).customers, segment="HIGH")
