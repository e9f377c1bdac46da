import os

import pytest

from shoplens.plans import dashboard as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.transaction_date_range, plans.DATE_RANGE_SQL),
    (plans.kpi_summary, plans.KPI_SUMMARY_SQL),
    (plans.revenue_trend_daily, plans.REVENUE_TREND_DAILY_SQL),
    (plans.revenue_trend_weekly, plans.REVENUE_TREND_WEEKLY_SQL),
    (plans.revenue_by_preset, plans.REVENUE_BY_PRESET_SQL),
    (plans.category_gender_revenue, plans.CATEGORY_GENDER_REVENUE_SQL),
    (plans.revenue_by_age, plans.REVENUE_BY_AGE_SQL),
    (plans.revenue_by_city, plans.REVENUE_BY_CITY_SQL),
    (plans.city_revenue_bands, plans.CITY_REVENUE_BANDS_SQL),
    (plans.revenue_trend_peak, plans.REVENUE_TREND_PEAK_SQL),
    (plans.top_age_band, plans.TOP_AGE_BAND_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql))


def test_trend_sums_to_range_revenue(spark, mid_dir):
    from pyspark.sql import functions as F

    from shoplens.operators import dashboard as ops
    from shoplens.sources.tables import Warehouse

    tx = Warehouse(spark, mid_dir).transactions
    end = ops.latest_date(tx)
    trend = ops.revenue_trend(tx, end, 30, "day").agg(F.sum("revenue")).first()[0]
    preset = ops.revenue_by_preset(tx, end).filter("preset = 'last_30_days'").first()["revenue"]
    assert trend == preset


def test_age_band_edges(spark):
    from shoplens.functions.expressions import age_band

    rows = spark.createDataFrame([(a,) for a in [None, 12, 17, 18, 25, 26, 55, 56, 80]], "age int")
    got = [r[0] for r in rows.select(age_band("age")).collect()]
    assert got == [None, "56+", "56+", "18-25", "18-25", "26-35", "46-55", "56+", "56+"]


def test_gender_norm_keeps_blanks_significant(spark):
    from shoplens.functions.expressions import gender_norm

    vals = ["Male", "m", "LAKI-LAKI", "F", "Perempuan", " Female ", "x", None]
    rows = spark.createDataFrame([(v,) for v in vals], "g string")
    got = [r[0] for r in rows.select(gender_norm("g")).collect()]
    assert got == ["male", "male", "male", "female", "female", "other", "other", "other"]


def test_kpi_zero_previous_period_gives_zero_change(spark):
    import datetime as dt
    from decimal import Decimal

    from shoplens.operators import dashboard as ops

    tx = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc), Decimal("10.00"))],
        "transaction_id long, customer_id string, transaction_date timestamp, total_amount decimal(12,2)")
    row = ops.kpi_summary(tx, dt.date(2024, 3, 5)).first()
    assert row["total_revenue_change"] == 0.0 and row["total_orders"] == 1
    assert row["previous_start"] == dt.date(2024, 2, 25) and row["previous_end"] == dt.date(2024, 2, 29)
    assert os.environ.get("TEST_DATA_DIR")


def test_kpi_with_no_current_orders(spark):
    import datetime as dt
    from decimal import Decimal

    from shoplens.operators import dashboard as ops

    # one purchase in the previous period only
    tx = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 2, 27, tzinfo=dt.timezone.utc), Decimal("10.00"))],
        "transaction_id long, customer_id string, transaction_date timestamp, total_amount decimal(12,2)")
    row = ops.kpi_summary(tx, dt.date(2024, 3, 5)).first()
    assert row["total_orders"] == 0 and row["avg_order_value"] == 0.0
    assert row["avg_order_value_change"] == -100.0 and row["total_revenue_change"] == -100.0
    assert row["active_customers_change"] == -100.0
