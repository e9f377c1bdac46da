import pytest

from shoplens.plans import quality as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.describe_columns, plans.DESCRIBE_COLUMNS_SQL),
    (plans.purchase_feature_drift, plans.PURCHASE_FEATURE_DRIFT_SQL),
    (plans.skew_class, plans.SKEW_CLASS_SQL),
    (plans.outlier_pct, plans.OUTLIER_PCT_SQL),
    (plans.basket_stats, plans.BASKET_STATS_SQL),
    (plans.null_counts, plans.NULL_COUNTS_SQL),
    (plans.duplicate_rows, plans.DUPLICATE_ROWS_SQL),
    (plans.column_cardinality, plans.COLUMN_CARDINALITY_SQL),
    (plans.table_row_counts, plans.TABLE_ROW_COUNTS_SQL),
    (plans.partition_counts, plans.PARTITION_COUNTS_SQL),
    (plans.dq_not_null, plans.DQ_NOT_NULL_SQL),
    (plans.dq_unique, plans.DQ_UNIQUE_SQL),
    (plans.dq_foreign_key, plans.DQ_FOREIGN_KEY_SQL),
    (plans.dq_domain, plans.DQ_DOMAIN_SQL),
    (plans.dq_range, plans.DQ_RANGE_SQL),
    (plans.warehouse_quality_audit, plans.WAREHOUSE_QUALITY_AUDIT_SQL),
    (plans.posts_quality_gate, plans.POSTS_QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql), rel=1e-9, abs_=1e-9)


def test_drift_is_the_largest_gap_between_distributions(spark):
    from pyspark.sql import functions as F

    from shoplens.operators.profile import distribution_drift

    rows = [(1, 1.0, None, True), (2, 1.0, None, True), (3, 1.0, 5.0, True), (3, 2.0, None, False), (4, 2.0, None, False), (None, 1.0, None, None)]
    df = spark.createDataFrame(rows, "a int, b double, c double, old boolean")
    found = {r.column_name: tuple(r)[1:] for r in distribution_drift(df, ["a", "b", "c"], F.col("old")).collect()}
    assert found["a"][:4] == (3, 2, 2.0, 3.5) and abs(found["a"][4] - 2 / 3) < 1e-12
    assert found["b"][:3] == (3, 3, 1.0) and abs(found["b"][4] - 2 / 3) < 1e-12
    assert found["c"] == (1, 0, 5.0, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_bound(spark, folder):
    import os

    import numpy as np

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = plans.approx_column_quantiles(spark, tables).toPandas()
    tx = sql_frame(tables, "SELECT * FROM shop_transactions")
    for row in got.itertuples():
        vals = np.sort(tx[row.column_name].dropna().astype(float).to_numpy())
        n = len(vals)
        assert row.value in set(vals)
        lo = np.searchsorted(vals, row.value, side="left")
        hi = np.searchsorted(vals, row.value, side="right")
        target = row.probability * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_distinct_within_bound(spark, mid_dir):
    got = plans.approx_distinct_customers_daily(spark, mid_dir).toPandas()
    exact = sql_frame(mid_dir, """SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day,
                                  COUNT(DISTINCT customer_id) AS n FROM shop_transactions GROUP BY 1""")
    got["day"] = got["day"].astype(str)
    exact["day"] = exact["day"].astype(str).str[:10]
    merged = got.merge(exact, on="day")
    assert len(merged) == len(exact) == len(got)
    for r in merged.itertuples():
        if r.n < 100:
            assert r.customers == r.n
        else:
            assert abs(r.customers - r.n) <= 0.05 * r.n


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from shoplens.functions.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.integers(0, 50, 997)] + [None, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    got = {r.probability: r.value for r in exact_quantiles(df, ["x"], [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()}
    clean = np.array([v for v in vals if v is not None])
    for p, v in got.items():
        assert v == pytest.approx(np.quantile(clean, p, method="linear"))


def test_month_ranges_are_profiled_from_summaries(spark, mid_dir):
    import numpy as np

    tx = sql_frame(mid_dir, "SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM shop_transactions")
    got = plans.month_range_profile(spark, mid_dir).toPandas()
    months = sorted(tx["month"].unique())
    assert len(got) == 8 * len(months) * (len(months) + 1) // 2
    for row in got.sample(200, random_state=1).itertuples():
        inside = (tx["month"] >= str(row.first_month)) & (tx["month"] <= str(row.last_month))
        values = tx.loc[inside, row.column_name].dropna().astype(float).to_numpy()
        n = len(values)
        assert row.count == n and (row.min, row.max) == (values.min(), values.max())
        assert abs(row.mean - values.mean()) < 1e-9 * max(1, abs(row.mean))
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert value in values
            assert np.sum(values <= value) >= (q - 0.01) * n and np.sum(values >= value) >= (0.99 - q) * n


def test_months_without_values_have_an_empty_profile(spark):
    import datetime as dt

    from shoplens.operators.profile import monthly_summaries, profile_month_ranges

    rows = [(dt.date(2024, 1, 5), None), (dt.date(2024, 3, 1), 2.5), (dt.date(2024, 3, 9), 4.5), (None, 9.0)]
    df = spark.createDataFrame(rows, "transaction_date date, a double")
    found = {(r.first_month.month, r.last_month.month): tuple(r)[3:] for r in profile_month_ranges(monthly_summaries(df, ["a"])).collect()}
    assert found[1, 1] == (0, None, None, None, None, None, None)
    assert found[1, 3] == found[3, 3] and found[3, 3][:4] == (2, 3.5, 2.5, 2.5)
