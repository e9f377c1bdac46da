"""Dashboard reports over a warehouse folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Ranges are anchored on the latest purchase date of the fact table.  The SQL
constants state the same results in plain SQL over the tables; the test suite
runs them on an embedded engine and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as ops
from ..session import use_utc
from ..sources.tables import Warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(use_utc(spark), tables_dir)


def transaction_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last purchase dates that anchor every default range."""
    return ops.date_range(_wh(spark, tables_dir).transactions)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-date KPIs against the preceding period of equal length."""
    tx = _wh(spark, tables_dir).transactions
    return ops.kpi_summary(tx, ops.latest_date(tx))


def revenue_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per day over the last 30 days of data."""
    tx = _wh(spark, tables_dir).transactions
    return ops.revenue_trend(tx, ops.latest_date(tx), 30, "day")


def revenue_trend_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders of two chosen ranges: one of 31 days, shown by day,
    and one of 32 days, shown by week."""
    tx, end = _wh(spark, tables_dir).transactions, dt.date(2024, 12, 22)
    return ops.revenue_trend_range(tx, dt.date(2024, 11, 22), end).union(
        ops.revenue_trend_range(tx, dt.date(2024, 11, 21), end))


def revenue_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and orders per Monday week over the last 90 days of data."""
    tx = _wh(spark, tables_dir).transactions
    return ops.revenue_trend(tx, ops.latest_date(tx), 90, "week")


def revenue_by_preset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and active customers of each preset range."""
    tx = _wh(spark, tables_dir).transactions
    return ops.revenue_by_preset(tx, ops.latest_date(tx))


def category_gender_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.category_gender_revenue(wh.transactions, wh.customers)


def revenue_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.revenue_by_age(wh.transactions, wh.customers)


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.revenue_by_city(wh.transactions, wh.customers)


def city_revenue_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.revenue_bands(ops.revenue_by_city(wh.transactions, wh.customers))


def revenue_trend_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.peak_day(revenue_trend_daily(spark, tables_dir))


def top_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_age_band(revenue_by_age(spark, tables_dir))


# ---------------------------------------------------------------- SQL twins

_TX_DAYS = """tx AS (
  SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS d, customer_id, total_amount
  FROM shop_transactions),
anchor AS (SELECT MAX(d) AS e FROM tx)"""

DATE_RANGE_SQL = """
SELECT CAST(MIN(transaction_date AT TIME ZONE 'UTC') AS DATE) AS earliest_date,
       CAST(MAX(transaction_date AT TIME ZONE 'UTC') AS DATE) AS latest_date
FROM shop_transactions
"""

KPI_SUMMARY_SQL = f"""
WITH {_TX_DAYS},
p AS (SELECT CAST(date_trunc('month', e) AS DATE) AS cs, e AS ce FROM anchor),
q AS (SELECT cs, ce, CAST(cs - CAST(ce - cs + 1 AS INTEGER) AS DATE) AS ps, CAST(cs - 1 AS DATE) AS pe FROM p),
cur AS (SELECT COALESCE(SUM(total_amount), 0) AS rev, AVG(total_amount) AS aov, COUNT(*) AS n,
               COUNT(DISTINCT customer_id) AS c FROM tx, q WHERE d BETWEEN q.cs AND q.ce),
prev AS (SELECT COALESCE(SUM(total_amount), 0) AS rev, AVG(total_amount) AS aov, COUNT(*) AS n,
                COUNT(DISTINCT customer_id) AS c FROM tx, q WHERE d BETWEEN q.ps AND q.pe)
SELECT q.cs AS current_start, q.ce AS current_end, q.ps AS previous_start, q.pe AS previous_end,
       CAST(cur.rev AS DECIMAL(22,2)) AS revenue,
       CASE WHEN prev.rev = 0 THEN 0.0 ELSE ROUND((cur.rev - prev.rev) * 100.0 / prev.rev, 2) END AS total_revenue_change,
       COALESCE(CAST(cur.aov AS DOUBLE), 0.0) AS avg_order_value,
       CASE WHEN COALESCE(prev.aov, 0) = 0 THEN 0.0
            ELSE ROUND((COALESCE(cur.aov, 0) - prev.aov) * 100.0 / prev.aov, 2) END AS avg_order_value_change,
       cur.n AS total_orders,
       CASE WHEN prev.n = 0 THEN 0.0 ELSE ROUND((cur.n - prev.n) * 100.0 / prev.n, 2) END AS total_orders_change,
       cur.c AS active_customers,
       CASE WHEN prev.c = 0 THEN 0.0 ELSE ROUND((cur.c - prev.c) * 100.0 / prev.c, 2) END AS active_customers_change
FROM q, cur, prev
"""

REVENUE_TREND_DAILY_SQL = f"""
WITH {_TX_DAYS}
SELECT strftime(d, '%Y-%m-%d') AS month, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       COUNT(*) AS orders
FROM tx, anchor WHERE d BETWEEN anchor.e - 29 AND anchor.e
GROUP BY d ORDER BY d
"""

REVENUE_TREND_WEEKLY_SQL = f"""
WITH {_TX_DAYS}
SELECT strftime(CAST(date_trunc('week', d) AS DATE), '%Y-%m-%d') AS month,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(22,2)) AS revenue, COUNT(*) AS orders
FROM tx, anchor WHERE d BETWEEN anchor.e - 89 AND anchor.e
GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_PRESET_SQL = f"""
WITH {_TX_DAYS},
presets AS (
  SELECT 'last_7_days' AS preset, CAST(e - 6 AS DATE) AS start_date, e AS end_date FROM anchor
  UNION ALL SELECT 'last_30_days', CAST(e - 29 AS DATE), e FROM anchor
  UNION ALL SELECT 'last_90_days', CAST(e - 89 AS DATE), e FROM anchor
  UNION ALL SELECT 'month_to_date', CAST(date_trunc('month', e) AS DATE), e FROM anchor
  UNION ALL SELECT 'year_to_date', CAST(date_trunc('year', e) AS DATE), e FROM anchor)
SELECT p.preset, p.start_date, p.end_date,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       COUNT(t.d) AS orders, COUNT(DISTINCT t.customer_id) AS active_customers
FROM presets p LEFT JOIN tx t ON t.d BETWEEN p.start_date AND p.end_date
GROUP BY p.preset, p.start_date, p.end_date
"""

CATEGORY_GENDER_REVENUE_SQL = """
WITH j AS (
  SELECT t.product_category AS category, t.total_amount,
         CASE WHEN lower(c.gender) IN ('male','m','laki-laki') THEN 'male'
              WHEN lower(c.gender) IN ('female','f','perempuan') THEN 'female' ELSE 'other' END AS g
  FROM shop_transactions t LEFT JOIN shop_customers c ON t.customer_id = c.customer_id)
SELECT category,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE g = 'male'), 0) AS DECIMAL(22,2)) AS male,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE g = 'female'), 0) AS DECIMAL(22,2)) AS female,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE g = 'other'), 0) AS DECIMAL(22,2)) AS other
FROM j GROUP BY category ORDER BY male + female + other DESC
"""

_AGE_BAND_SQL = """CASE WHEN c.age BETWEEN 18 AND 25 THEN '18-25' WHEN c.age BETWEEN 26 AND 35 THEN '26-35'
                WHEN c.age BETWEEN 36 AND 45 THEN '36-45' WHEN c.age BETWEEN 46 AND 55 THEN '46-55'
                ELSE '56+' END"""

REVENUE_BY_AGE_SQL = f"""
SELECT {_AGE_BAND_SQL} AS age_group,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       ROUND_EVEN(AVG(t.total_amount), 2) AS avg_revenue, COUNT(*) AS order_count
FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id
WHERE c.age IS NOT NULL GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_CITY_SQL = """
SELECT c.city, CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(22,2)) AS total_revenue
FROM shop_transactions t JOIN shop_customers c ON t.customer_id = c.customer_id
WHERE c.city IS NOT NULL GROUP BY c.city ORDER BY total_revenue DESC
"""

CITY_REVENUE_BANDS_SQL = f"""
WITH r AS ({REVENUE_BY_CITY_SQL.replace("ORDER BY total_revenue DESC", "")}),
m AS (SELECT MAX(total_revenue) AS mx FROM r)
SELECT city, CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, city) AS INTEGER) AS rank, total_revenue,
       CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) AS share,
       CASE WHEN total_revenue <= 0 OR mx <= 0 THEN 'none'
            WHEN CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) >= 0.8 THEN '80+'
            WHEN CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) >= 0.6 THEN '60-80'
            WHEN CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) >= 0.4 THEN '40-60'
            WHEN CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) >= 0.2 THEN '20-40'
            WHEN CAST(total_revenue AS DOUBLE) / CAST(mx AS DOUBLE) >= 0.1 THEN '10-20'
            ELSE '<10' END AS band
FROM r, m ORDER BY rank
"""

REVENUE_TREND_PEAK_SQL = f"""
WITH t AS ({REVENUE_TREND_DAILY_SQL.replace("ORDER BY d", "")})
SELECT month, revenue, orders FROM t ORDER BY revenue DESC, month ASC LIMIT 1
"""

TOP_AGE_BAND_SQL = f"""
WITH a AS ({REVENUE_BY_AGE_SQL.replace("ORDER BY 1", "")})
SELECT * FROM a ORDER BY total_revenue DESC, age_group ASC LIMIT 1
"""
