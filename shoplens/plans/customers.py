"""Customer reports over a warehouse folder: ``(spark, tables_dir) -> DataFrame``.

The churn cutoff and the RFM reference date are the latest purchase date of
the fact table.  Single-customer look-ups use the shop's largest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import half_up_sql, round_even_sql
from ..operators import customers as ops
from ..operators.dashboard import latest_date
from ..session import use_utc
from ..sources.tables import Warehouse

LOOKUP_CUSTOMER = "C0000000000"


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(use_utc(spark), tables_dir)


def latest_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_rfm(_wh(spark, tables_dir).rfm)


def customers_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.customers_list(wh.rfm, wh.customers, limit=100, offset=0)


def customers_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customers_count(_wh(spark, tables_dir).rfm)


def high_risk_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.high_risk_customers(wh.rfm, wh.customers, limit=50, offset=0)


def customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.customer_detail(wh.rfm, wh.customers, LOOKUP_CUSTOMER)


def customer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return ops.customer_transactions(wh.transactions, wh.customers, LOOKUP_CUSTOMER, limit=20)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _wh(spark, tables_dir).transactions
    return ops.customer_rfm(tx, latest_date(tx))


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _wh(spark, tables_dir).transactions
    return ops.churn_label(tx, latest_date(tx))


def churn_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = _wh(spark, tables_dir).transactions
    return ops.churn_distribution(tx, latest_date(tx))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly purchase cohorts and the share of each cohort buying again in
    every later month."""
    return ops.cohort_retention(_wh(spark, tables_dir).transactions)


def weekly_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_risk_summary(_wh(spark, tables_dir).rfm)


def rfm_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rfm_trend_weekly(_wh(spark, tables_dir).rfm)


# ---------------------------------------------------------------- SQL twins

_LATEST = """latest AS (
  SELECT DISTINCT ON (customer_id) * FROM customer_rfm_daily ORDER BY customer_id, snapshot_date DESC)"""

LATEST_RFM_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_LIST_SELECT = """l.customer_id, c.full_name, c.age, c.gender, c.city, c.first_seen_date, l.churn_probability,
  l.is_churn_predicted, l.risk_segment, l.model_version, l.computed_at, l.recency_days, l.frequency,
  l.monetary_total, l.monetary_avg, l.preferred_category, l.preferred_device, l.preferred_payment"""

CUSTOMERS_LIST_SQL = f"""
WITH {_LATEST}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY l.churn_probability DESC NULLS LAST, l.customer_id) AS INTEGER) AS position,
       {_LIST_SELECT}
FROM latest l LEFT JOIN shop_customers c ON l.customer_id = c.customer_id
ORDER BY position LIMIT 100
"""

HIGH_RISK_CUSTOMERS_SQL = f"""
WITH {_LATEST}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY l.churn_probability DESC NULLS FIRST, l.customer_id) AS INTEGER) AS position,
       {_LIST_SELECT}
FROM latest l LEFT JOIN shop_customers c ON l.customer_id = c.customer_id
WHERE l.risk_segment = 'high'
ORDER BY position LIMIT 50
"""

CUSTOMERS_COUNT_SQL = f"""
WITH {_LATEST}
SELECT 'all' AS segment, COUNT(*) AS total FROM latest
UNION ALL SELECT 'high', COUNT(*) FILTER (WHERE risk_segment = 'high') FROM latest
UNION ALL SELECT 'medium', COUNT(*) FILTER (WHERE risk_segment = 'medium') FROM latest
UNION ALL SELECT 'low', COUNT(*) FILTER (WHERE risk_segment = 'low') FROM latest
"""

CUSTOMER_DETAIL_SQL = f"""
WITH {_LATEST}
SELECT {_LIST_SELECT}
FROM latest l LEFT JOIN shop_customers c ON l.customer_id = c.customer_id
WHERE l.customer_id = '{LOOKUP_CUSTOMER}'
"""

CUSTOMER_TRANSACTIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY transaction_date DESC, transaction_id DESC) AS INTEGER) AS position,
       transaction_id, transaction_date, product_category, payment_method, device_type, quantity, unit_price,
       discount_amount, total_amount, session_duration_minutes, pages_viewed, delivery_time_days, customer_rating
FROM shop_transactions WHERE customer_id = '{LOOKUP_CUSTOMER}'
  AND EXISTS (SELECT 1 FROM shop_customers WHERE customer_id = '{LOOKUP_CUSTOMER}')
ORDER BY position LIMIT 20
"""

_TX_CUTOFF = """t AS (SELECT *, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS d FROM shop_transactions),
ref AS (SELECT MAX(d) AS ref FROM t)"""


def _mode_sql(c: str) -> str:
    return f"""(SELECT {c} FROM t t2 WHERE t2.customer_id = g.customer_id AND {c} IS NOT NULL
             GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1)"""


CUSTOMER_RFM_SQL = f"""
WITH {_TX_CUTOFF},
g AS (SELECT customer_id, MAX(d) AS last_d, COUNT(*) AS frequency, SUM(total_amount) AS amt_sum,
             COUNT(total_amount) AS amt_n, SUM(session_duration_minutes) AS ses_sum,
             COUNT(session_duration_minutes) AS ses_n, SUM(pages_viewed) AS pg_sum, COUNT(pages_viewed) AS pg_n,
             SUM(delivery_time_days) AS dl_sum, COUNT(delivery_time_days) AS dl_n,
             SUM(customer_rating) AS rt_sum, COUNT(customer_rating) AS rt_n
      FROM t GROUP BY customer_id)
SELECT g.customer_id, ref.ref AS snapshot_date, CAST(ref.ref - g.last_d AS INTEGER) AS recency_days,
       g.frequency, CAST(g.amt_sum AS DECIMAL(22,2)) AS monetary_total,
       {half_up_sql("g.amt_sum", "g.amt_n", 2, 2, 12)} AS monetary_avg,
       {half_up_sql("g.ses_sum", "g.ses_n", 2, 2, 8)} AS avg_session_duration,
       {half_up_sql("g.pg_sum", "g.pg_n", 0, 2, 8)} AS avg_pages_viewed,
       {half_up_sql("g.dl_sum", "g.dl_n", 0, 2, 6)} AS avg_delivery_days,
       {half_up_sql("g.rt_sum", "g.rt_n", 0, 2, 4)} AS avg_rating,
       {_mode_sql("product_category")} AS preferred_category,
       {_mode_sql("device_type")} AS preferred_device,
       {_mode_sql("payment_method")} AS preferred_payment
FROM g, ref
"""

CHURN_LABEL_SQL = f"""
WITH {_TX_CUTOFF}
SELECT customer_id, MAX(d) AS last_purchase_date, CAST(ANY_VALUE(ref.ref) - MAX(d) AS INTEGER) AS days_since_last,
       CAST(CASE WHEN ANY_VALUE(ref.ref) - MAX(d) > 90 THEN 1 ELSE 0 END AS INTEGER) AS is_churn
FROM t, ref GROUP BY customer_id
"""

CHURN_DISTRIBUTION_SQL = f"""
WITH l AS ({CHURN_LABEL_SQL}),
j AS (SELECT l.is_churn FROM shop_transactions s JOIN l ON s.customer_id = l.customer_id)
SELECT is_churn, COUNT(*) AS transactions,
       {round_even_sql("COUNT(*) * 100", "SUM(COUNT(*)) OVER ()", 0, 2)} AS pct
FROM j GROUP BY is_churn ORDER BY is_churn
"""

_DISTINCT_RFM = "r AS (SELECT DISTINCT * FROM customer_rfm_daily)"

WEEKLY_RISK_SUMMARY_SQL = f"""
WITH {_DISTINCT_RFM}
SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS bucket, risk_segment,
       COUNT(*) AS total_customers, AVG(churn_probability) AS avg_churn_prob
FROM r GROUP BY 1, 2
"""

RFM_TREND_WEEKLY_SQL = f"""
WITH {_DISTINCT_RFM},
b AS (SELECT *, CAST(date_trunc('week', snapshot_date) AS DATE) AS bucket FROM r)
SELECT customer_id, bucket, AVG(churn_probability) AS avg_churn_prob, MAX(churn_probability) AS max_churn_prob,
       arg_max(is_churn_predicted, snapshot_date) AS latest_is_churn,
       arg_max(risk_segment, snapshot_date) AS latest_risk_segment,
       arg_max(recency_days, snapshot_date) AS recency_days, arg_max(frequency, snapshot_date) AS frequency,
       arg_max(monetary_total, snapshot_date) AS monetary_total, CAST(AVG(avg_rating) AS DOUBLE) AS avg_rating,
       arg_max(model_version, snapshot_date) AS model_version
FROM b GROUP BY customer_id, bucket
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) AS month
           FROM shop_transactions),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             COUNT(*) AS active_customers
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM a WHERE months_since = 0)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       {round_even_sql("a.active_customers * 100", "s.cohort_size", 0, 2)} AS retention_pct
FROM a JOIN s USING (cohort_month)
"""
