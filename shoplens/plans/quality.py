"""Profiling and data-quality reports over a warehouse folder:
``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..ml.features import clv_dates
from ..operators import profile, quality
from ..operators.dashboard import latest_date
from ..session import fresh_dir, use_utc
from ..sources.tables import Warehouse

AUDITED = ["shop_customers", "product_categories", "shop_transactions", "raw_events", "customer_rfm_daily",
           "social_posts", "job_runs", "order_feed"]
COUNTED = ["shop_customers", "product_categories", "shop_transactions", "raw_events", "customer_rfm_daily",
           "social_posts", "job_runs"]
QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(use_utc(spark), tables_dir)


def _tables(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    wh = _wh(spark, tables_dir)
    return {n: wh.table(n) for n in names}


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe(_wh(spark, tables_dir).transactions, profile.PURCHASE_NUMERIC)


def month_range_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the numeric purchase columns for every range of months, read
    from one stored summary per month."""
    path = fresh_dir(spark, "monthly-summaries")
    summaries = profile.monthly_summaries(_wh(spark, tables_dir).transactions, profile.PURCHASE_NUMERIC)
    summaries.write.partitionBy("month").parquet(path)
    return profile.profile_month_ranges(spark.read.schema(summaries.schema).parquet(path))


def skew_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.skew_class(_wh(spark, tables_dir).transactions, profile.PURCHASE_NUMERIC)


def outlier_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.outlier_pct(_wh(spark, tables_dir).transactions, profile.PURCHASE_NUMERIC)


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quantiles(_wh(spark, tables_dir).transactions, profile.PURCHASE_NUMERIC, QUANTILE_PROBS)


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_daily(_wh(spark, tables_dir).transactions)


def basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.basket_stats(_wh(spark, tables_dir).transactions)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_wh(spark, tables_dir).order_feed)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(_wh(spark, tables_dir).order_feed)


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_cardinality(_wh(spark, tables_dir).order_feed, profile.FEED_CATEGORICAL)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per warehouse table with an ok/warn flag (post-load check)."""
    return row_counts(_tables(spark, tables_dir, COUNTED))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("status", F.when(F.col("row_count") > 0, F.lit("ok")).otherwise(F.lit("warn")))


# (table, time column, unit) of the time-partitioned tables.
TIME_PARTITIONED = [("shop_transactions", "transaction_date", "month"), ("raw_events", "event_timestamp", "month"),
                    ("customer_rfm_daily", "snapshot_date", "month"), ("social_posts", "created_at", "day")]


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct UTC months (or days) each time-series table occupies."""
    wh = _wh(spark, tables_dir)
    frames = []
    for table, ts, unit in TIME_PARTITIONED:
        bucket = F.trunc(day_of(ts), "month") if unit == "month" else day_of(ts)
        per = wh.table(table).select(bucket.alias("b")).filter(F.col("b").isNotNull()).distinct()
        frames.append(per.agg(F.count(F.lit(1)).alias("partitions")).select(
            F.lit(table).alias("table_name"), F.lit(unit).alias("unit"), "partitions"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_not_null(_tables(spark, tables_dir, AUDITED))


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_unique(_tables(spark, tables_dir, AUDITED))


def dq_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_foreign_key(_tables(spark, tables_dir, AUDITED))


def dq_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_domain(_tables(spark, tables_dir, AUDITED))


def dq_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_range(_wh(spark, tables_dir).posts)


def warehouse_quality_audit(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Audit every declared constraint, append the report to the audit table
    (partitioned by run date, in the session's shared job folder) and return
    this run's rows."""
    report = quality.warehouse_audit(_tables(spark, tables_dir, AUDITED))
    out = fresh_dir(spark, "warehouse-audit")
    run_date = run_date or dt.date.today()
    quality.write_audit(report, out, run_date)
    return (spark.read.parquet(out).filter(F.col("run_date") == F.lit(run_date))
            .select("check_type", "target", "violations", "passed"))


def posts_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean post set written by day, failing posts quarantined with their
    reasons; returns the clean posts as written."""
    posts = _wh(spark, tables_dir).posts
    tagged = quality.tag_posts(posts)
    out = fresh_dir(spark, "posts-quality-gate")
    # one pass: clean and quarantined posts land in sibling partitions
    status = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    (tagged.withColumn("status", status).withColumn("day", day_of("created_at"))
     .write.mode("overwrite").partitionBy("status", "day").parquet(out))
    written = spark.read.parquet(out)
    return written.filter(F.col("status") == "clean").select(*posts.columns)


def purchase_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each numeric purchase column has moved since the end of the
    customer-value model's training period."""
    tx = _wh(spark, tables_dir).transactions
    train_end, _ = clv_dates(latest_date(tx))
    return profile.distribution_drift(tx, profile.PURCHASE_NUMERIC, day_of("transaction_date") <= F.lit(train_end))


# ---------------------------------------------------------------- SQL twins

_NUM = ["quantity", "unit_price", "discount_amount", "total_amount", "session_duration_minutes",
        "pages_viewed", "delivery_time_days", "customer_rating"]
_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM shop_transactions WHERE {c} IS NOT NULL"
    for c in _NUM)

DESCRIBE_COLUMNS_SQL = f"""
WITH l AS ({_LONG})
SELECT column_name, COUNT(*) AS count, AVG(value) AS mean,
       CASE WHEN COUNT(*) >= 2 THEN STDDEV_SAMP(value) END AS std, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS p25, QUANTILE_CONT(value, 0.5) AS p50, QUANTILE_CONT(value, 0.75) AS p75,
       MAX(value) AS max
FROM l GROUP BY column_name
"""

_SKEW = f"""l AS ({_LONG}),
m AS (SELECT column_name, COUNT(*) AS n, AVG(value) AS mu FROM l GROUP BY column_name),
c AS (SELECT l.column_name, AVG(POWER(value - mu, 2)) AS m2, AVG(POWER(value - mu, 3)) AS m3, ANY_VALUE(n) AS n
      FROM l JOIN m USING (column_name) GROUP BY l.column_name),
s AS (SELECT column_name, CASE WHEN n >= 3 AND m2 > 0
        THEN m3 / POWER(m2, 1.5) * SQRT(n * (n - 1.0)) / (n - 2) END AS skewness FROM c)"""

SKEW_CLASS_SQL = f"""
WITH {_SKEW}
SELECT column_name, skewness,
       CASE WHEN skewness IS NULL THEN NULL WHEN skewness < -1 OR skewness > 1 THEN 'extreme'
            WHEN ABS(skewness) <= 0.5 THEN 'normal' ELSE 'skewed' END AS class
FROM s
"""

OUTLIER_PCT_SQL = f"""
WITH {_SKEW},
f AS (SELECT column_name, CASE WHEN skewness < -1 OR skewness > 1 THEN 3.0 ELSE 1.5 END AS fold FROM s
      WHERE skewness IS NOT NULL AND ABS(skewness) > 0.5),
q AS (SELECT column_name, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.75) AS q3 FROM l GROUP BY 1),
b AS (SELECT f.column_name, fold, q1 - fold * (q3 - q1) AS lower, q3 + fold * (q3 - q1) AS upper
      FROM f JOIN q USING (column_name)),
n AS (SELECT COUNT(*) AS rows FROM shop_transactions)
SELECT b.column_name, fold, lower, upper,
       ROUND_EVEN(COUNT(l.value) FILTER (WHERE l.value < lower OR l.value > upper) * 100.0 / ANY_VALUE(n.rows), 2)
         AS outlier_pct
FROM b JOIN l USING (column_name), n GROUP BY b.column_name, fold, lower, upper
"""

BASKET_STATS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) * 1.0 / COUNT(DISTINCT customer_id) AS rows_per_customer
FROM shop_transactions
"""

_FEED_COLS = ["Customer_ID", "Order_ID", "Date", "Age", "Gender", "City", "Product_Category", "Unit_Price",
              "Quantity", "Discount_Amount", "Total_Amount", "Payment_Method", "Device_Type",
              "Session_Duration_Minutes", "Pages_Viewed", "Is_Returning_Customer", "Delivery_Time_Days",
              "Customer_Rating"]

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows FROM order_feed"
    for c in _FEED_COLS)

DUPLICATE_ROWS_SQL = """
SELECT (SELECT COUNT(*) FROM order_feed) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_feed)) AS distinct_rows,
       (SELECT COUNT(*) FROM order_feed) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM order_feed)) AS duplicate_rows
"""

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(DISTINCT "{c}") AS n_unique,
        COALESCE(LIST(DISTINCT "{c}" ORDER BY "{c}") FILTER (WHERE "{c}" IS NOT NULL), []) AS values FROM order_feed"""
    for c in ["Gender", "City", "Product_Category", "Payment_Method", "Device_Type"])

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CASE WHEN COUNT(*) > 0 THEN 'ok' ELSE 'warn' END AS status "
    f"FROM {t}" for t in COUNTED)

PARTITION_COUNTS_SQL = """
SELECT 'shop_transactions' AS table_name, 'month' AS unit,
       COUNT(DISTINCT date_trunc('month', transaction_date AT TIME ZONE 'UTC')) AS partitions FROM shop_transactions
UNION ALL SELECT 'raw_events', 'month', COUNT(DISTINCT date_trunc('month', event_timestamp AT TIME ZONE 'UTC')) FROM raw_events
UNION ALL SELECT 'customer_rfm_daily', 'month', COUNT(DISTINCT date_trunc('month', snapshot_date)) FROM customer_rfm_daily
UNION ALL SELECT 'social_posts', 'day', COUNT(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE)) FROM social_posts
"""

DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM {t}"
    for t, cols in quality.NOT_NULL_CHECKS for c in cols)

DQ_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(cols)}' AS key_columns,
        COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n - 1), 0) AS excess_rows,
        COALESCE(SUM(n - 1), 0) = 0 AS passed
        FROM (SELECT COUNT(*) AS n FROM {t} WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in cols)}
              GROUP BY {", ".join(f'"{c}"' for c in cols)})"""
    for t, cols in quality.UNIQUE_KEYS)

DQ_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS check_name, COUNT(*) AS orphan_rows, COUNT(DISTINCT x.{cc}) AS orphan_keys,
        COUNT(*) = 0 AS passed
        FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"""
    for c, cc, p, pc in quality.FOREIGN_KEYS)

DQ_DOMAIN_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS bad_rows,
        COALESCE(LIST(DISTINCT {c} ORDER BY {c}), []) AS bad_values, COUNT(*) = 0 AS passed
        FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({", ".join(f"'{v}'" for v in vals)})"""
    for t, c, vals in quality.DOMAINS)

DQ_RANGE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS bad_rows,
        MIN({c}) AS min_value, MAX({c}) AS max_value, COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) = 0 AS passed
        FROM social_posts""" for c, lo, hi in quality.RANGES)

WAREHOUSE_QUALITY_AUDIT_SQL = f"""
SELECT 'not_null' AS check_type, table_name || '.' || column_name AS target, null_rows AS violations, passed
FROM ({DQ_NOT_NULL_SQL})
UNION ALL SELECT 'unique', table_name || '(' || key_columns || ')', excess_rows, passed FROM ({DQ_UNIQUE_SQL})
UNION ALL SELECT 'foreign_key', check_name, orphan_rows, passed FROM ({DQ_FOREIGN_KEY_SQL})
UNION ALL SELECT 'domain', table_name || '.' || column_name, bad_rows, passed FROM ({DQ_DOMAIN_SQL})
UNION ALL SELECT 'range', 'social_posts.' || column_name, bad_rows, passed FROM ({DQ_RANGE_SQL})
"""

POSTS_QUALITY_GATE_SQL = """
SELECT * FROM (SELECT * FROM social_posts
               QUALIFY ROW_NUMBER() OVER (PARTITION BY tweet_id, created_at ORDER BY processed_at DESC) = 1)
WHERE sentiment IN ('positive', 'neutral', 'negative') AND sentiment_score BETWEEN -1 AND 1
  AND confidence BETWEEN 0 AND 1
"""

PURCHASE_FEATURE_DRIFT_SQL = f"""
WITH t AS (SELECT *, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS d FROM shop_transactions),
e AS (SELECT CAST(MAX(d) - INTERVAL 3 MONTH AS DATE) AS train_end FROM t),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, d <= train_end AS b FROM t, e"
                             for c in profile.PURCHASE_NUMERIC)}),
h AS (SELECT column_name, v, COUNT(*) FILTER (WHERE b) AS b, COUNT(*) FILTER (WHERE NOT b) AS c
      FROM long WHERE v IS NOT NULL GROUP BY column_name, v),
s AS (SELECT column_name, SUM(b) OVER w / NULLIF(SUM(b) OVER a, 0) AS fb, SUM(c) OVER w / NULLIF(SUM(c) OVER a, 0) AS fc
      FROM h WINDOW w AS (PARTITION BY column_name ORDER BY v), a AS (PARTITION BY column_name))
SELECT column_name, COUNT(v) FILTER (WHERE b) AS baseline_count, COUNT(v) FILTER (WHERE NOT b) AS current_count,
       AVG(v) FILTER (WHERE b) AS baseline_mean, AVG(v) FILTER (WHERE NOT b) AS current_mean, ANY_VALUE(drift) AS drift
FROM long LEFT JOIN (SELECT column_name, MAX(ABS(fb - fc)) AS drift FROM s GROUP BY column_name) USING (column_name)
GROUP BY column_name
"""
