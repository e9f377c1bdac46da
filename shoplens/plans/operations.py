"""Operational reports and upkeep: the batch job audit log and the stored
summary views.  ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import customers, posts
from ..operators.incremental import VIEW_POLICIES, log_touched, refresh_buckets, refresh_view, touched_buckets
from ..operators.incremental import job_run_summary as summarize_runs
from ..session import fresh_dir, use_utc
from ..sources.tables import Warehouse

UTC = dt.timezone.utc
#: Per summary view: how it is built, its bucket column, and the columns that
#: the common report shows as item, source_rows and avg_value.
SUMMARY_VIEWS = {
    "daily_sentiment_stats": (posts.daily_sentiment_stats, "day", "sentiment", "tweet_count", "avg_score"),
    "daily_keyword_stats": (posts.daily_keyword_stats, "day", "keyword", "freq", "avg_score"),
    "rfm_trend_weekly": (customers.rfm_trend_weekly, "bucket", "customer_id", None, "avg_churn_prob"),
    "weekly_risk_summary": (customers.weekly_risk_summary, "bucket", "risk_segment", "total_customers",
                            "avg_churn_prob"),
}


def job_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, outcomes, failure rate, duration percentiles and volume per job."""
    return summarize_runs(Warehouse(use_utc(spark), tables_dir).job_runs)


def _source(wh: Warehouse, bucket: str) -> tuple[DataFrame, str, str]:
    """What a view is built from, and the columns that date its rows and their arrival."""
    return (wh.posts, "created_at", "processed_at") if bucket == "day" else (wh.rfm, "snapshot_date", "computed_at")


def _report(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a stored view in the columns that all views share."""
    _, bucket, item, count, mean = SUMMARY_VIEWS[name]
    return rows.select(
        F.lit(name).alias("view"), F.col(bucket).alias("bucket"), F.col(item).alias("item"),
        (F.col(count) if count else F.lit(None)).cast("long").alias("source_rows"), F.col(mean).alias("avg_value"))


def refresh_summary_views(spark: SparkSession, tables_dir: str,
                          filled: dt.datetime = dt.datetime(2024, 12, 30, tzinfo=UTC),
                          as_of: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Fill the four stored summary views with what had arrived before
    ``filled``, then refresh them at ``as_of``: only whole buckets inside each
    view's refresh window are computed again.  Returns all views in one report."""
    wh = Warehouse(use_utc(spark), tables_dir)
    root, reports = fresh_dir(spark, "summary-views"), []
    for name, (build, bucket, *_) in SUMMARY_VIEWS.items():
        source, time, arrival = _source(wh, bucket)
        view, path = build(source.filter(F.col(arrival).isNull() | (F.col(arrival) < F.lit(filled)))), os.path.join(root, name)
        view.write.partitionBy(bucket).parquet(path)
        unit, start, end = VIEW_POLICIES[name]
        refresh_view(source, build, time, bucket, path, as_of, start, end, unit)
        reports.append(_report(spark.read.schema(view.schema).parquet(path), name))
    return reduce(DataFrame.unionByName, reports)


def late_rows_refresh(spark: SparkSession, tables_dir: str,
                      filled: dt.datetime = dt.datetime(2024, 12, 30, tzinfo=UTC)) -> DataFrame:
    """Bring the four stored summary views up to date after late rows of any age.

    The views are filled with what had arrived before ``filled``.  The buckets
    of the rows that came later are logged, and only these are computed again.
    Returns every row that such a bucket held before or holds now: whether it
    is new, gone or kept, with its figures before and after.
    """
    wh = Warehouse(use_utc(spark), tables_dir)
    root = fresh_dir(spark, "late-rows")
    log, changes = os.path.join(root, "touched-buckets"), []
    for name, (build, bucket, *_) in SUMMARY_VIEWS.items():
        source, time, arrival = _source(wh, bucket)
        late = F.coalesce(F.col(arrival) >= F.lit(filled), F.lit(False))
        view, path = build(source.filter(~late)), os.path.join(root, name)
        view.write.partitionBy(bucket).parquet(path)
        unit = VIEW_POLICIES[name][0]
        log_touched(source.filter(late), name, time, unit, log)
        buckets = touched_buckets(spark, log, name)

        def held() -> DataFrame:
            return _report(spark.read.schema(view.schema).parquet(path).filter(F.col(bucket).isin(buckets)), name)

        held().write.parquet(path + "-before")
        refresh_buckets(source, build, time, bucket, path, buckets, unit)
        before = spark.read.schema(held().schema).parquet(path + "-before")
        changes.append(before.withColumn("after", F.lit(False)).unionByName(held().withColumn("after", F.lit(True))))
    now = F.col("after")
    return (reduce(DataFrame.unionByName, changes).groupBy("view", "bucket", "item")
            .agg(F.when(~F.bool_or(~now), "new").when(~F.bool_or(now), "gone").otherwise("kept").alias("change"),
                 *[F.max(F.when(now if when == "after" else ~now, F.col(value))).alias(f"{name}_{when}")
                   for name, value in (("rows", "source_rows"), ("avg", "avg_value")) for when in ("before", "after")]))


JOB_RUN_SUMMARY_SQL = """
SELECT dag_id, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE lower(status) = 'success') AS succeeded,
       COUNT(*) FILTER (WHERE lower(status) = 'failed') AS failed,
       COUNT(*) FILTER (WHERE lower(status) = 'running') AS running,
       CASE WHEN COUNT(*) FILTER (WHERE lower(status) IN ('success', 'failed')) > 0
            THEN ROUND_EVEN(COUNT(*) FILTER (WHERE lower(status) = 'failed') * 100.0
                 / COUNT(*) FILTER (WHERE lower(status) IN ('success', 'failed')), 2) ELSE 0.0 END AS failure_pct,
       QUANTILE_CONT(duration_seconds, 0.5) AS p50_duration_seconds,
       QUANTILE_CONT(duration_seconds, 0.95) AS p95_duration_seconds,
       COALESCE(SUM(rows_processed), 0) AS rows_processed, MAX(run_date) AS last_run_date
FROM job_runs GROUP BY dag_id
"""
