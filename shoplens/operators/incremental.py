"""Incremental refresh of summary views and the job-run audit log.

A summary view (daily post statistics, weekly snapshot roll-ups) is a
partitioned table with one partition per time bucket.  A refresh recomputes
only the buckets lying wholly inside the refresh window
[as_of - start_offset, as_of - end_offset) from the source rows of those
buckets, and replaces exactly those partitions: older buckets keep their
values (late rows beyond ``start_offset`` are not picked up) and the newest,
still incomplete bucket is left for a later refresh.

Late rows of any age are followed up by name instead: the buckets that new
rows belong to are noted in a log, and exactly those are computed again.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import day_of, monday_of
from ..session import cut_lineage

UTC = dt.timezone.utc


def bucket_start(t: dt.datetime, unit: str) -> dt.datetime:
    """Start of the day or Monday week holding ``t`` (UTC)."""
    day = dt.datetime(t.year, t.month, t.day, tzinfo=UTC)
    if unit == "day":
        return day
    if unit == "week":
        return day - dt.timedelta(days=day.weekday())
    raise ValueError("unit must be 'day' or 'week'")


class Months(int):
    """A number of calendar months, as an offset."""

    def before(self, t: dt.datetime) -> dt.datetime:
        """The same day and time so many months earlier; a day that the month
        lacks becomes its last one."""
        month = t.year * 12 + t.month - 1 - self
        year, month = month // 12, month % 12 + 1
        return t.replace(year=year, month=month, day=min(t.day, calendar.monthrange(year, month)[1]))


def refresh_window(as_of: dt.datetime, start_offset: dt.timedelta | Months, end_offset: dt.timedelta,
                   unit: str) -> tuple[dt.datetime, dt.datetime]:
    """[first bucket start, end) of the whole buckets inside the window."""
    width = dt.timedelta(days=1 if unit == "day" else 7)
    start = start_offset.before(as_of) if isinstance(start_offset, Months) else as_of - start_offset
    lo = bucket_start(start, unit)
    if lo < start:
        lo += width
    hi = bucket_start(as_of - end_offset, unit)
    return lo, max(lo, hi)


def refresh_view(source: DataFrame, build: Callable[[DataFrame], DataFrame], ts_col: str, bucket_col: str,
                 target: str, as_of: dt.datetime, start_offset: dt.timedelta | Months, end_offset: dt.timedelta,
                 unit: str) -> tuple[dt.datetime, dt.datetime]:
    """Recompute the view's buckets inside the refresh window and replace
    those partitions of ``target`` (dynamic partition overwrite).  ``build``
    maps source rows to view rows carrying ``bucket_col``."""
    lo, hi = refresh_window(as_of, start_offset, end_offset, unit)
    if hi <= lo:
        return lo, hi
    ts = F.col(ts_col)
    if dict(source.dtypes)[ts_col] == "date":
        rows = source.filter((ts >= F.lit(lo.date())) & (ts < F.lit(hi.date())))
    else:
        rows = source.filter((ts >= F.lit(lo)) & (ts < F.lit(hi)))
    (build(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(bucket_col).parquet(target))
    return lo, hi


def log_touched(new_rows: DataFrame, view: str, ts_col: str, unit: str, log: str) -> None:
    """Note in the table ``log`` which buckets of ``view`` the new source rows belong to."""
    bucket = day_of(ts_col) if unit == "day" else monday_of(ts_col)
    (new_rows.select(F.lit(view).alias("view"), bucket.alias("bucket")).distinct()
     .write.mode("append").partitionBy("view").parquet(log))


def touched_buckets(spark: SparkSession, log: str, view: str) -> list[dt.date]:
    """The buckets noted for ``view``, oldest first (at most one per day)."""
    noted = spark.read.schema("bucket date, view string").parquet(log).filter(F.col("view") == view)
    return [r["bucket"] for r in noted.select("bucket").distinct().orderBy("bucket").collect()]


def _in_buckets(source: DataFrame, ts_col: str, buckets: list[dt.date], unit: str) -> Column:
    """Whether a row lies in one of ``buckets``, as time ranges that reach the scan."""
    width, ranges = dt.timedelta(days=1 if unit == "day" else 7), []
    for start in buckets:
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = start + width
        else:
            ranges.append([start, start + width])
    is_date = dict(source.dtypes)[ts_col] == "date"
    edge = F.lit if is_date else lambda d: F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=UTC))
    return reduce(Column.__or__, [(F.col(ts_col) >= edge(lo)) & (F.col(ts_col) < edge(hi)) for lo, hi in ranges], F.lit(False))


def refresh_buckets(source: DataFrame, build: Callable[[DataFrame], DataFrame], ts_col: str, bucket_col: str,
                    target: str, buckets: list[dt.date], unit: str) -> None:
    """Recompute the named buckets of a stored view from the source rows of
    their days, and replace exactly those partitions of ``target``.  A bucket
    for which the view no longer has rows becomes empty."""
    if not buckets:
        return
    fresh = cut_lineage(build(source.filter(_in_buckets(source, ts_col, buckets, unit))))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(bucket_col).parquet(target))
    filled = {r[0] for r in fresh.select(bucket_col).distinct().collect()}
    for bucket in set(buckets) - filled:
        fresh.drop(bucket_col).limit(0).write.mode("overwrite").parquet(f"{target}/{bucket_col}={bucket}")


# Refresh policies of the summary views: (unit, start_offset, end_offset).
VIEW_POLICIES = {
    "daily_sentiment_stats": ("day", dt.timedelta(days=3), dt.timedelta(hours=1)),
    "daily_keyword_stats": ("day", dt.timedelta(days=3), dt.timedelta(hours=1)),
    "rfm_trend_weekly": ("week", dt.timedelta(weeks=5), dt.timedelta(hours=1)),
    "weekly_risk_summary": ("week", Months(3), dt.timedelta(hours=1)),
}

JOB_RUN = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("dag_id", T.StringType()),
    T.StructField("run_date", T.DateType()), T.StructField("rows_processed", T.IntegerType()),
    T.StructField("status", T.StringType()), T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
])


def log_run(spark: SparkSession, path: str, dag_id: str, run_date: dt.date, rows_processed: int | None,
            status: str, started_at: dt.datetime, finished_at: dt.datetime | None) -> None:
    """Append one audit row for a job run (partitioned by run date)."""
    import uuid

    run_id = uuid.uuid4().int >> 65
    duration = (finished_at - started_at).total_seconds() if finished_at else None
    row = [(run_id, dag_id, run_date, rows_processed, status, duration, started_at.replace(tzinfo=None),
            finished_at.replace(tzinfo=None) if finished_at else None)]
    spark.createDataFrame(row, JOB_RUN).write.mode("append").partitionBy("run_date").parquet(path)


def job_run_summary(runs: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures, still running, failure rate,
    median and 95th-percentile duration of finished runs, rows processed and
    the last run date.  Status is compared case-insensitively."""
    status = F.lower(F.col("status"))
    finished = F.col("duration_seconds")
    out = runs.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == "success").alias("succeeded"),
        F.count_if(status == "failed").alias("failed"),
        F.count_if(status == "running").alias("running"),
        F.percentile(finished, 0.5).alias("p50_duration_seconds"),
        F.percentile(finished, 0.95).alias("p95_duration_seconds"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("long").alias("rows_processed"),
        F.max("run_date").alias("last_run_date"))
    done = F.col("succeeded") + F.col("failed")
    rate = F.when(done > 0, F.bround(F.col("failed") * 100.0 / done, 2)).otherwise(F.lit(0.0))
    return out.select("dag_id", F.col("runs").cast("long"), F.col("succeeded").cast("long"),
                      F.col("failed").cast("long"), F.col("running").cast("long"), rate.alias("failure_pct"),
                      "p50_duration_seconds", "p95_duration_seconds", "rows_processed", "last_run_date")
