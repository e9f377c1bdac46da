import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.operators import incremental as inc
from shoplens.operators import posts as post_ops
from shoplens.plans import operations
from shoplens.sources.tables import Warehouse
from tests.compare import assert_same_rows, sql_frame

UTC = dt.timezone.utc


def test_job_run_summary_matches_sql(spark, mid_dir):
    assert_same_rows(operations.job_run_summary(spark, mid_dir), sql_frame(mid_dir, operations.JOB_RUN_SUMMARY_SQL))


def test_refresh_window_counts_calendar_months():
    as_of = dt.datetime(2024, 5, 31, 12, tzinfo=dt.timezone.utc)
    assert inc.Months(3).before(as_of) == dt.datetime(2024, 2, 29, 12, tzinfo=dt.timezone.utc)
    lo, hi = inc.refresh_window(as_of, inc.Months(3), dt.timedelta(hours=1), "week")
    assert (lo.date(), hi.date()) == (dt.date(2024, 3, 4), dt.date(2024, 5, 27))


def test_refresh_window_takes_whole_buckets():
    as_of = dt.datetime(2025, 1, 1, 0, 30, tzinfo=UTC)
    lo, hi = inc.refresh_window(as_of, dt.timedelta(days=3), dt.timedelta(hours=1), "day")
    assert (lo, hi) == (dt.datetime(2024, 12, 30, tzinfo=UTC), dt.datetime(2024, 12, 31, tzinfo=UTC))
    lo, hi = inc.refresh_window(as_of, dt.timedelta(weeks=5), dt.timedelta(hours=1), "week")
    assert lo.weekday() == 0 and hi == dt.datetime(2024, 12, 30, tzinfo=UTC)


def test_refresh_replaces_only_window_buckets(spark, mid_dir):
    posts = Warehouse(spark, mid_dir).posts
    target = os.path.join(tempfile.mkdtemp(prefix="shoplens-refresh-"), "daily")
    full = post_ops.daily_sentiment_stats(posts)
    full.write.partitionBy("day").parquet(target)
    # pretend the stored view is stale: zero out every count, then refresh
    stale = spark.read.parquet(target).withColumn("tweet_count", F.lit(0).cast("long"))
    stale_path = target + "_stale"
    stale.write.partitionBy("day").parquet(stale_path)
    as_of = dt.datetime(2024, 12, 31, 12, tzinfo=UTC)
    lo, hi = inc.refresh_view(posts, post_ops.daily_sentiment_stats, "created_at", "day", stale_path, as_of,
                              dt.timedelta(days=3), dt.timedelta(hours=1), "day")
    got = spark.read.parquet(stale_path)
    inside = (F.col("day") >= F.lit(lo.date())) & (F.col("day") < F.lit(hi.date()))
    assert got.filter(~inside).agg(F.max("tweet_count")).first()[0] == 0
    want = {(r.day, r.sentiment): r.tweet_count for r in full.filter(inside).collect()}
    have = {(r.day, r.sentiment): r.tweet_count for r in got.filter(inside).collect()}
    assert have == want and len(want) > 0


def test_log_run_appends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="shoplens-runs-"), "job_runs")
    t = dt.datetime(2025, 1, 1, 1, tzinfo=UTC)
    inc.log_run(spark, path, "seed", t.date(), 10, "success", t, t + dt.timedelta(seconds=5))
    inc.log_run(spark, path, "seed", t.date(), None, "running", t, None)
    rows = spark.read.parquet(path).collect()
    assert sorted(r.status for r in rows) == ["running", "success"]
    assert {r.duration_seconds for r in rows} == {5.0, None}


def test_refresh_of_stored_views_takes_late_rows_inside_the_window_only(spark, mid_dir):
    report = operations.refresh_summary_views(spark, mid_dir)
    posts = Warehouse(spark, mid_dir).posts
    known = posts.filter("processed_at is null or processed_at < timestamp'2024-12-30 00:00:00'")

    def rows(df, days):
        return sorted(((str(r.day), r.sentiment, r.tweet_count) for r in df.filter(days).collect()), key=str)

    inside = "day between date'2024-12-29' and date'2024-12-30'"
    got = (report.filter("view = 'daily_sentiment_stats'")
           .select(F.col("bucket").alias("day"), F.col("item").alias("sentiment"), F.col("source_rows").alias("tweet_count")))
    assert rows(got, inside) == rows(post_ops.daily_sentiment_stats(posts), inside)
    assert rows(got, f"not ({inside})") == rows(post_ops.daily_sentiment_stats(known), f"not ({inside})")
    assert report.select("view").distinct().count() == 4


def test_late_rows_refresh_leaves_views_as_if_built_at_once(spark, mid_dir):
    posts = Warehouse(spark, mid_dir).posts
    late = "processed_at >= timestamp'2024-12-30 00:00:00'"
    report = operations.late_rows_refresh(spark, mid_dir)
    assert report.select("view", "bucket", "item").distinct().count() == report.count()
    for name, build, item, count in (("daily_sentiment_stats", post_ops.daily_sentiment_stats, "sentiment", "tweet_count"),
                                     ("daily_keyword_stats", post_ops.daily_keyword_stats, "keyword", "freq")):
        days = posts.filter(late).select(F.to_date("created_at").alias("day")).distinct()

        def figures(rows):
            return {(r["day"], r[item]): r[count] for r in build(rows).join(days, "day", "left_semi").collect()}

        before, after = figures(posts.filter(f"not ({late})")), figures(posts)
        got = {(r.bucket, r.item): (r.change, r.rows_before, r.rows_after) for r in report.filter(F.col("view") == name).collect()}
        assert got == {k: ("new" if k not in before else "gone" if k not in after else "kept", before.get(k), after.get(k))
                       for k in before.keys() | after.keys()}
        assert len(got) > 0


def test_only_named_buckets_are_written_and_emptied_ones_hold_nothing(spark):
    def build(rows):
        return rows.filter("ok").groupBy(F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))

    def at(day):
        return dt.datetime(2024, 1, day, 12, tzinfo=UTC)

    root = tempfile.mkdtemp(prefix="shoplens-buckets-")
    target, log = os.path.join(root, "view"), os.path.join(root, "log")
    old = spark.createDataFrame([(at(d), True) for d in (1, 2, 3)], "at timestamp, ok boolean")
    build(old).write.partitionBy("day").parquet(target)
    inc.log_touched(old.filter("day(at) > 1"), "v", "at", "day", log)
    buckets = inc.touched_buckets(spark, log, "v")
    assert buckets == [dt.date(2024, 1, 2), dt.date(2024, 1, 3)]
    new = spark.createDataFrame([(at(1), True), (at(1), True), (at(2), False), (at(3), True), (at(3), True)], "at timestamp, ok boolean")
    inc.refresh_buckets(new, build, "at", "day", target, buckets, "day")
    stored = spark.read.schema("n long, day date").parquet(target)
    assert {(r.day.day, r.n) for r in stored.collect()} == {(1, 1), (3, 2)}
