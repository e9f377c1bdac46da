"""Live post statistics with Structured Streaming.

Inputs are streams of unique posts (the ingest job's table read as a
stream).  Each statistic is a windowed aggregation on created_at with a
3-day watermark, run in update mode: every trigger emits the current value
of each changed group, and an upsert sink replaces those groups in a state
table partitioned by day.  Replacing (not adding) makes every sink write
repeatable, so a re-executed micro-batch cannot double count, and the
aggregation state itself lives in the query checkpoint.

Posts older than the watermark when they arrive are dropped by Spark; all
other posts count exactly once.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import LABELS, score_label
from ..functions.numeric import SCORE_DECIMAL, exact_mean_of
from ..operators.posts import live_average, spike_rule
from .ingest import replace_days, table_or_none

DELAY = "3 days"


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS]


def _day_window(ts: str = "created_at") -> Column:
    return F.window(ts, "1 day").alias("w")


def daily_stats(posts: DataFrame, delay: str = DELAY) -> DataFrame:
    """Per UTC day: posts, posts per label and score sum."""
    agg = posts.withWatermark("created_at", delay).groupBy(_day_window()).agg(
        F.count(F.lit(1)).alias("total"), *_label_counts(),
        F.sum(F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("score_sum"))
    return agg.select(F.to_date(F.col("w.start")).alias("day"), "total", *LABELS,
                      F.col("score_sum").cast("double").alias("score_sum"))


def keyword_counts(posts: DataFrame, delay: str = DELAY) -> DataFrame:
    """Per UTC day and keyword (NULL elements ignored): occurrences and mean
    score."""
    occ = posts.withWatermark("created_at", delay).select(
        "created_at", "sentiment_score", F.explode("keywords").alias("keyword")).filter(F.col("keyword").isNotNull())
    agg = occ.groupBy(_day_window(), "keyword").agg(
        F.count(F.lit(1)).alias("freq"), F.avg("sentiment_score").alias("avg_score"))
    return agg.select(F.to_date(F.col("w.start")).alias("day"), "keyword", "freq", "avg_score")


def daily_sentiment(posts: DataFrame, delay: str = DELAY) -> DataFrame:
    """Per UTC day and stored label: posts, mean score, likes and retweets."""
    agg = posts.withWatermark("created_at", delay).groupBy(_day_window(), "sentiment").agg(
        F.count(F.lit(1)).alias("tweet_count"), F.avg("sentiment_score").alias("avg_score"),
        F.sum("like_count").cast("long").alias("total_likes"),
        F.sum("retweet_count").cast("long").alias("total_retweets"))
    return agg.select(F.to_date(F.col("w.start")).alias("day"), "sentiment", "tweet_count", "avg_score",
                      "total_likes", "total_retweets")


def trending_counters(posts: DataFrame, delay: str = DELAY) -> DataFrame:
    """Day counters and day x keyword counters in one stateful aggregation:
    every post contributes one 'day' row and one 'keyword' row per keyword
    element (NULL elements ignored)."""
    p = posts.withWatermark("created_at", delay).select(
        "created_at", "sentiment", "sentiment_score", "keywords")
    day_rows = p.select("created_at", "sentiment", "sentiment_score", F.lit(None).cast("string").alias("keyword"))
    kw_rows = p.select("created_at", "sentiment", "sentiment_score", F.explode("keywords").alias("keyword")) \
        .filter(F.col("keyword").isNotNull())
    rows = day_rows.withColumn("kind", F.lit("day")).unionByName(kw_rows.withColumn("kind", F.lit("keyword")))
    agg = rows.groupBy(_day_window(), "kind", "keyword").agg(
        F.count(F.lit(1)).alias("n"), *_label_counts(),
        F.sum(F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("score_sum"))
    return agg.select(F.to_date(F.col("w.start")).alias("day"), "kind", "keyword", "n", *LABELS, "score_sum")


def hourly_keyword_windows(posts: DataFrame, minutes: int = 60, delay: str = DELAY) -> DataFrame:
    """Per keyword and tumbling window of ``minutes`` (aligned to UTC hours):
    occurrences, negative occurrences and score sum; posts with empty or no
    keywords give none."""
    occ = posts.withWatermark("created_at", delay).filter(F.size("keywords") > 0).select(
        "created_at", "sentiment", "sentiment_score", F.explode("keywords").alias("keyword"))
    agg = occ.groupBy(F.window("created_at", f"{minutes} minutes").alias("w"), "keyword").agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("sentiment") == "negative").alias("neg"),
        F.sum(F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("score_sum"))
    return agg.select(F.col("w.start").alias("window_start"), F.to_date(F.col("w.start")).alias("day"),
                      "keyword", "count", "neg", "score_sum")


class UpsertSink:
    """foreachBatch sink replacing groups by key in a day-partitioned table."""

    def __init__(self, table: str, keys: list[str], staging: str, after=None):
        self.table = table
        self.keys = keys
        self.staging = staging
        self.after = after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = batch.persist()
        days = [r["day"] for r in updates.select("day").distinct().collect()]  # touched days only

        def merged() -> DataFrame:
            current = table_or_none(spark, self.table, updates.schema)
            if current is None:
                return updates
            kept = current.filter(F.col("day").isin(days))
            cond = reduce(lambda a, b: a & b, [kept[k].eqNullSafe(updates[k]) for k in self.keys])
            return updates.unionByName(kept.join(updates, cond, "left_anti").select(*updates.columns))

        if days:
            replace_days(spark, merged, batch_id, self.table, self.staging)
        if self.after is not None:
            self.after(spark, batch_id, updates)
        updates.unpersist()


def run_upsert(agg: DataFrame, table: str, keys: list[str], checkpoint: str, trigger: dict | None = None,
               after=None):
    """Start an update-mode aggregation writing into an upsert state table."""
    sink = UpsertSink(table, keys, os.path.join(checkpoint, "staging"), after)
    return (agg.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", os.path.join(checkpoint, "offsets"))
            .trigger(**(trigger or {"availableNow": True})).start())


def trending_snapshot(spark: SparkSession, counters_table: str, day: dt.date, n: int = 50) -> DataFrame:
    """Published view of one day: top keywords (freq desc, keyword desc) with
    their label and the day's totals on every row."""
    state = spark.read.parquet(counters_table).filter(F.col("day") == F.lit(day))
    totals = state.filter(F.col("kind") == "day").select(
        "day", F.col("n").cast("long").alias("total"), *[F.col(lab).cast("long") for lab in LABELS],
        live_average(F.col("score_sum"), F.col("n")).alias("avg_score"))
    kws = state.filter(F.col("kind") == "keyword").select(
        "day", "keyword", F.col("n").cast("long").alias("freq"),
        score_label(exact_mean_of(F.col("score_sum"), F.col("n"))).alias("keyword_sentiment"))
    top = kws.orderBy(F.col("freq").desc(), F.col("keyword").desc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("freq").desc(), F.col("keyword").desc())))
    # one totals row per day: a proven small table
    return ranked.join(F.broadcast(totals), "day", "left").select(
        "day", F.col("rank").cast("int"), "keyword", "freq", "keyword_sentiment", "total",
        *LABELS, "avg_score").orderBy("rank")


class SnapshotPublisher:
    """Rewrites the trending snapshot table after each micro-batch."""

    def __init__(self, counters_table: str, snapshot_table: str, day_of_snapshot=None):
        self.counters = counters_table
        self.snapshot = snapshot_table
        self.day_of_snapshot = day_of_snapshot or (lambda: dt.datetime.now(dt.timezone.utc).date())

    def __call__(self, spark: SparkSession, batch_id: int, updates: DataFrame | None = None) -> None:
        if table_or_none(spark, self.counters) is None:
            return
        snap = trending_snapshot(spark, self.counters, self.day_of_snapshot())
        snap.write.mode("overwrite").parquet(self.snapshot)


def run_trending(posts: DataFrame, counters_table: str, snapshot_table: str, checkpoint: str,
                 trigger: dict | None = None, day_of_snapshot=None):
    """Running day and keyword counters; the snapshot of the day is
    republished after every trigger (every 30 seconds in production)."""
    publisher = SnapshotPublisher(counters_table, snapshot_table, day_of_snapshot)
    return run_upsert(trending_counters(posts), counters_table, ["day", "kind", "keyword"], checkpoint,
                      trigger or {"processingTime": "30 seconds"}, after=publisher)


def _days(times: list[dt.datetime]) -> list[dt.date]:
    return sorted({t.astimezone(dt.timezone.utc).date() for t in times})


class SpikeDetector:
    """After each micro-batch, compares every touched keyword window (and the
    window following it) with its predecessor and replaces the spikes of
    those windows in a day-partitioned spike table.  A window that still
    receives posts is judged by what has arrived, and again when more does.
    Each day holds a row without a window, so that a day whose last spike
    is gone is replaced too."""

    def __init__(self, windows_table: str, spikes_table: str, staging: str, minutes: int = 60, threshold: float = 0.30,
                 min_after: int = 5, min_before: int = 3):
        self.windows = windows_table
        self.spikes = spikes_table
        self.staging = staging
        self.width = dt.timedelta(minutes=minutes)
        self.rule = dict(threshold=threshold, min_after=min_after, min_before=min_before)

    def __call__(self, spark: SparkSession, batch_id: int, updates: DataFrame) -> None:
        touched = sorted({r["window_start"] for r in updates.select("window_start").distinct().collect()})
        if not touched:
            return
        starts = sorted(set(touched) | {t + self.width for t in touched})  # window starts to re-evaluate
        days = _days(starts)
        needed = sorted(set(starts) | {s - self.width for s in starts})
        # one pass over the touched days, without windows too small for either side of a comparison
        state = spark.read.parquet(self.windows).filter(
            F.col("day").isin(_days(needed)) & F.col("window_start").isin(needed)
            & (F.col("count") >= min(self.rule["min_after"], self.rule["min_before"])))
        # every window is the later one of a pair, and the earlier one of the next pair
        following = F.col("window_start") + F.expr(f"INTERVAL {int(self.width.total_seconds())} SECONDS")
        roles = F.explode(F.array(*[F.struct(start.alias("start"), F.lit(role).alias("role"))
                                    for role, start in (("a", F.col("window_start")), ("b", following))]))
        figures = {"count": "count", "neg": "neg", "sum": "score_sum"}
        pairs = (state.select("keyword", *figures.values(), roles.alias("r")).filter(F.col("r.start").isin(starts))
                 .groupBy(F.col("r.start").alias("window_start"), "keyword")
                 .agg(*[F.max(F.when(F.col("r.role") == role, F.col(c))).alias(f"{name}_{role}")
                        for role in ("a", "b") for name, c in figures.items()])
                 .withColumn("day", F.to_date("window_start")))
        fresh = spike_rule(pairs, keep=["window_start", "day"], **self.rule)
        marks = spark.createDataFrame([(day,) for day in days], "day date")

        def merged() -> DataFrame:
            found = fresh.unionByName(marks, allowMissingColumns=True)
            current = table_or_none(spark, self.spikes)
            if current is None:
                return found
            kept = current.filter(F.col("day").isin(days) & ~F.col("window_start").isin(starts))
            return found.unionByName(kept)

        replace_days(spark, merged, batch_id, self.spikes, self.staging)


def run_spikes(posts: DataFrame, windows_table: str, spikes_table: str, checkpoint: str, minutes: int = 60,
               threshold: float = 0.30, trigger: dict | None = None):
    detector = SpikeDetector(windows_table, spikes_table, os.path.join(checkpoint, "spike_staging"), minutes, threshold)
    return run_upsert(hourly_keyword_windows(posts, minutes), windows_table, ["window_start", "keyword"],
                      checkpoint, trigger, after=detector)


SPIKES_SCHEMA = ("window_start timestamp, keyword string, spike_type string, neg_ratio_before double, "
                 "neg_ratio_after double, delta_pct double, count_after long, score_delta double, day date")


def read_spikes(spark: SparkSession, path: str) -> DataFrame:
    """All spikes found; empty (with its schema) before the first window."""
    found = table_or_none(spark, path)
    if found is None:
        return spark.createDataFrame([], SPIKES_SCHEMA)
    return found.filter("window_start is not null").select(*[c.split()[0] for c in SPIKES_SCHEMA.split(", ")])
