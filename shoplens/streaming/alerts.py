"""A lasting log of negative keyword spikes in a post stream.

Posts fall into windows of their creation time.  A window closes a fixed delay
after its end, measured by the newest delivery seen; what is delivered later
is ignored.  When a window closes, its keywords are compared with those of the
window before, and the spikes are appended to the log.  As a closed window can
no longer change, no alert is withdrawn or repeated, and neither the size of
micro-batches nor a restart makes a difference.  Posts must arrive in the order
of their delivery times.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..operators.posts import POST_KEY, keyword_occurrences, spike_rule, window_keyword_stats
from ..sources import folders
from .ingest import BatchLog, BatchTable, table_or_none

PENDING = ("tweet_id string, created_at timestamp, processed_at timestamp, keywords array<string>, sentiment string, "
           "sentiment_score double, day date, batch long")
ALERTS = ("window_start timestamp, keyword string, spike_type string, neg_ratio_before double, neg_ratio_after double, "
          "delta_pct double, count_after long, score_delta double, batch_id long, day date")
#: Stands for the batch that closes all windows after the end of a stream.
END = -1


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


class SpikeLog:
    """foreachBatch handler that keeps posts by day and logs the spikes of the
    windows that a batch closes."""

    def __init__(self, table: str, state: str, minutes: int = 60, threshold: float = 0.30,
                 delay: dt.timedelta = dt.timedelta(days=3)):
        self.alerts = BatchTable(table)
        self.clock = BatchLog(os.path.join(state, "newest_delivery"))
        self.posts = os.path.join(state, "posts")
        self.width = _micros(dt.timedelta(minutes=minutes))
        self.delay = _micros(delay)
        self.threshold = threshold

    def _start(self) -> Column:
        """Start of a post's window, in microseconds."""
        created = F.unix_micros("created_at")
        return created - F.pmod(created, F.lit(self.width))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.alerts.has(spark, END):
            raise ValueError("the log was ended; its windows are closed")
        if self.alerts.has(spark, batch_id):
            return
        before = self.clock.before(spark, batch_id)
        here = batch.agg(F.unix_micros(F.max("processed_at"))).first()[0]
        now = max((t for t in (before, here) if t is not None), default=None)
        self.clock.keep(spark, batch_id, now)
        in_time = F.unix_micros("processed_at") < self._start() + F.lit(self.width + self.delay)
        # a repeated batch replaces what it had written
        (batch.filter(in_time).withColumn("day", day_of("created_at")).withColumn("batch", F.lit(batch_id).cast("long"))
         .select(*[c.split()[0] for c in PENDING.split(", ")]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(self.posts))
        self._log(spark, batch_id, before, now)

    def end(self, spark: SparkSession) -> None:
        """Close the windows that are still open; the stream has ended."""
        if self.alerts.has(spark, END):
            return
        ids = [int(name.split("=")[1]) for name in folders.names(spark, self.alerts.path) if name.startswith("batch_id=")]
        self._log(spark, END, self.clock.before(spark, max(ids) + 1) if ids else None, None)

    def _log(self, spark: SparkSession, batch_id: int, before: int | None, now: int | None) -> None:
        """Append the spikes of the windows that closed after ``before``, up to
        ``now``; None sets no limit."""
        after, upto = (t if t is None else t - self.width - self.delay for t in (before, now))
        spikes = self._spikes(spark, after, upto)
        self.alerts.publish(spark, self.alerts.stage(spikes, "day"), batch_id)

    def _pending(self, spark: SparkSession, after: int | None, upto: int | None) -> DataFrame:
        """Posts of the days that windows starting between the limits lie in;
        other days are not even listed."""

        def day(micros: int) -> str:
            return f"day={(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date()}"

        days = [name for name in folders.names(spark, self.posts) if name.startswith("day=")
                and (after is None or name >= day(after - self.width)) and (upto is None or name <= day(upto + self.width))]
        if not days:
            return spark.createDataFrame([], PENDING)
        return spark.read.schema(PENDING).option("basePath", self.posts).parquet(*[os.path.join(self.posts, d) for d in days])

    def _spikes(self, spark: SparkSession, after: int | None, upto: int | None) -> DataFrame:
        """Spikes of the windows that start later than ``after``, up to ``upto``."""
        start = F.col("start")
        posts = self._pending(spark, after, upto).withColumn("start", self._start())
        if after is not None:
            posts = posts.filter(start > after - self.width)
        if upto is not None:
            posts = posts.filter(start <= upto)
        first = (posts.groupBy(*POST_KEY, "start")
                 .agg(F.min_by(F.struct("keywords", "sentiment", "sentiment_score"), "processed_at").alias("p"))
                 .select("start", "p.*").filter(F.size("keywords") > 0))
        counts = window_keyword_stats(keyword_occurrences(first, keep_null=True), "start")
        # every window is the later one of a pair, and the earlier one of the next pair
        figures = {"count": "count", "neg": "neg", "sum": "score_sum"}
        roles = F.explode(F.array(*[F.struct((start + shift).alias("start"), F.lit(role).alias("role"))
                                    for role, shift in (("a", F.lit(0)), ("b", F.lit(self.width)))]))
        pairs = (counts.withColumn("r", roles).groupBy(F.col("r.start").alias("start"), "keyword")
                 .agg(*[F.max(F.when(F.col("r.role") == role, F.col(c))).alias(f"{name}_{role}")
                        for role in ("a", "b") for name, c in figures.items()]))
        if after is not None:
            pairs = pairs.filter(start > after)
        pairs = pairs.withColumn("window_start", F.timestamp_micros("start")).withColumn("day", day_of("window_start"))
        return spike_rule(pairs, self.threshold, keep=["window_start", "day"])


def run_spike_log(posts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, **settings):
    """Start the log over a stream of posts; ``settings`` are those of :class:`SpikeLog`."""
    return (posts.writeStream.foreachBatch(SpikeLog(table, os.path.join(checkpoint, "state"), **settings))
            .option("checkpointLocation", os.path.join(checkpoint, "offsets"))
            .trigger(**(trigger or {"availableNow": True})).start())


def end_spike_log(spark: SparkSession, table: str, checkpoint: str, **settings) -> None:
    """Close all windows after the last post, with the settings of the run."""
    SpikeLog(table, os.path.join(checkpoint, "state"), **settings).end(spark)


def read_spike_log(spark: SparkSession, table: str) -> DataFrame:
    found = table_or_none(spark, table, ALERTS)
    return (found if found is not None else spark.createDataFrame([], ALERTS)).drop("batch_id", "day")
