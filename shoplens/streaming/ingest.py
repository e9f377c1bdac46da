"""Exactly-once ingest jobs built on ``foreachBatch``.

Each micro-batch is processed with ordinary DataFrame operations, written to a
hidden folder and then moved to its place ``batch_id=N`` in the table in one
step.  A batch repeated after a failure finds that folder and writes nothing,
so that readers of the table, streams included, see each batch once.  The
source offsets live in the query's checkpoint, so stopping and restarting
never loses or repeats a row.

Posts: within a batch, a post's earliest-processed row wins; across batches,
a post already stored is dropped; rows whose created_at is more than the
allowed delay older than the newest created_at of earlier batches are late
and dropped (the same rule as a Structured Streaming watermark, whose value
only advances between micro-batches).

Feed: lines are parsed and validated, invalid ones quarantined with their
reason, and purchases are inserted unless their natural key is already in
the fact (a key with a NULL part never matches).  Among new lines with equal
keys the first to arrive wins; that is the smallest order id, as in the batch
load, when the export arrives in the order of its ids.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import day_of
from ..operators import warehouse as wh_ops
from ..sources import folders
from ..sources.order_feed import parse_feed
from ..sources.tables import SHOP_TRANSACTIONS, SOCIAL_POSTS
from .sources import POSTS_TABLE

POST_KEY = ["tweet_id", "created_at"]
POST_COLUMNS = [f.name for f in SOCIAL_POSTS.fields]
#: Folder of the rows without a day.
NO_DAY = "day=__HIVE_DEFAULT_PARTITION__"
FACT_TABLE = T.StructType(SHOP_TRANSACTIONS.fields + [T.StructField("batch_id", T.LongType()),
                                                      T.StructField("tx_month", T.StringType())])


def replace_days(spark: SparkSession, build: Callable[[], DataFrame], batch_id: int, target: str, staging: str) -> None:
    """Replace whole ``day`` partitions of ``target`` by the rows that
    ``build`` returns, which may come from ``target`` itself.

    The rows are staged first.  If the job dies while it replaces partitions,
    the repeated batch uses its staged rows, as the table may have lost days
    by then.  Two staging folders are used in turn, so they do not pile up.
    """
    slot = os.path.join(staging, str(batch_id % 2))
    staged = spark.read.parquet(slot) if folders.exists(spark, os.path.join(slot, "_SUCCESS")) else None
    if staged is None or staged.filter(F.col("staged_by") == batch_id).isEmpty():
        build().withColumn("staged_by", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(slot)
        staged = spark.read.parquet(slot)
    (staged.drop("staged_by").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(target))


def table_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path`` (with a known schema when given, which spares
    the footer reads of schema inference), or None before its first write."""
    if not folders.exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


class BatchLog:
    """A running number as it stood after each batch.

    Only the last two batches are kept, in two small tables used in turn, so a
    repeated batch still finds the number of the one before it.
    """

    def __init__(self, path: str):
        self.path = path

    def before(self, spark: SparkSession, batch_id: int) -> int | None:
        slot = table_or_none(spark, os.path.join(self.path, str((batch_id - 1) % 2)), "batch_id long, value long")
        row = slot.filter(F.col("batch_id") == batch_id - 1).first() if slot is not None else None
        return row["value"] if row else None

    def keep(self, spark: SparkSession, batch_id: int, value: int | None) -> None:
        (spark.createDataFrame([(batch_id, value)], "batch_id long, value long").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(self.path, str(batch_id % 2))))


class BatchTable:
    """A table that receives one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return folders.exists(spark, self._folder(batch_id))

    def stage(self, rows: DataFrame, partition: str) -> str:
        """Write a batch where readers do not look yet; returns the folder."""
        staged = os.path.join(self.path, "_staged", uuid.uuid4().hex)
        rows.write.partitionBy(partition).parquet(staged)
        return staged

    def publish(self, spark: SparkSession, staged: str, batch_id: int) -> None:
        folders.move(spark, staged, self._folder(batch_id))


def dedup_stream(stream: DataFrame, delay: str = "3 days") -> DataFrame:
    """In-query de-duplication of a post stream: the first row seen for each
    (tweet_id, created_at) within the watermark delay passes, later copies
    are dropped (state is evicted once the watermark passes).  Unlike
    :class:`PostIngest`, which rows of one micro-batch win is not defined."""
    return stream.withWatermark("created_at", delay).dropDuplicatesWithinWatermark(POST_KEY)


class PostIngest:
    """foreachBatch handler that appends new, de-duplicated posts."""

    def __init__(self, table: str, state: str, delay: dt.timedelta = dt.timedelta(days=3)):
        self.table = BatchTable(table)
        self.newest = BatchLog(os.path.join(state, "newest_post"))
        self.delay = delay // dt.timedelta(microseconds=1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.table.has(spark, batch_id):
            return
        # newest created_at of all earlier batches, in microseconds
        before = self.newest.before(spark, batch_id)
        payload = [c for c in POST_COLUMNS if c not in POST_KEY]
        fresh = (batch.groupBy(*POST_KEY).agg(F.min_by(F.struct(*payload), F.col("processed_at")).alias("p"))
                 .select(*POST_KEY, "p.*").select(*POST_COLUMNS))
        known = table_or_none(spark, self.table.path, POSTS_TABLE)
        if before is not None:
            oldest = F.timestamp_micros(F.lit(before - self.delay))
            fresh = fresh.filter(F.col("created_at") >= oldest)
            known = known.filter(F.col("day") >= day_of(oldest)) if known is not None else None
        if known is not None:
            fresh = fresh.join(known.select(*POST_KEY), POST_KEY, "left_anti")
        staged = self.table.stage(fresh.withColumn("day", day_of("created_at")), "day")
        here = self._newest(spark, staged)
        self.newest.keep(spark, batch_id, max((t for t in (before, here) if t is not None), default=None))
        self.table.publish(spark, staged, batch_id)

    @staticmethod
    def _newest(spark: SparkSession, staged: str) -> int | None:
        """Newest created_at of a staged batch, in microseconds, read from its
        last day only.  Posts that were dropped are never newer than those of
        earlier batches, so the source need not be read for them again."""
        days = [name for name in folders.names(spark, staged) if name.startswith("day=") and name != NO_DAY]
        if not days:
            return None
        # years of more than four digits have a sign
        last = [name for name in days if name.startswith("day=+")] or [max(days)]
        rows = spark.read.schema(POSTS_TABLE).option("basePath", staged).parquet(*[os.path.join(staged, name) for name in last])
        return rows.agg(F.unix_micros(F.max("created_at"))).first()[0]


def ingest_posts(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                 delay: dt.timedelta = dt.timedelta(days=3)):
    """Start the posts ingest; returns the StreamingQuery.  ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (default: process what is there)."""
    handler = PostIngest(table, os.path.join(checkpoint, "state"), delay)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(checkpoint, "offsets"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _next_ids(base: int) -> Column:
    """Unique ids above ``base`` that stay close to it: neighbours differ in
    their partition, of which a job has fewer than 2**20."""
    number = F.monotonically_increasing_id()  # partition << 33 | position
    position = number.bitwiseAND(F.lit((1 << 33) - 1))
    return F.lit(base + 1) + F.shiftleft(position, 20) + F.shiftright(number, 33)


class FeedIngest:
    """foreachBatch handler that inserts feed purchases into the fact."""

    def __init__(self, table: str, state: str, existing_fact: DataFrame, id_base: int):
        self.table = BatchTable(table)
        self.last_id = BatchLog(os.path.join(state, "last_id"))
        self.quarantine = os.path.join(state, "quarantine")
        self.existing = existing_fact
        self.id_base = id_base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.table.has(spark, batch_id):
            return
        valid, quarantine = parse_feed(batch)
        (quarantine.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine))
        fact = self.existing.select(*wh_ops.NATURAL_KEY)
        streamed = table_or_none(spark, self.table.path, FACT_TABLE)
        if streamed is not None:
            fact = fact.unionByName(streamed.select(*wh_ops.NATURAL_KEY))
        base = max(self.id_base, self.last_id.before(spark, batch_id) or 0)
        add = (wh_ops.fact_rows_to_add(valid, fact).withColumn("transaction_id", _next_ids(base))
               .withColumn("loaded_at", F.current_timestamp()).select(*wh_ops.FACT_COLUMNS))
        staged = self.table.stage(wh_ops.with_month(add, "transaction_date", "tx_month"), "tx_month")
        last = spark.read.schema(FACT_TABLE).parquet(staged).agg(F.max("transaction_id")).first()[0]
        self.last_id.keep(spark, batch_id, last or base)
        self.table.publish(spark, staged, batch_id)


def ingest_feed(stream: DataFrame, table: str, checkpoint: str, existing_fact: DataFrame, id_base: int,
                trigger: dict | None = None):
    """Start the feed ingest into a month-partitioned fact folder."""
    handler = FeedIngest(table, os.path.join(checkpoint, "state"), existing_fact, id_base)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(checkpoint, "offsets"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_fact_stream_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_TABLE).option("basePath", path).parquet(path).select(*wh_ops.FACT_COLUMNS)
