"""Streaming sources with fixed schemas.

Posts and the order feed arrive either from a message topic (Kafka, JSON
values) or as files dropped into a folder; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import ORDER_FEED, SOCIAL_POSTS


def posts_from_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1,
                     fmt: str = "parquet") -> DataFrame:
    """Posts dropped as files (in processed_at order) into ``path``."""
    reader = spark.readStream.schema(SOCIAL_POSTS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def posts_from_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """Posts published as JSON values on a Kafka topic (needs the Kafka
    connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.from_json(F.col("value").cast("string"), SOCIAL_POSTS).alias("p")).select("p.*")


def feed_from_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1,
                    fmt: str = "parquet") -> DataFrame:
    """Raw order export lines dropped as files (CSV with header, or Parquet)."""
    reader = spark.readStream.schema(ORDER_FEED).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


# Layout of the posts table written by the ingest job.
POSTS_TABLE = T.StructType(SOCIAL_POSTS.fields + [T.StructField("batch_id", T.LongType()),
                                                  T.StructField("day", T.DateType())])


def posts_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """The de-duplicated posts table, read as a stream of newly added files."""
    return (spark.readStream.schema(POSTS_TABLE).option("basePath", path).parquet(path)
            .drop("batch_id", "day"))


def read_posts_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTS_TABLE).option("basePath", path).parquet(path).drop("batch_id", "day")
