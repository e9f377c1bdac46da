"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import fresh_dir


#: Options for tables whose rows hold about a megabyte of hashes or places each.
#: Parquet keeps whole pages and row groups in memory and by default looks at
#: their size only now and then, when hundreds of such rows may have piled up.
#: These numbers do not get smaller by compression, which would only keep
#: buffers of a page's size for as long as an executor lives.
LARGE_ROWS = {"compression": "none", "parquet.block.size": 8 << 20,
              "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder, with the writer's
    ``options``, and return it read back, so later steps neither recompute it
    nor depend on the executors that made it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_parts(df: DataFrame, key: str, parts: int, name: str) -> list[str]:
    """Write ``df`` in the shared folder, dealt by its numbers ``key`` over
    ``parts`` folders, each sorted by them; return the folders that have rows.
    Tasks can read these themselves, one at a time."""
    path = fresh_dir(df.sparkSession, name)
    dealt = df.withColumn("part", F.pmod(key, F.lit(parts)))
    dealt.repartition(parts, "part").sortWithinPartitions("part", key).write.partitionBy("part").parquet(path)
    numbers = dealt.select("part").distinct().collect()
    return [f"{path}/part={row.part}" for row in numbers]


#: Most rows of a few numbers each that are sent to every executor (some 50 MB).
BROADCAST_ROWS = 1_000_000


def sent_if_small(rows: DataFrame) -> DataFrame:
    """Mark stored ``rows`` for a broadcast join if they are few enough, so
    that the texts on the other side stay where they are; otherwise Spark joins
    them by a shuffle."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let Spark hand texts to Python in batches of at most 4 MB, however long
    single texts are, and return ``docs``.  The setting holds for the session."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return docs
