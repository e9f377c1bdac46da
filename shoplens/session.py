"""Spark session settings the library relies on.

All calendar logic in the library (days, Monday weeks, months) is defined in
UTC, so every job pins ``spark.sql.session.timeZone`` to UTC before it builds
its plan.  Adaptive query execution stays on so that shuffle partitions are
coalesced at runtime and skewed join partitions (one account holds a large
share of all purchases) are split.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # size shuffle partitions by bytes (AQE coalesces towards the advisory size)
    # rather than by the default parallelism
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset so that spark-submit decides; in
    tests pass ``local[N]`` and a small shuffle partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job depends on (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder for job state (checkpoints, staged tables) under the
    cluster's shared checkpoint folder.

    The cluster names that folder in ``spark.checkpoint.dir``; it is read from
    the session.  Only when it is unset (local runs and tests) does the library
    pick a fresh temporary folder and register it as the checkpoint folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir() or base
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, name)
    return path


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again, for what jobs leave to each
    other (models): below ``spark.checkpoint.dir`` itself, where
    :func:`shared_dir` belongs to one session only.  Local runs without that
    setting use a fixed temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = os.path.join(tempfile.gettempdir(), "shoplens-lasting")
    return os.path.join(base, name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    import uuid

    return shared_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise ``df`` as a reliable checkpoint in the shared checkpoint
    folder and return the checkpointed frame (its plan starts at the saved
    files, so recovery after a lost executor does not replay the lineage).

    The frame is persisted while the checkpoint is written, otherwise Spark
    computes it twice (once for the action, once for the checkpoint files).
    """
    shared_dir(df.sparkSession, "")
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
