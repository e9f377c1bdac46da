"""File-system steps that Spark's writers do not offer, on whichever file
system a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _opened(spark, path)
    return bool(files.exists(target))


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    files, target = _opened(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(target)] if files.exists(target) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name in one step, so that readers see all of
    its files or none (on object stores a rename copies file by file)."""
    files, new = _opened(spark, target)
    files.mkdirs(new.getParent())
    if files.exists(new) or not files.rename(_opened(spark, source)[1], new):
        raise OSError(f"could not move {source} to {target}")


def remove_partitions(spark: SparkSession, table: str, names: list[str]) -> None:
    """Remove whole partition folders (``day=2024-12-01``) of a table that the
    calling job has written itself."""
    for name in names:
        files, folder = _opened(spark, f"{table}/{name}")
        if files.exists(folder) and not files.delete(folder, True):
            raise OSError(f"could not remove {folder.toString()}")
