"""Exact quantiles with linear interpolation, computed without gathering a
column's values in one task.

Method (all DataFrame operations):

1. unpivot the columns to (column_name, value) and count each distinct value
   (map-side combined, so repeated values shrink before the shuffle);
2. range-partition the distinct values; inside each range partition a
   running count orders the values locally;
3. the per-partition totals (one row per column and partition, a proven
   small table) give each partition's offset, so every distinct value gets
   its global rank interval [before, before + count);
4. the target ranks (columns x probabilities, also small) are broadcast and
   matched against the rank intervals.

The quantile at probability p is the value at 0-based position p * (n - 1),
interpolating linearly between the two neighbouring order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(column_name, value double) for every non-NULL value of ``columns``,
    after the row's columns ``keep``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    return df.select(*keep or [], pairs.alias("_r")).select(*keep or [], "_r.*").filter(F.col("value").isNotNull())


def running_counts(hist: DataFrame, counts: list[str]) -> tuple[DataFrame, DataFrame]:
    """Add to a histogram (column_name, distinct value, ``counts``) how many
    values are at most as large, as ``upto_<count>``; also return the totals by
    column.  The histogram is dealt out by ranges and stored once, so that both
    results rest on the same ranges."""
    ranged = cut_lineage(hist.repartitionByRange("column_name", "value").withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    parts = ranged.groupBy("column_name", "_pid").agg(*[F.sum(c).alias(c) for c in counts])
    prior = Window.partitionBy("column_name").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("column_name", "_pid", *[F.coalesce(F.sum(c).over(prior), F.lit(0)).alias(f"_before_{c}") for c in counts])
    # offsets hold one row per (column, partition): bounded by the partition count
    joined = ranged.select("*", *[F.sum(c).over(local).alias(f"_local_{c}") for c in counts]).join(
        F.broadcast(offsets), ["column_name", "_pid"])
    upto = [(F.col(f"_before_{c}") + F.col(f"_local_{c}")).alias(f"upto_{c}") for c in counts]
    return (joined.select("column_name", "value", *counts, *upto),
            parts.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in counts]))


def ranked_histogram(long: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct values per column with their global rank interval,
    per-column value counts)."""
    hist, counts = running_counts(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")), ["cnt"])
    ranks = hist.select("column_name", "value", (F.col("upto_cnt") - F.col("cnt")).alias("before"), F.col("upto_cnt").alias("upto"))
    return ranks, counts.withColumnRenamed("cnt", "n")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """(column_name, probability, value, n) with linearly interpolated exact
    quantiles of the non-NULL values of each column."""
    hist, counts = ranked_histogram(unpivot_values(df, columns))
    targets = counts.select("column_name", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("probability"))
    pos = F.col("probability") * (F.col("n") - 1)
    targets = targets.select(F.col("column_name").alias("t_col"), "n", F.col("probability").alias("t_p"),
                             F.floor(pos).cast("long").alias("lo"), F.ceil(pos).cast("long").alias("hi"),
                             (pos - F.floor(pos)).alias("frac"))
    # the two neighbouring order statistics of every target in one pass;
    # targets are columns x probabilities, a proven small table
    t = F.broadcast(targets)
    hits_lo = (F.col("before") <= F.col("lo")) & (F.col("lo") < F.col("upto"))
    hits_hi = (F.col("before") <= F.col("hi")) & (F.col("hi") < F.col("upto"))
    matched = hist.join(t, (F.col("column_name") == F.col("t_col")) & (hits_lo | hits_hi))
    out = matched.groupBy("t_col", "t_p", "n", "frac").agg(
        F.max(F.when(hits_lo, F.col("value"))).alias("v_lo"), F.max(F.when(hits_hi, F.col("value"))).alias("v_hi"))
    value = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return out.select(F.col("t_col").alias("column_name"), F.col("t_p").alias("probability"), value.alias("value"), "n")


def quantile_columns(df: DataFrame, columns: list[str], probs: list[float], prefix: str = "q") -> DataFrame:
    """One row per column_name with one column per probability (named
    ``{prefix}{int(p*100)}``)."""
    q = exact_quantiles(df, columns, probs)
    names = {float(p): f"{prefix}{int(round(p * 100))}" for p in probs}
    return q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("probability") == p, F.col("value"))).alias(n) for p, n in names.items()])
