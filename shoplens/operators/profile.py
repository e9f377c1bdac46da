"""Column profiling of purchases and of the raw order export.

Per-column statistics come from one aggregate over the rows as they are, whose
single result row is then turned into one row per column; exact quantiles use :mod:`shoplens.functions.quantiles`, which never gathers
a column's values in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..functions.quantiles import quantile_columns, running_counts, unpivot_values

# Numeric purchase columns that are profiled.
PURCHASE_NUMERIC = ["quantity", "unit_price", "discount_amount", "total_amount", "session_duration_minutes",
                    "pages_viewed", "delivery_time_days", "customer_rating"]

# Categorical columns of the raw order export.
FEED_CATEGORICAL = ["Gender", "City", "Product_Category", "Payment_Method", "Device_Type"]


def _per_column(df: DataFrame, columns: list[str], figures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per column: its name and ``figures``, aggregates of that column."""
    wide = df.agg(*[F.struct(*[figure(c).alias(name) for name, figure in figures.items()]).alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(c)[name].alias(name) for name in figures])
                               for c in columns]))
    return wide.select(rows.alias("r")).select("r.*")


def _number(column: str) -> Column:
    return F.col(column).cast("double")


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min, exact quartiles and
    max per column, NULLs ignored."""
    moments = _per_column(df, columns, {
        "count": F.count, "mean": lambda c: F.avg(_number(c)), "std": lambda c: F.stddev_samp(_number(c)),
        "min": lambda c: F.min(_number(c)), "max": lambda c: F.max(_number(c))}).filter(F.col("count") > 0)
    moments = moments.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))
    quarts = quantile_columns(df, columns, [0.25, 0.5, 0.75], prefix="p")
    return moments.join(quarts, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def skew_class(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample-adjusted skewness G1 = g1 * sqrt(n(n-1)) / (n-2) per column and
    its class: extreme (|G1| > 1), normal (|G1| <= 0.5) or skewed."""
    m = _per_column(df, columns, {"n": F.count, "g1": lambda c: F.skewness(_number(c)),
                                  "m2": lambda c: F.var_pop(_number(c))}).filter("n > 0")
    n = F.col("n").cast("double")
    adj = F.when((F.col("n") >= 3) & (F.col("m2") > 0),
                 F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    out = m.select("column_name", adj.alias("skewness"))
    s = F.col("skewness")
    cls = (F.when(s.isNull(), F.lit(None).cast("string"))
           .when((s < -1) | (s > 1), F.lit("extreme"))
           .when(F.abs(s) <= 0.5, F.lit("normal"))
           .otherwise(F.lit("skewed")))
    return out.select("column_name", "skewness", cls.alias("class"))


def outlier_pct(df: DataFrame, columns: list[str]) -> DataFrame:
    """Share of rows outside the IQR fences (fold 1.5 for skewed, 3 for
    extreme columns; normal columns are not listed), over all rows."""
    classes = skew_class(df, columns).filter(F.col("class").isin("skewed", "extreme"))
    folds = classes.select("column_name", F.when(F.col("class") == "extreme", F.lit(3.0))
                           .otherwise(F.lit(1.5)).alias("fold"))
    quarts = quantile_columns(df, columns, [0.25, 0.75], prefix="q")
    fences = folds.join(quarts, "column_name").select(
        "column_name", "fold",
        (F.col("q25") - F.col("fold") * (F.col("q75") - F.col("q25"))).alias("lower"),
        (F.col("q75") + F.col("fold") * (F.col("q75") - F.col("q25"))).alias("upper"))
    # all fences in one row, so that every purchase is read once, as it is
    bounds = fences.agg(F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("lower", "upper")))).alias("_bounds"))
    flagged = _per_column(df.select(*columns).crossJoin(F.broadcast(bounds)), columns, {
        "rows": lambda c: F.count(F.lit(1)),
        "outliers": lambda c: F.count_if((_number(c) < F.col("_bounds")[c]["lower"]) | (_number(c) > F.col("_bounds")[c]["upper"]))})
    out = fences.join(flagged, "column_name", "left")
    pct = F.bround(F.try_divide(F.coalesce(F.col("outliers"), F.lit(0)).cast("decimal(20,0)") * 100,
                                F.col("rows").cast("decimal(20,0)")), 2).cast("double")
    return out.select("column_name", "fold", "lower", "upper", pct.alias("outlier_pct"))


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """One bounded-error pass: values present in the column whose rank is
    within n / accuracy of the exact rank."""
    long = unpivot_values(df, columns)
    q = long.groupBy("column_name").agg(F.percentile_approx("value", probs, accuracy).alias("vals"))
    return q.select("column_name", F.posexplode("vals").alias("i", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("probability"),
        "value")


def basket_stats(tx: DataFrame) -> DataFrame:
    """Purchase rows, distinct customers and purchases per customer."""
    per = tx.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.sum("n").alias("rows"), F.count("customer_id").alias("customers"))
    # a NULL customer id is a row but not a customer
    return agg.select(F.col("rows").cast("long"), F.col("customers").cast("long"),
                      (F.col("rows") / F.col("customers")).cast("double").alias("rows_per_customer"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column (repeated rows each count)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                               for c in df.columns]))
    return agg.select(rows.alias("r")).select("r.*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Stored lines, distinct lines (NULL equal to NULL) and repeats."""
    per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    agg = per.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.col("distinct_rows").cast("long"),
                      (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def column_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL values per column, exact strings, sorted."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns]))
    long = df.select(pairs.alias("r")).select("r.*").filter(F.col("v").isNotNull()).distinct()
    out = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"),
                                          F.sort_array(F.collect_list("v")).alias("values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_unique"), F.lit(0)).cast("long").alias("n_unique"),
        F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"))


def approx_distinct_daily(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per purchase day with a mergeable HLL
    sketch per day (exact while a day's sketch is still in its exact list
    mode; ~0.8 % standard error beyond)."""
    sk = tx.groupBy(F.to_date("transaction_date").alias("day")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))
    return sk.select("day", F.hll_sketch_estimate("sketch").cast("long").alias("customers")).orderBy("day")


def distribution_drift(df: DataFrame, columns: list[str], is_baseline: Column) -> DataFrame:
    """How far each column's values have moved away from those of the baseline
    rows: counts and means of both sides, and the largest gap between their
    shares of values up to any value (NULL if a side has none).

    Both sides are counted in one histogram, whose running totals give the
    shares, so no column is ever sorted in one task.
    """
    sides = ["baseline", "current"]
    long = unpivot_values(df.withColumn("_baseline", F.coalesce(is_baseline, F.lit(False))), columns, keep=["_baseline"])
    hist = long.groupBy("column_name", "value").agg(
        F.count_if("_baseline").alias("baseline"), F.count_if(~F.col("_baseline")).alias("current"))
    running, totals = running_counts(hist, sides)
    # one row per column
    joined = running.join(F.broadcast(totals.select("column_name", *[F.col(s).alias(f"all_{s}") for s in sides])), "column_name")
    share = [F.try_divide(f"upto_{s}", f"all_{s}") for s in sides]
    found = joined.groupBy("column_name").agg(
        *[F.max(f"all_{s}").alias(f"{s}_count") for s in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides],
        F.max(F.abs(share[0] - share[1])).alias("drift"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, [f"{s}_count" for s in sides]).select(
        "column_name", "baseline_count", "current_count", "baseline_mean", "current_mean", "drift")


#: Size of a stored quantile sketch.  Ranks read from it are off by less than
#: 0.5 % of the values in 99 of 100 cases, and by 1 % practically never.
SKETCH_SIZE = 1000


def monthly_summaries(df: DataFrame, columns: list[str], ts_col: str = "transaction_date") -> DataFrame:
    """Per month and column what a profile of any range of months needs:
    count, exact sum, extremes and a quantile sketch of some 20 kB, NULLs ignored."""
    figures = {"count": F.count, "total": lambda c: F.sum(F.col(c).cast("decimal(20,4)")),
               "min": lambda c: F.min(_number(c)), "max": lambda c: F.max(_number(c)),
               "sketch": lambda c: F.kll_sketch_agg_double(_number(c), SKETCH_SIZE)}
    wide = df.groupBy(F.trunc(day_of(ts_col), "month").alias("month")).agg(
        *[F.struct(*[figure(c).alias(name) for name, figure in figures.items()]).alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("figures")) for c in columns]))
    return wide.filter("month is not null").select("month", rows.alias("r")).select("month", "r.column_name", "r.figures.*")


def profile_month_ranges(summaries: DataFrame) -> DataFrame:
    """Profile every range of months (first to last, both included) from
    :func:`monthly_summaries` alone: count, mean, extremes and approximate quartiles.

    Each summary joins the ranges that begin at or before its month; running
    over a beginning's months then merges every sketch once per range.
    """
    earlier = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    begun = (summaries.withColumn("beginnings", F.collect_list("month").over(earlier))
             .withColumn("first_month", F.explode("beginnings")))
    range_ = Window.partitionBy("column_name", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = begun.select(
        "first_month", F.col("month").alias("last_month"), "column_name", F.sum("count").over(range_).alias("count"),
        F.sum("total").over(range_).alias("total"), F.min("min").over(range_).alias("min"),
        F.max("max").over(range_).alias("max"), F.kll_merge_agg_double("sketch").over(range_).alias("sketch"))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(f"p{round(100 * p)}")
                 for p in (0.25, 0.5, 0.75)]
    return merged.select("first_month", "last_month", "column_name", "count",
                         F.try_divide(F.col("total").cast("double"), F.col("count")).alias("mean"), "min", *quartiles, "max")
