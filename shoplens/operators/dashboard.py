"""Revenue dashboard: KPIs, trends and breakdowns over the purchase fact.

Design notes for large tables:

* Range anchors (the latest purchase date) are resolved first with one tiny
  aggregate, then used as literals, so the date predicate is pushed into the
  Parquet scan and unrelated row groups (or month partitions) are skipped.
* Breakdowns by a customer attribute pre-aggregate purchases per customer
  before joining the customer dimension.  The join input then has one row per
  customer (and group), which removes the skew of very active accounts from
  the join and shrinks its shuffle; Spark broadcasts the dimension only when
  its measured size is below ``spark.sql.autoBroadcastJoinThreshold``.
* Distinct customer counts are taken as a second aggregation level over the
  per-customer partial results instead of ``COUNT(DISTINCT ...)`` per period,
  which avoids Spark's Expand of the input for every distinct aggregate.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    age_band, age_band_rank, date_text, day_of, exact_pct, gender_norm, in_days, monday_of, pct_change,
)
from ..functions.ranking import argmax_row

TS = "transaction_date"
AMOUNT = "total_amount"


def purchases_between(tx: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Purchases with start 00:00 <= transaction_date < (end + 1 day) 00:00.

    When the fact is stored partitioned by ``tx_month`` ('yyyy-MM'), the
    matching month range is added as well: Spark does not derive partition
    pruning from a predicate on the timestamp column itself.
    """
    rows = tx.filter(in_days(TS, start, end))
    if "tx_month" in tx.columns:
        rows = rows.filter(F.col("tx_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m")))
    return rows


def date_range(tx: DataFrame) -> DataFrame:
    """First and last UTC purchase dates (one row)."""
    return tx.agg(day_of(F.min(TS)).alias("earliest_date"), day_of(F.max(TS)).alias("latest_date"))


def latest_date(tx: DataFrame) -> dt.date | None:
    """The latest purchase date, resolved eagerly (one scalar) so that later
    range filters become literal predicates the scan can use.

    On a fact stored partitioned by ``tx_month``, only the newest month's
    partition is scanned: the month values come from the file listing Spark
    already holds for the table.
    """
    if "tx_month" in tx.columns:
        months = {m for path in tx.inputFiles() for m in re.findall(r"tx_month=(\d{4}-\d{2})", path)}
        if months:
            tx = tx.filter(F.col("tx_month") == max(months))
    return tx.agg(day_of(F.max(TS)).alias("d")).first()["d"]


def period_pair(end: dt.date, start: dt.date | None = None) -> dict[str, dt.date]:
    """Current period [start, end] (default: first day of end's month) and the
    preceding period of the same number of days."""
    start = start or end.replace(day=1)
    if start > end:
        raise ValueError("start date must not be after end date")
    n_days = (end - start).days + 1
    prev_end = start - dt.timedelta(days=1)
    prev_start = prev_end - dt.timedelta(days=n_days - 1)
    return {"current_start": start, "current_end": end,
            "previous_start": prev_start, "previous_end": prev_end}


def kpi_summary(tx: DataFrame, end: dt.date, start: dt.date | None = None) -> DataFrame:
    """Revenue, average order value, orders and active customers of the
    current period with their percent change against the previous period."""
    p = period_pair(end, start)
    rows = purchases_between(tx, p["previous_start"], p["current_end"])
    rows = rows.withColumn("_cur", in_days(TS, p["current_start"], p["current_end"]))
    # level 1: per customer and period (map-side combined, skew-safe)
    per_customer = rows.groupBy("customer_id", "_cur").agg(
        F.sum(AMOUNT).alias("rev"), F.count(F.lit(1)).alias("orders"), F.count(AMOUNT).alias("amounts"))
    # level 2: one row holding both periods
    def pick(metric: str, cur: bool) -> Column:
        return F.sum(F.when(F.col("_cur") == F.lit(cur), F.col(metric)))

    totals = per_customer.agg(
        F.coalesce(pick("rev", True), F.lit(0).cast("decimal(22,2)")).alias("rev_c"),
        F.coalesce(pick("rev", False), F.lit(0).cast("decimal(22,2)")).alias("rev_p"),
        F.coalesce(pick("orders", True), F.lit(0)).alias("ord_c"),
        F.coalesce(pick("orders", False), F.lit(0)).alias("ord_p"),
        F.coalesce(pick("amounts", True), F.lit(0)).alias("n_c"),
        F.coalesce(pick("amounts", False), F.lit(0)).alias("n_p"),
        F.count_if(F.col("_cur")).alias("cust_c"),
        F.count_if(~F.col("_cur")).alias("cust_p"),
    )
    n_c = F.col("n_c").cast("decimal(20,0)")
    cents = lambda name: (F.col(name) * F.lit(100)).cast("decimal(19,0)")
    whole = lambda name: F.col(name).cast("decimal(12,0)")
    aov_c = F.when(F.col("n_c") > 0, F.col("rev_c") / n_c)
    # exact AOV change: (rc/nc - rp/np) / (rp/np) = (rc*np - rp*nc) / (rp*nc); with no current
    # orders the current average counts as 0, i.e. a change of -100 %
    aov_change = (
        F.when((F.col("n_p") == 0) | (F.col("rev_p") == 0), F.lit(0.0))
        .when(F.col("n_c") == 0, F.lit(-100.0))
        .otherwise(exact_pct(cents("rev_c") * whole("n_p") - cents("rev_p") * whole("n_c"),
                             cents("rev_p") * whole("n_c"))))
    return totals.select(
        F.lit(p["current_start"]).alias("current_start"),
        F.lit(p["current_end"]).alias("current_end"),
        F.lit(p["previous_start"]).alias("previous_start"),
        F.lit(p["previous_end"]).alias("previous_end"),
        F.col("rev_c").cast("decimal(22,2)").alias("revenue"),
        pct_change(F.col("rev_c"), F.col("rev_p")).alias("total_revenue_change"),
        F.coalesce(aov_c.cast("double"), F.lit(0.0)).alias("avg_order_value"),
        aov_change.alias("avg_order_value_change"),
        F.col("ord_c").cast("long").alias("total_orders"),
        pct_change(F.col("ord_c").cast("decimal(20,0)"), F.col("ord_p").cast("decimal(20,0)")).alias("total_orders_change"),
        F.col("cust_c").cast("long").alias("active_customers"),
        pct_change(F.col("cust_c").cast("decimal(20,0)"), F.col("cust_p").cast("decimal(20,0)")).alias("active_customers_change"),
    )


def revenue_trend(tx: DataFrame, end: dt.date, days: int, granularity: str = "auto") -> DataFrame:
    """Revenue and orders per day (or per Monday week) over the last ``days``
    days ending at ``end``; days without purchases are absent.  ``auto``
    picks days for ranges up to 31 days, else weeks."""
    if days < 1:
        raise ValueError("days must be positive")
    if granularity == "auto":
        granularity = "day" if days <= 31 else "week"
    start = end - dt.timedelta(days=days - 1)
    rows = purchases_between(tx, start, end)
    bucket = day_of(TS) if granularity == "day" else monday_of(TS)
    return (rows.groupBy(bucket.alias("_b"))
            .agg(F.coalesce(F.sum(AMOUNT), F.lit(0).cast("decimal(22,2)")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .select(date_text("_b").alias("month"), "revenue", "orders")
            .orderBy("month"))


def revenue_trend_range(tx: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Revenue and orders from ``start`` to ``end`` (both included), per day for
    up to 31 days and per Monday week for longer ranges.  A missing end is the
    latest purchase date, a missing start 89 days before that date."""
    latest = latest_date(tx) if start is None or end is None else end
    end, start = end or latest, start or latest - dt.timedelta(days=89)
    if start > end:
        raise ValueError("start must not be after end")
    days = (end - start).days + 1
    return revenue_trend(tx, end, days).select(
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
        F.lit("day" if days <= 31 else "week").alias("granularity"), "month", "revenue", "orders")


def preset_ranges(end: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """The dashboard's preset ranges anchored on ``end`` (inclusive dates)."""
    return {
        "last_7_days": (end - dt.timedelta(days=6), end),
        "last_30_days": (end - dt.timedelta(days=29), end),
        "last_90_days": (end - dt.timedelta(days=89), end),
        "month_to_date": (end.replace(day=1), end),
        "year_to_date": (end.replace(month=1, day=1), end),
    }


def revenue_by_preset(tx: DataFrame, end: dt.date) -> DataFrame:
    """Revenue, orders and active customers of every preset range in one
    scan: per-customer conditional partial sums, then one final row that is
    unpivoted into one row per preset."""
    presets = preset_ranges(end)
    earliest = min(s for s, _ in presets.values())
    rows = purchases_between(tx, earliest, end)
    aggs = []
    for name, (s, e) in presets.items():
        cond = in_days(TS, s, e)
        aggs += [F.sum(F.when(cond, F.col(AMOUNT))).alias(f"{name}__rev"),
                 F.count_if(cond).alias(f"{name}__orders")]
    per_customer = rows.groupBy("customer_id").agg(*aggs)
    finals = []
    for name in presets:
        finals += [F.coalesce(F.sum(f"{name}__rev"), F.lit(0).cast("decimal(22,2)")).alias(f"{name}__rev"),
                   F.coalesce(F.sum(f"{name}__orders"), F.lit(0)).alias(f"{name}__orders"),
                   F.count_if(F.col(f"{name}__orders") > 0).alias(f"{name}__cust")]
    one = per_customer.agg(*finals)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("preset"), F.lit(s).alias("start_date"), F.lit(e).alias("end_date"),
                 F.col(f"{name}__rev").cast("decimal(22,2)").alias("revenue"),
                 F.col(f"{name}__orders").cast("long").alias("orders"),
                 F.col(f"{name}__cust").cast("long").alias("active_customers"))
        for name, (s, e) in presets.items()]))
    return one.select(stacked.alias("r")).select("r.*")


def _per_customer_amounts(tx: DataFrame, *keys: str) -> DataFrame:
    """Purchases pre-aggregated per customer (and extra keys)."""
    return tx.groupBy("customer_id", *keys).agg(
        F.sum(AMOUNT).alias("rev"), F.count(F.lit(1)).alias("orders"), F.count(AMOUNT).alias("amounts"))


def category_gender_revenue(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per product category split by normalised customer gender.
    Purchases of unknown customers count as 'other'."""
    per = _per_customer_amounts(tx, "product_category")
    genders = customers.select("customer_id", gender_norm("gender").alias("g"))
    joined = per.join(genders, "customer_id", "left").withColumn(
        "g", F.coalesce(F.col("g"), F.lit("other")))
    zero = F.lit(0).cast("decimal(22,2)")

    def part(label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("g") == label, F.col("rev"))), zero).cast("decimal(22,2)")

    out = joined.groupBy(F.col("product_category").alias("category")).agg(
        part("male").alias("male"), part("female").alias("female"), part("other").alias("other"))
    return out.orderBy((F.col("male") + F.col("female") + F.col("other")).desc(), F.col("category").asc_nulls_first())


def revenue_by_age(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, rounded average order value and order count per age band of
    customers with a known age."""
    per = _per_customer_amounts(tx)
    ages = customers.filter(F.col("age").isNotNull()).select("customer_id", age_band("age").alias("age_group"))
    joined = per.join(ages, "customer_id", "inner")
    out = joined.groupBy("age_group").agg(
        F.sum("rev").alias("rev"), F.sum("orders").alias("orders"), F.sum("amounts").alias("amounts"))
    return out.select(
        "age_group",
        F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.bround(F.try_divide(F.col("rev"), F.col("amounts").cast("decimal(20,0)")), 2).cast("double").alias("avg_revenue"),
        F.col("orders").cast("long").alias("order_count"),
    ).orderBy(age_band_rank("age_group"))


def revenue_by_city(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue per customer city as stored, largest first."""
    per = _per_customer_amounts(tx)
    cities = customers.filter(F.col("city").isNotNull()).select("customer_id", "city")
    out = per.join(cities, "customer_id", "inner").groupBy("city").agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc(), "city")


REVENUE_BANDS = [(0.8, "80+"), (0.6, "60-80"), (0.4, "40-60"), (0.2, "20-40"), (0.1, "10-20")]


def revenue_bands(city_revenue: DataFrame) -> DataFrame:
    """Rank cities by revenue and bucket each by its share of the top city.

    The input is the per-city aggregate (one row per distinct city), so the
    global rank window runs over a small, already aggregated set.
    """
    from pyspark.sql import Window

    w_all = Window.partitionBy()
    ranked = city_revenue.select(
        "city", "total_revenue",
        F.row_number().over(Window.orderBy(F.col("total_revenue").desc(), F.col("city"))).alias("rank"),
        F.max("total_revenue").over(w_all).alias("_max"))
    share = F.try_divide(F.col("total_revenue").cast("double"), F.col("_max").cast("double"))
    band = F.when((F.col("total_revenue") <= 0) | (F.col("_max") <= 0), F.lit("none"))
    for threshold, name in REVENUE_BANDS:
        band = band.when(share >= threshold, F.lit(name))
    band = band.otherwise(F.lit("<10"))
    return ranked.select("city", F.col("rank").cast("int"), "total_revenue",
                         share.alias("share"), band.alias("band")).orderBy("rank")


def peak_day(trend: DataFrame) -> DataFrame:
    """The trend row with the largest revenue; the earliest day on ties."""
    key = F.struct(F.col("revenue"), F.datediff(F.lit(dt.date(9999, 12, 31)), F.to_date("month")))
    return argmax_row(trend, key, ["month", "revenue", "orders"])


def top_age_band(by_age: DataFrame) -> DataFrame:
    """The age band with the largest revenue; earlier band on ties."""
    key = F.struct(F.col("total_revenue"), -age_band_rank("age_group"))
    return argmax_row(by_age, key, ["age_group", "total_revenue", "avg_revenue", "order_count"])
