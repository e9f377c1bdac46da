"""Per-customer feature tables for the models.

Every table here is one ``groupBy(customer_id)`` over the purchases with
map-side partial aggregation (modal values via Spark's ``mode`` aggregate),
then a join with the customer dimension on the aggregated side, so an
account with very many purchases never skews a join.  Fitted statistics
(medians, quartiles, means, deviations) are a handful of numbers per column;
they are computed with distributed aggregates and brought to the driver as
scalars to build plain column expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..functions.quantiles import quantile_columns
from ..session import cut_lineage


def _mode(c: str) -> Column:
    """Most frequent non-NULL value; the smallest value on ties."""
    return F.mode(F.col(c), True)


def customer_behavior(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Behaviour aggregates per purchasing customer with age, gender and
    city from the customer dimension (NULL when the customer is missing)."""
    agg = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").alias("_spend"), F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.sum("quantity").alias("total_quantity"), F.avg("quantity").alias("avg_quantity_per_order"),
        F.sum("discount_amount").alias("_discount"), F.avg(F.col("discount_amount").cast("double")).alias("avg_discount_per_order"),
        F.avg(F.col("session_duration_minutes").cast("double")).alias("avg_session_duration"),
        F.avg("pages_viewed").alias("avg_pages_viewed"),
        F.avg("customer_rating").alias("avg_customer_rating"),
        F.avg("delivery_time_days").alias("avg_delivery_time"),
        _mode("payment_method").alias("fav_payment_method"),
        _mode("device_type").alias("fav_device_type"),
        _mode("product_category").alias("fav_product_category"))
    profile = customers.select("customer_id", "age", "gender", "city")
    out = agg.join(profile, "customer_id", "left")
    return out.select(
        "customer_id", "age", "gender", "city", F.col("total_transactions").cast("long"),
        F.col("_spend").cast("double").alias("total_spend"), F.col("avg_order_value").cast("double"),
        F.col("total_quantity").cast("long"), F.col("avg_quantity_per_order").cast("double"),
        F.col("_discount").cast("double").alias("total_discount"),
        F.col("avg_discount_per_order").cast("double"), F.col("avg_session_duration").cast("double"),
        F.col("avg_pages_viewed").cast("double"), F.col("avg_customer_rating").cast("double"),
        F.col("avg_delivery_time").cast("double"),
        (F.col("total_transactions") >= 2).cast("int").alias("is_returning_customer"),
        "fav_payment_method", "fav_device_type", "fav_product_category")


def derived_features(behavior: DataFrame) -> DataFrame:
    """Behaviour columns plus discount rate, engagement score, average item
    price and purchase frequency (undefined ratios become 0)."""
    spend, disc, qty = F.col("total_spend"), F.col("total_discount"), F.col("total_quantity")
    rate = F.try_divide(disc, spend + disc)
    item = F.try_divide(spend, qty.cast("double"))
    return behavior.select(
        "*",
        F.when(rate.isNull() | F.isnan(rate), F.lit(0.0)).otherwise(rate).alias("discount_rate"),
        (F.col("avg_session_duration") * F.col("avg_pages_viewed")).alias("engagement_score"),
        F.when(item.isNull() | F.isnan(item), F.lit(0.0)).otherwise(item).alias("avg_item_price"),
        F.col("total_transactions").alias("purchase_frequency"))


DERIVED_OUTPUT = ["customer_id", "total_spend", "total_discount", "total_quantity", "total_transactions",
                  "avg_session_duration", "avg_pages_viewed", "discount_rate", "engagement_score",
                  "avg_item_price", "purchase_frequency"]


def clv_dates(cutoff: dt.date) -> tuple[dt.date, dt.date]:
    """(train_end, mid_point): three and six calendar months before cutoff,
    a missing day becoming the month's last day."""
    def back(d: dt.date, months: int) -> dt.date:
        import calendar

        m = d.year * 12 + d.month - 1 - months
        y, mo = m // 12, m % 12 + 1
        return dt.date(y, mo, min(d.day, calendar.monthrange(y, mo)[1]))

    train_end = back(cutoff, 3)
    return train_end, back(train_end, 3)


def _spend(when: Column) -> Column:
    """A customer's spend in the purchases for which ``when`` holds."""
    return F.coalesce(F.sum(F.when(when, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)")


def _day_after(day: dt.date) -> Column:
    """The first moment after ``day`` (UTC), which the scan can filter by."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1))


def clv_windows(tx: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer: spend after train_end (target), in (mid, train_end]
    (q1) and up to mid (q2, all earlier history)."""
    train_end, mid = clv_dates(cutoff)
    d = day_of("transaction_date")
    agg = tx.groupBy("customer_id").agg(
        _spend(d > F.lit(train_end)).alias("clv_target"),
        _spend((d > F.lit(mid)) & (d <= F.lit(train_end))).alias("clv_q1"),
        _spend(d <= F.lit(mid)).alias("clv_q2"),
        F.count_if(d > F.lit(train_end)).alias("_n_target"))
    return agg.select("customer_id", F.lit(cutoff).alias("cutoff"), F.lit(train_end).alias("train_end"),
                      F.lit(mid).alias("mid_point"), "clv_target", "clv_q1", "clv_q2",
                      (F.col("_n_target") > 0).alias("has_target"))


CLV_FEATURE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "avg_order_value", "std_order_value",
                       "avg_discount", "avg_qty", "avg_session", "avg_pages", "avg_rating", "avg_delivery", "age",
                       "is_returning", "top_category", "top_device", "top_payment", "gender", "clv_q2", "clv_q1",
                       "clv_growth"]


def clv_features(tx: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Features of customers with purchases up to train_end, with their
    earlier-window spend and its growth, from one aggregate over these purchases."""
    train_end, mid = clv_dates(cutoff)
    hist = tx.filter(F.col("transaction_date") < _day_after(train_end))
    agg = hist.groupBy("customer_id").agg(
        F.max(day_of("transaction_date")).alias("_last"),
        # transaction_id is the table's unique key, so counting it counts distinct purchases
        F.count("transaction_id").alias("frequency"),
        F.sum("total_amount").cast("double").alias("monetary"),
        F.avg(F.col("total_amount").cast("double")).cast("double").alias("avg_order_value"),
        F.stddev_samp(F.col("total_amount").cast("double")).alias("_std"),
        F.avg(F.col("discount_amount").cast("double")).cast("double").alias("avg_discount"),
        F.avg("quantity").cast("double").alias("avg_qty"),
        F.avg(F.col("session_duration_minutes").cast("double")).cast("double").alias("avg_session"),
        F.avg("pages_viewed").cast("double").alias("avg_pages"),
        F.avg("customer_rating").cast("double").alias("avg_rating"),
        F.avg("delivery_time_days").cast("double").alias("avg_delivery"),
        F.count(F.lit(1)).alias("_n"),
        _spend(F.col("transaction_date") >= _day_after(mid)).cast("double").alias("clv_q1"),
        _spend(F.col("transaction_date") < _day_after(mid)).cast("double").alias("clv_q2"),
        _mode("product_category").alias("top_category"), _mode("device_type").alias("top_device"),
        _mode("payment_method").alias("top_payment"))
    out = agg.join(customers.select("customer_id", "age", "gender"), "customer_id", "left")
    std = F.col("_std")
    return out.select(
        "customer_id", F.datediff(F.lit(train_end), F.col("_last")).alias("recency"),
        F.col("frequency").cast("long"), "monetary", "avg_order_value",
        F.when(std.isNull() | F.isnan(std), F.lit(0.0)).otherwise(std).alias("std_order_value"),
        "avg_discount", "avg_qty", "avg_session", "avg_pages", "avg_rating", "avg_delivery", "age",
        (F.col("_n") >= 2).cast("int").alias("is_returning"), "top_category", "top_device", "top_payment", "gender",
        "clv_q2", "clv_q1", (F.col("clv_q1") - F.col("clv_q2")).alias("clv_growth"))


def clv_training_set(tx: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """clv_features of customers who also bought in the target window, with
    their target spend.  Features and targets read different purchases, so
    none is read twice."""
    later = tx.filter(F.col("transaction_date") >= _day_after(clv_dates(cutoff)[0]))
    targets = later.groupBy("customer_id").agg(_spend(F.lit(True)).cast("double").alias("clv_target"))
    return clv_features(tx, customers, cutoff).join(targets, "customer_id", "inner")


# Segmentation feature matrix: numeric behaviour features, then encoded favourites.
SEGMENT_NUMERIC = ["age", "total_transactions", "total_spend", "avg_order_value", "total_quantity",
                   "avg_quantity_per_order", "total_discount", "avg_discount_per_order", "avg_session_duration",
                   "avg_pages_viewed", "avg_customer_rating", "avg_delivery_time", "is_returning_customer",
                   "discount_rate", "engagement_score", "avg_item_price", "purchase_frequency"]
SEGMENT_CATEGORICAL = ["fav_payment_method", "fav_device_type", "fav_product_category"]
SEGMENT_FEATURES = SEGMENT_NUMERIC + [f"{c}_enc" for c in SEGMENT_CATEGORICAL]
SEGMENT_CLIPPED = ["total_spend", "total_quantity", "avg_session_duration", "avg_item_price", "engagement_score"]
MISSING_LABEL = "nan"


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float]:
    q = quantile_columns(df, cols, [0.5], prefix="m").collect()
    return {r["column_name"]: r["m50"] for r in q}


def fit_iqr_bounds(df: DataFrame, cols: list[str], fold: float = 1.5) -> dict[str, tuple[float, float]]:
    q = quantile_columns(df, cols, [0.25, 0.75], prefix="q").collect()
    return {r["column_name"]: (r["q25"] - fold * (r["q75"] - r["q25"]), r["q75"] + fold * (r["q75"] - r["q25"]))
            for r in q}


def fit_population_scaling(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population std) per column."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
