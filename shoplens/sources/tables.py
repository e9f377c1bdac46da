"""Warehouse and post tables: fixed schemas and readers.

Every table is read with an explicit schema (no inference), so a job fails
fast on a drifted file instead of silently changing types.  Readers return
lazy DataFrames; Catalyst prunes the columns a job does not touch and pushes
its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEC_MONEY = T.DecimalType(12, 2)

SHOP_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

PRODUCT_CATEGORIES = T.StructType([
    T.StructField("product_category", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SHOP_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", DEC_MONEY),
    T.StructField("discount_amount", DEC_MONEY),
    T.StructField("total_amount", DEC_MONEY),
    T.StructField("session_duration_minutes", T.DecimalType(8, 2)),
    T.StructField("pages_viewed", T.IntegerType()),
    T.StructField("delivery_time_days", T.IntegerType()),
    T.StructField("customer_rating", T.ShortType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ORDER_FEED = T.StructType([
    T.StructField("Customer_ID", T.StringType()),
    T.StructField("Order_ID", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("Unit_Price", T.DoubleType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Discount_Amount", T.DoubleType()),
    T.StructField("Total_Amount", T.DoubleType()),
    T.StructField("Payment_Method", T.StringType()),
    T.StructField("Device_Type", T.StringType()),
    T.StructField("Session_Duration_Minutes", T.DoubleType()),
    T.StructField("Pages_Viewed", T.IntegerType()),
    T.StructField("Is_Returning_Customer", T.BooleanType()),
    T.StructField("Delivery_Time_Days", T.IntegerType()),
    T.StructField("Customer_Rating", T.IntegerType()),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_payload", T.StringType()),
    T.StructField("payload_hash", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CUSTOMER_RFM_DAILY = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("frequency", T.IntegerType()),
    T.StructField("monetary_total", T.DecimalType(14, 2)),
    T.StructField("monetary_avg", T.DecimalType(12, 2)),
    T.StructField("avg_session_duration", T.DecimalType(8, 2)),
    T.StructField("avg_pages_viewed", T.DecimalType(8, 2)),
    T.StructField("avg_delivery_days", T.DecimalType(6, 2)),
    T.StructField("avg_rating", T.DecimalType(4, 2)),
    T.StructField("preferred_category", T.StringType()),
    T.StructField("preferred_device", T.StringType()),
    T.StructField("preferred_payment", T.StringType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("is_churn_predicted", T.BooleanType()),
    T.StructField("risk_segment", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("computed_at", T.TimestampType()),
])

SOCIAL_POSTS = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("text_clean", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("rows_processed", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": SHOP_CUSTOMERS,
    "product_categories": PRODUCT_CATEGORIES,
    "shop_transactions": SHOP_TRANSACTIONS,
    "order_feed": ORDER_FEED,
    "raw_events": RAW_EVENTS,
    "customer_rfm_daily": CUSTOMER_RFM_DAILY,
    "social_posts": SOCIAL_POSTS,
    "job_runs": JOB_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a warehouse folder.

    A table is either a single Parquet file ``<name>.parquet`` or a folder of
    Parquet files (possibly partitioned) with that name.
    """
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Warehouse:
    """Lazy accessors for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def categories(self) -> DataFrame:
        return self.table("product_categories")

    @property
    def transactions(self) -> DataFrame:
        return self.table("shop_transactions")

    @property
    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    @property
    def raw_events(self) -> DataFrame:
        return self.table("raw_events")

    @property
    def rfm(self) -> DataFrame:
        return self.table("customer_rfm_daily")

    @property
    def posts(self) -> DataFrame:
        return self.table("social_posts")

    @property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")
