import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers
from shoplens.sources.tables import Warehouse


def test_feed_dates_are_day_first_and_strict(spark):
    from shoplens.sources.order_feed import parse_date

    vals = ["31/12/2024", "01/02/2024", "31/02/2024", "12/31/2024", "2024-12-03", "", "n/a", None]
    df = spark.createDataFrame([(v,) for v in vals], "d string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_date("d")).collect()]
    assert got == ["2024-12-31", "2024-02-01", None, None, None, None, None, None]


def test_csv_export_reads_with_fixed_schema_and_chosen_date_format(spark, tmp_path):
    from shoplens.sources.order_feed import parse_feed, read_feed_csv
    from shoplens.sources.tables import ORDER_FEED

    # made-up export lines for the test: month-first dates, one malformed
    rows = [("C1", "ORD-1", "12/31/2024", 30, "F", "X", "Books", 10.0, 1, 0.0, 10.0, "Card", "Mobile", 1.0, 2,
             True, 3, 4),
            ("C2", "ORD-2", "31/12/2024", 40, "m", "Y", "Toys", 5.0, 2, 0.0, 10.0, "Cash", "Web", 2.0, 3,
             False, 2, 5)]
    path = str(tmp_path / "feed_csv")
    spark.createDataFrame(rows, ORDER_FEED).coalesce(1).write.option("header", True).csv(path)
    raw = read_feed_csv(spark, path)
    assert raw.schema == ORDER_FEED
    valid, quarantine = parse_feed(raw, "MM/dd/yyyy")
    assert [(r.customer_id, str(r.date)) for r in valid.collect()] == [("C1", "2024-12-31")]
    assert [r.reason for r in quarantine.collect()] == ["unparseable date"]
    assert "customer_id" in valid.columns and "Customer_ID" not in valid.columns


def test_history_spreads_over_more_tasks_as_purchases_grow(spark, small_dir, monkeypatch):
    wh = Warehouse(spark, small_dir)
    dates = [dt.date(2024, 10, 1), dt.date(2024, 12, 1)]
    plain = customers.rfm_history(wh.transactions, wh.customers, dates)
    monkeypatch.setattr(customers, "PURCHASES_PER_TASK", 40)
    spread = customers.rfm_history(wh.transactions, wh.customers, dates)
    assert spread.rdd.getNumPartitions() == wh.transactions.count() // 40 + 1 > plain.rdd.getNumPartitions()
    assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
