"""Streaming jobs on small made-up post and feed files: exact de-duplication,
late rows, restart from the checkpoint, and agreement with batch results."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.sources.tables import ORDER_FEED, SOCIAL_POSTS
from shoplens.streaming import aggregates, ingest, sources

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 12, 20, 12, tzinfo=UTC)


def post(tid, created, processed, kws, label, score, likes=1):
    # made-up post for the test
    return (tid, created, processed, f"text {tid}", None, "a1", "user", "name", likes, 0, kws, label, score, 0.9)


def write_batches(spark, folder, batches):
    for rows in batches:
        spark.createDataFrame(rows, SOCIAL_POSTS).coalesce(1).write.mode("append").parquet(folder)


def batches():
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    return [
        # first delivery of p1, an identical copy, and its later re-delivery in the same batch
        [post("p1", T0, T0 + h, ["a", "b"], "positive", 0.5),
         post("p1", T0, T0 + h, ["a", "b"], "positive", 0.5),
         post("p1", T0, T0 + 2 * h, ["a"], "negative", -0.9),
         post("p2", T0 + h, T0 + 2 * h, ["a", None, "a"], "neutral", 0.0)],
        # p1 delivered again later; p3 new
        [post("p1", T0, T0 + 5 * d, ["a"], "negative", -0.9),
         post("p3", T0 + 4 * d, T0 + 4 * d, [], "negative", -0.5)],
        # p4 is more than 3 days older than the newest post seen before (late); p5 on time
        [post("p4", T0, T0 + 6 * d, ["late"], "positive", 0.9),
         post("p5", T0 + 3 * d, T0 + 6 * d, None, "neutral", 0.1)],
    ]


def run_ingest(spark, src, table, ckpt):
    q = ingest.ingest_posts(sources.posts_from_files(spark, src, 1), table, ckpt)
    q.awaitTermination()


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="shoplens-stream-test-")


def test_ingest_keeps_first_delivery_and_drops_late(spark, folder):
    src = os.path.join(folder, "src")
    write_batches(spark, src, batches())
    table = os.path.join(folder, "posts")
    run_ingest(spark, src, table, os.path.join(folder, "ckpt"))
    got = {r.tweet_id: r for r in sources.read_posts_table(spark, table).collect()}
    assert sorted(got) == ["p1", "p2", "p3", "p5"]
    assert got["p1"].sentiment == "positive" and got["p1"].keywords == ["a", "b"]


def test_restart_gives_same_result(spark, folder):
    b = batches()
    src = os.path.join(folder, "src")
    ckpt, table = os.path.join(folder, "ckpt"), os.path.join(folder, "posts")
    write_batches(spark, src, b[:1])
    run_ingest(spark, src, table, ckpt)
    write_batches(spark, src, b[1:])
    run_ingest(spark, src, table, ckpt)
    run_ingest(spark, src, table, ckpt)
    restarted = sorted((r.tweet_id, r.sentiment) for r in sources.read_posts_table(spark, table).collect())
    other = tempfile.mkdtemp(prefix="shoplens-stream-test-")
    src2 = os.path.join(other, "src")
    write_batches(spark, src2, b)
    run_ingest(spark, src2, os.path.join(other, "posts"), os.path.join(other, "ckpt"))
    straight = sorted((r.tweet_id, r.sentiment) for r in sources.read_posts_table(spark, os.path.join(other, "posts")).collect())
    assert restarted == straight


def test_daily_statistics_equal_batch_over_ingested_posts(spark, folder):
    src = os.path.join(folder, "src")
    write_batches(spark, src, batches())
    table = os.path.join(folder, "posts")
    run_ingest(spark, src, table, os.path.join(folder, "ckpt"))
    state = os.path.join(folder, "daily")
    q = aggregates.run_upsert(aggregates.daily_stats(sources.posts_table_stream(spark, table)), state, ["day"],
                              os.path.join(folder, "ckpt2"))
    q.awaitTermination()
    got = {r.day: (r.total, r.positive, r.neutral, r.negative, round(r.score_sum, 6))
           for r in spark.read.parquet(state).collect()}
    posts = sources.read_posts_table(spark, table)
    exp = {r.day: (r.t, r.p, r.u, r.n, round(r.s, 6)) for r in posts.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("t"), F.count_if(F.col("sentiment") == "positive").alias("p"),
        F.count_if(F.col("sentiment") == "neutral").alias("u"), F.count_if(F.col("sentiment") == "negative").alias("n"),
        F.sum("sentiment_score").alias("s")).collect()}
    assert got == exp
    kq = aggregates.run_upsert(aggregates.keyword_counts(sources.posts_table_stream(spark, table)),
                               os.path.join(folder, "kw"), ["day", "keyword"], os.path.join(folder, "ckpt3"))
    kq.awaitTermination()
    kw = {(r.day, r.keyword): r.freq for r in spark.read.parquet(os.path.join(folder, "kw")).collect()}
    assert kw == {(T0.date(), "a"): 3, (T0.date(), "b"): 1}


def test_feed_stream_inserts_each_natural_key_once(spark, folder):
    def line(order, cust, date, total, qty=1, cat="Books"):
        # made-up export line for the test
        return (cust, order, date, 30, "m", "X", cat, total, qty, 0.0, total, "Card", "Mobile", 1.0, 2, True, 3, 4)

    existing = spark.createDataFrame(
        [(1, "c1", "Books", "Card", "Mobile", dt.datetime(2024, 12, 20, tzinfo=UTC), 1, None, None, None, None, 2, 3, 4,
          dt.datetime(2024, 12, 21, tzinfo=UTC))],
        "transaction_id long, customer_id string, product_category string, payment_method string, device_type string, "
        "transaction_date timestamp, quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), "
        "total_amount decimal(12,2), session_duration_minutes decimal(8,2), pages_viewed int, delivery_time_days int, "
        "customer_rating smallint, loaded_at timestamp").withColumn("total_amount", F.lit(10).cast("decimal(12,2)"))
    src = os.path.join(folder, "feed")
    for rows in [[line("ORD-1", "c1", "20/12/2024", 10.0), line("ORD-2", "c2", "20/12/2024", 5.0),
                  line("ORD-3", "c2", "31/02/2024", 5.0)],
                 [line("ORD-4", "c2", "20/12/2024", 5.0), line("ORD-5", None, "21/12/2024", 7.0),
                  line("ORD-6", "c3", "21/12/2024", 7.0, cat=None), line("ORD-6", "c3", "21/12/2024", 7.0, cat=None)]]:
        spark.createDataFrame(rows, ORDER_FEED).coalesce(1).write.mode("append").parquet(src)
    table = os.path.join(folder, "fact")
    q = ingest.ingest_feed(sources.feed_from_files(spark, src, 1), table, os.path.join(folder, "ckpt"), existing, 1)
    q.awaitTermination()
    rows = ingest.read_fact_stream_table(spark, table).collect()
    assert sorted((r.customer_id, float(r.total_amount)) for r in rows) == [("c2", 5.0), ("c3", 7.0), ("c3", 7.0)]
    assert len({r.transaction_id for r in rows}) == 3 and min(r.transaction_id for r in rows) > 1


def test_in_query_dedup_drops_repeats(spark, folder):
    src = os.path.join(folder, "src")
    write_batches(spark, src, batches()[:2])
    q = (ingest.dedup_stream(sources.posts_from_files(spark, src, 1)).writeStream.format("memory")
         .queryName("dedup_test").trigger(availableNow=True).start())
    q.awaitTermination()
    ids = sorted(r.tweet_id for r in spark.sql("SELECT tweet_id FROM dedup_test").collect())
    assert ids == ["p1", "p2", "p3"]


def test_repeated_batch_is_published_once(spark, folder):
    first, second, _ = [spark.createDataFrame(rows, SOCIAL_POSTS) for rows in batches()]
    table = os.path.join(folder, "posts")
    handler = ingest.PostIngest(table, os.path.join(folder, "state"))
    handler(first, 0)
    handler(second, 1)
    files = sorted(spark.read.parquet(table).inputFiles())
    handler(second, 1)
    assert sorted(spark.read.parquet(table).inputFiles()) == files
    # a job that died before it published the batch leaves only hidden files
    handler.table.stage(first.withColumn("day", F.to_date("created_at")), "day")
    assert sources.read_posts_table(spark, table).count() == 3


def test_interrupted_replacement_is_finished_from_staged_rows(spark, folder):
    table, staging = os.path.join(folder, "state"), os.path.join(folder, "staging")
    day = dt.date(2024, 12, 20)
    rows = spark.createDataFrame([(day, "a", 1), (day, "b", 2)], "day date, keyword string, n int")
    ingest.replace_days(spark, lambda: rows, 7, table, staging)
    # the table has lost the day when the batch is repeated, so merging again would lose "a"
    lost = rows.filter("keyword = 'b'")
    ingest.replace_days(spark, lambda: lost, 7, table, staging)
    assert spark.read.parquet(table).count() == 2
    ingest.replace_days(spark, lambda: lost, 9, table, staging)
    assert [r.keyword for r in spark.read.parquet(table).collect()] == ["b"]


def test_unreadable_table_is_an_error(spark, folder):
    path = os.path.join(folder, "broken")
    assert ingest.table_or_none(spark, path) is None
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as file:
        file.write("deliberately corrupted for the test")
    with pytest.raises(Exception):
        ingest.table_or_none(spark, path).count()


def test_feed_ids_stay_unique_after_many_batches(spark, folder):
    # made-up export lines for the test
    lines = [(f"c{i}", f"ORD-{i}", "20/12/2024", 30, "m", "X", "Books", 5.0, 1, 0.0, 5.0, "Card", "Mobile", 1.0, 2, True,
              3, 4) for i in range(40)]
    feed = spark.createDataFrame(lines, ORDER_FEED).repartition(8)
    none = spark.createDataFrame([], ingest.SHOP_TRANSACTIONS)
    table = os.path.join(folder, "fact")
    handler = ingest.FeedIngest(table, os.path.join(folder, "state"), none, 100)
    handler(feed.filter("Customer_ID < 'c2'"), 600_000)
    handler(feed, 600_001)
    rows = ingest.read_fact_stream_table(spark, table)
    low, high, ids = rows.agg(F.min("transaction_id"), F.max("transaction_id"), F.countDistinct("transaction_id")).first()
    assert ids == rows.count() == 40 and low > 100 and high < 1 << 40


def test_ingest_reads_its_source_once(spark, folder):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def batch(rows):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SOCIAL_POSTS)

    d = dt.timedelta(days=1)
    handler = ingest.PostIngest(os.path.join(folder, "posts"), os.path.join(folder, "state"))
    newest = []
    for i, rows in enumerate([[], [post("p0", None, T0, ["a"], "neutral", 0.0)],
                              [post("p1", T0, T0, ["a"], "neutral", 0.0), post("p2", T0 + 9 * d, T0, None, "neutral", 0.0),
                               post(None, None, None, ["a"], None, None)],
                              [post("p3", T0, T0, ["a"], "neutral", 0.0), post("p2", T0 + 9 * d, T0, None, "neutral", 0.0)],
                              [post("p4", T0, T0, ["a"], "neutral", 0.0), post("p5", T0 + 8 * d, T0, ["a"], "neutral", 0.0)]]):
        rows = batch(rows)
        if i == 4:
            # a year that Python's dates cannot hold
            far = F.when(F.col("tweet_id") == "p4", F.timestamp_seconds(F.lit(400_000_000_000)))
            rows = rows.withColumn("created_at", F.coalesce(far, "created_at"))
        handler(rows, i)
        newest.append(handler.newest.before(spark, i + 1))
    last = int((T0 + 9 * d).timestamp()) * 1_000_000
    assert newest == [None, None, last, last, 400_000_000_000_000_000]
    assert read.value == 8
    stored = sources.read_posts_table(spark, os.path.join(folder, "posts"))
    assert sorted(str(r.tweet_id) for r in stored.select("tweet_id").collect()) == ["None", "p0", "p1", "p2", "p4", "p5"]


def test_spikes_come_from_one_pass_over_the_touched_days(spark, folder, monkeypatch):
    def window(hour, keyword, count, neg):
        start = T0 + dt.timedelta(hours=hour)
        return (start, start.date(), keyword, count, neg, None)

    # a gap between windows, a null keyword, midnight, and a day that the batch does not touch
    rows = [window(0, "gap", 9, 0), window(2, "gap", 9, 9), window(1, None, 9, 0), window(2, None, 9, 9),
            window(11, "night", 9, 0), window(12, "night", 9, 9), window(-48, "old", 9, 0), window(-47, "old", 9, 9)]
    schema = "window_start timestamp, day date, keyword string, count long, neg long, score_sum decimal(38,18)"
    windows, spikes = os.path.join(folder, "windows"), os.path.join(folder, "spikes")
    state = spark.createDataFrame(rows, schema)
    state.write.partitionBy("day").parquet(windows)
    plans, replace = [], aggregates.replace_days

    def noted(spark, build, *args):
        plans.append(build()._jdf.queryExecution().sparkPlan().toString())
        replace(spark, build, *args)

    monkeypatch.setattr(aggregates, "replace_days", noted)
    touched = state.filter(F.col("window_start") >= F.lit(T0 + dt.timedelta(hours=2)))
    aggregates.SpikeDetector(windows, spikes, os.path.join(folder, "staging"))(spark, 0, touched)
    found = aggregates.read_spikes(spark, spikes).select("window_start", "keyword", "delta_pct").collect()
    assert sorted((r.keyword or "", r.delta_pct) for r in found) == [("", 100.0), ("night", 100.0)]
    assert plans[0].count("FileScan") == 1 and "PartitionFilters: []" not in plans[0]


def test_spike_disappears_when_its_window_fills_up(spark, folder):
    def posts(hour, label, n):
        start = T0 + dt.timedelta(hours=hour)
        return [post(f"{hour}{label}{i}", start, start, ["k"], label, 0.0) for i in range(n)]

    src = os.path.join(folder, "posts")
    spikes = os.path.join(folder, "spikes")
    counts = []
    for rows in [posts(0, "positive", 5) + posts(1, "negative", 5), posts(1, "positive", 95)]:
        spark.createDataFrame(rows, SOCIAL_POSTS).write.mode("append").parquet(src)
        aggregates.run_spikes(sources.posts_from_files(spark, src, None), os.path.join(folder, "windows"), spikes,
                              os.path.join(folder, "ckpt")).awaitTermination()
        counts.append(aggregates.read_spikes(spark, spikes).count())
    assert counts == [1, 0]
