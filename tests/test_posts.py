import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import posts as ops
from shoplens.plans import posts as plans
from tests.compare import assert_same_rows, sql_frame

CASES = [
    (plans.sentiment_overview, plans.SENTIMENT_OVERVIEW_SQL, False),
    (plans.sentiment_by_author, plans.SENTIMENT_BY_AUTHOR_SQL, False),
    (plans.sentiment_trend, plans.SENTIMENT_TREND_SQL, False),
    (plans.keyword_stats, plans.KEYWORD_STATS_SQL, True),
    (plans.keyword_detail_summary, plans.KEYWORD_DETAIL_SUMMARY_SQL, False),
    (plans.keyword_daily, plans.KEYWORD_DAILY_SQL, False),
    (plans.keyword_cooccurrence, plans.KEYWORD_COOCCURRENCE_SQL, True),
    (plans.keyword_samples, plans.KEYWORD_SAMPLES_SQL, False),
    (plans.daily_sentiment_stats, plans.DAILY_SENTIMENT_STATS_SQL, False),
    (plans.daily_keyword_stats, plans.DAILY_KEYWORD_STATS_SQL, False),
    (plans.today_overview, plans.TODAY_OVERVIEW_SQL, False),
    (plans.trending_keywords_today, plans.TRENDING_KEYWORDS_TODAY_SQL, True),
    (plans.today_stats, plans.TODAY_STATS_SQL, False),
    (plans.posts_feed, plans.POSTS_FEED_SQL, True),
    (plans.keyword_spikes, plans.KEYWORD_SPIKES_SQL, False),
    (plans.keyword_trend_weekly, plans.KEYWORD_TREND_WEEKLY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, fn, sql, ordered):
    assert_same_rows(fn(spark, mid_dir), sql_frame(mid_dir, sql), ordered=ordered)


UTC = dt.timezone.utc
SCHEMA = ("tweet_id string, created_at timestamp, processed_at timestamp, keywords array<string>, "
          "sentiment string, sentiment_score double")


def test_redelivered_post_uses_latest_processed_row(spark):
    t = dt.datetime(2024, 12, 31, 10, tzinfo=UTC)
    rows = [("1", t, t, ["a"], "positive", 0.9),
            ("1", t, t + dt.timedelta(hours=1), ["a"], "negative", -0.9),
            ("1", t, t + dt.timedelta(hours=1), ["a"], "negative", -0.9)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = ops.latest_posts(df, ["tweet_id", "sentiment"]).collect()
    assert [(r.tweet_id, r.sentiment) for r in got] == [("1", "negative")]


def test_spike_threshold_uses_exact_fractions(spark):
    # made-up posts: 3 of 10 negative after, 0 of 3 before -> exactly 0.30 rise
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(3):
        ts = as_of - dt.timedelta(minutes=90 - i)
        rows.append((f"b{i}", ts, ts, ["kw"], "positive", 0.5))
    for i in range(10):
        ts = as_of - dt.timedelta(minutes=30 - i)
        rows.append((f"a{i}", ts, ts, ["kw"], "negative" if i < 3 else "neutral", 0.0))
    got = ops.keyword_spikes(spark.createDataFrame(rows, SCHEMA), as_of).collect()
    assert len(got) == 1 and got[0].delta_pct == 30.0 and got[0].count_after == 10
    assert got[0].score_delta == -0.5


def test_detail_not_found(spark, mid_dir):
    from shoplens.operators.customers import NotFound
    from shoplens.sources.tables import Warehouse

    with pytest.raises(NotFound):
        ops.keyword_detail_summary(Warehouse(spark, mid_dir).posts, "no_such_keyword", plans.AS_OF)


def test_parameter_bounds(spark, mid_dir):
    from shoplens.sources.tables import Warehouse

    posts = Warehouse(spark, mid_dir).posts
    with pytest.raises(ValueError):
        ops.sentiment_overview(posts, plans.AS_OF, days=31)
    with pytest.raises(ValueError):
        ops.keyword_spikes(posts, plans.AS_OF, window_minutes=5)


def test_keyword_match_uses_latest_delivery_only(spark):
    t = dt.datetime(2024, 12, 30, 10, tzinfo=UTC)
    later = t + dt.timedelta(hours=2)
    rows = [("1", t, t, ["kw"], "negative", -0.5),        # first delivery mentions kw ...
            ("1", t, later, ["other"], "neutral", 0.0),   # ... the latest does not
            ("2", t, t, ["other"], "neutral", 0.0),
            ("2", t, later, ["kw"], "negative", -0.7),
            ("2", t, later, ["kw"], "negative", -0.7)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = ops.keyword_posts(df, "kw", dt.datetime(2025, 1, 1, tzinfo=UTC), 14,
                            ["tweet_id", "sentiment_score"]).collect()
    assert [(r.tweet_id, r.sentiment_score) for r in got] == [("2", -0.7)]


def test_any_keyword_filter(spark):
    t = dt.datetime(2024, 12, 30, 10, tzinfo=UTC)
    rows = [("1", t, t, ["a", "b"], "neutral", 0.0), ("2", t, t, ["c"], "neutral", 0.0),
            ("3", t, t, None, "neutral", 0.0), ("4", t, t, [], "neutral", 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.tweet_id for r in ops.with_any_keyword(df, ["b", "z"]).collect()] == ["1"]


def test_day_partitions_are_pruned(spark, mid_dir, tmp_path):
    from shoplens.sources.tables import Warehouse

    posts = Warehouse(spark, mid_dir).posts
    path = str(tmp_path / "posts")
    posts.withColumn("day", F.to_date("created_at")).write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    got = ops.keyword_stats(stored, plans.AS_OF, 14)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert sorted(got.collect()) == sorted(ops.keyword_stats(posts, plans.AS_OF, 14).collect())
    assert sorted(ops.feed(stored, plans.NOW, 20, "negative", plans.KEYWORD).collect()) == \
        sorted(ops.feed(posts, plans.NOW, 20, "negative", plans.KEYWORD).collect())
