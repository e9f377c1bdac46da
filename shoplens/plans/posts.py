"""Post analytics reports over a warehouse folder: ``(spark, tables_dir) -> DataFrame``.

Reports ask for "now"; a report run is pinned to an explicit instant so
results are reproducible: the history reports use 2025-01-01 00:00 UTC, the
"today" reports 2024-12-31 23:59:59 UTC, and the keyword drill-downs follow
the ``late_delivery`` keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.numeric import round_even_sql, score_units_sql
from ..operators import posts as ops
from ..session import use_utc
from ..sources.tables import Warehouse

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)
NOW = dt.datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC)
KEYWORD = "late_delivery"
DAYS = 14


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Warehouse(use_utc(spark), tables_dir).posts


def sentiment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sentiment_overview(_posts(spark, tables_dir), AS_OF, DAYS)


def sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sentiment_trend(_posts(spark, tables_dir), AS_OF, DAYS)


def keyword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_stats(_posts(spark, tables_dir), AS_OF, DAYS, limit=50)


def keyword_detail_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_detail_summary(_posts(spark, tables_dir), KEYWORD, AS_OF, DAYS)


def keyword_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_daily(_posts(spark, tables_dir), KEYWORD, AS_OF, DAYS)


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_cooccurrence(_posts(spark, tables_dir), KEYWORD, AS_OF, DAYS)


def keyword_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_samples(_posts(spark, tables_dir), KEYWORD, AS_OF, DAYS)


def daily_sentiment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_sentiment_stats(_posts(spark, tables_dir))


def daily_keyword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_keyword_stats(_posts(spark, tables_dir))


def keyword_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and mean score per Monday week and keyword."""
    return ops.weekly_keyword_stats(_posts(spark, tables_dir))


def today_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.today_overview(_posts(spark, tables_dir), NOW)


def trending_keywords_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trending_keywords_today(_posts(spark, tables_dir), NOW, 50)


def today_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.today_stats(_posts(spark, tables_dir), NOW)


def posts_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.feed(_posts(spark, tables_dir), NOW, limit=20, sentiment="negative", keyword=KEYWORD)


def posts_any_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's posts about late deliveries, refunds or customer service."""
    found = ops.today_any_keyword(_posts(spark, tables_dir), NOW, ["late_delivery", "refund", "customer_service"])
    return found.select("tweet_id", "created_at", "text", "username", "name", "sentiment", "sentiment_score", "keywords",
                        "like_count", "retweet_count")


def sentiment_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is behind the last 14 days' posts: volume, mood and bot-like accounts."""
    return ops.sentiment_by_author(_posts(spark, tables_dir), AS_OF)


def keyword_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.keyword_spikes(_posts(spark, tables_dir), AS_OF, 60, 0.30)


# ---------------------------------------------------------------- SQL twins

def _dedup(where: str = "TRUE") -> str:
    return f"""p AS (
  SELECT * FROM social_posts WHERE {where}
  QUALIFY ROW_NUMBER() OVER (PARTITION BY tweet_id, created_at ORDER BY processed_at DESC) = 1)"""


SENTIMENT_BY_AUTHOR_SQL = f"""
WITH {_dedup("created_at BETWEEN TIMESTAMPTZ '2024-12-18 00:00:00+00' AND TIMESTAMPTZ '2025-01-01 00:00:00+00'")}
SELECT author_id, COUNT(*) AS posts, AVG(sentiment_score) AS avg_score,
       COUNT(*) FILTER (WHERE sentiment = 'negative') / COUNT(*) AS neg_share,
       author_id IS NOT NULL AND COUNT(*) > 70 AS bot_like
FROM p GROUP BY author_id
"""

_SINCE = "created_at >= TIMESTAMPTZ '2024-12-18 00:00:00+00'"
_TODAY = "created_at >= TIMESTAMPTZ '2024-12-31 00:00:00+00'"
_DAY = "CAST(created_at AT TIME ZONE 'UTC' AS DATE)"


def _label(units: str, n: str) -> str:
    """Label from the exact mean units / 1e8 / n against +-0.2."""
    return (f"CASE WHEN {units} * 10 > 2 * 100000000 * {n} THEN 'positive' "
            f"WHEN {units} * 10 < -2 * 100000000 * {n} THEN 'negative' ELSE 'neutral' END")


def _pct(c: str) -> str:
    return f"CASE WHEN total > 0 THEN {round_even_sql(c + ' * 100', 'total', 0, 1)} ELSE 0.0 END"


_SU = score_units_sql("sentiment_score")


SENTIMENT_OVERVIEW_SQL = f"""
WITH {_dedup(_SINCE + " AND created_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'")},
a AS (SELECT COUNT(*) AS total, {_SU} AS su,
             COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
             COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
             COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative FROM p)
SELECT 14 AS days, total, COALESCE({round_even_sql("su", "total", 8, 1)}, 0.0) AS avg_score, positive, neutral, negative,
       {_pct("positive")} AS pct_pos, {_pct("neutral")} AS pct_neu, {_pct("negative")} AS pct_neg
FROM a
"""

SENTIMENT_TREND_SQL = f"""
WITH {_dedup(_SINCE)}
SELECT strftime({_DAY}, '%Y-%m-%d') AS date,
       COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
       COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM p GROUP BY 1 ORDER BY 1
"""

KEYWORD_STATS_SQL = f"""
WITH {_dedup(_SINCE)},
o AS (SELECT UNNEST(keywords) AS keyword, sentiment, sentiment_score FROM p WHERE len(keywords) > 0),
s AS (SELECT keyword, COUNT(*) AS freq, {_SU} AS su,
             COUNT(*) FILTER (WHERE sentiment = 'positive') AS pos,
             COUNT(*) FILTER (WHERE sentiment = 'negative') AS neg,
             COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neu
      FROM o WHERE keyword IS NOT NULL GROUP BY keyword)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY freq DESC, keyword) AS INTEGER) AS position, keyword, freq,
       {round_even_sql("su", "freq", 8, 2)} AS avg_score, {_label("su", "freq")} AS sentiment, pos, neg, neu
FROM s ORDER BY position LIMIT 50
"""

_KW = f"{_dedup(_SINCE)}, k AS (SELECT * FROM p WHERE list_contains(keywords, '{KEYWORD}'))"

KEYWORD_DETAIL_SUMMARY_SQL = f"""
WITH {_KW},
a AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
             COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
             COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative FROM k)
SELECT '{KEYWORD}' AS keyword, total, positive, neutral, negative,
       {_pct("positive")} AS pct_pos, {_pct("neutral")} AS pct_neu, {_pct("negative")} AS pct_neg
FROM a WHERE total > 0
"""

KEYWORD_DAILY_SQL = f"""
WITH {_KW}
SELECT strftime({_DAY}, '%Y-%m-%d') AS date, COUNT(*) AS count, {round_even_sql(_SU, "COUNT(*)", 8, 3)} AS score
FROM k GROUP BY 1 ORDER BY 1
"""

KEYWORD_COOCCURRENCE_SQL = f"""
WITH {_KW},
o AS (SELECT UNNEST(keywords) AS keyword, sentiment_score FROM k),
s AS (SELECT keyword, COUNT(*) AS count, {_SU} AS su FROM o
      WHERE keyword IS NOT NULL AND keyword <> '{KEYWORD}' GROUP BY keyword)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS position, keyword, count,
       {_label("su", "count")} AS sentiment
FROM s ORDER BY position LIMIT 10
"""

KEYWORD_SAMPLES_SQL = f"""
WITH {_KW},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sentiment ORDER BY
        CASE WHEN sentiment = 'positive' THEN -sentiment_score ELSE sentiment_score END, tweet_id) AS position
      FROM k WHERE sentiment IN ('positive', 'negative', 'neutral'))
SELECT sentiment, CAST(position AS INTEGER) AS position, tweet_id, text, username, name, created_at,
       sentiment_score, keywords
FROM r WHERE position <= 2
"""

DAILY_SENTIMENT_STATS_SQL = f"""
WITH {_dedup()}
SELECT {_DAY} AS day, sentiment, COUNT(*) AS tweet_count, AVG(sentiment_score) AS avg_score,
       SUM(like_count) AS total_likes, SUM(retweet_count) AS total_retweets
FROM p GROUP BY 1, 2
"""

DAILY_KEYWORD_STATS_SQL = f"""
WITH {_dedup()},
o AS (SELECT {_DAY} AS day, UNNEST(keywords) AS keyword, sentiment_score FROM p)
SELECT day, keyword, COUNT(*) AS freq, AVG(sentiment_score) AS avg_score FROM o GROUP BY 1, 2
"""

TODAY_OVERVIEW_SQL = f"""
WITH {_dedup(_TODAY)}
SELECT sentiment, COUNT(*) AS tweet_count, AVG(sentiment_score) AS avg_score, SUM(like_count) AS total_likes
FROM p GROUP BY sentiment
"""

TRENDING_KEYWORDS_TODAY_SQL = f"""
WITH {_dedup(_TODAY)},
o AS (SELECT UNNEST(keywords) AS keyword, sentiment_score FROM p),
s AS (SELECT keyword, COUNT(*) AS freq, {_SU} AS su FROM o WHERE keyword IS NOT NULL GROUP BY keyword)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY freq DESC, keyword DESC) AS INTEGER) AS position, keyword, freq,
       {_label("su", "freq")} AS sentiment
FROM s ORDER BY position LIMIT 50
"""

TODAY_STATS_SQL = f"""
WITH {_dedup(_TODAY)},
a AS (SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
             COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
             COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative,
             COALESCE({_SU}, 0) AS su FROM p)
SELECT '2024-12-31' AS date, total, positive, neutral, negative,
       CASE WHEN total > 0 THEN {round_even_sql("su * 100", "total", 8, 1)} ELSE 0.0 END AS avg_score,
       {_pct("positive")} AS pct_pos, {_pct("neutral")} AS pct_neu, {_pct("negative")} AS pct_neg
FROM a
"""

POSTS_FEED_SQL = f"""
WITH {_dedup(_TODAY)}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at DESC, tweet_id DESC) AS INTEGER) AS position,
       tweet_id, text, username, name, created_at, sentiment, sentiment_score, keywords, like_count, retweet_count
FROM p WHERE sentiment = 'negative' AND list_contains(keywords, '{KEYWORD}')
ORDER BY position LIMIT 20
"""

KEYWORD_SPIKES_SQL = f"""
WITH {_dedup("created_at >= TIMESTAMPTZ '2024-12-31 22:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")},
o AS (SELECT UNNEST(keywords) AS keyword, created_at >= TIMESTAMPTZ '2024-12-31 23:00:00+00' AS after,
             sentiment, sentiment_score FROM p WHERE len(keywords) > 0),
s AS (SELECT keyword,
             COUNT(*) FILTER (WHERE after) AS ca, COUNT(*) FILTER (WHERE NOT after) AS cb,
             COUNT(*) FILTER (WHERE after AND sentiment = 'negative') AS na,
             COUNT(*) FILTER (WHERE NOT after AND sentiment = 'negative') AS nb,
             {score_units_sql("sentiment_score") .replace("SUM(", "SUM(CASE WHEN after THEN ").replace(") AS HUGEINT))", ") AS HUGEINT) END)")} AS ua,
             {score_units_sql("sentiment_score") .replace("SUM(", "SUM(CASE WHEN NOT after THEN ").replace(") AS HUGEINT))", ") AS HUGEINT) END)")} AS ub
      FROM o GROUP BY keyword)
SELECT keyword, 'negative' AS spike_type, {round_even_sql("nb * 100", "cb", 0, 1)} AS neg_ratio_before,
       {round_even_sql("na * 100", "ca", 0, 1)} AS neg_ratio_after,
       {round_even_sql("(na * cb - nb * ca) * 100", "ca * cb", 0, 1)} AS delta_pct, ca AS count_after,
       {round_even_sql("ua * cb - ub * ca", "ca * cb", 8, 3)} AS score_delta
FROM s WHERE ca >= 5 AND cb >= 3 AND (na * cb - nb * ca) * 10 >= 3 * ca * cb
"""

KEYWORD_TREND_WEEKLY_SQL = f"""
WITH {_dedup()},
o AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week, UNNEST(keywords) AS keyword, sentiment_score FROM p)
SELECT week, keyword, COUNT(*) AS freq, AVG(sentiment_score) AS avg_score FROM o
WHERE keyword IS NOT NULL GROUP BY 1, 2
"""
