"""Sentiment and keyword analytics over enriched social posts.

A post is identified by (tweet_id, created_at); when it was delivered more
than once, its row with the latest processed_at counts.  Every job first
narrows the scan with its created_at range (a key column, so filtering
before de-duplication is exact and the predicate reaches the Parquet scan),
then de-duplicates with one ``groupBy`` on the post key that keeps only the
columns the job needs.  Keyword statistics explode the keyword arrays and
aggregate per keyword with map-side combining, so a very frequent keyword
(or the output of one prolific bot account) is reduced per task before it is
shuffled.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import LABELS, date_text, day_of, score_label, share_pct, ts_lit
from ..functions.numeric import SCORE_DECIMAL, exact_mean, exact_mean_of
from ..functions.ranking import top_n
from .customers import NotFound

POST_KEY = ["tweet_id", "created_at"]


def in_window(posts: DataFrame, where: Column | None, day_from: dt.date | None = None) -> DataFrame:
    """Rows of ``posts`` in a created_at window.  When the table is stored
    partitioned by ``day`` (UTC date of created_at), the window's first day is
    added as a partition filter, so older day partitions are never listed for
    reading."""
    rows = posts if where is None else posts.filter(where)
    if day_from is not None and "day" in posts.columns:
        rows = rows.filter(F.col("day") >= F.lit(day_from))
    return rows


def latest_posts(posts: DataFrame, columns: list[str], where: Column | None = None,
                 day_from: dt.date | None = None) -> DataFrame:
    """One row per post (its latest-processed delivery) with ``columns``.

    ``where`` may only use key columns (created_at, tweet_id) so that it can
    be applied before de-duplication.
    """
    rows = in_window(posts, where, day_from)
    payload = [c for c in columns if c not in POST_KEY]
    if not payload:
        return rows.select(*POST_KEY).distinct().select(*columns)
    newest = F.max_by(F.struct(*payload), F.col("processed_at")).alias("_p")
    return rows.groupBy(*POST_KEY).agg(newest).select(*POST_KEY, "_p.*").select(*columns)


def latest_matching(posts: DataFrame, columns: list[str], where: Column, match: Column,
                    day_from: dt.date | None = None) -> DataFrame:
    """Latest deliveries of the posts in ``where`` whose latest delivery
    satisfies ``match``, with ``columns``.

    Narrow first, widen last: the de-duplication shuffles only the key, the
    delivery time and one flag per row; the wide columns (text, names,
    keyword arrays) are read back only for rows that already satisfy
    ``match``, joined to the matching keys on (key, latest delivery time).
    ``where`` may only use key columns.
    """
    scoped = in_window(posts, where, day_from)
    narrow = (scoped.groupBy(*POST_KEY)
              .agg(F.max("processed_at").alias("_latest"), F.max_by(match, F.col("processed_at")).alias("_ok"))
              .filter(F.col("_ok")).select(*POST_KEY, "_latest"))
    wide = scoped.filter(match).select(*dict.fromkeys([*POST_KEY, "processed_at", *columns]))
    joined = wide.join(narrow, [*POST_KEY], "inner").filter(F.col("processed_at") == F.col("_latest"))
    # identical copies of a delivery share the key and the delivery time
    return joined.dropDuplicates(POST_KEY).select(*columns)


def since(as_of: dt.datetime, days: int) -> Column:
    return F.col("created_at") >= ts_lit(as_of - dt.timedelta(days=days))


def first_day(as_of: dt.datetime, days: int) -> dt.date:
    """UTC date of as_of - days (the first day partition a window touches)."""
    return (as_of - dt.timedelta(days=days)).astimezone(dt.timezone.utc).date()


def check_days(days: int) -> int:
    if not 1 <= days <= 30:
        raise ValueError("days must lie in 1..30")
    return days


def _label_counts(label_col: str = "sentiment") -> list[Column]:
    return [F.count_if(F.col(label_col) == lab).alias(lab) for lab in LABELS]


def sentiment_overview(posts: DataFrame, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Posts per label, mean score (1 decimal) and label shares over the
    closed range [as_of - days, as_of]."""
    check_days(days)
    rng = since(as_of, days) & (F.col("created_at") <= ts_lit(as_of))
    p = latest_posts(posts, ["sentiment", "sentiment_score"], rng, first_day(as_of, days))
    agg = p.agg(F.count(F.lit(1)).alias("total"), exact_mean(F.col("sentiment_score")).alias("_avg"),
                *_label_counts())
    return agg.select(
        F.lit(days).alias("days"), F.col("total").cast("long"),
        F.coalesce(F.bround("_avg", 1).cast("double"), F.lit(0.0)).alias("avg_score"),
        *[F.col(lab).cast("long") for lab in LABELS],
        share_pct(F.col("positive"), F.col("total")).alias("pct_pos"),
        share_pct(F.col("neutral"), F.col("total")).alias("pct_neu"),
        share_pct(F.col("negative"), F.col("total")).alias("pct_neg"))


def sentiment_trend(posts: DataFrame, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Posts per day and label since as_of - days; a day whose posts carry
    only other labels still appears with zeros."""
    check_days(days)
    p = latest_posts(posts, ["created_at", "sentiment"], since(as_of, days), first_day(as_of, days))
    return (p.groupBy(date_text(day_of("created_at")).alias("date"))
            .agg(*[F.count_if(F.col("sentiment") == lab).cast("long").alias(lab) for lab in LABELS])
            .select("date", *LABELS).orderBy("date"))


def sentiment_by_author(posts: DataFrame, as_of: dt.datetime, days: int = 14, busy_per_day: int = 5) -> DataFrame:
    """Posts, mean score and negative share per author over the closed range
    [as_of - days, as_of].  An author with more than ``busy_per_day`` posts a
    day on average is flagged as bot-like; posts without an author are one row
    that never is."""
    check_days(days)
    rng = since(as_of, days) & (F.col("created_at") <= ts_lit(as_of))
    p = latest_posts(posts, ["author_id", "sentiment", "sentiment_score"], rng, first_day(as_of, days))
    total = F.count(F.lit(1))
    return p.groupBy("author_id").agg(
        total.alias("posts"), F.avg("sentiment_score").alias("avg_score"),
        (F.count_if(F.col("sentiment") == "negative") / total).alias("neg_share"),
        (F.col("author_id").isNotNull() & (total > busy_per_day * days)).alias("bot_like"))


def with_any_keyword(posts: DataFrame, keywords: list[str]) -> DataFrame:
    """Posts whose keywords share at least one element with ``keywords``."""
    wanted = F.array(*[F.lit(k) for k in keywords]) if keywords else F.array().cast("array<string>")
    return posts.filter(F.coalesce(F.arrays_overlap("keywords", wanted), F.lit(False)))


def keyword_occurrences(p: DataFrame, keep_null: bool = False) -> DataFrame:
    """One row per keyword array element (repeats count)."""
    out = p.select("*", F.explode("keywords").alias("keyword"))
    return out if keep_null else out.filter(F.col("keyword").isNotNull())


def keyword_stats(posts: DataFrame, as_of: dt.datetime, days: int = 14, limit: int = 50) -> DataFrame:
    """Top keywords by occurrences since as_of - days with mean score, its
    label and per-label occurrence counts."""
    check_days(days)
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie in 1..100")
    p = latest_posts(posts, ["keywords", "sentiment", "sentiment_score"], since(as_of, days),
                     first_day(as_of, days))
    p = p.filter(F.size("keywords") > 0)
    occ = keyword_occurrences(p)
    stats = occ.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("freq"), exact_mean(F.col("sentiment_score")).alias("_avg"),
        F.count_if(F.col("sentiment") == "positive").alias("pos"),
        F.count_if(F.col("sentiment") == "negative").alias("neg"),
        F.count_if(F.col("sentiment") == "neutral").alias("neu"))
    stats = stats.select("keyword", F.col("freq").cast("long"), F.bround("_avg", 2).cast("double").alias("avg_score"),
                         score_label("_avg").alias("sentiment"), F.col("pos").cast("long"),
                         F.col("neg").cast("long"), F.col("neu").cast("long"))
    return top_n(stats, [F.col("freq").desc(), F.col("keyword").asc()], limit).orderBy("position")


def keyword_posts(posts: DataFrame, keyword: str, as_of: dt.datetime, days: int,
                  columns: list[str]) -> DataFrame:
    """De-duplicated posts since as_of - days whose keywords contain
    ``keyword`` exactly."""
    check_days(days)
    cols = list(dict.fromkeys([*columns, "keywords"]))
    return latest_matching(posts, cols, since(as_of, days),
                           F.coalesce(F.array_contains("keywords", keyword), F.lit(False)), first_day(as_of, days))


def keyword_detail_summary(posts: DataFrame, keyword: str, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Posts mentioning one keyword with per-label counts and shares; raises
    :class:`NotFound` when there are none."""
    p = keyword_posts(posts, keyword, as_of, days, ["sentiment"])
    agg = p.agg(F.count(F.lit(1)).alias("total"), *_label_counts())
    out = agg.select(
        F.lit(keyword).alias("keyword"), F.col("total").cast("long"),
        *[F.col(lab).cast("long") for lab in LABELS],
        share_pct(F.col("positive"), F.col("total")).alias("pct_pos"),
        share_pct(F.col("neutral"), F.col("total")).alias("pct_neu"),
        share_pct(F.col("negative"), F.col("total")).alias("pct_neg"))
    row = out.first()
    if row is None or row["total"] == 0:
        raise NotFound(f"no posts mention {keyword!r}")
    return out


def keyword_daily(posts: DataFrame, keyword: str, as_of: dt.datetime, days: int = 14) -> DataFrame:
    """Posts mentioning one keyword per day, with mean score (3 decimals)."""
    p = keyword_posts(posts, keyword, as_of, days, ["created_at", "sentiment_score"])
    return (p.groupBy(date_text(day_of("created_at")).alias("date"))
            .agg(F.count(F.lit(1)).alias("count"), F.bround(exact_mean(F.col("sentiment_score")), 3).cast("double").alias("score"))
            .orderBy("date"))


def keyword_cooccurrence(posts: DataFrame, keyword: str, as_of: dt.datetime, days: int = 14,
                         limit: int = 10) -> DataFrame:
    """Keywords most often appearing alongside ``keyword``, with a label from
    their mean score."""
    p = keyword_posts(posts, keyword, as_of, days, ["sentiment_score"])
    occ = keyword_occurrences(p).filter(F.col("keyword") != keyword)
    stats = occ.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"),
                                       exact_mean(F.col("sentiment_score")).alias("_avg"))
    stats = stats.select("keyword", F.col("count").cast("long"), score_label("_avg").alias("sentiment"))
    return top_n(stats, [F.col("count").desc(), F.col("keyword").asc()], limit).orderBy("position")


SAMPLE_COLUMNS = ["tweet_id", "text", "username", "name", "created_at", "sentiment_score", "keywords"]


def keyword_samples(posts: DataFrame, keyword: str, as_of: dt.datetime, days: int = 14,
                    per_label: int = 2) -> DataFrame:
    """Up to ``per_label`` posts per label: positive by highest score,
    negative and neutral by lowest score; ties by tweet id.

    The per-label ``row_number() <= n`` filter is planned as a window group
    limit, so each task keeps only its best rows per label before the shuffle.
    """
    p = keyword_posts(posts, keyword, as_of, days, ["sentiment", *SAMPLE_COLUMNS])
    p = p.filter(F.col("sentiment").isin(LABELS))
    extreme = F.when(F.col("sentiment") == "positive", -F.col("sentiment_score")).otherwise(F.col("sentiment_score"))
    w = Window.partitionBy("sentiment").orderBy(extreme.asc(), F.col("tweet_id").asc())
    ranked = p.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= per_label)
    return ranked.select("sentiment", "position", *SAMPLE_COLUMNS).orderBy("sentiment", "position")


def daily_sentiment_stats(posts: DataFrame) -> DataFrame:
    """Per day and stored label: posts, mean score, likes and retweets."""
    p = latest_posts(posts, ["created_at", "sentiment", "sentiment_score", "like_count", "retweet_count"])
    return p.groupBy(day_of("created_at").alias("day"), "sentiment").agg(
        F.count(F.lit(1)).alias("tweet_count"), F.avg("sentiment_score").alias("avg_score"),
        F.sum("like_count").cast("long").alias("total_likes"),
        F.sum("retweet_count").cast("long").alias("total_retweets"))


def daily_keyword_stats(posts: DataFrame) -> DataFrame:
    """Per day and keyword (a NULL element is a NULL keyword): occurrences
    and mean score."""
    p = latest_posts(posts, ["created_at", "keywords", "sentiment_score"])
    occ = keyword_occurrences(p, keep_null=True)
    return occ.groupBy(day_of("created_at").alias("day"), "keyword").agg(
        F.count(F.lit(1)).alias("freq"), F.avg("sentiment_score").alias("avg_score"))


def weekly_keyword_stats(posts: DataFrame) -> DataFrame:
    """Per Monday week and keyword (NULL elements ignored): occurrences and
    mean score, the weekly roll-up of the daily keyword view."""
    from ..functions.expressions import monday_of

    p = latest_posts(posts, ["created_at", "keywords", "sentiment_score"])
    occ = keyword_occurrences(p)
    return occ.groupBy(monday_of("created_at").alias("week"), "keyword").agg(
        F.count(F.lit(1)).alias("freq"), F.avg("sentiment_score").alias("avg_score"))


def today_start(now: dt.datetime) -> dt.datetime:
    return dt.datetime(now.year, now.month, now.day, tzinfo=dt.timezone.utc)


def today_posts(posts: DataFrame, now: dt.datetime, columns: list[str]) -> DataFrame:
    start = today_start(now)
    return latest_posts(posts, columns, F.col("created_at") >= ts_lit(start), start.date())


def today_overview(posts: DataFrame, now: dt.datetime) -> DataFrame:
    """Since midnight: posts, mean score and likes per stored label."""
    p = today_posts(posts, now, ["sentiment", "sentiment_score", "like_count"])
    return p.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("tweet_count"), F.avg("sentiment_score").alias("avg_score"),
        F.sum("like_count").cast("long").alias("total_likes"))


def trending_keywords_today(posts: DataFrame, now: dt.datetime, n: int = 50) -> DataFrame:
    """Today's most frequent keywords (ties: keyword descending) with a
    label from their mean score."""
    p = today_posts(posts, now, ["keywords", "sentiment_score"])
    occ = keyword_occurrences(p)
    stats = occ.groupBy("keyword").agg(F.count(F.lit(1)).alias("freq"),
                                       exact_mean(F.col("sentiment_score")).alias("_avg"))
    stats = stats.select("keyword", F.col("freq").cast("long"), score_label("_avg").alias("sentiment"))
    return top_n(stats, [F.col("freq").desc(), F.col("keyword").desc()], n).orderBy("position")


def day_totals(p: DataFrame) -> list[Column]:
    """Live day counters: total, per-label counts and the score average
    scaled by 100 (one decimal)."""
    return [F.count(F.lit(1)).alias("total"), *_label_counts(),
            F.coalesce(F.sum(F.col("sentiment_score").cast(SCORE_DECIMAL)), F.lit(0)).alias("_score_sum")]


def live_average(score_sum: Column, total: Column) -> Column:
    """The live dashboard figure: score sum / posts x 100, one decimal
    half-even, 0 with no posts."""
    exact = exact_mean_of(score_sum * F.lit(100), total)
    return F.when(total > 0, F.bround(exact, 1).cast("double")).otherwise(F.lit(0.0))


def today_stats(posts: DataFrame, now: dt.datetime) -> DataFrame:
    """Today's totals per label, live average score (x100) and shares."""
    p = today_posts(posts, now, ["sentiment", "sentiment_score"])
    agg = p.agg(*day_totals(p))
    return agg.select(
        F.lit(today_start(now).strftime("%Y-%m-%d")).alias("date"), F.col("total").cast("long"),
        *[F.col(lab).cast("long") for lab in LABELS],
        live_average(F.col("_score_sum"), F.col("total")).alias("avg_score"),
        share_pct(F.col("positive"), F.col("total")).alias("pct_pos"),
        share_pct(F.col("neutral"), F.col("total")).alias("pct_neu"),
        share_pct(F.col("negative"), F.col("total")).alias("pct_neg"))


FEED_COLUMNS = ["tweet_id", "text", "username", "name", "created_at", "sentiment", "sentiment_score",
                "keywords", "like_count", "retweet_count"]


def feed(posts: DataFrame, now: dt.datetime, limit: int = 20, sentiment: str | None = None,
         keyword: str | None = None) -> DataFrame:
    """Today's newest posts, optionally one label (an unknown label means no
    label filter) and one keyword."""
    if not 1 <= limit <= 50:
        raise ValueError("limit must lie in 1..50")
    match = F.lit(True)
    if sentiment in LABELS:
        match = match & F.coalesce(F.col("sentiment") == sentiment, F.lit(False))
    if keyword is not None:
        match = match & F.coalesce(F.array_contains("keywords", keyword), F.lit(False))
    start = today_start(now)
    p = latest_matching(posts, FEED_COLUMNS, F.col("created_at") >= ts_lit(start), match, start.date())
    return top_n(p, [F.col("created_at").desc(), F.col("tweet_id").desc()], limit).orderBy("position")


def today_any_keyword(posts: DataFrame, now: dt.datetime, keywords: list[str]) -> DataFrame:
    """Every post since midnight that carries at least one of ``keywords``."""
    return with_any_keyword(today_posts(posts, now, FEED_COLUMNS), keywords)


def window_keyword_stats(occ: DataFrame, window_col: str) -> DataFrame:
    """Per window and keyword: occurrences, score sum and negative
    occurrences (inputs of the spike rule)."""
    return occ.groupBy(window_col, "keyword").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("score_sum"),
        F.count_if(F.col("sentiment") == "negative").alias("neg"))


def spike_rule(pairs: DataFrame, threshold: float = 0.30, min_after: int = 5,
               min_before: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Keep keywords whose negative share rose by at least ``threshold``.

    ``pairs`` holds per keyword the columns count_b, neg_b, sum_b (previous
    window) and count_a, neg_a, sum_a (latest window).  The threshold test is
    done on exact fractions: neg_a/count_a - neg_b/count_b >= threshold.
    """
    thr = F.lit(Decimal(str(threshold))).cast("decimal(20,10)")
    ca, cb = F.col("count_a").cast("decimal(38,0)"), F.col("count_b").cast("decimal(38,0)")
    na, nb = F.col("neg_a").cast("decimal(38,0)"), F.col("neg_b").cast("decimal(38,0)")
    rises = (na * cb - nb * ca) >= thr * ca * cb
    kept = pairs.filter((F.col("count_a") >= min_after) & (F.col("count_b") >= min_before) & rises)
    pct_a = exact_mean_of(F.col("neg_a").cast("decimal(20,0)") * F.lit(100), F.col("count_a"))
    pct_b = exact_mean_of(F.col("neg_b").cast("decimal(20,0)") * F.lit(100), F.col("count_b"))
    score_delta = exact_mean_of(F.col("sum_a"), F.col("count_a")) - exact_mean_of(F.col("sum_b"), F.col("count_b"))
    return kept.select(
        *(keep or []), "keyword", F.lit("negative").alias("spike_type"),
        F.bround(pct_b, 1).cast("double").alias("neg_ratio_before"),
        F.bround(pct_a, 1).cast("double").alias("neg_ratio_after"),
        F.bround(pct_a - pct_b, 1).cast("double").alias("delta_pct"),
        F.col("count_a").cast("long").alias("count_after"),
        F.bround(score_delta, 3).cast("double").alias("score_delta"))


def keyword_spikes(posts: DataFrame, as_of: dt.datetime, window_minutes: int = 60,
                   threshold: float = 0.30, min_after: int = 5, min_before: int = 3) -> DataFrame:
    """Keywords whose share of negative posts jumped between the window
    before ``as_of - window`` and the latest window, in one conditional
    aggregation over both windows (no join)."""
    if not 10 <= window_minutes <= 120:
        raise ValueError("window_minutes must lie in 10..120")
    if threshold < 0.1:
        raise ValueError("threshold must be at least 0.1")
    width = dt.timedelta(minutes=window_minutes)
    t1, t2 = as_of - 2 * width, as_of - width
    rng = (F.col("created_at") >= ts_lit(t1)) & (F.col("created_at") < ts_lit(as_of))
    p = latest_posts(posts, ["created_at", "keywords", "sentiment", "sentiment_score"], rng,
                     t1.astimezone(dt.timezone.utc).date())
    p = p.filter(F.size("keywords") > 0)
    occ = keyword_occurrences(p, keep_null=True).withColumn("_after", F.col("created_at") >= ts_lit(t2))

    def part(cond: Column, value: Column) -> Column:
        return F.sum(F.when(cond, value).otherwise(F.lit(0)))

    neg = (F.col("sentiment") == "negative").cast("int")
    pairs = occ.groupBy("keyword").agg(
        part(F.col("_after"), F.lit(1)).alias("count_a"), part(~F.col("_after"), F.lit(1)).alias("count_b"),
        part(F.col("_after"), neg).alias("neg_a"), part(~F.col("_after"), neg).alias("neg_b"),
        part(F.col("_after"), F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("sum_a"),
        part(~F.col("_after"), F.col("sentiment_score").cast(SCORE_DECIMAL)).alias("sum_b"))
    return spike_rule(pairs, threshold, min_after, min_before).orderBy(F.col("delta_pct").desc(), "keyword")
