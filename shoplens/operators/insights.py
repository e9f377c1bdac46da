"""How customers move over time, and how well early signals told what followed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import day_of
from ..functions.quantiles import running_counts
from .posts import latest_posts


def risk_segment_migration(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date (but the first) and pair of segments: customers that
    were in one at the date before and are in the other now, and their share of
    those that came from the same segment.  A customer without a segment is
    ``unscored``, one without a row ``absent``."""
    # one row per snapshot date
    dates = snapshots.select("snapshot_date").distinct()
    in_order = Window.orderBy("snapshot_date")
    dates = dates.select("snapshot_date", F.lead("snapshot_date").over(in_order).alias("next"),
                         (F.row_number().over(in_order) == 1).alias("is_first"))
    # a row tells where its customer is now, and where it came from at the next date
    roles = F.explode(F.array(
        F.struct(F.when(~F.col("is_first"), F.col("snapshot_date")).alias("date"), F.lit(True).alias("now")),
        F.struct(F.col("next").alias("date"), F.lit(False).alias("now"))))
    held = (snapshots.join(F.broadcast(dates), "snapshot_date")
            .select("customer_id", F.coalesce("risk_segment", F.lit("unscored")).alias("segment"), roles.alias("r"))
            .filter("r.date is not null"))
    now = F.col("r.now")
    moves = held.groupBy("customer_id", F.col("r.date").alias("snapshot_date")).agg(
        F.coalesce(F.max(F.when(~now, F.col("segment"))), F.lit("absent")).alias("from_segment"),
        F.coalesce(F.max(F.when(now, F.col("segment"))), F.lit("absent")).alias("to_segment"))
    counted = moves.groupBy("snapshot_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    origin = Window.partitionBy("snapshot_date", "from_segment")
    return counted.withColumn("share", F.col("customers") / F.sum("customers").over(origin))


def cross_sell_categories(tx: DataFrame) -> DataFrame:
    """Per ordered pair of categories: buyers of the first, those that bought
    the other on a later date than their first purchase of the one, their share,
    and its ratio to the share among the buyers of all other categories."""
    day = day_of("transaction_date")
    bought = (tx.filter("product_category is not null").groupBy("customer_id", "product_category")
              .agg(F.min(day).alias("first"), F.max(day).alias("last")))
    buyers = bought.groupBy("product_category").agg(F.count(F.lit(1)).alias("buyers"))
    # one entry per category and customer, however much it bought
    baskets = bought.groupBy("customer_id").agg(F.collect_list(F.struct("product_category", "first", "last")).alias("held"))
    ones = baskets.select("held", F.explode("held").alias("one"))
    followed = (ones.select(F.col("one.product_category").alias("category"),
                            F.explode(F.expr("filter(held, h -> h.last > one.first and h.product_category <> one.product_category)")).alias("next"))
                .groupBy("category", F.col("next.product_category").alias("next_category")).agg(F.count(F.lit(1)).alias("followers")))
    # as many rows as there are pairs of product categories
    others = buyers.select(F.col("product_category").alias("next_category"))
    pairs = (buyers.withColumnRenamed("product_category", "category")
             .join(F.broadcast(others), F.col("category") != F.col("next_category"))
             .join(followed, ["category", "next_category"], "left").fillna(0, ["followers"]))
    share = F.col("followers") / F.col("buyers")
    same_next = Window.partitionBy("next_category")
    usual = F.sum("followers").over(same_next) / F.sum("buyers").over(same_next)
    return pairs.select("category", "next_category", "buyers", "followers", share.alias("share"),
                        F.try_divide(share, usual).alias("lift"))


def customer_profile_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of a customer's age and city with the dates it was valid.

    The customer table gives the version before all others; each day of valid
    export lines may change it.  A day's value is that of the greatest order id
    that has one, and a day without a value keeps the one before.
    """
    def latest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("order_id"))).alias(column)

    days = feed.groupBy("customer_id", F.col("date").alias("valid_from")).agg(latest("age"), latest("city"))
    known = customers.select("customer_id", F.lit(None).cast("date").alias("valid_from"), "age", "city")
    by_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    filled = known.unionByName(days).select(
        "customer_id", "valid_from", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("age", "city")],
        F.row_number().over(by_time).alias("number"))
    same = F.col("age").eqNullSafe(F.lag("age").over(by_time)) & F.col("city").eqNullSafe(F.lag("city").over(by_time))
    versions = filled.withColumn("changed", (F.col("number") == 1) | ~same).filter("changed")
    return versions.select("customer_id", F.row_number().over(by_time).alias("version"), "age", "city", "valid_from",
                           F.date_sub(F.lead("valid_from").over(by_time), 1).alias("valid_to"))


def _correlation(a: str, b: str) -> Column:
    """Pearson's correlation; NULL below two pairs or where a side is constant."""
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(varies, F.corr(a, b))


def sentiment_revenue_lag(posts: DataFrame, tx: DataFrame, most_days: int = 14) -> DataFrame:
    """Per lag of 0 to ``most_days`` days: correlation of a day's share of
    negative posts, and of its mean score, with the revenue so many days later."""
    mood = latest_posts(posts, ["created_at", "sentiment", "sentiment_score"]).groupBy(day_of("created_at").alias("day")).agg(
        F.avg(F.when(F.col("sentiment") == "negative", 1.0).otherwise(0.0)).alias("neg_share"),
        F.avg("sentiment_score").alias("score"))
    revenue = tx.groupBy(day_of("transaction_date").alias("sold_on")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"))
    span = revenue.agg(F.min("sold_on").alias("opening"), F.max("sold_on").alias("closing"))  # one row
    pairs = (mood.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(most_days))))
             .withColumn("sold_on", F.date_add("day", F.col("lag"))).crossJoin(F.broadcast(span))
             .filter("sold_on between opening and closing").join(revenue, "sold_on", "left").fillna(0.0, ["revenue"]))
    found = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("days"), _correlation("neg_share", "revenue").alias("neg_share_corr"),
                                     _correlation("score", "revenue").alias("score_corr"))
    lags = posts.sparkSession.range(most_days + 1).select(F.col("id").cast("int").alias("lag"))
    return lags.join(found, "lag", "left").fillna(0, ["days"])


def churn_prediction_backtest(snapshots: DataFrame, tx: DataFrame, days: int = 90) -> DataFrame:
    """Per snapshot date and model version: how the stored churn scores compare
    with what the customers did in the next ``days`` days.

    Only dates with so many days of purchases after them are judged.  The area
    under the curve comes from a histogram of the scores with running totals,
    so no group is ranked in one task.
    """
    bought = tx.select("customer_id", day_of("transaction_date").alias("day")).distinct()
    newest = tx.agg(F.max(day_of("transaction_date")).alias("newest"))  # one row
    scored = (snapshots.filter("churn_probability is not null").crossJoin(F.broadcast(newest))
              .filter(F.col("snapshot_date") <= F.date_sub("newest", days))
              .select("customer_id", F.col("snapshot_date").alias("day"), F.struct(
                  "snapshot_date", "model_version", "churn_probability",
                  F.coalesce("is_churn_predicted", F.lit(False)).alias("flagged")).alias("s")))
    after = (Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(1, days))
    events = bought.withColumn("bought", F.lit(True)).unionByName(scored, allowMissingColumns=True)
    judged = events.withColumn("stayed", F.max("bought").over(after)).filter("s is not null").select(
        "s.*", F.col("stayed").isNull().alias("churned"))
    # a text that tells groups apart, also those without a version
    judged = judged.withColumn("column_name", F.to_json(F.struct("snapshot_date", "model_version")))
    churned, flagged, score = F.col("churned"), F.col("flagged"), F.col("churn_probability")
    groups = judged.groupBy("column_name", "snapshot_date", "model_version").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churned"), F.count_if(flagged).alias("flagged"),
        F.count_if(churned & flagged).alias("hits"), F.avg(F.pow(score - churned.cast("int"), F.lit(2))).alias("brier"))
    hist = judged.groupBy("column_name", score.alias("value")).agg(F.count_if(churned).alias("gone"), F.count_if(~churned).alias("kept"))
    running, _ = running_counts(hist, ["gone", "kept"])
    won = running.groupBy("column_name").agg(F.sum(F.col("gone") * (F.col("upto_kept") - F.col("kept") / 2)).alias("won"))
    return groups.join(won, "column_name").select(
        "snapshot_date", "model_version", "customers", "churned", "flagged",
        F.try_divide("hits", "flagged").alias("precision"), F.try_divide("hits", "churned").alias("recall"),
        F.try_divide("won", F.col("churned").cast("double") * (F.col("customers") - F.col("churned"))).alias("auc"), "brier")
