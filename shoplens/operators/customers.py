"""Customer views: newest snapshots, risk lists, RFM measures and churn labels.

Scale notes:

* Every per-customer result is one ``groupBy(customer_id)`` with partial
  (map-side) aggregation, so an account holding a large share of all
  purchases collapses to one partial row per task before the shuffle.
  Modal values use Spark's ``mode`` aggregate, whose buffer holds one counter
  per distinct value and merges across tasks.
* Lists (first page by churn probability) take the top rows of the snapshot
  before joining the profile, so only ``offset + limit`` rows meet the
  customer dimension.
* Look-ups by customer id filter on the grouping key; Catalyst pushes the
  predicate below the aggregate into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import RISK_SEGMENTS, day_of, monday_of, share_pct
from ..functions.numeric import exact_mean_half_up
from ..functions.ranking import top_n

RFM_COLUMNS = ["snapshot_date", "customer_id", "recency_days", "frequency", "monetary_total",
               "monetary_avg", "avg_session_duration", "avg_pages_viewed", "avg_delivery_days",
               "avg_rating", "preferred_category", "preferred_device", "preferred_payment",
               "churn_probability", "is_churn_predicted", "risk_segment", "model_version",
               "computed_at"]

PROFILE_COLUMNS = ["full_name", "age", "gender", "city", "first_seen_date"]

LIST_COLUMNS = ["customer_id", *PROFILE_COLUMNS, "churn_probability", "is_churn_predicted",
                "risk_segment", "model_version", "computed_at", "recency_days", "frequency",
                "monetary_total", "monetary_avg", "preferred_category", "preferred_device",
                "preferred_payment"]


def latest_rfm(rfm: DataFrame) -> DataFrame:
    """Each customer's snapshot with the greatest snapshot_date (identical
    copies of a row collapse), all columns unchanged."""
    others = [c for c in RFM_COLUMNS if c != "customer_id"]
    newest = F.max_by(F.struct(*others), F.col("snapshot_date")).alias("r")
    return rfm.groupBy("customer_id").agg(newest).select("customer_id", "r.*").select(*RFM_COLUMNS)


def _with_profile(snapshots: DataFrame, customers: DataFrame) -> DataFrame:
    profile = customers.select("customer_id", *PROFILE_COLUMNS)
    return snapshots.join(profile, "customer_id", "left")


def validate_segment(segment: str | None) -> str | None:
    if segment is not None and segment not in RISK_SEGMENTS:
        raise ValueError(f"risk segment must be one of {RISK_SEGMENTS}")
    return segment


def customers_list(rfm: DataFrame, customers: DataFrame, segment: str | None = None,
                   limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of customers with profile and newest snapshot, most likely to
    churn first (NULL probabilities last), ties by customer id."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must lie in 1..500")
    latest = latest_rfm(rfm)
    if validate_segment(segment):
        latest = latest.filter(F.col("risk_segment") == segment)
    order = [F.col("churn_probability").desc_nulls_last(), F.col("customer_id").asc()]
    page = top_n(latest, order, limit, offset)
    joined = _with_profile(page, customers)
    return joined.select("position", *LIST_COLUMNS).orderBy("position")


def high_risk_customers(rfm: DataFrame, customers: DataFrame, limit: int = 50,
                        offset: int = 0) -> DataFrame:
    """A page of high-risk customers, NULL probabilities first (the order a
    descending sort gives in the warehouse), ties by customer id."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must lie in 1..500")
    latest = latest_rfm(rfm).filter(F.col("risk_segment") == "high")
    order = [F.col("churn_probability").desc_nulls_first(), F.col("customer_id").asc()]
    page = top_n(latest, order, limit, offset)
    return _with_profile(page, customers).select("position", *LIST_COLUMNS).orderBy("position")


def customers_count(rfm: DataFrame, segment: str | None = None) -> DataFrame:
    """Customers by newest snapshot: 'all' plus one row per risk segment (or
    only the requested segment)."""
    latest = latest_rfm(rfm)
    counts = latest.agg(
        F.count(F.lit(1)).alias("all"),
        *[F.count_if(F.col("risk_segment") == s).alias(s) for s in RISK_SEGMENTS])
    names = ["all", *RISK_SEGMENTS] if segment is None else [validate_segment(segment)]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("segment"), F.col(n).cast("long").alias("total"))
                               for n in names]))
    return counts.select(rows.alias("r")).select("r.*")


class NotFound(LookupError):
    """The requested entity does not exist."""


def customer_detail(rfm: DataFrame, customers: DataFrame, customer_id: str) -> DataFrame:
    """Profile and newest snapshot of one customer; raises :class:`NotFound`
    when the customer has no snapshot."""
    latest = latest_rfm(rfm.filter(F.col("customer_id") == customer_id))
    out = _with_profile(latest, customers).select(*LIST_COLUMNS)
    if not out.take(1):
        raise NotFound(f"customer {customer_id} not found")
    return out


TX_DETAIL_COLUMNS = ["transaction_id", "transaction_date", "product_category", "payment_method",
                     "device_type", "quantity", "unit_price", "discount_amount", "total_amount",
                     "session_duration_minutes", "pages_viewed", "delivery_time_days", "customer_rating"]


def customer_transactions(tx: DataFrame, customers: DataFrame, customer_id: str,
                          limit: int = 20) -> DataFrame:
    """Newest purchases of one customer after checking it exists in the
    customer dimension (raises :class:`NotFound` otherwise)."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must lie in 1..100")
    if not customers.filter(F.col("customer_id") == customer_id).select("customer_id").take(1):
        raise NotFound(f"customer {customer_id} not found")
    mine = tx.filter(F.col("customer_id") == customer_id).select(*TX_DETAIL_COLUMNS)
    order = [F.col("transaction_date").desc(), F.col("transaction_id").desc()]
    return top_n(mine, order, limit).orderBy("position")


def _mode(c: str) -> Column:
    """Most frequent non-NULL value, smallest value on ties."""
    return F.mode(F.col(c), True)


def customer_rfm(tx: DataFrame, ref_date: dt.date) -> DataFrame:
    """Recency/frequency/monetary and behaviour means per customer at
    ``ref_date``; means are rounded half-up to the snapshot column scales."""
    agg = tx.groupBy("customer_id").agg(
        F.max(day_of("transaction_date")).alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("_amt_sum"), F.count("total_amount").alias("_amt_n"),
        F.sum("session_duration_minutes").alias("_ses_sum"), F.count("session_duration_minutes").alias("_ses_n"),
        F.sum("pages_viewed").alias("_pg_sum"), F.count("pages_viewed").alias("_pg_n"),
        F.sum("delivery_time_days").alias("_dl_sum"), F.count("delivery_time_days").alias("_dl_n"),
        F.sum("customer_rating").alias("_rt_sum"), F.count("customer_rating").alias("_rt_n"),
        _mode("product_category").alias("preferred_category"),
        _mode("device_type").alias("preferred_device"),
        _mode("payment_method").alias("preferred_payment"),
    )
    return _rfm_measures(agg, F.lit(ref_date))


def _rfm_measures(agg: DataFrame, snapshot_date: Column) -> DataFrame:
    """Rounded measures from a customer's sums and counts."""
    return agg.select(
        "customer_id",
        snapshot_date.alias("snapshot_date"),
        F.datediff(snapshot_date, F.col("_last")).alias("recency_days"),
        F.col("frequency").cast("long"),
        F.col("_amt_sum").cast("decimal(22,2)").alias("monetary_total"),
        exact_mean_half_up(F.col("_amt_sum"), F.col("_amt_n"), 2, 2, 12).alias("monetary_avg"),
        exact_mean_half_up(F.col("_ses_sum"), F.col("_ses_n"), 2, 2, 8).alias("avg_session_duration"),
        exact_mean_half_up(F.col("_pg_sum"), F.col("_pg_n"), 0, 2, 8).alias("avg_pages_viewed"),
        exact_mean_half_up(F.col("_dl_sum"), F.col("_dl_n"), 0, 2, 6).alias("avg_delivery_days"),
        exact_mean_half_up(F.col("_rt_sum"), F.col("_rt_n"), 0, 2, 4).alias("avg_rating"),
        "preferred_category", "preferred_device", "preferred_payment",
    )


_SUMMED = {"_amt": "total_amount", "_ses": "session_duration_minutes", "_pg": "pages_viewed", "_dl": "delivery_time_days",
           "_rt": "customer_rating"}
_PREFERRED = {"preferred_category": "product_category", "preferred_device": "device_type",
              "preferred_payment": "payment_method"}


#: Purchases whose customers' running sums one task works out.
PURCHASES_PER_TASK = 250_000


def rfm_history(tx: DataFrame, customers: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The measures of :func:`customer_rfm` at each of ``dates``, from the
    purchases made by then, for customers of the dimension.

    A purchase is counted once, in the period that ends with the first date
    not before it, and only these counts are shuffled.  Running sums then carry
    them from date to date.  A value's running count never falls, so the most
    frequent value so far is the one with the highest running count seen.
    """
    dates = sorted(dates)
    day = day_of("transaction_date")
    if not dates:
        return _rfm_measures(tx.limit(0).select(
            "customer_id", day.alias("_last"), F.lit(0).alias("frequency"),
            *[F.col(c).alias(f"{s}_sum") for s, c in _SUMMED.items()], *[F.lit(0).alias(f"{s}_n") for s in _SUMMED],
            *[F.col(c).alias(p) for p, c in _PREFERRED.items()]), F.current_date())
    spans = [(start + dt.timedelta(1 + i), n) for n, (start, end) in enumerate(zip(dates, dates[1:]), start=1)
             for i in range((end - start).days)]
    # one row per calendar day between the first and the last date
    periods = F.broadcast(tx.sparkSession.createDataFrame(spans, "_day date, _period int"))
    counted = (tx.filter(day <= F.lit(dates[-1])).join(periods, day == F.col("_day"), "left")
               .groupBy("customer_id", F.coalesce("_period", F.lit(0)).alias("_period"), *_PREFERRED.values())
               .agg(F.max(day).alias("_last"), F.count(F.lit(1)).alias("frequency"),
                    *[F.sum(c).alias(f"{s}_sum") for s, c in _SUMMED.items()],
                    *[F.count(c).alias(f"{s}_n") for s, c in _SUMMED.items()]))
    # what follows works within a customer, so it needs no other shuffle; it sorts several
    # times in one task, so the number of tasks is given and grows with the purchases
    tasks = max(tx.sparkSession.sparkContext.defaultParallelism, tx.count() // PURCHASES_PER_TASK + 1)
    counted = counted.repartition(tasks, "customer_id").join(customers.select("customer_id"), "customer_id", "left_semi")
    sums = ["frequency", *[f"{s}_{part}" for s in _SUMMED for part in ("sum", "n")]]
    so_far = Window.partitionBy("customer_id").orderBy("_period").rangeBetween(Window.unboundedPreceding, 0)
    running = counted.select("customer_id", "_period", *_PREFERRED.values(), F.max("_last").over(so_far).alias("_last"),
                             F.col("frequency").alias("_own"), *[F.sum(c).over(so_far).alias(c) for c in sums])
    for preferred, c in _PREFERRED.items():
        of_value = Window.partitionBy("customer_id", c).orderBy("_period").rangeBetween(Window.unboundedPreceding, 0)
        running = running.withColumn("_count", F.when(F.col(c).isNotNull(), F.struct(
            (-F.sum("_own").over(of_value)).alias("n"), F.col(c).alias("value"))))
        running = running.withColumn(preferred, F.min("_count").over(so_far)["value"])
    steps = running.drop("_count", "_own", *_PREFERRED.values()).dropDuplicates(["customer_id", "_period"])
    # a period without purchases repeats the measures of the one before
    following = F.lead("_period", 1, len(dates)).over(Window.partitionBy("customer_id").orderBy("_period"))
    filled = steps.withColumn("_next", following).withColumn("_at", F.explode(F.sequence("_period", F.col("_next") - 1)))
    return _rfm_measures(filled, F.array(*[F.lit(d) for d in dates])[F.col("_at")])


def churn_label(tx: DataFrame, cutoff: dt.date, days: int = 90) -> DataFrame:
    """Per customer: last purchase date, days since it at ``cutoff``, and
    is_churn = 1 when that exceeds ``days`` (strictly)."""
    last = tx.groupBy("customer_id").agg(F.max(day_of("transaction_date")).alias("last_purchase_date"))
    since = F.datediff(F.lit(cutoff), F.col("last_purchase_date"))
    return last.select("customer_id", "last_purchase_date", since.alias("days_since_last"),
                       (since > days).cast("int").alias("is_churn"))


def churn_distribution(tx: DataFrame, cutoff: dt.date, days: int = 90) -> DataFrame:
    """Share of purchase rows by their customer's churn label.

    Each customer's purchase count travels with its label, so no purchase is
    joined back to its label: one per-customer aggregate, then a two-row sum.
    """
    per = tx.groupBy("customer_id").agg(F.max(day_of("transaction_date")).alias("_last"),
                                        F.count(F.lit(1)).alias("_n"))
    labelled = per.select((F.datediff(F.lit(cutoff), F.col("_last")) > days).cast("int").alias("is_churn"), "_n")
    counts = labelled.groupBy("is_churn").agg(F.sum("_n").cast("long").alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy())  # over at most two rows
    return counts.select("is_churn", "transactions",
                         share_pct(F.col("transactions"), total, 2).alias("pct")).orderBy("is_churn")


def _distinct_snapshots(rfm: DataFrame) -> DataFrame:
    """Snapshots with identical copies collapsed.  The de-duplication is an
    aggregation with map-side combining, so even a snapshot stored a very
    large number of times shrinks to one row per task before any shuffle."""
    return rfm.dropDuplicates(["customer_id", "snapshot_date"])


def weekly_risk_summary(rfm: DataFrame) -> DataFrame:
    """Per Monday week and risk segment: snapshot rows and mean churn
    probability (NULL segment is its own group)."""
    rows = rfm.select("customer_id", "snapshot_date", "risk_segment", "churn_probability")
    dedup = rows.dropDuplicates(["customer_id", "snapshot_date"])
    return (dedup.groupBy(monday_of("snapshot_date").alias("bucket"), "risk_segment")
            .agg(F.count(F.lit(1)).alias("total_customers"), F.avg("churn_probability").alias("avg_churn_prob"))
            .orderBy("bucket", "risk_segment"))


def rfm_trend_weekly(rfm: DataFrame) -> DataFrame:
    """Per customer and Monday week: churn probability mean and max, mean
    rating and the week's newest snapshot values."""
    latest_cols = ["is_churn_predicted", "risk_segment", "recency_days", "frequency",
                   "monetary_total", "model_version"]
    rows = rfm.select("customer_id", "snapshot_date", "churn_probability", "avg_rating", *latest_cols)
    dedup = _distinct_snapshots(rows)
    newest = F.max_by(F.struct(*latest_cols), F.col("snapshot_date")).alias("n")
    out = dedup.groupBy("customer_id", monday_of("snapshot_date").alias("bucket")).agg(
        F.avg("churn_probability").alias("avg_churn_prob"),
        F.max("churn_probability").alias("max_churn_prob"),
        F.avg("avg_rating").cast("double").alias("avg_rating"),
        newest)
    return out.select(
        "customer_id", "bucket", "avg_churn_prob", "max_churn_prob",
        F.col("n.is_churn_predicted").alias("latest_is_churn"),
        F.col("n.risk_segment").alias("latest_risk_segment"),
        F.col("n.recency_days").alias("recency_days"), F.col("n.frequency").alias("frequency"),
        F.col("n.monetary_total").alias("monetary_total"), "avg_rating",
        F.col("n.model_version").alias("model_version"))


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and months since it: customers of
    the cohort buying in that month, cohort size and their share (%, two
    decimals, half-even).

    One ``groupBy(customer_id)`` collects each customer's set of purchase
    months (bounded by the number of months, merged map-side), so the
    cohort rows never need a join back to purchases.
    """
    month = F.trunc(day_of("transaction_date"), "month")
    per = tx.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    per = per.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    offsets = per.select("cohort_month",
                         F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    active = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter(F.col("months_since") == 0).select("cohort_month",
                                                              F.col("active_customers").alias("cohort_size"))
    # one row per cohort month: a small table
    out = active.join(F.broadcast(sizes), "cohort_month")
    return out.select("cohort_month", "months_since", F.col("active_customers").cast("long"),
                      F.col("cohort_size").cast("long"),
                      share_pct(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_pct"))
