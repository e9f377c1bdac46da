"""Reports on how customers move and how well signals foretold it:
``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import insights
from ..session import fresh_dir, use_utc
from ..sources.order_feed import parse_feed
from ..sources.tables import Warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(use_utc(spark), tables_dir)


def risk_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that moved between risk segments from one snapshot to the next."""
    return insights.risk_segment_migration(_wh(spark, tables_dir).rfm)


def cross_sell_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories the buyers of each category go on to buy."""
    return insights.cross_sell_categories(_wh(spark, tables_dir).transactions)


def customer_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history of every customer's age and city."""
    wh = _wh(spark, tables_dir)
    history = insights.customer_profile_history(wh.customers, parse_feed(wh.order_feed)[0])
    path = fresh_dir(spark, "customer-profiles")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def sentiment_revenue_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mood in posts runs ahead of sales, for lags of up to two weeks."""
    wh = _wh(spark, tables_dir)
    return insights.sentiment_revenue_lag(wh.posts, wh.transactions)


def churn_prediction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored churn scores against what customers did in the next 90 days."""
    wh = _wh(spark, tables_dir)
    return insights.churn_prediction_backtest(wh.rfm, wh.transactions)


RISK_SEGMENT_MIGRATION_SQL = """
WITH dates AS (SELECT snapshot_date AS earlier, LEAD(snapshot_date) OVER (ORDER BY snapshot_date) AS later
               FROM (SELECT DISTINCT snapshot_date FROM customer_rfm_daily)),
old AS (SELECT later AS snapshot_date, customer_id, COALESCE(risk_segment, 'unscored') AS segment
        FROM customer_rfm_daily JOIN dates ON snapshot_date = earlier WHERE later IS NOT NULL),
new AS (SELECT snapshot_date, customer_id, COALESCE(risk_segment, 'unscored') AS segment
        FROM customer_rfm_daily WHERE snapshot_date IN (SELECT later FROM dates)),
moves AS (SELECT snapshot_date, COALESCE(old.segment, 'absent') AS from_segment, COALESCE(new.segment, 'absent') AS to_segment
          FROM old FULL JOIN new USING (snapshot_date, customer_id))
SELECT snapshot_date, from_segment, to_segment, COUNT(*) AS customers,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY snapshot_date, from_segment) AS share
FROM moves GROUP BY snapshot_date, from_segment, to_segment
"""

CROSS_SELL_CATEGORIES_SQL = """
WITH firsts AS (SELECT customer_id, product_category AS category, MIN(CAST(transaction_date AS DATE)) AS since
                FROM shop_transactions WHERE product_category IS NOT NULL GROUP BY ALL),
buyers AS (SELECT category, COUNT(*) AS buyers FROM firsts GROUP BY category),
followed AS (SELECT f.category, t.product_category AS next_category, COUNT(DISTINCT f.customer_id) AS followers
             FROM firsts f JOIN shop_transactions t ON t.customer_id = f.customer_id
              AND t.product_category <> f.category AND CAST(t.transaction_date AS DATE) > f.since GROUP BY ALL),
pairs AS (SELECT a.category, b.category AS next_category, a.buyers, COALESCE(f.followers, 0) AS followers
          FROM buyers a JOIN buyers b ON a.category <> b.category
          LEFT JOIN followed f ON f.category = a.category AND f.next_category = b.category)
SELECT category, next_category, buyers, followers, followers / buyers AS share,
       (followers / buyers) / NULLIF(SUM(followers) OVER n / SUM(buyers) OVER n, 0) AS lift
FROM pairs WINDOW n AS (PARTITION BY next_category)
"""

CUSTOMER_PROFILE_HISTORY_SQL = """
WITH lines AS (SELECT Customer_ID AS customer_id, CAST(try_strptime(Date, '%d/%m/%Y') AS DATE) AS day, Order_ID AS order_id,
                      Age AS age, City AS city FROM order_feed),
days AS (SELECT customer_id, day, ARG_MAX(age, order_id) FILTER (WHERE age IS NOT NULL) AS age,
                ARG_MAX(city, order_id) FILTER (WHERE city IS NOT NULL) AS city
         FROM lines WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
         UNION ALL SELECT customer_id, NULL, age, city FROM shop_customers),
filled AS (SELECT customer_id, day, LAST_VALUE(age IGNORE NULLS) OVER w AS age, LAST_VALUE(city IGNORE NULLS) OVER w AS city
           FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST ROWS UNBOUNDED PRECEDING)),
steps AS (SELECT *, ROW_NUMBER() OVER w = 1 OR age IS DISTINCT FROM LAG(age) OVER w OR city IS DISTINCT FROM LAG(city) OVER w AS changed
          FROM filled WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST))
SELECT customer_id, ROW_NUMBER() OVER w AS version, age, city, day AS valid_from, LEAD(day) OVER w - 1 AS valid_to
FROM steps WHERE changed WINDOW w AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
"""

SENTIMENT_REVENUE_LAG_SQL = """
WITH posts AS (SELECT CAST(created_at AS DATE) AS day, ARG_MAX(sentiment, processed_at) AS sentiment,
                      ARG_MAX(sentiment_score, processed_at) AS score FROM social_posts GROUP BY tweet_id, created_at),
mood AS (SELECT day, AVG(CASE WHEN sentiment = 'negative' THEN 1.0 ELSE 0.0 END) AS neg_share, AVG(score) AS score
         FROM posts GROUP BY day),
sales AS (SELECT CAST(transaction_date AS DATE) AS day, COALESCE(SUM(total_amount), 0)::DOUBLE AS revenue
          FROM shop_transactions GROUP BY ALL),
pairs AS (SELECT lag, neg_share, score, COALESCE(revenue, 0) AS revenue FROM mood CROSS JOIN range(15) AS l(lag)
          LEFT JOIN sales ON sales.day = mood.day + CAST(lag AS INT)
          WHERE mood.day + CAST(lag AS INT) BETWEEN (SELECT MIN(day) FROM sales) AND (SELECT MAX(day) FROM sales))
SELECT l.lag, COUNT(revenue) AS days,
       CASE WHEN MIN(neg_share) < MAX(neg_share) AND MIN(revenue) < MAX(revenue) THEN CORR(neg_share, revenue) END AS neg_share_corr,
       CASE WHEN MIN(score) < MAX(score) AND MIN(revenue) < MAX(revenue) THEN CORR(score, revenue) END AS score_corr
FROM range(15) AS l(lag) LEFT JOIN pairs ON pairs.lag = l.lag GROUP BY l.lag
"""

CHURN_PREDICTION_BACKTEST_SQL = """
WITH judged AS (
  SELECT snapshot_date, model_version, churn_probability AS p, COALESCE(is_churn_predicted, FALSE) AS flagged,
         NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.customer_id = r.customer_id
                     AND CAST(t.transaction_date AS DATE) BETWEEN r.snapshot_date + 1 AND r.snapshot_date + 90) AS churned
  FROM customer_rfm_daily r WHERE churn_probability IS NOT NULL
   AND snapshot_date <= (SELECT MAX(CAST(transaction_date AS DATE)) FROM shop_transactions) - 90),
ranked AS (SELECT *, RANK() OVER (PARTITION BY snapshot_date, model_version ORDER BY p)
                     + (COUNT(*) OVER (PARTITION BY snapshot_date, model_version, p) - 1) / 2 AS place FROM judged),
groups AS (SELECT snapshot_date, model_version, COUNT(*) AS customers, COUNT(*) FILTER (WHERE churned) AS churned,
                  COUNT(*) FILTER (WHERE flagged) AS flagged, COUNT(*) FILTER (WHERE churned AND flagged) AS hits,
                  SUM(place) FILTER (WHERE churned) AS places, AVG((p - churned::INT) ** 2) AS brier
           FROM ranked GROUP BY ALL)
SELECT snapshot_date, model_version, customers, churned, flagged, hits / NULLIF(flagged, 0) AS precision,
       hits / NULLIF(churned, 0) AS recall,
       (places - churned * (churned + 1) / 2) / NULLIF(churned * (customers - churned), 0) AS auc, brier
FROM groups
"""
