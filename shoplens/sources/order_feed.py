"""The raw order export: read with a fixed schema, parse, validate.

The export arrives as CSV (header row, mixed-case names) or as Parquet with
the same columns.  Parsing keeps every value as given (no trimming or case
change), lower-cases the column names and reads the ``Date`` text as a
day-first calendar date.  Lines without a customer or with a date that does
not parse go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import ORDER_FEED

DAY_FIRST = "dd/MM/yyyy"


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with its fixed schema (no inference)."""
    return spark.read.schema(ORDER_FEED).option("header", True).option("mode", "PERMISSIVE").csv(path)


def parse_date(text: str | F.Column, fmt: str = DAY_FIRST) -> F.Column:
    """A real calendar date from text in ``fmt``; NULL when it does not parse
    (impossible dates such as 31/02, other layouts, empty text)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))


def parse_feed(raw: DataFrame, date_format: str = DAY_FIRST) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with a ``reason``).

    Valid lines have lower-cased column names and a parsed ``date`` in place
    of the ``Date`` text; repeated lines stay repeated.
    """
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    parsed = lowered.withColumn("_date", parse_date("date", date_format))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
              .when(F.col("_date").isNull(), F.lit("unparseable date")))
    tagged = parsed.withColumn("_reason", reason)
    cols = [c for c in lowered.columns]
    valid = tagged.filter(F.col("_reason").isNull()).select(
        *[F.col("_date").alias("date") if c == "date" else F.col(c) for c in cols])
    quarantine = tagged.filter(F.col("_reason").isNotNull()).select(
        *[F.col(c) for c in cols], F.col("_reason").alias("reason"))
    return valid, quarantine
