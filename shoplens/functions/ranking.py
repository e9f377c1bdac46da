"""Top-k helpers.

``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: every partition
keeps only its own best ``n`` rows and a single final step merges them, so a
top-k never sorts or moves the whole input.  Positions are numbered after the
limit, over at most ``offset + n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, offset: int = 0,
          position: str = "position") -> DataFrame:
    """First ``n`` rows after ``offset`` in ``order`` with a 1-based position."""
    if n < 0 or offset < 0:
        raise ValueError("limit and offset must be non-negative")
    head = df.orderBy(*order).limit(offset + n)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    if offset:
        numbered = numbered.filter(F.col(position) > offset).withColumn(
            position, F.col(position) - offset)
    return numbered.select(position, *[c for c in df.columns])


def argmax_row(df: DataFrame, key: Column, cols: list[str]) -> DataFrame:
    """The single row with the largest ``key`` (a struct may break ties), as a
    one-row aggregate: no sort and no window."""
    picked = F.max_by(F.struct(*cols), key).alias("_row")
    return df.agg(picked).select("_row.*").dropna(how="all")
