"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised gender labels: lower-cased (not trimmed) raw values in each list.
MALE_VALUES = ["male", "m", "laki-laki"]
FEMALE_VALUES = ["female", "f", "perempuan"]

# Customer age bands, in presentation order; any other age is "56+".
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-55", 46, 55)]
AGE_BAND_ORDER = ["18-25", "26-35", "36-45", "46-55", "56+"]

# Sentiment labels and the score thresholds that separate them.
LABELS = ["positive", "neutral", "negative"]
POSITIVE_ABOVE = 0.2
NEGATIVE_BELOW = -0.2

# Churn-risk segments of the snapshot table.
RISK_SEGMENTS = ["high", "medium", "low"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(col(ts))


def monday_of(d: str | Column) -> Column:
    """The Monday on or before a date or timestamp, as a date."""
    return F.to_date(F.date_trunc("week", col(d)))


def date_text(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def midnight(d: dt.date) -> Column:
    """00:00 UTC of a calendar date as a timestamp literal."""
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))


def ts_lit(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def in_days(ts: str | Column, start: dt.date, end: dt.date) -> Column:
    """Half-open day range: start 00:00 <= ts < (end + 1 day) 00:00."""
    return (col(ts) >= midnight(start)) & (col(ts) < midnight(end + dt.timedelta(days=1)))


def age_band(age: str | Column) -> Column:
    """Dashboard age band; every age outside 18..55 (under-18 included) is 56+."""
    a = col(age)
    expr = None
    for name, lo, hi in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("56+")))


def age_band_rank(band: str | Column) -> Column:
    b = col(band)
    expr = None
    for i, name in enumerate(AGE_BAND_ORDER):
        expr = F.when(b == name, F.lit(i)) if expr is None else expr.when(b == name, F.lit(i))
    return expr


def gender_norm(gender: str | Column) -> Column:
    """male / female / other from free-text gender; case-insensitive, blanks
    are significant, NULL is other."""
    g = F.lower(col(gender))
    return (F.when(g.isin(MALE_VALUES), F.lit("male"))
            .when(g.isin(FEMALE_VALUES), F.lit("female"))
            .otherwise(F.lit("other")))


def score_label(score: str | Column) -> Column:
    """positive above 0.2, negative below -0.2 (strict), else neutral.
    Pass an exact (decimal) mean so that a mean of exactly 0.2 is neutral."""
    s = col(score)
    above = F.lit(POSITIVE_ABOVE).cast("decimal(4,2)")
    below = F.lit(NEGATIVE_BELOW).cast("decimal(4,2)")
    return (F.when(s > above, F.lit("positive"))
            .when(s < below, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def exact_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 of two whole numbers (decimals without a fraction,
    ``whole`` not 0), rounded half-up to 2 decimals from the exact value."""
    twice = F.abs(whole).cast("decimal(36,0)") * F.lit(2)
    raised = F.abs(part).cast("decimal(32,0)") * F.lit(20000) + F.abs(whole)
    hundredths = ((raised - raised % twice) / twice).cast("decimal(20,0)")
    value = hundredths.cast("double") / F.lit(100.0)
    return F.when((part < 0) != (whole < 0), -value).otherwise(value) + F.lit(0.0)


def pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100, rounded half-up to 2 decimals, as double;
    0.0 when prev is 0 or NULL.  Operands should be exact (decimal/integer)."""
    cents = [(x * F.lit(100)).cast("decimal(30,0)") for x in (cur, prev)]
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(exact_pct(cents[0] - cents[1], cents[1]))


def share_pct(part: Column, total: Column, digits: int = 1) -> Column:
    """part / total * 100 rounded half-even, 0 when total is 0."""
    exact = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), total.cast("decimal(20,0)"))
    return F.when(total > 0, F.bround(exact, digits).cast("double")).otherwise(F.lit(0.0))
