"""The spike log on made-up posts: every window is judged once, by what was
delivered before it closed, however the posts are cut into batches."""

import datetime as dt
import os
import tempfile

import pytest

from shoplens.sources.tables import SOCIAL_POSTS
from shoplens.streaming import alerts, sources

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 12, 20, 12, tzinfo=UTC)
H, D = dt.timedelta(hours=1), dt.timedelta(days=3)


def post(tid, created, processed, label, keywords=("a",)):
    # made-up post for the test
    return (tid, created, processed, f"text {tid}", None, "a1", "user", "name", 1, 0, list(keywords), label, -0.5, 0.9)


def deliveries():
    """A calm hour and an angry one; the keyword NULL rises like ``a``."""
    calm = [post(f"c{i}", T0, T0 + i * H / 10, "neutral", ("a", None)) for i in range(4)]
    angry = [post(f"n{i}", T0 + H, T0 + H + i * H / 10, "negative", ("a", None)) for i in range(5)]
    # a repeated delivery does not count, whatever it says
    again = [post("n0", T0 + H, T0 + 2 * H, "neutral")]
    # the second hour closes at T0 + 2 h + 3 days: one post is just in time, others are not
    edge = [post("n5", T0 + H, T0 + 2 * H + D - dt.timedelta(seconds=1), "neutral")]
    late = [post(f"l{i}", T0 + H, T0 + 2 * H + D, "neutral") for i in range(9)]
    # windows that are still open when the stream ends
    last = [post(f"x{i}", T0 + D + 3 * H, T0 + D + 3 * H, "neutral", "b") for i in range(3)]
    last += [post(f"y{i}", T0 + D + 4 * H, T0 + D + 4 * H, "negative", "b") for i in range(5)]
    return [*calm, *angry, *again, *edge, *late, *last]


@pytest.mark.parametrize("size", [100, 7, 3])
def test_each_window_is_logged_once_when_it_closes(spark, size):
    folder = tempfile.mkdtemp(prefix="shoplens-alerts-")
    arrivals, table, checkpoint = (os.path.join(folder, name) for name in ("posts", "alerts", "checkpoint"))
    rows = deliveries()
    seen = []
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], SOCIAL_POSTS).coalesce(1).write.mode("append").parquet(arrivals)
        # started anew for every batch, as after a restart
        alerts.run_spike_log(sources.posts_from_files(spark, arrivals, None), table, checkpoint).awaitTermination()
        log = {tuple(r) for r in alerts.read_spike_log(spark, table).collect()}
        assert log.issuperset(seen)
        seen = log
    alerts.end_spike_log(spark, table, checkpoint)
    alerts.end_spike_log(spark, table, checkpoint)
    found = alerts.read_spike_log(spark, table).collect()
    hours = {(r.window_start.astimezone(UTC), r.keyword): (r.neg_ratio_before, r.neg_ratio_after, r.count_after) for r in found}
    assert len(found) == len(hours)
    assert hours == {(T0 + H, "a"): (0.0, 83.3, 6), (T0 + H, None): (0.0, 100.0, 5), (T0 + D + 4 * H, "b"): (0.0, 100.0, 5)}


def test_an_empty_log_has_its_columns(spark):
    folder = tempfile.mkdtemp(prefix="shoplens-alerts-")
    alerts.end_spike_log(spark, os.path.join(folder, "alerts"), os.path.join(folder, "checkpoint"))
    log = alerts.read_spike_log(spark, os.path.join(folder, "alerts"))
    assert log.count() == 0 and log.columns[:2] == ["window_start", "keyword"]
