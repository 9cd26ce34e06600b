"""Sittings, peaks and landing audits on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from reelsight.operators import sessions
from rows import fact, watch_log

MIDNIGHT = dt.datetime(2024, 4, 15)


def views(spark, rows):
    """rows: viewer, video, minutes from midnight, seconds watched."""
    return fact(spark, [(i, user, video, "a", 0, 0, seconds, None if at is None else MIDNIGHT + dt.timedelta(minutes=at), MIDNIGHT)
                        for i, (user, video, at, seconds) in enumerate(rows)])


def test_sittings_cross_midnight_and_end_after_the_gap(spark):
    frame = views(spark, [(1, 5, -20, 10.0), (1, 5, 10, None), (1, 6, 10, -1.0), (1, 6, 40, 7.0), (1, 6, 40, 9.0), (1, 5, 70.5, 1.0),
                          (2, 5, 0, 0.0), (2, 5, None, 3.0)])
    minute = lambda n: MIDNIGHT + dt.timedelta(minutes=n)
    assert sorted(map(tuple, sessions.viewing_sessions(frame).collect())) == [
        (1, minute(-20), minute(40), 4, 2, 19.0), (1, minute(70.5), minute(70.5), 1, 1, 1.0), (2, minute(0), minute(0), 1, 1, 0.0)]
    assert sessions.viewing_sessions(frame.limit(0)).count() == 0


def test_peak_counts_long_views_once_and_ends_exclusively(spark):
    day = dt.timedelta(days=1)
    frame = views(spark, [(1, 5, -60, 3 * 86400.0), (1, 6, 30, 60.0), (2, 5, -1, 60.9), (3, 5, 60, 60.0), (4, 5, 61, 60.0),
                          (5, 5, 2880, 1e300), (6, 5, 0, float("inf")), (6, 5, 0, float("nan")), (6, 5, 0, 0.5)])
    assert sorted(map(tuple, sessions.peak_viewers(frame).collect())) == [
        ((MIDNIGHT - day).date(), 2, MIDNIGHT - dt.timedelta(minutes=1)), (MIDNIGHT.date(), 2, MIDNIGHT + dt.timedelta(hours=1)),
        ((MIDNIGHT + 2 * day).date(), 2, MIDNIGHT + 2 * day)]
    assert sessions.peak_viewers(frame.limit(0)).count() == 0


def test_no_task_puts_much_more_than_its_share_in_order(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_A_TASK", 50)
    frame = views(spark, [(user, 5, user * 7 + i, 60.0) for user in range(300) for i in range(0, 100, 10)])
    rows = frame.selectExpr("user_id", "behavior_time as begins", "behavior_time as ends")
    for found in (sessions._day_parts(rows, sessions._tasks(frame)), sessions._spans(sessions._day_parts(rows, sessions._tasks(frame)), sessions._tasks(frame))):
        assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 200
