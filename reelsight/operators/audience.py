"""Audience over time: active viewers, newcomers and retention.

All results read the uncleaned fact table and leave out rows without a time.  Days and
weeks are wall-clock dates.  Events are first reduced to one row for each viewer and day
or week, with partial aggregation, so neither a busy viewer nor a repeated row weighs
more than one active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOWS = {"active_7d": 7, "active_30d": 30}


def _dated(behavior: DataFrame) -> DataFrame:
    return behavior.where("behavior_time is not null").select("user_id", F.col("behavior_time").cast("date").alias("day"))


def audience_report(behavior: DataFrame) -> DataFrame:
    """Per day with behaviours: viewers of the day and of the last 7 and 30 days, newcomers, behaviours.

    A viewer counts in a sliding window from an active day until the window has left that
    day or the next active day takes over.  So each active day adds one on its own date and
    takes it back on a later one, and a running sum over dates gives distinct viewers,
    however long the window is.
    """
    active = _dated(behavior).groupBy("user_id", "day").agg(F.count("*").alias("behaviors"))
    history = Window.partitionBy("user_id").orderBy("day")
    next_day = F.lead("day").over(history)
    zero = F.lit(0)
    active = active.withColumn("next", next_day).withColumn("new", F.lag("day").over(history).isNull().cast("int"))

    def change(day, behaviors=zero, viewers=zero, new=zero, **steps):
        return F.struct(day.alias("day"), behaviors.cast("bigint").alias("behaviors"), viewers.alias("active_viewers"),
                        new.alias("new_viewers"), *[F.lit(steps.get(name, 0)).alias(name) for name in WINDOWS])

    changes = [change(F.col("day"), F.col("behaviors"), F.lit(1), F.col("new"), **dict.fromkeys(WINDOWS, 1))]
    changes += [change(F.least(F.date_add("day", days), "next"), **{name: -1}) for name, days in WINDOWS.items()]
    # One row a calendar day from here on.
    daily = active.select(F.inline(F.array(*changes))).groupBy("day").agg(
        *[F.sum(name).alias(name) for name in ("behaviors", "active_viewers", "new_viewers", *WINDOWS)])
    so_far = Window.orderBy("day")
    totals = daily.select("day", "active_viewers", *[F.sum(name).over(so_far).alias(name) for name in WINDOWS],
                          "new_viewers", "behaviors")
    return totals.where("behaviors > 0")


def viewer_retention(behavior: DataFrame) -> DataFrame:
    """Per week of first appearance and week since: how many of its viewers are active again."""
    weeks = _dated(behavior).select("user_id", F.trunc("day", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counted = weeks.withColumn("cohort_week", first) \
        .withColumn("weeks_later", (F.datediff("week", "cohort_week") / 7).cast("int")) \
        .groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("active_viewers"))
    # Everybody is active in the first week, so its count is the cohort's size.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_viewers"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_later", "cohort_size", "active_viewers",
        (F.col("active_viewers") / F.col("cohort_size")).alias("retention"))


# Reference SQL (DuckDB, over views named like the tables).
AUDIENCE_REPORT_SQL = """
WITH b AS (SELECT user_id, CAST(behavior_time AS DATE) AS day FROM behavior_log WHERE behavior_time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS day FROM b GROUP BY user_id),
days AS (SELECT day, count(DISTINCT user_id) AS active_viewers, count(*) AS behaviors FROM b GROUP BY day),
pairs AS (SELECT DISTINCT user_id, day FROM b)
SELECT d.day, active_viewers,
       (SELECT count(DISTINCT user_id) FROM pairs p WHERE p.day > d.day - 7 AND p.day <= d.day) AS active_7d,
       (SELECT count(DISTINCT user_id) FROM pairs p WHERE p.day > d.day - 30 AND p.day <= d.day) AS active_30d,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_viewers, behaviors
FROM days d"""

VIEWER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', behavior_time) AS DATE) AS week
           FROM behavior_log WHERE behavior_time IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, any_value(cohort_size) AS cohort_size,
       count(*) AS active_viewers, count(*) / any_value(cohort_size) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2"""
