"""Viewing in time: the sittings of each viewer, and the peak of viewers watching at once.

Both read the uncleaned fact table and leave out rows without a time.  Both unite spans of
time that overlap or touch: first within each viewer's day, then over the few spans left
of every day, so a busy viewer's history is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
# About 300 years: longer views are cut to it, as times must stay within their type.
LONGEST_SECONDS = 10_000_000_000
# Behaviours that one task puts in order: what it holds in memory stays the same for any table.
ROWS_A_TASK = 250_000


def _tasks(behavior: DataFrame) -> int:
    """How many tasks the behaviours are dealt to: more for larger tables, at least one a core."""
    return max(behavior.sparkSession.sparkContext.defaultParallelism, 1 + behavior.count() // ROWS_A_TASK)


def _with_union(rows: DataFrame, keys: list[str], begins: str, name: str, tasks: int) -> DataFrame:
    """Rows with ``name``: where the united span begins to which ``begins`` up to ``ends`` belongs."""
    history = Window.partitionBy(*keys).orderBy(begins)
    reached = F.max("ends").over(history.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col(begins) > reached, F.lit(True)), F.col(begins))
    return rows.repartition(tasks, *keys).withColumn("opens", opens).withColumn(name, F.max("opens").over(history)).drop("opens")


def _day_parts(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows (``user_id, begins, ends``) with their ``day`` and ``part``, the united span within it."""
    return _with_union(rows.withColumn("day", F.col("begins").cast("date")), ["user_id", "day"], "begins", "part", tasks)


def _spans(parts: DataFrame, tasks: int) -> DataFrame:
    """``user_id, day, part, ends, span``: the parts of all days united to whole spans."""
    return _with_union(parts.groupBy("user_id", "day", "part").agg(F.max("ends").alias("ends")), ["user_id"], "part", "span", tasks)


def viewing_sessions(behavior: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row for each viewer and sitting: its first and last moment, behaviours, videos and seconds watched.

    A behaviour more than ``gap_minutes`` after the viewer's previous one starts a new
    sitting; midnight does not.  Rows that share viewer, video and time are one behaviour
    with the longest viewing time among them; missing or negative ones add nothing.
    """
    once = behavior.where("behavior_time is not null").groupBy("user_id", "video_id", F.col("behavior_time").alias("begins")) \
        .agg(F.greatest(F.max("viewing_time"), F.lit(0.0)).alias("seconds"))
    tasks = _tasks(behavior)
    parts = _day_parts(once.withColumn("ends", F.col("begins") + F.make_dt_interval(mins=F.lit(gap_minutes))), tasks)
    totals = [F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("seconds").alias("seconds")]
    # Videos are counted by grouping, as a sitting may hold any number of them.
    videos = parts.groupBy("user_id", "day", "part", "video_id").agg(
        F.max("begins").alias("last"), F.count("*").alias("n"), F.sum("seconds").alias("seconds")) \
        .join(_spans(parts, tasks).select("user_id", "day", "part", "span"), ["user_id", "day", "part"]) \
        .groupBy("user_id", "span", "video_id").agg(*totals)
    return videos.groupBy("user_id", "span").agg(*totals, F.count("video_id").alias("videos")).select(
        "user_id", F.col("span").alias("session_start"), F.col("last").alias("session_end"), F.col("n").alias("behaviors"),
        "videos", F.col("seconds").alias("watch_seconds"))


def peak_viewers(behavior: DataFrame) -> DataFrame:
    """Per day on which views start: the most viewers watching at one moment, and the first such moment.

    A view runs for its whole seconds from its time on, its end not included, and for as
    many days as it says; a viewer with several views at once counts once.
    """
    seconds = F.least(F.floor("viewing_time"), F.lit(LONGEST_SECONDS))
    views = behavior.where("behavior_time is not null and viewing_time >= 1 and viewing_time < double('infinity')") \
        .select("user_id", F.col("behavior_time").alias("begins"), (F.col("behavior_time") + F.make_dt_interval(secs=seconds)).alias("ends"))
    tasks = _tasks(behavior)
    spans = _spans(_day_parts(views, tasks), tasks).groupBy("user_id", "span").agg(F.max("ends").alias("ends"))
    steps = F.array(F.struct(F.col("span").alias("at"), F.lit(1).alias("step")), F.struct(F.col("ends").alias("at"), F.lit(-1).alias("step")))
    midnights = views.select(F.col("begins").cast("date").cast("timestamp_ntz").alias("at")).distinct()
    moments = spans.select(F.inline(steps)).withColumn("asked", F.lit(0)) \
        .unionByName(midnights.withColumns({"step": F.lit(0), "asked": F.lit(1)})) \
        .groupBy(F.col("at").cast("date").alias("day"), F.hour("at").alias("hour"), "at").agg(F.sum("step").alias("step"), F.max("asked").alias("asked"))
    # One row an hour: how many were watching when it began.
    earlier = Window.orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("day", "hour").agg(F.sum("step").alias("change")) \
        .select("day", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    watching = F.col("before") + F.sum("step").over(Window.partitionBy("day", "hour").orderBy("at"))
    return moments.join(hours, ["day", "hour"]).select("day", "at", "asked", watching.alias("n")) \
        .groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("peak"), F.max("asked").alias("asked")).where("asked = 1") \
        .select("day", (-F.col("peak.n")).alias("peak_viewers"), F.col("peak.at").alias("peak_at"))


# Reference SQL (DuckDB, over views named like the tables).
VIEWING_SESSIONS_SQL = """
WITH once AS (SELECT user_id, video_id, behavior_time, greatest(coalesce(max(viewing_time), 0), 0) AS seconds
              FROM behavior_log WHERE behavior_time IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN behavior_time - lag(behavior_time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM once WINDOW w AS (PARTITION BY user_id ORDER BY behavior_time, video_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY behavior_time, video_id ROWS UNBOUNDED PRECEDING) AS sitting FROM s)
SELECT user_id, min(behavior_time) AS session_start, max(behavior_time) AS session_end, count(*) AS behaviors,
       count(DISTINCT video_id) AS videos, sum(seconds) AS watch_seconds
FROM n GROUP BY user_id, sitting"""

PEAK_VIEWERS_SQL = """
WITH v AS (SELECT DISTINCT user_id, behavior_time AS b, behavior_time + to_seconds(CAST(floor(viewing_time) AS BIGINT)) AS e
           FROM behavior_log WHERE behavior_time IS NOT NULL AND viewing_time >= 1 AND isfinite(viewing_time)),
m AS (SELECT b AS moment FROM v UNION SELECT CAST(CAST(b AS DATE) AS TIMESTAMP) FROM v),
n AS (SELECT moment, count(DISTINCT user_id) AS n FROM m JOIN v ON b <= moment AND moment < e GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, n AS peak_viewers, moment AS peak_at
FROM n QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""
