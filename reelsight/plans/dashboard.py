"""Materialized dashboard tables with a freshness window.

Each dashboard result is written as a table with the time it was written.
A refresh keeps any table younger than the time-to-live and recomputes the
rest from one shared, persisted read of the fact table: the event-level
dashboards are roll-ups of one pre-aggregate per (user, category, hour),
and profiles come from the cleaned rows.  A small log of
(name, rows, refreshed_at) records every write; the newest entry per name
describes the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.functions import ntz_literal
from reelsight.operators import cleaning, metrics
from reelsight.schemas import BEHAVIOR_FIELDS

TTL_SECONDS = 300
PARALLEL_WRITES = 4
TABLES = ["global_summary", "category_distribution", "activity_distribution", "behavior_stats",
          "hourly_trend", "recommend_coverage", "user_summary", "user_category_distribution",
          "user_behavior_stats", "user_hourly_trend"]


def dashboard_builders(behavior: DataFrame, videos: DataFrame, users: DataFrame,
                       lists: DataFrame, base: DataFrame | None = None
                       ) -> dict[str, Callable[[], DataFrame]]:
    """The ten dashboard results over the given inputs, computed lazily.

    With ``base`` (``metrics.engagement_base`` of ``behavior``) the
    event-level dashboards are roll-ups of it instead of passes over the
    events; profiles always come from the cleaned events.
    """
    if base is None:
        base = metrics.engagement_base(behavior)
    return {
        "global_summary": lambda: metrics.global_summary_from_base(videos, users, base),
        "category_distribution": lambda: metrics.category_distribution(videos),
        "activity_distribution": lambda: metrics.activity_distribution(
            metrics.user_profile(cleaning.clean_pairs(behavior))),
        "behavior_stats": lambda: metrics.behavior_stats_from_base(base),
        "hourly_trend": lambda: metrics.hourly_trend_from_base(base),
        "recommend_coverage": lambda: metrics.recommend_coverage(users, lists),
        "user_summary": lambda: metrics.user_summary_from_base(base, users),
        "user_category_distribution": lambda: metrics.user_category_distribution_from_base(base),
        "user_behavior_stats": lambda: metrics.user_behavior_stats_from_base(base),
        "user_hourly_trend": lambda: metrics.user_hourly_trend_from_base(base),
    }


def _log_path(target: str) -> str:
    return f"{target}/_refresh_log"


def refresh_log(spark: SparkSession, target: str) -> DataFrame:
    """Newest (name, rows, refreshed_at) per written table."""
    try:
        log = spark.read.parquet(_log_path(target))
    except AnalysisException:
        return spark.createDataFrame([], "name string, rows bigint, refreshed_at timestamp_ntz")
    return (log.groupBy("name").agg(F.max_by(F.struct("rows", "refreshed_at"), "refreshed_at").alias("v"))
            .select("name", "v.rows", "v.refreshed_at"))


def dashboard_refresh(behavior: DataFrame, videos: DataFrame, users: DataFrame,
                      lists: DataFrame | Callable[[DataFrame], DataFrame], target: str,
                      now: dt.datetime, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Rewrite the dashboard tables that are missing or older than ``ttl_seconds``.

    ``lists`` holds the recommendation lists, or makes them from the behaviours,
    which are then read only once.  Returns one row per table: name, row count,
    and when it was last written.
    """
    spark = behavior.sparkSession
    current = {r["name"]: r["refreshed_at"] for r in refresh_log(spark, target).collect()}
    stale = [name for name in TABLES
             if name not in current or (now - current[name]).total_seconds() >= ttl_seconds]
    if stale:
        # The one shared read: the seven behaviour fields (ids and audit times
        # are not read), cached for the cleaning pass and the pre-aggregation.
        shared = behavior.select(*BEHAVIOR_FIELDS).persist(StorageLevel.MEMORY_AND_DISK)
        base = metrics.engagement_base(shared).persist(StorageLevel.MEMORY_AND_DISK)
        builders = dashboard_builders(shared, videos, users,
                                      lists(shared) if callable(lists) else lists, base)

        def write(name: str) -> tuple[str, int]:
            path = f"{target}/{name}"
            builders[name]().write.mode("overwrite").parquet(path)
            return name, spark.read.parquet(path).count()

        # The tables are independent jobs over one cached input; submitting
        # them together lets the scheduler keep every executor busy.
        try:
            with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(stale))) as pool:
                written = list(pool.map(write, stale))
        finally:
            base.unpersist()
            shared.unpersist()
        entries = spark.createDataFrame(written, "name string, rows bigint").withColumn(
            "refreshed_at", ntz_literal(now))
        entries.write.mode("append").parquet(_log_path(target))
    return refresh_log(spark, target).orderBy("name")


def read_dashboard(spark: SparkSession, target: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{target}/{name}")
