"""The serving snapshot: per-user lists, profile stats and category counts.

Instead of pushing keys one by one from the driver into a cache, the whole
snapshot is one table written by the executors, with an ``expires_at``
column; readers ignore rows that expired by their clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.functions import ntz_literal

SNAPSHOT_TTL_SECONDS = 86_400


def build_snapshot(lists: DataFrame, profiles: DataFrame, counts: DataFrame,
                   now: dt.datetime, ttl_seconds: int = SNAPSHOT_TTL_SECONDS) -> DataFrame:
    """One row per user with a list, a profile or category counts.

    ``lists``: (user_id, video_ids); ``profiles``: user_profile rows;
    ``counts``: (user_id, video_category, cnt).  A null category is folded
    into 'unknown' (counts added), since map keys cannot be null.  All three
    inputs are keyed by user, so the outer joins share one partitioning.
    """
    cats = (counts.groupBy("user_id", F.coalesce("video_category", F.lit("unknown")).alias("_c"))
            .agg(F.sum("cnt").alias("_n"))
            .groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("_c", "_n"))).alias("categories")))
    prof = profiles.select("user_id", "avg_viewing_time", "total_watch_count", "like_rate",
                           "active_level")
    joined = (lists.select("user_id", "video_ids")
              .join(prof, "user_id", "full_outer")
              .join(cats, "user_id", "full_outer"))
    expires = ntz_literal(now) + F.make_dt_interval(secs=F.lit(ttl_seconds))
    return joined.select("user_id", "video_ids", "avg_viewing_time", "total_watch_count",
                         "like_rate", "active_level", "categories",
                         expires.alias("expires_at"))


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    snapshot.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, clock: dt.datetime | None = None) -> DataFrame:
    """Snapshot rows still valid at ``clock`` (all rows when no clock is given)."""
    df = spark.read.parquet(path)
    if clock is None:
        return df
    return df.filter(F.col("expires_at") > ntz_literal(clock))
