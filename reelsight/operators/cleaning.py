"""Cleaning rules and the dimensions derived from cleaned events.

Three cleaning rules exist on purpose and must not be merged:

- ``clean_events``: first model run over the raw file; one row per
  (user, video, time), so repeat views at different times survive.
- ``clean_pairs``: later model runs over the fact table; one row per
  (user, video), so repeat views collapse.  A null video is kept.
- ``normalize_ods``: raw warehouse layer to clean layer; fills defaults
  first and only then drops whole-row duplicates within a partition.

Where several rows share a key, the kept row is the greatest by
(behavior_time, viewing_time, like_type, relay_type, video_category), nulls
lowest, so results never depend on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.functions import keep_greatest, parse_clock_text
from reelsight.schemas import BEHAVIOR_FIELDS

# Tie-break order for duplicate keys, most significant first.
PREFERENCE = ["behavior_time", "viewing_time", "like_type", "relay_type", "video_category"]


def parse_raw_events(raw: DataFrame, time_col: str = "behavior_time") -> DataFrame:
    """Raw rows with the time text parsed permissively into ``time``.

    One output row per input row, header lines included; only the time
    changes type.
    """
    return raw.select(
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("video_id").try_cast("bigint").alias("video_id"),
        F.col("video_category").cast("string").alias("video_category"),
        F.col("like_type").try_cast("int").alias("like_type"),
        F.col("relay_type").try_cast("int").alias("relay_type"),
        parse_clock_text(F.col(time_col).cast("string")).alias("time"),
        F.col("viewing_time").try_cast("double").alias("viewing_time"))


def clean_events(raw_events: DataFrame) -> DataFrame:
    """First-run cleaning of parsed raw events (columns as ``parse_raw_events``).

    Drops rows missing user, video or viewing time, keeps positive viewing
    time, and keeps one row per (user, video, time); a null time is one key.
    """
    valid = (raw_events.withColumnRenamed("time", "behavior_time")
             .filter(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()
                     & (F.col("viewing_time") > 0)))
    best = keep_greatest(valid, ["user_id", "video_id", "behavior_time"], PREFERENCE)
    return best.select(*BEHAVIOR_FIELDS)


def clean_pairs(behavior: DataFrame) -> DataFrame:
    """Refresh cleaning: one row per (user, video); null video is one key."""
    valid = behavior.filter(F.col("user_id").isNotNull() & (F.col("viewing_time") > 0))
    best = keep_greatest(valid, ["user_id", "video_id"], PREFERENCE)
    return best.select(*BEHAVIOR_FIELDS)


def normalize_rows(rows: DataFrame, parse_time: bool = True) -> DataFrame:
    """Per-row defaults of the clean layer (no dedup).

    Keeps ``viewing_time > 0``; null category becomes 'unknown'; null flags
    become 0; time text is parsed when ``parse_time`` is set.
    """
    ts = parse_clock_text("behavior_time") if parse_time else F.col("behavior_time")
    extra = [F.col("dt")] if "dt" in rows.columns else []
    return rows.filter(F.col("viewing_time") > 0).select(
        F.col("user_id"), F.col("video_id"),
        F.coalesce(F.col("video_category"), F.lit("unknown")).alias("video_category"),
        F.coalesce(F.col("like_type"), F.lit(0)).alias("like_type"),
        F.coalesce(F.col("relay_type"), F.lit(0)).alias("relay_type"),
        F.col("viewing_time"), ts.alias("behavior_time"), *extra)


def normalize_ods(ods: DataFrame, parse_time: bool = True) -> DataFrame:
    """Raw layer rows (with ``dt``) to clean-layer rows.

    Defaults are filled before whole-row duplicates are dropped within each
    ``dt``, so rows differing only by a null versus 'unknown' category merge.
    The same row in two partitions stays in both.
    """
    return normalize_rows(ods, parse_time).distinct()


def user_dimension(cleaned: DataFrame) -> DataFrame:
    """Distinct users of the cleaned events, named ``user_<id>``."""
    users = cleaned.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return users.select("id", F.concat(F.lit("user_"), F.col("id").cast("string")).alias("username"))


def video_dimension(cleaned: DataFrame, count_views: bool = False) -> DataFrame:
    """One row per (video, category) seen; ``tags`` repeats the category.

    With ``count_views`` the view counter is the number of cleaned rows of
    the pair, otherwise 0 as in a freshly created catalogue.
    """
    grouped = cleaned.groupBy(F.col("video_id").alias("id"), F.col("video_category").alias("category"))
    if count_views:
        out = grouped.agg(F.count(F.lit(1)).cast("int").alias("view_count"))
    else:
        out = grouped.agg(F.lit(0).alias("view_count"))
    return out.select("id", "category", F.col("category").alias("tags"), "view_count")


# Reference SQL (DuckDB, over views named like the tables) for the results above.
PARSED_TIME_SQL = """CASE WHEN regexp_full_match(behavior_time,
    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
    THEN try_strptime(substr(behavior_time, 1, 19), '%Y-%m-%d %H:%M:%S') END"""

RAW_EVENTS_SQL = f"""SELECT user_id, video_id, video_category, like_type, relay_type,
       {PARSED_TIME_SQL} AS time, viewing_time FROM watch_log"""

CLEAN_EVENTS_SQL = f"""
WITH raw AS (SELECT user_id, video_id, video_category, like_type, relay_type,
                    {PARSED_TIME_SQL} AS behavior_time, viewing_time FROM watch_log),
v AS (SELECT * FROM raw WHERE user_id IS NOT NULL AND video_id IS NOT NULL AND viewing_time > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, video_id, behavior_time
        ORDER BY behavior_time DESC NULLS LAST, viewing_time DESC NULLS LAST,
                 like_type DESC NULLS LAST, relay_type DESC NULLS LAST,
                 video_category DESC NULLS LAST) AS rn FROM v)
SELECT user_id, video_id, video_category, like_type, relay_type, viewing_time, behavior_time
FROM r WHERE rn = 1
"""

CLEAN_PAIRS_SQL = """
WITH v AS (SELECT * FROM behavior_log WHERE user_id IS NOT NULL AND viewing_time > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, video_id
        ORDER BY behavior_time DESC NULLS LAST, viewing_time DESC NULLS LAST,
                 like_type DESC NULLS LAST, relay_type DESC NULLS LAST,
                 video_category DESC NULLS LAST) AS rn FROM v)
SELECT user_id, video_id, video_category, like_type, relay_type, viewing_time, behavior_time
FROM r WHERE rn = 1
"""

NORMALIZE_ODS_SQL = f"""
SELECT DISTINCT user_id, video_id, coalesce(video_category, 'unknown') AS video_category,
       coalesce(like_type, 0) AS like_type, coalesce(relay_type, 0) AS relay_type,
       viewing_time, {PARSED_TIME_SQL} AS behavior_time, dt
FROM watch_log WHERE viewing_time > 0
"""

USER_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT DISTINCT user_id AS id, 'user_' || CAST(user_id AS VARCHAR) AS username FROM c
"""

VIDEO_DIMENSION_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT video_id AS id, video_category AS category, video_category AS tags,
       CAST(count(*) AS INTEGER) AS view_count
FROM c GROUP BY video_id, video_category
"""
