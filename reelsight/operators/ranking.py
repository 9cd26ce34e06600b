"""Top-k lists, dense hourly profiles, shares and engagement reports.

Ties are always broken explicitly so every ranking is reproducible whatever
the partitioning.  Per-group top-k uses ``row_number`` with a limit, which
Spark turns into a partial ``WindowGroupLimit`` before the shuffle; global
top-k uses ``orderBy().limit()`` (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.functions import dense_hourly_counts, half_up, hour_counts_array, ranked, top_rows

VIDEO_COLUMNS = ["id", "category", "tags", "duration", "view_count"]


def _require_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")


def hot_videos(videos: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` catalogue rows by view counter (null last), then id, category."""
    _require_limit(limit)
    order = [F.col("view_count").desc_nulls_last(), F.col("id").asc(),
             F.col("category").asc_nulls_first(), F.col("tags").asc_nulls_first(),
             F.col("duration").asc_nulls_first()]
    return top_rows(videos, order, limit).select("rank", *VIDEO_COLUMNS)


def hot_videos_by_views(video_dim: DataFrame, limit: int = 20) -> DataFrame:
    """Top ``limit`` rows of a counted video dimension by cleaned views."""
    _require_limit(limit)
    order = [F.col("view_count").desc(), F.col("id").asc(), F.col("category").asc_nulls_first()]
    return top_rows(video_dim, order, limit).select("rank", "id", "category", "tags", "view_count")


def category_videos(videos: DataFrame, limit: int = 20, category: str | None = None) -> DataFrame:
    """Up to ``limit`` videos per non-null category, lowest ids first."""
    _require_limit(limit)
    rows = videos.filter(F.col("category").isNotNull())
    if category is not None:
        rows = rows.filter(F.col("category") == category)
    order = [F.col("id").asc(), F.col("tags").asc_nulls_first(),
             F.col("duration").asc_nulls_first(), F.col("view_count").asc_nulls_first()]
    return ranked(rows, ["category"], order, limit).select("rank", *VIDEO_COLUMNS)


def user_history(behavior: DataFrame, n: int = 100, user_id: int | None = None) -> DataFrame:
    """Each user's ``n`` latest behaviours, newest first (null times last, then id)."""
    _require_limit(n)
    rows = behavior if user_id is None else behavior.filter(F.col("user_id") == user_id)
    out = ranked(rows, ["user_id"], [F.col("behavior_time").desc_nulls_last(), F.col("id").asc()], n)
    return out.select("user_id", "rank", "id", "video_id", "video_category", "like_type",
                      "relay_type", "viewing_time", "behavior_time", "created_at")


def hourly_dense(behavior: DataFrame) -> DataFrame:
    """Events per hour for all 24 hours; null-hour rows are left out."""
    one = behavior.agg(hour_counts_array("behavior_time").alias("_hours"))
    return one.select(F.posexplode("_hours").alias("hour", "count")).select(
        F.col("hour").cast("int"), F.col("count").cast("long"))


def user_hourly_dense(behavior: DataFrame) -> DataFrame:
    """24 rows per user in ``behavior``, gaps filled with zero."""
    return dense_hourly_counts(behavior, ["user_id"])


def densify_hours(trend: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Expand an hour-of-day trend (``hour``, ``count`` per ``keys``) to hours 0-23.

    Missing hours get 0 and the null-hour group is dropped; a key whose rows
    are all in the null hour still gets 24 zeros.  Each key's (at most 25)
    rows become one map, read at every hour of a 0-23 sequence, so no join
    against an hours table is needed.
    """
    keys = keys or []
    entries = F.filter(F.collect_list(F.struct("hour", "count")), lambda e: e["hour"].isNotNull())
    per_key = trend.groupBy(*keys).agg(F.map_from_entries(entries).alias("_hours"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(23)),
                         lambda h: F.coalesce(F.col("_hours")[h], F.lit(0)))
    return per_key.select(*keys, F.posexplode(counts).alias("hour", "count")).select(
        *keys, F.col("hour").cast("int"), F.col("count").cast("long"))


def with_share(dist: DataFrame, value: str, keys: list[str] | None = None) -> DataFrame:
    """Add ``percent = 100 * value / total`` per ``keys`` (or overall).

    ``dist`` is an already aggregated distribution (one row per category,
    level or user and category), so the total is a window over that small
    result rather than over events.
    """
    from pyspark.sql import Window
    total = F.sum(value).over(Window.partitionBy(*(keys or [])))
    return dist.withColumn("percent", 100.0 * F.col(value) / total)


def engagement_report(stats: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rank category stats by mean viewing time ascending, with rounded display units."""
    keys = keys or []
    out = ranked(stats, keys, [F.col("avg_view_time").asc_nulls_last(),
                               F.col("category").asc_nulls_last()])
    return out.select(
        *keys, "rank", "category",
        half_up(F.col("avg_view_time") / 60.0, 1).alias("avg_minutes"),
        half_up(F.col("like_rate") * 100.0, 1).alias("like_pct"),
        half_up(F.col("relay_rate") * 100.0, 1).alias("relay_pct"))


def user_interests(live_counts: DataFrame, history: DataFrame,
                   user_id: int | None = None) -> DataFrame:
    """Live category counts for users that have any, else historical counts.

    ``live_counts``: (user_id, video_category, cnt); ``history``: the
    user category distribution (user_id, name, value).  The two sources are
    never added; the choice is per user.  ``user_id`` narrows to one user.
    """
    if user_id is not None:
        live_counts = live_counts.filter(F.col("user_id") == F.lit(user_id))
        history = history.filter(F.col("user_id") == F.lit(user_id))
    live = live_counts.select("user_id", F.col("video_category").alias("name"),
                              F.col("cnt").alias("count"))
    past = (history.select("user_id", "name", F.col("value").alias("count"))
            .join(live.select("user_id").distinct(), "user_id", "left_anti"))
    both = live.unionByName(past)
    out = ranked(both, ["user_id"], [F.col("count").desc(), F.col("name").asc_nulls_last()])
    return out.select("user_id", "rank", "name", "count")


def interest_weights(interests: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` interests weighted by ``max(0.2, ln(count)/ln(top))``, or 0.5 if top is 1."""
    from pyspark.sql import Window
    top = interests.filter(F.col("rank") <= n)
    top_count = F.max(F.when(F.col("rank") == 1, F.col("count"))).over(Window.partitionBy("user_id"))
    top = top.withColumn("_top", top_count)
    weight = F.when(F.col("_top") > 1,
                    F.greatest(F.lit(0.2), F.log(F.col("count")) / F.log(F.col("_top")))
                    ).otherwise(F.lit(0.5))
    return top.select("user_id", "rank", "name", "count", weight.alias("weight"))


# Reference SQL (DuckDB, over views named like the tables).
HOT_VIDEOS_SQL = """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY view_count DESC NULLS LAST, id,
           category ASC NULLS FIRST, tags ASC NULLS FIRST, duration ASC NULLS FIRST) AS INTEGER)
           AS rank, id, category, tags, duration, view_count FROM video_catalog) WHERE rank <= 20"""

CATEGORY_VIDEOS_SQL = """SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY category ORDER BY id, tags ASC NULLS FIRST,
           duration ASC NULLS FIRST, view_count ASC NULLS FIRST) AS INTEGER) AS rank,
         id, category, tags, duration, view_count
  FROM video_catalog WHERE category IS NOT NULL) WHERE rank <= 20"""

USER_HISTORY_SQL = """SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY behavior_time DESC NULLS LAST, id) AS INTEGER) AS rank,
         id, video_id, video_category, like_type, relay_type, viewing_time, behavior_time,
         created_at FROM behavior_log) WHERE rank <= 100"""

HOURLY_DENSE_SQL = """SELECT CAST(h.hour AS INTEGER) AS hour, count(b.behavior_time) AS count
FROM range(24) h(hour) LEFT JOIN behavior_log b ON hour(b.behavior_time) = h.hour
GROUP BY h.hour"""

USER_HOURLY_DENSE_SQL = """WITH u AS (SELECT DISTINCT user_id FROM behavior_log),
c AS (SELECT user_id, hour(behavior_time) AS hour, count(*) AS n FROM behavior_log
      WHERE behavior_time IS NOT NULL GROUP BY 1, 2)
SELECT u.user_id, CAST(h.hour AS INTEGER) AS hour, coalesce(c.n, 0) AS count
FROM u CROSS JOIN range(24) h(hour) LEFT JOIN c ON c.user_id = u.user_id AND c.hour = h.hour"""


def _video_dimension_sql() -> str:
    from reelsight.operators.cleaning import VIDEO_DIMENSION_SQL
    return VIDEO_DIMENSION_SQL


HOT_VIDEOS_BY_VIEWS_SQL = f"""WITH d AS ({_video_dimension_sql()})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY view_count DESC, id,
                 category ASC NULLS FIRST) AS INTEGER) AS rank, id, category, tags, view_count
               FROM d) WHERE rank <= 20"""

DISTRIBUTION_SHARE_SQL = """SELECT category AS name, count(*) AS value,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM video_catalog GROUP BY category"""


def _profile_sql() -> str:
    from reelsight.operators.metrics import USER_PROFILE_SQL
    return USER_PROFILE_SQL


ACTIVITY_SHARE_SQL = f"""WITH p AS ({_profile_sql()})
SELECT active_level AS level, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent FROM p GROUP BY active_level"""

USER_CATEGORY_SHARE_SQL = """SELECT user_id, video_category AS name, count(*) AS value,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS percent
FROM behavior_log GROUP BY user_id, video_category"""

_REPORT_COLUMNS = """category,
       floor(avg_view_time / 60.0 * 10 + 0.5) / 10 AS avg_minutes,
       floor(like_rate * 100.0 * 10 + 0.5) / 10 AS like_pct,
       floor(relay_rate * 100.0 * 10 + 0.5) / 10 AS relay_pct"""

ENGAGEMENT_REPORT_SQL = f"""WITH s AS (SELECT video_category AS category,
    avg(viewing_time) AS avg_view_time, avg(like_type) AS like_rate, avg(relay_type) AS relay_rate
  FROM behavior_log GROUP BY video_category)
SELECT CAST(row_number() OVER (ORDER BY avg_view_time ASC NULLS LAST, category ASC NULLS LAST)
         AS INTEGER) AS rank, {_REPORT_COLUMNS} FROM s"""

USER_ENGAGEMENT_REPORT_SQL = f"""WITH s AS (SELECT user_id, video_category AS category,
    avg(viewing_time) AS avg_view_time, avg(like_type) AS like_rate, avg(relay_type) AS relay_rate
  FROM behavior_log GROUP BY user_id, video_category)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
         ORDER BY avg_view_time ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       {_REPORT_COLUMNS} FROM s"""
