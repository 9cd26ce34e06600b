"""Profiles and dashboard aggregates.

Dashboards read the uncleaned fact table on purpose: like-only taps (viewing
time 0) count there, while profiles and model inputs use cleaned rows.  Two
like rates coexist: the profile divides by all rows, a dashboard mean skips
null flags.

Every per-user result is computed for all users at once; callers narrow to
one user with a filter that Catalyst pushes into the scan.  All aggregates
are built-ins with map-side partial aggregation, so a viewer owning a large
share of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.functions import ranked

ACTIVITY_LEVELS = [(100, 5), (50, 4), (20, 3), (5, 2)]  # minimum events -> level; else 1


def activity_level(count_col) -> F.Column:
    level = F.lit(1)
    for threshold, value in reversed(ACTIVITY_LEVELS):
        level = F.when(count_col >= threshold, F.lit(value)).otherwise(level)
    return level.cast("int")


def user_profile(cleaned: DataFrame) -> DataFrame:
    """Per user: mean viewing time, events, like rate over all rows, level."""
    agg = cleaned.groupBy("user_id").agg(
        F.avg("viewing_time").alias("avg_viewing_time"),
        F.count(F.lit(1)).alias("total_watch_count"),
        F.coalesce(F.sum("like_type"), F.lit(0)).alias("_likes"))
    return agg.select(
        "user_id", "avg_viewing_time", "total_watch_count",
        (F.col("_likes") / F.col("total_watch_count")).alias("like_rate"),
        activity_level(F.col("total_watch_count")).alias("active_level"))


def user_category_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned events per (user, category); null category is its own group."""
    return cleaned.groupBy("user_id", "video_category").agg(F.count(F.lit(1)).alias("cnt"))


def global_summary(videos: DataFrame, users: DataFrame, behavior: DataFrame) -> DataFrame:
    """Row counts of the three tables and distinct categories of the catalogue.

    The three scans are unioned into one narrow stream of flags and reduced
    by a single aggregate, so no join is needed and each count is 0 on an
    empty table.
    """
    zero, one = F.lit(0), F.lit(1)
    none = F.lit(None).cast("string")
    rows = (videos.select(one.alias("v"), zero.alias("u"), zero.alias("b"), F.col("category").alias("c"))
            .unionByName(users.select(zero.alias("v"), one.alias("u"), zero.alias("b"), none.alias("c")))
            .unionByName(behavior.select(zero.alias("v"), zero.alias("u"), one.alias("b"), none.alias("c"))))
    return rows.agg(
        F.coalesce(F.sum("v"), zero).cast("long").alias("total_videos"),
        F.coalesce(F.sum("u"), zero).cast("long").alias("total_users"),
        F.coalesce(F.sum("b"), zero).cast("long").alias("total_behaviors"),
        F.count_distinct("c").alias("total_categories"))


def _rank_by_count(df: DataFrame, partition, count_col: str, name_col: str) -> DataFrame:
    return ranked(df, partition, [F.col(count_col).desc(), F.col(name_col).asc_nulls_last()])


def category_distribution(videos: DataFrame) -> DataFrame:
    """Videos per category of the catalogue, largest first."""
    agg = videos.groupBy(F.col("category").alias("name")).agg(F.count(F.lit(1)).alias("value"))
    # One row per category: the global rank runs over the small aggregate.
    return _rank_by_count(agg, [], "value", "name").select("rank", "name", "value")


def activity_distribution(profiles: DataFrame) -> DataFrame:
    """Users per activity level, highest level first; empty levels absent."""
    return (profiles.groupBy(F.col("active_level").alias("level"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("level").desc()))


def _stats(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.avg("viewing_time").alias("avg_view_time"),
        F.avg("like_type").alias("like_rate"),
        F.avg("relay_type").alias("relay_rate"),
        F.count(F.lit(1)).alias("behavior_count"))


def behavior_stats(behavior: DataFrame) -> DataFrame:
    """Per category: means of viewing time and flags, and events; busiest first."""
    agg = _stats(behavior.withColumnRenamed("video_category", "category"), ["category"])
    out = _rank_by_count(agg, [], "behavior_count", "category")
    return out.select("rank", "category", "avg_view_time", "like_rate", "relay_rate",
                      "behavior_count")


def hourly_trend(behavior: DataFrame) -> DataFrame:
    """Events per hour of day; null times form one null-hour group."""
    return (behavior.groupBy(F.hour("behavior_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("hour").asc_nulls_last()))


def recommend_coverage(users: DataFrame, lists: DataFrame) -> DataFrame:
    """Stored lists per user account; 0 without users, not clamped.

    Accounts and list owners are unioned and reduced by one aggregate.
    """
    rows = (users.select(F.lit(1).alias("account"), F.lit(None).cast("bigint").alias("owner"))
            .unionByName(lists.select(F.lit(0).alias("account"), F.col("user_id").alias("owner"))))
    both = rows.agg(F.coalesce(F.sum("account"), F.lit(0)).cast("long").alias("total_users"),
                    F.count_distinct("owner").alias("total_recommends"))
    return both.select(
        "total_users", "total_recommends",
        F.coalesce(F.try_divide(F.col("total_recommends").cast("double"), F.col("total_users")),
                   F.lit(0.0)).alias("coverage"),
        F.greatest(F.lit(0), F.col("total_users") - F.col("total_recommends"))
        .cast("long").alias("uncovered"))


def for_user(behavior: DataFrame, user_id: int | None) -> DataFrame:
    """Narrow to one user; the equality filter reaches the Parquet scan."""
    return behavior if user_id is None else behavior.filter(F.col("user_id") == F.lit(user_id))


def _user_totals(behavior: DataFrame) -> DataFrame:
    return behavior.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_behaviors"),
        F.count_distinct("video_category").alias("total_categories"),
        F.coalesce(F.sum("viewing_time"), F.lit(0.0)).alias("total_view_time"),
        F.count_if(F.col("like_type") == 1).alias("total_likes"))


def user_summary(behavior: DataFrame, users: DataFrame | None = None,
                 user_id: int | None = None) -> DataFrame:
    """Per user: events, distinct categories, viewing time, minutes, likes.

    Users listed in ``users`` without any behaviour get a row of zeros.
    With ``user_id`` only that user is reported, as zeros if unknown.
    """
    totals = _user_totals(for_user(behavior, user_id))
    if user_id is not None:
        users = behavior.sparkSession.range(1).select(F.lit(user_id).cast("bigint").alias("id"))
    if users is not None:
        ids = users.select(F.col("id").alias("user_id")).distinct()
        totals = ids.join(totals, "user_id", "full_outer")
    return totals.select(
        "user_id",
        F.coalesce("total_behaviors", F.lit(0)).cast("long").alias("total_behaviors"),
        F.coalesce("total_categories", F.lit(0)).cast("long").alias("total_categories"),
        F.coalesce("total_view_time", F.lit(0.0)).alias("total_view_time"),
        (F.coalesce("total_view_time", F.lit(0.0)) / 60.0).alias("total_view_minutes"),
        F.coalesce("total_likes", F.lit(0)).cast("long").alias("total_likes"))


def user_category_distribution(behavior: DataFrame, user_id: int | None = None) -> DataFrame:
    """Each user's events per category, largest first (null name last on ties)."""
    agg = (for_user(behavior, user_id).groupBy("user_id", F.col("video_category").alias("name"))
           .agg(F.count(F.lit(1)).alias("value")))
    return _rank_by_count(agg, ["user_id"], "value", "name").select("user_id", "rank", "name", "value")


def user_behavior_stats(behavior: DataFrame, user_id: int | None = None) -> DataFrame:
    """``behavior_stats`` within each user."""
    agg = _stats(for_user(behavior, user_id).withColumnRenamed("video_category", "category"), ["user_id", "category"])
    out = _rank_by_count(agg, ["user_id"], "behavior_count", "category")
    return out.select("user_id", "rank", "category", "avg_view_time", "like_rate", "relay_rate",
                      "behavior_count")


def user_hourly_trend(behavior: DataFrame, user_id: int | None = None) -> DataFrame:
    """Each user's events per hour of day; null times form a null hour."""
    return (for_user(behavior, user_id).groupBy("user_id", F.hour("behavior_time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def user_dashboard(behavior: DataFrame, user_id: int | None = None) -> DataFrame:
    """One row per user: summary numbers, ranked category counts, 24 hourly counts.

    One scan and two aggregation levels: first per (user, category), with
    the hourly counts as 24 conditional counts, then per user, which sums
    those partials and collects the (small) category list.  The second level
    shuffles one row per user and category, not per event.
    """
    hour = F.hour("behavior_time")
    per_cat = for_user(behavior, user_id).groupBy("user_id", "video_category").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("viewing_time").alias("_vt"),
        F.count_if(F.col("like_type") == 1).alias("_likes"),
        *[F.count_if(hour == h).alias(f"_h{h}") for h in range(24)])
    # Sort key for (value desc, name asc with null last).
    entry = F.struct((-F.col("_n")).alias("k"), F.col("video_category").isNull().alias("null_last"),
                     F.col("video_category").alias("name"), F.col("_n").alias("value"))
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("_n").alias("total_behaviors"),
        F.count("video_category").alias("total_categories"),
        F.coalesce(F.sum("_vt"), F.lit(0.0)).alias("total_view_time"),
        F.sum("_likes").alias("total_likes"),
        F.array_sort(F.collect_list(entry)).alias("_cats"),
        *[F.sum(f"_h{h}").alias(f"_h{h}") for h in range(24)])
    return per_user.select(
        "user_id", F.col("total_behaviors").cast("long").alias("total_behaviors"),
        F.col("total_categories").cast("long").alias("total_categories"), "total_view_time",
        F.col("total_likes").cast("long").alias("total_likes"),
        F.transform("_cats", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))
        .alias("categories"),
        F.array(*[F.col(f"_h{h}") for h in range(24)]).cast("array<bigint>").alias("hourly"))


# Shared pre-aggregation -----------------------------------------------------
#
# Refreshing many dashboards at once reads the fact table one time into
# partial sums per (user, category, hour).  Every event-level dashboard is a
# roll-up of that table, which is far smaller than the events, so the
# dashboards cost one pass over the facts instead of one pass each.


def engagement_base(behavior: DataFrame) -> DataFrame:
    """Counts, sums and non-null counts per (user_id, video_category, hour)."""
    return behavior.groupBy("user_id", "video_category",
                            F.hour("behavior_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("viewing_time").alias("vt_sum"), F.count("viewing_time").alias("vt_n"),
        F.sum("like_type").alias("like_sum"), F.count("like_type").alias("like_n"),
        F.sum("relay_type").alias("relay_sum"), F.count("relay_type").alias("relay_n"),
        F.count_if(F.col("like_type") == 1).alias("likes_1"))


def _mean(total: str, count: str) -> F.Column:
    return F.when(F.sum(count) > 0, F.sum(total).cast("double") / F.sum(count))


def _stats_from_base(base: DataFrame, keys) -> DataFrame:
    return base.groupBy(*keys).agg(
        _mean("vt_sum", "vt_n").alias("avg_view_time"),
        _mean("like_sum", "like_n").alias("like_rate"),
        _mean("relay_sum", "relay_n").alias("relay_rate"),
        F.sum("n").alias("behavior_count"))


def behavior_stats_from_base(base: DataFrame) -> DataFrame:
    """``behavior_stats`` rolled up from ``engagement_base``."""
    agg = _stats_from_base(base.withColumnRenamed("video_category", "category"), ["category"])
    out = _rank_by_count(agg, [], "behavior_count", "category")
    return out.select("rank", "category", "avg_view_time", "like_rate", "relay_rate",
                      "behavior_count")


def user_behavior_stats_from_base(base: DataFrame) -> DataFrame:
    """``user_behavior_stats`` rolled up from ``engagement_base``."""
    agg = _stats_from_base(base.withColumnRenamed("video_category", "category"), ["user_id", "category"])
    out = _rank_by_count(agg, ["user_id"], "behavior_count", "category")
    return out.select("user_id", "rank", "category", "avg_view_time", "like_rate", "relay_rate",
                      "behavior_count")


def hourly_trend_from_base(base: DataFrame) -> DataFrame:
    """``hourly_trend`` rolled up from ``engagement_base``."""
    return base.groupBy("hour").agg(F.sum("n").alias("count")).orderBy(F.col("hour").asc_nulls_last())


def user_hourly_trend_from_base(base: DataFrame) -> DataFrame:
    """``user_hourly_trend`` rolled up from ``engagement_base``."""
    return base.groupBy("user_id", "hour").agg(F.sum("n").alias("count"))


def user_category_distribution_from_base(base: DataFrame) -> DataFrame:
    """``user_category_distribution`` rolled up from ``engagement_base``."""
    agg = (base.groupBy("user_id", F.col("video_category").alias("name"))
           .agg(F.sum("n").alias("value")))
    return _rank_by_count(agg, ["user_id"], "value", "name").select("user_id", "rank", "name", "value")


def user_summary_from_base(base: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``user_summary`` rolled up from ``engagement_base``."""
    totals = base.groupBy("user_id").agg(
        F.sum("n").alias("total_behaviors"),
        F.count_distinct("video_category").alias("total_categories"),
        F.coalesce(F.sum("vt_sum"), F.lit(0.0)).alias("total_view_time"),
        F.sum("likes_1").alias("total_likes"))
    if users is not None:
        ids = users.select(F.col("id").alias("user_id")).distinct()
        totals = ids.join(totals, "user_id", "full_outer")
    return totals.select(
        "user_id",
        F.coalesce("total_behaviors", F.lit(0)).cast("long").alias("total_behaviors"),
        F.coalesce("total_categories", F.lit(0)).cast("long").alias("total_categories"),
        F.coalesce("total_view_time", F.lit(0.0)).alias("total_view_time"),
        (F.coalesce("total_view_time", F.lit(0.0)) / 60.0).alias("total_view_minutes"),
        F.coalesce("total_likes", F.lit(0)).cast("long").alias("total_likes"))


def global_summary_from_base(videos: DataFrame, users: DataFrame, base: DataFrame) -> DataFrame:
    """``global_summary`` with the fact-table row count taken from ``engagement_base``."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    none = F.lit(None).cast("string")
    rows = (videos.select(one.alias("v"), zero.alias("u"), zero.alias("b"), F.col("category").alias("c"))
            .unionByName(users.select(zero.alias("v"), one.alias("u"), zero.alias("b"), none.alias("c")))
            .unionByName(base.select(zero.alias("v"), zero.alias("u"), F.col("n").alias("b"),
                                     none.alias("c"))))
    return rows.agg(
        F.coalesce(F.sum("v"), zero).cast("long").alias("total_videos"),
        F.coalesce(F.sum("u"), zero).cast("long").alias("total_users"),
        F.coalesce(F.sum("b"), zero).cast("long").alias("total_behaviors"),
        F.count_distinct("c").alias("total_categories"))


# Reference SQL (DuckDB, over views named like the tables).
CLEAN_PAIRS_CTE = """clean AS (
  SELECT user_id, video_id, video_category, like_type, relay_type, viewing_time, behavior_time
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, video_id
          ORDER BY behavior_time DESC NULLS LAST, viewing_time DESC NULLS LAST,
                   like_type DESC NULLS LAST, relay_type DESC NULLS LAST,
                   video_category DESC NULLS LAST) AS rn
        FROM behavior_log WHERE user_id IS NOT NULL AND viewing_time > 0) WHERE rn = 1)"""

USER_PROFILE_SQL = f"""WITH {CLEAN_PAIRS_CTE}
SELECT user_id, avg(viewing_time) AS avg_viewing_time, count(*) AS total_watch_count,
       CAST(coalesce(sum(like_type), 0) AS DOUBLE) / count(*) AS like_rate,
       CAST(CASE WHEN count(*) >= 100 THEN 5 WHEN count(*) >= 50 THEN 4
                 WHEN count(*) >= 20 THEN 3 WHEN count(*) >= 5 THEN 2 ELSE 1 END AS INTEGER)
         AS active_level
FROM clean GROUP BY user_id"""

USER_CATEGORY_COUNTS_SQL = f"""WITH {CLEAN_PAIRS_CTE}
SELECT user_id, video_category, count(*) AS cnt FROM clean GROUP BY user_id, video_category"""

GLOBAL_SUMMARY_SQL = """SELECT (SELECT count(*) FROM video_catalog) AS total_videos,
       (SELECT count(*) FROM viewer_accounts) AS total_users,
       (SELECT count(*) FROM behavior_log) AS total_behaviors,
       (SELECT count(DISTINCT category) FROM video_catalog) AS total_categories"""

CATEGORY_DISTRIBUTION_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC,
         category ASC NULLS LAST) AS INTEGER) AS rank, category AS name, count(*) AS value
FROM video_catalog GROUP BY category"""

ACTIVITY_DISTRIBUTION_SQL = f"""WITH p AS ({USER_PROFILE_SQL})
SELECT active_level AS level, count(*) AS count FROM p GROUP BY active_level"""

BEHAVIOR_STATS_SQL = """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC,
         video_category ASC NULLS LAST) AS INTEGER) AS rank,
       video_category AS category, avg(viewing_time) AS avg_view_time,
       avg(like_type) AS like_rate, avg(relay_type) AS relay_rate, count(*) AS behavior_count
FROM behavior_log GROUP BY video_category"""

HOURLY_TREND_SQL = """SELECT CAST(hour(behavior_time) AS INTEGER) AS hour, count(*) AS count
FROM behavior_log GROUP BY 1"""

USER_SUMMARY_SQL = """WITH t AS (
  SELECT user_id, count(*) AS total_behaviors, count(DISTINCT video_category) AS total_categories,
         coalesce(sum(viewing_time), 0.0) AS total_view_time,
         count(*) FILTER (WHERE like_type = 1) AS total_likes
  FROM behavior_log GROUP BY user_id),
ids AS (SELECT id AS user_id FROM viewer_accounts UNION SELECT user_id FROM behavior_log)
SELECT ids.user_id, coalesce(total_behaviors, 0) AS total_behaviors,
       coalesce(total_categories, 0) AS total_categories,
       coalesce(total_view_time, 0.0) AS total_view_time,
       coalesce(total_view_time, 0.0) / 60.0 AS total_view_minutes,
       coalesce(total_likes, 0) AS total_likes
FROM ids LEFT JOIN t ON ids.user_id = t.user_id"""

USER_CATEGORY_DISTRIBUTION_SQL = """SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
         ORDER BY count(*) DESC, video_category ASC NULLS LAST) AS INTEGER) AS rank,
       video_category AS name, count(*) AS value
FROM behavior_log GROUP BY user_id, video_category"""

USER_BEHAVIOR_STATS_SQL = """SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
         ORDER BY count(*) DESC, video_category ASC NULLS LAST) AS INTEGER) AS rank,
       video_category AS category, avg(viewing_time) AS avg_view_time,
       avg(like_type) AS like_rate, avg(relay_type) AS relay_rate, count(*) AS behavior_count
FROM behavior_log GROUP BY user_id, video_category"""

USER_HOURLY_TREND_SQL = """SELECT user_id, CAST(hour(behavior_time) AS INTEGER) AS hour,
       count(*) AS count FROM behavior_log GROUP BY 1, 2"""

_HOURLY_LIST_SQL = "[" + ", ".join(
    f"count(*) FILTER (WHERE hour(behavior_time) = {h})" for h in range(24)) + "]"

USER_DASHBOARD_SQL = f"""WITH t AS (
  SELECT user_id, count(*) AS total_behaviors, count(DISTINCT video_category) AS total_categories,
         coalesce(sum(viewing_time), 0.0) AS total_view_time,
         count(*) FILTER (WHERE like_type = 1) AS total_likes,
         {_HOURLY_LIST_SQL} AS hourly
  FROM behavior_log GROUP BY user_id),
c AS (SELECT user_id, list({{'name': name, 'value': value}} ORDER BY value DESC, name ASC NULLS LAST)
        AS categories
      FROM (SELECT user_id, video_category AS name, count(*) AS value FROM behavior_log
            GROUP BY 1, 2) GROUP BY user_id)
SELECT t.user_id, total_behaviors, total_categories, total_view_time, total_likes, categories,
       hourly FROM t JOIN c ON t.user_id = c.user_id"""
