"""What viewers watch one after the other, and which tags they watch most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import ranked


def transitions(behavior: DataFrame) -> DataFrame:
    """Distinct ``user_id, video_id, next_video_id``: who watched what straight after what.

    Views have a positive viewing time and a known time; rows of one viewer, video and
    time are one view.  Views are put in order day by day, and days are then joined end to
    end through their first and last view.  So a viewer with a huge history is never
    sorted in one task; only one row for each of the viewer's days is.
    """
    views = behavior.where("viewing_time > 0 and behavior_time is not null") \
        .select("user_id", "video_id", "behavior_time").distinct().withColumn("day", F.col("behavior_time").cast("date"))
    within = Window.partitionBy("user_id", "day").orderBy("behavior_time", "video_id")
    same_day = views.select("user_id", "video_id", F.lead("video_id").over(within).alias("next_video_id"))
    view = F.struct("behavior_time", "video_id")
    days = views.groupBy("user_id", "day").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    across = Window.partitionBy("user_id").orderBy("day")
    overnight = days.select("user_id", F.col("last.video_id").alias("video_id"),
                            F.lead("first.video_id").over(across).alias("next_video_id"))
    # The last view of all has no successor, which drops it here too.
    return same_day.unionByName(overnight).where("video_id <> next_video_id").distinct()


def up_next(behavior: DataFrame, n: int = 10) -> DataFrame:
    """Per video, the ``n`` videos that most viewers watched straight after it; ties go to the smaller id."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    followed = transitions(behavior).groupBy("video_id", "next_video_id").agg(F.count("*").alias("viewers"))
    return ranked(followed, ["video_id"], [F.desc("viewers"), F.asc("next_video_id")], n) \
        .select("video_id", "rank", "next_video_id", "viewers")


def viewer_interest_tags(cleaned: DataFrame, videos: DataFrame, n: int = 20) -> DataFrame:
    """Per viewer of ``clean_pairs`` rows: the ``n`` catalogue tags that most of the watched videos carry.

    ``interest_tags`` joins them by commas, heaviest first, ties in code-point order; it is
    null for viewers of untagged videos only.  A tag counts once a video, whatever the
    catalogue repeats.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    tags = videos.select(F.col("id").alias("video_id"), F.explode(F.split("tags", ",")).alias("tag")).where("tag <> ''").distinct()
    weights = cleaned.select("user_id", "video_id").join(tags, "video_id").groupBy("user_id", "tag").agg(F.count("*").alias("weight"))
    best = ranked(weights, ["user_id"], [F.desc("weight"), F.asc("tag")], n).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "tag"))).alias("best"))
    return cleaned.select("user_id").distinct().join(best, "user_id", "left") \
        .select("user_id", F.array_join("best.tag", ",").alias("interest_tags"))


def _clean_pairs_sql() -> str:
    from reelsight.operators.cleaning import CLEAN_PAIRS_SQL
    return CLEAN_PAIRS_SQL


# Reference SQL (DuckDB, over views named like the tables).
UP_NEXT_SQL = """
WITH v AS (SELECT DISTINCT user_id, video_id, behavior_time FROM behavior_log WHERE viewing_time > 0 AND behavior_time IS NOT NULL),
t AS (SELECT user_id, video_id, lead(video_id) OVER (PARTITION BY user_id ORDER BY behavior_time, video_id) AS next_video_id FROM v),
c AS (SELECT video_id, next_video_id, count(DISTINCT user_id) AS viewers FROM t WHERE next_video_id <> video_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY viewers DESC, next_video_id) AS rank FROM c)
SELECT video_id, CAST(rank AS INTEGER) AS rank, next_video_id, viewers FROM r WHERE rank <= 10"""

VIEWER_INTEREST_TAGS_SQL = f"""
WITH clean AS ({_clean_pairs_sql()}),
tags AS (SELECT DISTINCT id AS video_id, unnest(string_split(tags, ',')) AS tag FROM video_catalog),
w AS (SELECT user_id, tag, count(*) AS weight FROM clean JOIN tags USING (video_id) WHERE tag <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag) AS rank FROM w),
l AS (SELECT user_id, string_agg(tag, ',' ORDER BY rank) AS interest_tags FROM r WHERE rank <= 20 GROUP BY user_id)
SELECT user_id, interest_tags FROM (SELECT DISTINCT user_id FROM clean) LEFT JOIN l USING (user_id)"""
