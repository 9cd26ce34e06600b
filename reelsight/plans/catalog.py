"""Keeping the video catalogue and the viewer accounts up to date with the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.operators.cleaning import clean_pairs, user_dimension
from reelsight.plans.serving import ServingDatabase
from reelsight.session import checkpoint_root


def refreshed_videos(videos: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Every catalogue row with its views recounted, and one new row for each watched video it lacks.

    A new video takes its most frequent category (ties: the smallest text), which is also
    its tags.  Repeated catalogue rows stay and share one count.
    """
    counts = cleaned.where("video_id is not null").groupBy(F.col("video_id").alias("id"), "video_category").agg(F.count("*").alias("n"))
    # A null category sorts behind all others, whatever its count.
    order = F.struct(F.col("video_category").isNull(), -F.col("n"), "video_category")
    watched = counts.groupBy("id").agg(F.sum("n").cast("int").alias("views"), F.min_by("video_category", order).alias("usual"))
    kept = videos.join(watched, "id", "left").select("id", "category", "tags", "duration", F.coalesce("views", F.lit(0)).alias("view_count"))
    added = watched.join(videos.select("id").distinct(), "id", "left_anti").select(
        "id", F.col("usual").alias("category"), F.col("usual").alias("tags"), F.lit(0).alias("duration"), F.col("views").alias("view_count"))
    return kept.unionByName(added)


def refresh_catalog(db: ServingDatabase, behavior: DataFrame) -> DataFrame:
    """Update the video table and extend the accounts from the fact table; returns the videos.

    Existing accounts keep their names.  A second run changes nothing.
    """
    checkpoint_root(db.spark)
    cleaned = clean_pairs(behavior).select("user_id", "video_id", "video_category").checkpoint()
    # The new rows are stored before the table they come from is replaced.
    db.videos.replace(refreshed_videos(db.videos.read(), cleaned).checkpoint())
    db.users.append(user_dimension(cleaned).join(db.users.read().select("id"), "id", "left_anti").checkpoint())
    return db.videos.read().select("id", "category", "tags", "duration", "view_count")


def _clean_pairs_sql() -> str:
    from reelsight.operators.cleaning import CLEAN_PAIRS_SQL
    return CLEAN_PAIRS_SQL


# Reference SQL (DuckDB, over views named like the tables).
CATALOG_REFRESH_SQL = f"""
WITH clean AS ({_clean_pairs_sql()}),
views AS (SELECT video_id, CAST(count(*) AS INTEGER) AS n FROM clean WHERE video_id IS NOT NULL GROUP BY video_id),
named AS (SELECT video_id, video_category, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, video_category) AS place
          FROM clean WHERE video_category IS NOT NULL GROUP BY video_id, video_category)
SELECT id, category, tags, duration, coalesce(n, 0) AS view_count FROM video_catalog LEFT JOIN views ON id = video_id
UNION ALL
SELECT v.video_id, video_category, video_category, 0, n FROM views v LEFT JOIN named c ON v.video_id = c.video_id AND place = 1
WHERE v.video_id NOT IN (SELECT id FROM video_catalog)"""
