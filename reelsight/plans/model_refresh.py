"""Model refresh: clean, train, publish lists, profiles and the serving snapshot.

The first run starts from the raw event file and also publishes the cleaned
facts and both dimensions; later runs read the whole fact table, collapse
repeat views and retrain in full, leaving the dimensions as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.functions import ntz_literal
from reelsight.operators import cleaning, metrics, recommend
from reelsight.operators.sequences import viewer_interest_tags
from reelsight.plans.serving import ServingDatabase
from reelsight.sources import serving


def publish_profiles(db: ServingDatabase, cleaned: DataFrame, now: dt.datetime) -> None:
    """Replace all viewer profiles, with the interest tags that the stored catalogue gives them."""
    tags = viewer_interest_tags(cleaned, db.videos.read())
    db.profiles.replace(metrics.user_profile(cleaned).join(tags, "user_id").withColumn("update_time", ntz_literal(now)))


def _publish_model_outputs(db: ServingDatabase, cleaned: DataFrame, now: dt.datetime,
                           seed: int, blocks: int) -> DataFrame:
    trained = recommend.train_als(recommend.interaction_ratings(cleaned), seed=seed, blocks=blocks)
    lists = recommend.pack_recommendations(recommend.als_top_n(trained, recommend.TOP_N))
    db.lists.replace(lists.withColumn("strategy", F.lit("ALS")).withColumn("create_time", ntz_literal(now)))
    publish_profiles(db, cleaned, now)
    snapshot = serving.build_snapshot(db.lists.read(), db.profiles.read(),
                                      metrics.user_category_counts(cleaned), now)
    serving.write_snapshot(snapshot, db.snapshot_path)
    return db.lists.read().select("user_id", "video_ids")


def first_run(db: ServingDatabase, raw_events: DataFrame, now: dt.datetime,
              seed: int = recommend.DEFAULT_SEED, blocks: int = recommend.ALS_BLOCKS) -> DataFrame:
    """Raw events (``parse_raw_events`` columns) to published tables; returns the lists.

    The cleaned facts are published first and read back from the table, so
    the many later passes (dimensions, ratings, ALS, profiles) start from a
    stored table rather than recomputing the dedup shuffle.
    """
    cleaned = cleaning.clean_events(raw_events)
    db.behavior.replace(cleaned)
    stored = db.behavior.read().select(*cleaned.columns)
    db.users.replace(cleaning.user_dimension(stored))
    db.videos.replace(cleaning.video_dimension(stored, count_views=True))
    return _publish_model_outputs(db, stored, now, seed, blocks)


def rerun(db: ServingDatabase, behavior: DataFrame, now: dt.datetime,
          seed: int = recommend.DEFAULT_SEED, blocks: int = recommend.ALS_BLOCKS) -> DataFrame:
    """Whole fact table to refreshed lists, profiles and snapshot; returns the lists.

    The cleaned pairs are checkpointed to the shared checkpoint folder, which
    cuts their lineage for the passes that follow.
    """
    from reelsight.session import checkpoint_root

    checkpoint_root(behavior.sparkSession)
    cleaned = cleaning.clean_pairs(behavior).checkpoint(eager=True)
    return _publish_model_outputs(db, cleaned, now, seed, blocks)
