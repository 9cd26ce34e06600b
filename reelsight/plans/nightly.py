"""The nightly run: archive yesterday, retrain, publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from reelsight.plans.model_refresh import rerun
from reelsight.plans.serving import ServingDatabase
from reelsight.plans.warehouse import warehouse_daily
from reelsight.sources.warehouse import Warehouse


def nightly_run(wh: Warehouse, db: ServingDatabase, behavior: DataFrame, now: dt.datetime) -> DataFrame:
    """Archive the day before ``now`` and refresh lists, profiles and the serving snapshot.

    Run it every night on the same warehouse and database: each run adds or replaces one
    clean partition, keeps those of other nights, and replaces everything published.
    Returns every viewer's published profile with the list, if there is one.
    """
    warehouse_daily(wh, behavior, (now.date() - dt.timedelta(days=1)).isoformat())
    rerun(db, behavior, now)
    return db.profiles.read().join(db.lists.read(), "user_id", "left").select(
        "user_id", "video_ids", "strategy", "create_time", "avg_viewing_time", "total_watch_count", "like_rate",
        "active_level", "update_time")
