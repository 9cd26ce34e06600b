"""Named results over a folder of Parquet tables.

Each function takes a session and the folder holding ``behavior_log``,
``watch_log``, ``video_catalog``, ``viewer_accounts`` and ``event_messages``
(one ``<name>.parquet`` each) and returns the result as a lazy DataFrame.
Jobs that must write (warehouse layers, relational tables, stream state)
write under the session's shared checkpoint folder and return the written
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsight import tables
from reelsight.operators import audience, cleaning, metrics, ranking, recommend, sequences, sessions, sketches


def _raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_raw_events(tables.watch_log(spark, folder))


def _clean_first_run(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(_raw_events(spark, folder))


def _clean_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_pairs(tables.behavior_log(spark, folder))


# Cleaning and dimensions -------------------------------------------------

def raw_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event rows with declared types; time text parsed permissively."""
    return _raw_events(spark, folder)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """First-run cleaning of the landed raw events."""
    return _clean_first_run(spark, folder)


def clean_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh cleaning of the fact table: one row per user and video."""
    return _clean_refresh(spark, folder)


def normalize_ods(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw-layer partition normalized into clean-layer rows with ``dt``."""
    return cleaning.normalize_ods(tables.watch_log(spark, folder))


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the first-run cleaned events."""
    return cleaning.user_dimension(_clean_first_run(spark, folder))


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Counted video dimension of the first-run cleaned events."""
    return cleaning.video_dimension(_clean_first_run(spark, folder), count_views=True)


def hot_videos_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 videos with the most cleaned first-run views."""
    return ranking.hot_videos_by_views(video_dimension(spark, folder), 20)


# Profiles and dashboards ---------------------------------------------------

def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer over refresh-cleaned facts: mean viewing time, events, like rate (null flags
    in the denominator) and activity level 1-5.
    """
    return metrics.user_profile(_clean_refresh(spark, folder))


def user_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh-cleaned events per viewer and category; the batch baseline of the live interest
    counters.
    """
    return metrics.user_category_counts(_clean_refresh(spark, folder))


def global_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts: catalogue rows, accounts, fact rows, and distinct non-null catalogue
    categories.
    """
    return metrics.global_summary(tables.video_catalog(spark, folder),
                                  tables.viewer_accounts(spark, folder),
                                  tables.behavior_log(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue videos (not events) per category, ranked largest first."""
    return metrics.category_distribution(tables.video_catalog(spark, folder))


def activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Profiled viewers per activity level, highest level first."""
    return metrics.activity_distribution(user_profile(spark, folder))


def behavior_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per category of the uncleaned fact table: mean viewing time, like and relay rates,
    events; busiest first.
    """
    return metrics.behavior_stats(tables.behavior_log(spark, folder))


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour of day over all dates; null times form a null-hour group."""
    return metrics.hourly_trend(tables.behavior_log(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer (accounts and fact-table viewers): events, distinct categories, viewing time
    in seconds and minutes, likes.
    """
    return metrics.user_summary(tables.behavior_log(spark, folder),
                                tables.viewer_accounts(spark, folder))


def user_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's events per category on the uncleaned facts, ranked largest first."""
    return metrics.user_category_distribution(tables.behavior_log(spark, folder))


def user_behavior_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's per-category means of viewing time and flags, with event counts, ranked
    busiest first.
    """
    return metrics.user_behavior_stats(tables.behavior_log(spark, folder))


def user_hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's events per hour of day; null times form a null-hour group."""
    return metrics.user_hourly_trend(tables.behavior_log(spark, folder))


def user_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per viewer bundling summary numbers, ranked category counts and a 24-hour profile."""
    return metrics.user_dashboard(tables.behavior_log(spark, folder))


# Rankings and reports ----------------------------------------------------

def hot_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 catalogue rows with the highest stored view counter."""
    return ranking.hot_videos(tables.video_catalog(spark, folder), 20)


def category_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 catalogue videos per category, lowest ids first."""
    return ranking.category_videos(tables.video_catalog(spark, folder), 20)


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's 100 latest behaviours, newest first."""
    return ranking.user_history(tables.behavior_log(spark, folder), 100)


def hourly_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Events for each of the 24 hours, gaps filled with zero."""
    return ranking.hourly_dense(tables.behavior_log(spark, folder))


def user_hourly_dense(spark: SparkSession, folder: str) -> DataFrame:
    """24 hourly counts for every viewer in the fact table, gaps filled with zero."""
    return ranking.user_hourly_dense(tables.behavior_log(spark, folder))


def distribution_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the catalogue, in percent."""
    dist = category_distribution(spark, folder).select("name", "value")
    return ranking.with_share(dist, "value")


def activity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity level's share of profiled viewers, in percent."""
    return ranking.with_share(activity_distribution(spark, folder), "count")


def user_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of a viewer's events, in percent."""
    dist = user_category_distribution(spark, folder).select("user_id", "name", "value")
    return ranking.with_share(dist, "value", ["user_id"])


def engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Categories by mean viewing time ascending, in minutes, with like and relay percentages
    to one decimal.
    """
    return ranking.engagement_report(behavior_stats(spark, folder))


def user_engagement_report(spark: SparkSession, folder: str) -> DataFrame:
    """The engagement report within each viewer."""
    return ranking.engagement_report(user_behavior_stats(spark, folder), ["user_id"])


# Audience over time ----------------------------------------------------------

def audience_report(spark: SparkSession, folder: str) -> DataFrame:
    """Active viewers of each day and of the 7 and 30 days up to it, newcomers and behaviours."""
    return audience.audience_report(tables.behavior_log(spark, folder))


def viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's new viewers who are active again in each later week."""
    return audience.viewer_retention(tables.behavior_log(spark, folder))


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's sittings: how long they lasted and how much was watched."""
    return sessions.viewing_sessions(tables.behavior_log(spark, folder))


def peak_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's greatest number of viewers watching at the same moment."""
    return sessions.peak_viewers(tables.behavior_log(spark, folder))


def up_next(spark: SparkSession, folder: str) -> DataFrame:
    """For every video, the ten videos that most viewers watched straight after it."""
    return sequences.up_next(tables.behavior_log(spark, folder))


# Approximate dashboards ----------------------------------------------------

def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct viewers (HyperLogLog++) and exact events per category."""
    return sketches.approx_category_reach(tables.behavior_log(spark, folder))


def approx_view_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of viewing time per category."""
    return sketches.approx_view_time_quantiles(tables.behavior_log(spark, folder))


def approx_hot_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most-watched videos by event count, from map-side combined counts."""
    return sketches.approx_hot_videos(tables.behavior_log(spark, folder))


# Model ---------------------------------------------------------------------

def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0..n-1 integer indexes for the viewers and videos of the refresh-cleaned facts."""
    return recommend.id_indexes(_clean_refresh(spark, folder))


def interaction_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit rating per refresh-cleaned (viewer, video) pair for the factor model."""
    return recommend.interaction_ratings(_clean_refresh(spark, folder))


def _trained(spark: SparkSession, folder: str) -> recommend.TrainedModel:
    return recommend.train_als(interaction_ratings(spark, folder))


def als_train(spark: SparkSession, folder: str) -> DataFrame:
    """Viewer and video factors of the ALS model trained on all ratings (rank 10, 10 iterations)."""
    return recommend.model_factors(_trained(spark, folder))


def als_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best-scoring videos for every trained viewer, with scores."""
    return recommend.als_top_n(_trained(spark, folder), recommend.TOP_N)


def als_training_error(spark: SparkSession, folder: str) -> DataFrame:
    """Training RMSE of the model against the predict-the-mean baseline."""
    return recommend.training_error(_trained(spark, folder))


# Sources, sinks and warehouse jobs ----------------------------------------

DEFAULT_DAY = "2024-04-15"
# Parallel range readers of the fact table, as for a database's connection pool.
RANGE_READERS = 16
DEFAULT_NOW = "2024-05-01 00:00:00"


def _now():
    import datetime as dt
    return dt.datetime.fromisoformat(DEFAULT_NOW)


def _warehouse(spark: SparkSession, name: str):
    from reelsight.session import new_workspace
    from reelsight.sources.warehouse import Warehouse
    return Warehouse.open(spark, new_workspace(spark, name))


def _serving(spark: SparkSession, name: str):
    from reelsight.plans.serving import ServingDatabase
    from reelsight.session import new_workspace
    return ServingDatabase.open(spark, new_workspace(spark, name))


def _external_fact_table(spark: SparkSession, folder: str):
    """The given fact table, read where it lies."""
    from reelsight.sources.relational import RelationalTable
    return RelationalTable(spark, f"parquet.`{tables.table_path(folder, 'behavior_log')}`")


def ods_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw files per day, attach them (twice, harmlessly), read the raw layer."""
    from reelsight.plans.warehouse import load_raw_layer
    wh = _warehouse(spark, "ods_partition_load")
    load_raw_layer(wh, tables.watch_log(spark, folder))
    wh.attach_all()
    return wh.raw()


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each landed day holds that is rejected, repeated, late or landed before."""
    from reelsight.plans.landing import audit_landings
    return audit_landings(_warehouse(spark, "landing_audit"), tables.watch_log(spark, folder))


def daily_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One day of the fact table landed as comma-delimited text, read back."""
    from reelsight.session import new_workspace
    from reelsight.sources.text import daily_extract as extract
    path = new_workspace(spark, "daily_extract") + f"/dt={DEFAULT_DAY}"
    return extract(tables.behavior_log(spark, folder), DEFAULT_DAY, path)


def dwd_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Clean layer from the raw files, then one day replaced from the fact table."""
    from reelsight.plans.warehouse import build_clean_layer, load_raw_layer, replace_day_from_facts
    wh = _warehouse(spark, "dwd_partition_overwrite")
    load_raw_layer(wh, tables.watch_log(spark, folder))
    build_clean_layer(wh)
    return replace_day_from_facts(wh, tables.behavior_log(spark, folder), DEFAULT_DAY)


def delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer built from the raw files, exported as headerless text."""
    from reelsight.plans.warehouse import build_clean_layer, load_raw_layer
    from reelsight.sources.text import delimited_export as export
    wh = _warehouse(spark, "delimited_export")
    load_raw_layer(wh, tables.watch_log(spark, folder))
    return export(build_clean_layer(wh), f"{wh.root}/export")


def table_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table emptied and reloaded from the clean-layer export."""
    from reelsight.plans.warehouse import build_clean_layer, load_raw_layer
    from reelsight.sources.relational import restore_table
    from reelsight.sources.text import delimited_export as export
    from reelsight.sources.text import read_export
    wh = _warehouse(spark, "table_restore")
    load_raw_layer(wh, tables.watch_log(spark, folder))
    export(build_clean_layer(wh), f"{wh.root}/export")
    db = _serving(spark, "table_restore_target")
    return restore_table(db.behavior, read_export(spark, f"{wh.root}/export"))


def table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension published over an existing users table."""
    from reelsight.sources.relational import publish
    db = _serving(spark, "table_publish")
    db.users.replace(tables.viewer_accounts(spark, folder))
    return publish(db.users, user_dimension(spark, folder))


def fact_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact table, read in parallel."""
    return _external_fact_table(spark, folder).read_id_ranges("id", partitions=RANGE_READERS)


def behavior_append(spark: SparkSession, folder: str) -> DataFrame:
    """Posted bodies appended to the facts; the appended rows.

    The given facts stay where they are: new rows go to a table beside them, with ids after theirs.
    """
    from reelsight.plans.ingest import append_posts
    from reelsight.schemas import BEHAVIOR_FIELDS
    known = _external_fact_table(spark, folder).max_value("id") or 0
    new = _serving(spark, "behavior_append").behavior
    return append_posts(tables.event_messages(spark, folder), new, above=known).select(*BEHAVIOR_FIELDS)


def behavior_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Posted bodies appended beside the given facts and published; all facts after the run."""
    from reelsight.plans.ingest import ingest_posts
    known = _external_fact_table(spark, folder).max_value("id") or 0
    db = _serving(spark, "behavior_ingest")
    new = ingest_posts(tables.event_messages(spark, folder), db.behavior, f"{db.root}/topic", above=known)
    return tables.behavior_log(spark, folder).unionByName(new)


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row published as a JSON message (to files here)."""
    from reelsight.session import new_workspace
    from reelsight.streaming.ingest import publish_events
    return publish_events(tables.behavior_log(spark, folder), new_workspace(spark, "topic"))


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Full load and recovery from the raw files; the restored fact table."""
    from reelsight.plans.warehouse import warehouse_init as init
    from reelsight.sources.warehouse import RAW_COLUMNS
    wh = _warehouse(spark, "warehouse_init")
    db = _serving(spark, "warehouse_init_target")
    return init(wh, tables.watch_log(spark, folder).select(*RAW_COLUMNS), db.behavior,
                f"{wh.root}/export")


def warehouse_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One event day archived into its clean partition."""
    from reelsight.plans.warehouse import warehouse_daily as daily
    return daily(_warehouse(spark, "warehouse_daily"), tables.behavior_log(spark, folder), DEFAULT_DAY)


def warehouse_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every event day archived, one clean partition per day."""
    from reelsight.plans.warehouse import warehouse_backfill as backfill
    return backfill(_warehouse(spark, "warehouse_backfill"), tables.behavior_log(spark, folder))


def model_refresh_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """First model run from the raw files; the published lists."""
    from reelsight.plans.model_refresh import first_run
    return first_run(_serving(spark, "model_first_run"), _raw_events(spark, folder), _now())


def model_refresh_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Later model run over the whole fact table; the published lists."""
    from reelsight.plans.model_refresh import rerun
    return rerun(_serving(spark, "model_rerun"), tables.behavior_log(spark, folder), _now())


def recommender_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate and recall of lists trained on earlier behaviour, beside the most-watched videos."""
    from reelsight.operators.evaluation import evaluate_recommender
    return evaluate_recommender(tables.behavior_log(spark, folder), "2024-04-24 00:00:00")


def viewer_interest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue tags each viewer watches most, stored with and read from the profiles."""
    from reelsight.plans.model_refresh import publish_profiles
    db = _serving(spark, "viewer_interest_tags")
    db.videos.replace(tables.video_catalog(spark, folder))
    publish_profiles(db, _clean_refresh(spark, folder), _now())
    return db.profiles.read().select("user_id", "interest_tags")


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The video catalogue after its views are recounted and missing videos are added."""
    from reelsight.plans.catalog import refresh_catalog
    db = _serving(spark, "catalog_refresh")
    db.videos.replace(tables.video_catalog(spark, folder))
    db.users.replace(tables.viewer_accounts(spark, folder))
    return refresh_catalog(db, tables.behavior_log(spark, folder))


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """One whole night: yesterday archived, the model retrained, lists and profiles published."""
    import datetime as dt
    from reelsight.plans.nightly import nightly_run as run
    return run(_warehouse(spark, "nightly_run"), _serving(spark, "nightly_run_serving"),
               tables.behavior_log(spark, folder), dt.datetime(2024, 5, 1, 3))


# Live counters -------------------------------------------------------------

def _counters(spark: SparkSession, folder: str, which):
    from reelsight.session import new_workspace
    from reelsight.streaming.counters import LiveCounters
    from reelsight.streaming.ingest import read_topic_stream
    live = LiveCounters(spark, new_workspace(spark, "live_counters"))
    live.run_until_caught_up(read_topic_stream(spark, tables.table_path(folder, "event_messages")),
                             which)
    return live


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted topic messages, written by a checkpointed stream and read back."""
    from reelsight.session import new_workspace
    from reelsight.streaming.ingest import accepted_messages, read_topic_stream
    root = new_workspace(spark, "stream_ingest")
    stream = accepted_messages(read_topic_stream(spark, tables.table_path(folder, "event_messages")))
    (stream.writeStream.format("parquet").option("path", f"{root}/accepted")
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return spark.read.schema(stream.schema).parquet(f"{root}/accepted")


def _bounded_topic(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The recorded topic as a stream of at most a million messages a micro-batch.

    Every micro-batch costs the same traffic with Spark's driver, however few messages it holds.
    """
    from reelsight.streaming.ingest import read_topic_stream, record_topic
    record_topic(tables.event_messages(spark, folder), f"{root}/topic")
    return read_topic_stream(spark, f"{root}/topic", max_files_per_trigger=50)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The live topic archived into clean partitions by event day, unusable messages set aside."""
    from reelsight.session import new_workspace
    from reelsight.streaming.archive import TopicArchive
    archive = TopicArchive(spark, new_workspace(spark, "topic_archive"))
    archive.start(_bounded_topic(spark, folder, archive.root), {"availableNow": True}).awaitTermination()
    return archive.clean()


def trending_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's 20 most-watched videos after the whole topic is read."""
    from reelsight.session import new_workspace
    from reelsight.streaming.trending import TrendingVideos
    trending = TrendingVideos(spark, new_workspace(spark, "trending_videos"))
    trending.start(_bounded_topic(spark, folder, trending.root), {"availableNow": True}).awaitTermination()
    return trending.ranking()


def stream_user_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned per-viewer category counts plus every accepted live message."""
    from reelsight.streaming.counters import with_category_baseline
    live = _counters(spark, folder, ["user_categories"]).live_user_categories()
    return with_category_baseline(live, user_category_counts(spark, folder))


def stream_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer: baseline events plus live events, and live likes and viewing time."""
    from reelsight.streaming.counters import with_stats_baseline
    live = _counters(spark, folder, ["user_stats"]).live_user_stats()
    return with_stats_baseline(live, user_profile(spark, folder))


def stream_total(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted live messages over the whole topic."""
    return _counters(spark, folder, ["total"]).total()


def stream_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The five categories with the most accepted live messages."""
    from reelsight.streaming.counters import top_categories
    return top_categories(_counters(spark, folder, ["categories"]).live_categories())


def stream_recent_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The last 50 accepted live messages, newest first, labelled like or view."""
    return _counters(spark, folder, ["recent"]).recent()


def action_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 newest live actions overall and per viewer, cut from the last 50."""
    from reelsight.streaming.counters import action_feed as feed
    return feed(_counters(spark, folder, ["recent"]).recent())


def realtime_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the live total, the top five categories and the last 50 actions."""
    from reelsight.streaming.counters import realtime_snapshot as snapshot
    from reelsight.streaming.counters import top_categories
    live = _counters(spark, folder, ["total", "categories", "recent"])
    return snapshot(live.total(), top_categories(live.live_categories()), live.recent())


def live_counters(spark: SparkSession, folder: str) -> DataFrame:
    """All counters run to the end of the topic; returns per-user live stats."""
    from reelsight.streaming.counters import with_stats_baseline
    live = _counters(spark, folder, ["user_categories", "user_stats", "categories", "total", "recent"])
    return with_stats_baseline(live.live_user_stats(), user_profile(spark, folder))


def user_interests(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's interests: live category counts when present, else historical ones."""
    return ranking.user_interests(stream_user_categories(spark, folder),
                                  user_category_distribution(spark, folder))


def interest_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each viewer's top 20 interests weighted on a log scale relative to the top one."""
    return ranking.interest_weights(user_interests(spark, folder), 20)


def user_live_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer: batch mean viewing time, like rate and level, with live totals."""
    from reelsight.streaming.counters import live_profile
    return live_profile(user_profile(spark, folder), stream_user_stats(spark, folder))


def model_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every viewer's feed built from freshly trained lists (the real serving path).

    Retrains on the whole fact table, publishes the top-50 lists, and turns
    them into category-diverse feeds against the catalogue, with the hot
    videos for viewers the model does not cover.
    """
    from pyspark.sql import functions as F
    from reelsight.plans.model_refresh import rerun
    lists = rerun(_serving(spark, "model_feed"), tables.behavior_log(spark, folder), _now())
    users = (tables.viewer_accounts(spark, folder).select(F.col("id").alias("user_id"))
             .unionByName(tables.behavior_log(spark, folder).select("user_id")))
    return recommend.personalized_feed(users, lists, tables.video_catalog(spark, folder), 20)
