"""Live counters over the behaviour topic, safe to restart and to replay.

Each counter is its own streaming query with its own checkpoint:

- ``user_categories``: running count per (user, category);
- ``user_stats``: running events, likes (flag exactly 1) and viewing time per user;
- ``categories``: running count per category (read as a top five);
- ``total``: running count of accepted messages;
- ``recent``: the last 50 accepted messages in arrival order.

The running totals live in the streams' checkpointed state and nowhere else:
readers query that state as of the last committed micro-batch, so a restart or
a replayed batch can neither lose nor repeat a message.  Use the RocksDB
provider for large state; per-user state grows with users x categories, and no
watermark can bound all-time totals.  The last messages are kept as a small
table that every micro-batch replaces.

Live values start from zero; batch baselines (cleaned per-user category
counts and profile event counts) are added when reading.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsight.functions import ntz_literal
from reelsight.streaming.ingest import ARRIVAL_ORDER, accepted_messages
from reelsight.streaming.newest import NewestRows

COUNTERS = ("user_categories", "user_stats", "categories", "total", "recent")
# What the checkpointed state of each running total holds.
STATE = {
    "user_categories": "key struct<user_id: bigint, video_category: string>, value struct<count: bigint>",
    "user_stats": "key struct<user_id: bigint, liked: boolean>, value struct<count: bigint, sum: double>",
    "categories": "key struct<video_category: string>, value struct<count: bigint>",
    "total": "value struct<count: bigint>",
}
RECENT = ("broker_time timestamp_ntz, topic_partition int, topic_offset bigint, user_id bigint, "
          "category string, action string, time timestamp_ntz")
RECENT_SIZE = 50
TOP_CATEGORIES = 5
TRIGGER_SECONDS = 10
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def running_totals(accepted: DataFrame, per_user: DataFrame) -> dict[str, DataFrame]:
    """The aggregation behind each running total, over accepted messages (``per_user``: those the user counters take)."""
    count = F.count(F.lit(1))
    return {
        "user_categories": per_user.groupBy("user_id", "video_category").agg(count),
        # Likes are the events of the liked half, so that one count serves both.
        "user_stats": per_user.withColumn("liked", F.col("like_type") == 1).groupBy("user_id", "liked").agg(
            count, F.sum("viewing_time")),
        "categories": accepted.groupBy("video_category").agg(count),
        "total": accepted.groupBy().agg(count),
    }


@dataclass
class LiveCounters:
    """The five counters of one topic, with their checkpoints under ``root``."""

    spark: SparkSession
    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def _recent_table(self) -> NewestRows:
        return NewestRows(self.spark, f"{self.root}/recent", RECENT)

    # Writing -----------------------------------------------------------------

    def _keep_recent(self, batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*ARRIVAL_ORDER, "user_id", F.col("video_category").alias("category"),
                             F.when(F.col("like_type") == 1, "like").otherwise("view").alias("action"),
                             F.localtimestamp().alias("time"))
        table = self._recent_table()
        newest = table.before(batch_id).unionByName(fresh).orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])
        table.replace(newest.limit(RECENT_SIZE), batch_id)

    def start(self, messages: DataFrame, counters=COUNTERS, trigger: dict | None = None,
              rocksdb: bool = False, since=None) -> list[StreamingQuery]:
        """Start the chosen counters over a streaming DataFrame of topic messages.

        ``trigger`` defaults to 10-second micro-batches; pass
        ``{"availableNow": True}`` to consume what is there and stop.

        ``since`` ties the per-user counters to a batch baseline: they count
        only messages taken by the broker after that wall-clock time, because
        the baseline (facts up to the same time, posted rows being stamped
        with their broker time) already holds the earlier ones.  Start a new
        baseline's per-user counters under a new root; the global counters
        never have a baseline and keep running.
        """
        trigger = trigger or {"processingTime": f"{TRIGGER_SECONDS} seconds"}
        if rocksdb:
            self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        accepted = accepted_messages(messages)
        per_user = accepted if since is None else accepted.filter(F.col("broker_time") > ntz_literal(since))
        # The state itself is the result, so the totals' updates need no sink.
        writers = {name: totals.writeStream.outputMode("update").format("noop")
                   for name, totals in running_totals(accepted, per_user).items()}
        writers["recent"] = accepted.writeStream.foreachBatch(self._keep_recent)
        return [writers[name].option("checkpointLocation", self.checkpoint(name)).trigger(**trigger).start()
                for name in COUNTERS if name in counters]

    def run_until_caught_up(self, messages: DataFrame, counters=COUNTERS, since=None) -> None:
        """Consume every available message, then stop (catch-up and tests)."""
        for query in self.start(messages, counters, trigger={"availableNow": True}, since=since):
            query.awaitTermination()

    # Reading -----------------------------------------------------------------

    def _state(self, name: str) -> DataFrame:
        """A running total's state as of its last committed micro-batch; no rows before the first."""
        try:
            return self.spark.read.format("statestore").load(self.checkpoint(name))
        except PySparkException as error:
            if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
                raise
            return self.spark.createDataFrame([], STATE[name])

    def live_user_categories(self) -> DataFrame:
        return self._state("user_categories").select("key.*", F.col("value.count").alias("cnt"))

    def live_user_stats(self) -> DataFrame:
        events = F.col("value.count")
        return self._state("user_stats").groupBy("key.user_id").agg(
            F.sum(events).alias("total_watch"),
            F.sum(F.when(F.col("key.liked"), events).otherwise(0)).alias("total_like"),
            F.sum("value.sum").alias("total_view_time"))

    def live_categories(self) -> DataFrame:
        return self._state("categories").select(F.col("key.video_category").alias("name"),
                                                F.col("value.count").alias("value"))

    def total(self) -> DataFrame:
        """One row: accepted messages so far (0 before any)."""
        return self._state("total").agg(F.coalesce(F.sum("value.count"), F.lit(0)).alias("total_behaviors"))

    def recent(self) -> DataFrame:
        """The last 50 accepted messages, rank 1 the newest."""
        # At most 50 rows: the unpartitioned window is bounded by the table's size.
        newest_first = Window.orderBy(*[F.desc(c) for c in ARRIVAL_ORDER])
        return self._recent_table().read().select(
            F.row_number().over(newest_first).cast("int").alias("rank"), "user_id", "category", "action", "time")


def top_categories(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` largest category counts; ties go to the greater name first."""
    top = counts.orderBy(F.col("value").desc(), F.col("name").desc()).limit(k)
    w = Window.orderBy(F.col("value").desc(), F.col("name").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "name", "value")


def with_category_baseline(live: DataFrame, baseline_counts: DataFrame) -> DataFrame:
    """Baseline (user, category, cnt) with null folded into 'unknown', plus live counts."""
    base = (baseline_counts.groupBy("user_id", F.coalesce("video_category", F.lit("unknown"))
                                    .alias("video_category"))
            .agg(F.sum("cnt").alias("_base")))
    both = base.join(live, ["user_id", "video_category"], "full_outer")
    return both.select("user_id", "video_category",
                       (F.coalesce("_base", F.lit(0)) + F.coalesce("cnt", F.lit(0))).cast("bigint")
                       .alias("cnt"))


def with_stats_baseline(live: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile event counts plus live events; likes and viewing time are live only."""
    base = profiles.select("user_id", F.col("total_watch_count").alias("_base"))
    both = base.join(live, "user_id", "full_outer")
    return both.select(
        "user_id",
        (F.coalesce("_base", F.lit(0)) + F.coalesce("total_watch", F.lit(0))).cast("bigint")
        .alias("total_watch"),
        F.coalesce("total_like", F.lit(0)).cast("bigint").alias("total_like"),
        F.coalesce("total_view_time", F.lit(0.0)).alias("total_view_time"))


def action_feed(recent: DataFrame, n: int = 20, user_id: int | None = None) -> DataFrame:
    """The first ``n`` of the recent actions overall (feed_user null) and per user.

    The per-user filter applies after the global cut to 50.  With
    ``user_id`` only that user's feed is returned.
    """
    if user_id is not None:
        mine = recent.filter(F.col("user_id") == F.lit(user_id))
        w = Window.orderBy("rank")  # at most 50 rows
        return mine.select(F.lit(user_id).cast("bigint").alias("feed_user"),
                           F.row_number().over(w).cast("int").alias("rank"),
                           "user_id", "category", "action").filter(F.col("rank") <= n)
    overall = recent.filter(F.col("rank") <= n).select(
        F.lit(None).cast("bigint").alias("feed_user"), "rank", "user_id", "category", "action")
    per_user = (recent.withColumn("_r", F.row_number().over(
        Window.partitionBy("user_id").orderBy("rank")).cast("int"))
        .filter(F.col("_r") <= n)
        .select(F.col("user_id").alias("feed_user"), F.col("_r").alias("rank"), "user_id",
                "category", "action"))
    return overall.unionByName(per_user)


def realtime_snapshot(total: DataFrame, top: DataFrame, recent: DataFrame) -> DataFrame:
    """One row: live total, top-five categories and the last 50 actions, in rank order.

    The three small inputs are unioned and reduced by one global aggregate,
    which yields exactly one row even when all of them are empty.
    """
    top_t = "struct<rank:int,name:string,value:bigint>"
    rec_t = "struct<rank:int,user_id:bigint,category:string,action:string,time:timestamp_ntz>"
    rows = (total.select(F.col("total_behaviors").cast("bigint").alias("t"),
                         F.lit(None).cast(top_t).alias("c"), F.lit(None).cast(rec_t).alias("r"))
            .unionByName(top.select(F.lit(None).cast("bigint").alias("t"),
                                    F.struct("rank", "name", "value").cast(top_t).alias("c"),
                                    F.lit(None).cast(rec_t).alias("r")))
            .unionByName(recent.select(F.lit(None).cast("bigint").alias("t"),
                                       F.lit(None).cast(top_t).alias("c"),
                                       F.struct("rank", "user_id", "category", "action", "time")
                                       .cast(rec_t).alias("r"))))
    agg = rows.agg(F.coalesce(F.max("t"), F.lit(0)).cast("bigint").alias("total_behaviors"),
                   F.array_sort(F.collect_list("c")).alias("_c"),
                   F.array_sort(F.collect_list("r")).alias("_r"))
    return agg.select(
        "total_behaviors",
        F.transform("_c", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))
        .alias("category_top5"),
        F.transform("_r", lambda x: F.struct(x["user_id"].alias("user_id"), x["category"].alias("category"),
                                             x["action"].alias("action"), x["time"].alias("time")))
        .alias("recent_actions"))


# Reference SQL (DuckDB, over views named like the tables).
def _accepted_sql() -> str:
    from reelsight.streaming.ingest import ACCEPTED_MESSAGES_SQL
    return ACCEPTED_MESSAGES_SQL


def _clean_pairs_cte() -> str:
    from reelsight.operators.metrics import CLEAN_PAIRS_CTE
    return CLEAN_PAIRS_CTE


STREAM_USER_CATEGORIES_SQL = f"""WITH {_clean_pairs_cte()},
base AS (SELECT user_id, coalesce(video_category, 'unknown') AS video_category, count(*) AS n
         FROM clean GROUP BY 1, 2),
live AS (SELECT user_id, video_category, count(*) AS n FROM ({_accepted_sql()}) GROUP BY 1, 2)
SELECT coalesce(base.user_id, live.user_id) AS user_id,
       coalesce(base.video_category, live.video_category) AS video_category,
       coalesce(base.n, 0) + coalesce(live.n, 0) AS cnt
FROM base FULL OUTER JOIN live
  ON base.user_id = live.user_id AND base.video_category = live.video_category"""

STREAM_USER_STATS_SQL = f"""WITH {_clean_pairs_cte()},
base AS (SELECT user_id, count(*) AS n FROM clean GROUP BY 1),
live AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE like_type = 1) AS likes,
                sum(viewing_time) AS vt FROM ({_accepted_sql()}) GROUP BY 1)
SELECT coalesce(base.user_id, live.user_id) AS user_id,
       coalesce(base.n, 0) + coalesce(live.n, 0) AS total_watch,
       coalesce(live.likes, 0) AS total_like, coalesce(live.vt, 0.0) AS total_view_time
FROM base FULL OUTER JOIN live ON base.user_id = live.user_id"""

STREAM_TOTAL_SQL = f"""SELECT count(*) AS total_behaviors FROM ({_accepted_sql()})"""

STREAM_TOP_CATEGORIES_SQL = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, video_category DESC) AS INTEGER) AS rank,
         video_category AS name, count(*) AS value
  FROM ({_accepted_sql()}) GROUP BY video_category) WHERE rank <= 5"""

_RECENT_SQL = f"""SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY broker_time DESC, topic_partition DESC,
           topic_offset DESC) AS INTEGER) AS rank, user_id, video_category AS category,
         CASE WHEN like_type = 1 THEN 'like' ELSE 'view' END AS action
  FROM ({_accepted_sql()})) WHERE rank <= 50"""

ACTION_FEED_SQL = f"""WITH r AS ({_RECENT_SQL})
SELECT CAST(NULL AS BIGINT) AS feed_user, rank, user_id, category, action FROM r WHERE rank <= 20
UNION ALL
SELECT * FROM (SELECT user_id AS feed_user,
                      CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS rank,
                      user_id, category, action FROM r) WHERE rank <= 20"""

USER_INTERESTS_SQL = f"""WITH live AS ({STREAM_USER_CATEGORIES_SQL}),
hist AS (SELECT user_id, video_category AS name, count(*) AS count FROM behavior_log
         WHERE user_id NOT IN (SELECT user_id FROM live) GROUP BY 1, 2),
both_ AS (SELECT user_id, video_category AS name, cnt AS count FROM live UNION ALL SELECT * FROM hist)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY count DESC,
         name ASC NULLS LAST) AS INTEGER) AS rank, name, count FROM both_"""

INTEREST_WEIGHTS_SQL = f"""WITH i AS ({USER_INTERESTS_SQL}),
t AS (SELECT *, max(CASE WHEN rank = 1 THEN count END) OVER (PARTITION BY user_id) AS top
      FROM i WHERE rank <= 20)
SELECT user_id, rank, name, count,
       CASE WHEN top > 1 THEN greatest(0.2, ln(count) / ln(top)) ELSE 0.5 END AS weight FROM t"""


def live_profile(profiles: DataFrame, live_stats: DataFrame) -> DataFrame:
    """The per-viewer stats a service reads: batch rates and level with live totals.

    ``profiles``: user_profile rows (the batch baseline); ``live_stats``: the
    live per-user totals with that baseline already added.  Rates and levels
    stay as of the last batch; event, like and viewing-time totals are live.
    Both inputs are keyed by user, so the outer join shares one partitioning.
    """
    prof = profiles.select("user_id", "avg_viewing_time", "like_rate", "active_level")
    return prof.join(live_stats, "user_id", "full_outer").select(
        "user_id", "avg_viewing_time", "like_rate", "active_level",
        F.coalesce("total_watch", F.lit(0)).cast("bigint").alias("total_watch"),
        F.coalesce("total_like", F.lit(0)).cast("bigint").alias("total_like"),
        F.coalesce("total_view_time", F.lit(0.0)).alias("total_view_time"))


def _profile_sql() -> str:
    from reelsight.operators.metrics import USER_PROFILE_SQL
    return USER_PROFILE_SQL


USER_LIVE_PROFILE_SQL = f"""WITH p AS ({_profile_sql()}), s AS ({STREAM_USER_STATS_SQL})
SELECT coalesce(p.user_id, s.user_id) AS user_id, p.avg_viewing_time, p.like_rate, p.active_level,
       coalesce(s.total_watch, 0) AS total_watch, coalesce(s.total_like, 0) AS total_like,
       coalesce(s.total_view_time, 0.0) AS total_view_time
FROM p FULL OUTER JOIN s ON p.user_id = s.user_id"""
