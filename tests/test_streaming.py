import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelsight import entrypoints, schemas, tables
from reelsight.session import new_workspace
from reelsight.streaming import counters, ingest

B0 = dt.datetime(2024, 4, 1, 12, 0, 0)


def _messages(spark, payloads, start=0):
    rows = [(start + i, 0, start + i, B0 + dt.timedelta(seconds=start + i), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)


def test_payload_acceptance(spark):
    # Made-up payloads covering quoted, non-numeric, broken and fractional ids.
    payloads = ['{"userId":"7"}', '{"userId":"x"}', "not json", "", '{"userId":7.5}',
                '{"userId":8,"videoCategory":"Pets ","likeType":"abc","viewingTime":"12"}',
                '{"userId":9,"likeType":1,"viewingTime":1.5', '{"userId":null}',
                '{"userId":12345678901234567890}']
    out = ingest.accepted_messages(_messages(spark, payloads)).orderBy("topic_offset").collect()
    assert [(r["user_id"], r["video_category"], r["like_type"], r["viewing_time"]) for r in out] == [
        (7, "unknown", 0, 0.0), (8, "Pets ", 0, 12.0)]


def test_posted_bodies_need_user_and_video(spark):
    # Made-up posted bodies.
    payloads = ['{"userId":1,"videoId":"2","videoCategory":null,"likeType":1,"relayType":2.5,'
                '"viewingTime":"n/a","timestamp":"2024-01-01T00:00:00"}', '{"userId":1}']
    out = ingest.posted_behaviors(_messages(spark, payloads)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["user_id"], r["video_id"], r["video_category"], r["like_type"], r["relay_type"],
            r["viewing_time"], r["behavior_time"]) == (1, 2, None, 1, None, None, B0)
    clock = dt.datetime(2024, 6, 1, 8, 30)
    stamped = ingest.posted_behaviors(_messages(spark, payloads), now=clock).collect()
    assert [s["behavior_time"] for s in stamped] == [clock]


def test_published_messages_parse_back_to_the_rows(spark, sf0001):
    b = tables.behavior_log(spark, sf0001)
    msgs = ingest.event_messages_json(b)
    body = msgs.select("id", F.from_json("value", "userId bigint, videoId bigint, videoCategory string, "
                                         "likeType int, relayType int, viewingTime double, "
                                         "timestamp string").alias("j"))
    back = body.select("id", "j.userId", "j.videoId", "j.videoCategory", "j.likeType", "j.relayType",
                       "j.viewingTime", F.to_timestamp_ntz("j.timestamp", F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    want = b.select("id", "user_id", "video_id", "video_category", "like_type", "relay_type",
                    "viewing_time", "behavior_time")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    keys = msgs.select(F.json_object_keys("value").alias("k")).distinct().collect()
    assert [sorted(r["k"]) for r in keys] == [sorted(["userId", "videoId", "videoCategory", "likeType",
                                                      "relayType", "viewingTime", "timestamp"])]


def test_top_categories_break_ties_by_greater_name(spark):
    counts = spark.createDataFrame([("food", 3), ("pets", 3), ("news", 1)], "name string, value bigint")
    assert [r["name"] for r in counters.top_categories(counts).collect()] == ["pets", "food", "news"]


def test_stats_baseline_adds_only_to_events(spark):
    profiles = spark.createDataFrame([(1, 10)], "user_id bigint, total_watch_count bigint")
    live = spark.createDataFrame([(1, 1, 1, 0.0)], "user_id bigint, total_watch bigint, "
                                                   "total_like bigint, total_view_time double")
    assert tuple(counters.with_stats_baseline(live, profiles).first()) == (1, 11, 1, 0.0)


def test_empty_snapshot_is_zero_and_empty_arrays(spark):
    live = counters.LiveCounters(spark, new_workspace(spark, "empty-live"))
    row = counters.realtime_snapshot(live.total(), counters.top_categories(live.live_categories()),
                                     live.recent()).collect()
    assert len(row) == 1 and (row[0]["total_behaviors"], row[0]["category_top5"],
                              row[0]["recent_actions"]) == (0, [], [])


def test_snapshot_holds_the_total_the_top_five_and_the_newest_fifty(spark, odd):
    snapshot = entrypoints.realtime_snapshot(spark, odd).collect()
    rows = ingest.accepted_messages(tables.event_messages(spark, odd)).collect()
    counts = Counter(r["video_category"] for r in rows)
    top = sorted(((n, name) for name, n in counts.items()), reverse=True)[:5]
    assert len(snapshot) == 1 and snapshot[0]["total_behaviors"] == len(rows) > 50
    assert [(c["value"], c["name"]) for c in snapshot[0]["category_top5"]] == top
    # Repeated messages share a place in the order, so the actions are compared as a set of rows.
    newest = sorted(rows, key=lambda r: tuple((r[c] is not None, r[c]) for c in ingest.ARRIVAL_ORDER), reverse=True)[:50]
    want = [(r["user_id"], r["video_category"], "like" if r["like_type"] == 1 else "view") for r in newest]
    assert sorted((a["user_id"], a["category"], a["action"]) for a in snapshot[0]["recent_actions"]) == sorted(want)


def _topic_folder(spark, messages, parts, root):
    """Write ``messages`` as ``parts`` files, one per arrival slice."""
    folder = f"{root}/topic"
    n = messages.count()
    step = n // parts + 1
    for i in range(parts):
        part = messages.filter((F.col("arrival_id") >= i * step) & (F.col("arrival_id") < (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")
    return folder


def _batch_stats(messages):
    acc = ingest.accepted_messages(messages)
    return acc.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_watch"),
                                      F.count_if(F.col("like_type") == 1).alias("total_like"),
                                      F.sum("viewing_time").alias("total_view_time"))


def _close(a, b):
    a = sorted(tuple(r) for r in a.collect())
    b = sorted(tuple(r) for r in b.collect())
    return len(a) == len(b) and all(x[:3] == y[:3] and abs(x[3] - y[3]) < 1e-6 for x, y in zip(a, b))


@pytest.fixture()
def topic(spark, sf0001):
    messages = tables.event_messages(spark, sf0001).withColumn(
        "arrival_id", F.row_number().over(Window.orderBy(*ingest.ARRIVAL_ORDER)) - 1)
    root = new_workspace(spark, "topic-test")
    return messages, root


def test_stream_equals_batch_across_files_restarts_and_replays(spark, topic):
    messages, root = topic
    first = messages.filter(F.col("arrival_id") < 300)
    folder = _topic_folder(spark, first, 3, root)
    live = counters.LiveCounters(spark, f"{root}/state")
    source = lambda: ingest.read_topic_stream(spark, folder, max_files_per_trigger=1)
    live.run_until_caught_up(source())
    assert _close(live.live_user_stats(), _batch_stats(first))
    assert live.total().first()[0] == ingest.accepted_messages(first).count()

    # Restart with more data: only the new file is consumed.
    rest = messages.filter(F.col("arrival_id") >= 300)
    rest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part=999")
    live.run_until_caught_up(source())
    assert _close(live.live_user_stats(), _batch_stats(messages))

    # Replay the last committed batch: forget its commit and run again.
    for name in counters.COUNTERS:
        commits = f"{root}/state/checkpoints/{name}/commits"
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")
    live.run_until_caught_up(source())
    assert _close(live.live_user_stats(), _batch_stats(messages))
    assert live.total().first()[0] == ingest.accepted_messages(messages).count()
    acc = ingest.accepted_messages(messages)
    want = acc.orderBy(*[F.col(c).desc() for c in ingest.ARRIVAL_ORDER]).limit(50).select("user_id")
    got = live.recent().orderBy("rank")
    assert got.count() == 50
    assert [r[0] for r in got.select("user_id").collect()] == [r[0] for r in want.collect()]
    cats = live.live_categories()
    want_cats = acc.groupBy(F.col("video_category").alias("name")).agg(F.count(F.lit(1)).alias("value"))
    assert sorted(cats.collect()) == sorted(want_cats.collect())


def test_action_feed_cuts_globally_before_filtering_users(spark):
    # Made-up events: one from user 1, then fifty from user 2.
    payloads = ['{"userId":1,"likeType":1}'] + ['{"userId":2}'] * 50
    root = new_workspace(spark, "feed-test")
    msgs = _messages(spark, payloads)
    msgs.coalesce(1).write.parquet(f"{root}/topic/part=0")
    live = counters.LiveCounters(spark, f"{root}/state")
    live.run_until_caught_up(ingest.read_topic_stream(spark, f"{root}/topic"), ["recent"])
    feed = counters.action_feed(live.recent()).collect()
    assert not [r for r in feed if r["feed_user"] == 1]
    assert len([r for r in feed if r["feed_user"] is None]) == 20
    assert len([r for r in feed if r["feed_user"] == 2]) == 20


def test_rebased_per_user_counters_do_not_count_baseline_events_twice(spark, topic):
    messages, root = topic
    folder = _topic_folder(spark, messages, 2, root)
    times = sorted(r[0] for r in messages.select("broker_time").collect())
    cutoff = times[len(times) // 2]
    # The new baseline holds every accepted message up to the cutoff.
    before = _batch_stats(messages.filter(F.col("broker_time") <= cutoff)).select(
        "user_id", F.col("total_watch").alias("total_watch_count"))
    live = counters.LiveCounters(spark, f"{root}/rebased")
    live.run_until_caught_up(ingest.read_topic_stream(spark, folder), ["user_stats", "total"], since=cutoff)
    merged = counters.with_stats_baseline(live.live_user_stats(), before).select("user_id", "total_watch")
    everything = _batch_stats(messages).select("user_id", "total_watch")
    assert sorted(merged.collect()) == sorted(everything.collect())
    assert live.total().first()[0] == ingest.accepted_messages(messages).count()


def test_unfinished_folders_leave_the_counters_unchanged(spark, topic):
    messages, root = topic
    folder = _topic_folder(spark, messages, 3, root)
    live = counters.LiveCounters(spark, f"{root}/state")
    live.run_until_caught_up(ingest.read_topic_stream(spark, folder, max_files_per_trigger=1))
    read = lambda: [sorted(map(str, frame.collect())) for frame in (
        live.live_user_stats(), live.live_user_categories(), live.live_categories(), live.total(), live.recent())]
    before = read()
    # A crash during the next batch leaves its folder without an end mark and its offsets without a commit.
    last = max(int(f) for f in os.listdir(f"{root}/state/checkpoints/recent/commits") if f.isdigit())
    unfinished = f"{root}/state/recent/{(last + 1) % 2}"
    os.remove(f"{unfinished}/_SUCCESS")
    os.makedirs(f"{unfinished}/_temporary")
    for name in counters.COUNTERS:
        offsets = f"{root}/state/checkpoints/{name}/offsets"
        shutil.copy(f"{offsets}/{last}", f"{offsets}/{last + 1}")
    assert read() == before
