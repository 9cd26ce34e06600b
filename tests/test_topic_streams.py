"""Archive and rankings of the live topic under other batches, restarts and replays; all messages are made up."""

import datetime as dt
import json
import os
import random
import shutil


from reelsight import entrypoints, schemas
from reelsight.session import new_workspace
from reelsight.streaming.archive import TopicArchive, archive_rows
from reelsight.streaming.ingest import read_topic_stream, record_topic
from reelsight.streaming.trending import TrendingVideos, daily_viewers

NOON = dt.datetime(2024, 4, 10, 12)


def messages(spark, n=400):
    draw = random.Random(8)
    payloads = []
    for i in range(n):
        time = NOON - dt.timedelta(hours=draw.choice([0, 1, 30, 100]))
        body = {"userId": draw.randrange(30), "videoId": str(draw.randrange(8)), "videoCategory": draw.choice(["a", None, "A "]),
                "likeType": draw.choice([0, 1, "x", None]), "viewingTime": draw.choice([0, 5, 5.5, None]),
                "timestamp": draw.choice([time.isoformat(), f"{time.isoformat()}.250", None, "soon"])}
        payloads.append(draw.choice([json.dumps(body)] * 8 + [json.dumps(body)[:-9], "not json", None, json.dumps(body | {"userId": 1.5})]))
    payloads += draw.sample(payloads, 80)
    rows = [(i, 0, i, NOON + dt.timedelta(minutes=i), payload) for i, payload in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)


def contents(frame):
    return sorted(map(str, frame.select(sorted(frame.columns)).collect()))


def forget_last_commit(root):
    """Make a stream believe that its last micro-batch never ended, so that it runs again."""
    commits = f"{root}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    return last


def run_in_pieces(spark, job, topic):
    """Feed the topic in two runs of several micro-batches, then replay the last one and send a file again."""
    record_topic(topic.where("arrival_id % 3 = 0").coalesce(1), f"{job.root}/topic", per_file=60)
    for more in (topic.where("arrival_id % 3 <> 0").coalesce(1), None):
        job.start(read_topic_stream(spark, f"{job.root}/topic", 2), {"availableNow": True}).awaitTermination()
        if more is not None:
            more.write.mode("append").option("maxRecordsPerFile", 60).parquet(f"{job.root}/topic")
    assert forget_last_commit(job.root) >= 3
    again = next(name for name in os.listdir(f"{job.root}/topic") if name.endswith(".parquet"))
    job.start(read_topic_stream(spark, f"{job.root}/topic", 2), {"availableNow": True}).awaitTermination()
    shutil.copy(f"{job.root}/topic/{again}", f"{job.root}/topic/again-{again}")
    job.start(read_topic_stream(spark, f"{job.root}/topic", 2), {"availableNow": True}).awaitTermination()


def test_archive_is_the_same_however_messages_arrive(spark):
    topic = messages(spark)
    archive = TopicArchive(spark, new_workspace(spark, "archive-test"))
    assert archive.clean().count() == archive.quarantine().count() == 0
    run_in_pieces(spark, archive, topic)
    rows = archive_rows(topic)
    assert contents(archive.clean()) == contents(rows.where("usable").select(schemas.CLEAN_LAYER.names).distinct())
    bad = rows.where("not usable").select("payload", "topic_partition", "topic_offset")
    assert contents(archive.quarantine()) == contents(bad) and bad.count() > 50
    assert archive.clean().where("dt <> date_format(behavior_time, 'yyyy-MM-dd')").count() == 0


def test_rankings_equal_a_batch_count(spark):
    topic = messages(spark)
    trending = TrendingVideos(spark, new_workspace(spark, "trending-test"), limit=3)
    assert trending.ranking().count() == 0
    run_in_pieces(spark, trending, topic)
    viewers = {}
    for row in daily_viewers(topic).collect():
        viewers.setdefault(row.day, []).append((-row.viewers, row.video_id))
    want = {(day, rank, video, -n) for day, own in viewers.items() for rank, (n, video) in enumerate(sorted(own)[:3], 1)}
    assert set(map(tuple, trending.ranking().collect())) == want and len(viewers) > 2


def test_recorded_topics_are_read_in_few_micro_batches(spark, tmp_path):
    folder, root = str(tmp_path), new_workspace(spark, "few_batches")
    spark.range(0, 200_000, 1, 1).selectExpr("id as arrival_id", "0 as topic_partition", "id as topic_offset",
                                             "timestamp_ntz'2024-04-10 12:00:00' as broker_time", "'{}' as payload") \
        .write.parquet(f"{folder}/event_messages.parquet")
    (entrypoints._bounded_topic(spark, folder, root).writeStream.format("noop").option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    assert [name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_only_one_pass_of_a_batch_reports_on_all_parts_of_the_state(spark):
    parts = 12 * spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        archive = TopicArchive(spark, new_workspace(spark, "archive-traffic"))
        record_topic(messages(spark).coalesce(1), f"{archive.root}/topic")
        query = archive.start(read_topic_stream(spark, f"{archive.root}/topic"), {"availableNow": True})
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info and info.numCompletedTasks]
    assert sorted(tasks)[-1] == parts and tasks.count(parts) == 1
