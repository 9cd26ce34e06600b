"""Posted behaviours appended to the facts and published; all bodies are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from reelsight import entrypoints, schemas, tables
from reelsight.plans.ingest import append_posts, ingest_posts
from reelsight.plans.serving import ServingDatabase
from reelsight.schemas import BEHAVIOR_FIELDS
from reelsight.session import new_workspace
from reelsight.streaming.ingest import posted_behaviors

NOON = dt.datetime(2024, 4, 10, 12)


def posts(spark, n):
    body = json.dumps({"userId": 1, "videoId": 2, "videoCategory": "a, b"})
    rows = [(None, i % 3, i // 3, NOON + dt.timedelta(minutes=i) if i != 1 else None, body if i % 5 else "not json") for i in range(n)]
    return spark.createDataFrame(rows + rows[-2:], schemas.EVENT_MESSAGES)


def test_new_ids_follow_the_old_ones_without_gaps(spark):
    db = ServingDatabase.open(spark, new_workspace(spark, "posts-test"))
    assert append_posts(posts(spark, 1), db.behavior).count() == 0
    first = append_posts(posts(spark, 400), db.behavior, above=1000).collect()
    assert sorted(row.id for row in first) == list(range(1001, 1001 + len(first))) and len(first) == 322
    times = [row.behavior_time for row in sorted(first, key=lambda row: row.id)]
    hours = [time.replace(minute=0) for time in times[1:]]
    assert times[0] is None and hours == sorted(hours)
    again = append_posts(posts(spark, 9), db.behavior, now=NOON).collect()
    assert sorted(row.id for row in again) == list(range(1323, 1323 + len(again)))
    assert db.behavior.read().count() == len(first) + len(again)


def test_each_appended_row_is_published(spark):
    db = ServingDatabase.open(spark, new_workspace(spark, "posts-test"))
    facts = ingest_posts(posts(spark, 20), db.behavior, f"{db.root}/topic")
    sent = spark.read.schema("id bigint, value string").json(f"{db.root}/topic").collect()
    assert sorted(row.id for row in sent) == sorted(row.id for row in facts.collect())
    assert all(json.loads(row.value)["videoCategory"] == "a, b" and len(json.loads(row.value)) == 7 for row in sent)


def test_ingestion_keeps_every_old_fact_and_adds_every_accepted_post(spark, odd):
    old = tables.behavior_log(spark, odd)
    last = old.agg(F.max("id")).first()[0]
    facts = entrypoints.behavior_ingest(spark, odd)
    new = facts.where(F.col("id") > last)
    assert sorted(map(str, facts.where(f"id is null or id <= {last}").collect())) == sorted(map(str, old.collect()))
    want = posted_behaviors(tables.event_messages(spark, odd)).select(*BEHAVIOR_FIELDS)
    assert sorted(map(str, new.select(*BEHAVIOR_FIELDS).collect())) == sorted(map(str, want.collect()))
    assert new.select("id").distinct().count() == want.count() > 0
