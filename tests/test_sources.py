import datetime as dt
import os

from pyspark.sql import functions as F

from rows import T0, behavior, raw_text
from reelsight import tables
from reelsight.operators import cleaning
from reelsight.session import new_workspace
from reelsight.sources import relational


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_and_restore_replace_rows_and_keep_the_definition(spark, sf0001):
    from reelsight.plans.serving import ServingDatabase
    db = ServingDatabase.open(spark, new_workspace(spark, "db-test"))
    users = spark.createDataFrame([(1, "x"), (2, None)], "id bigint, username string")
    relational.publish(db.users, spark.createDataFrame([(9, "old")], "id bigint, username string"))
    once = relational.publish(db.users, users).collect()
    twice = relational.publish(db.users, users).collect()
    assert sorted(once, key=str) == sorted(twice, key=str) == sorted(users.collect(), key=str)
    cleaned = behavior(spark, [(1, 7, "a", 0, 0, 60.0, T0)])
    db.behavior.replace(tables.behavior_log(spark, sf0001))
    relational.restore_table(db.behavior, cleaned)
    restored = relational.restore_table(db.behavior, cleaned)
    assert _same(restored, cleaned)
    row = db.behavior.read().first()
    assert row["created_at"] is not None and row["id"] is None


def test_range_scan_does_not_depend_on_split_or_bounds(spark, sf001):
    from reelsight import entrypoints
    b = tables.behavior_log(spark, sf001)
    table = entrypoints._external_fact_table(spark, sf001)
    lo, hi = b.agg(F.min("id"), F.max("id")).first()
    for parts, lower, upper in ((1, lo, hi), (7, lo, hi), (5, lo + (hi - lo) // 3, lo + (hi - lo) // 2),
                                (4, -10, 10)):
        got = table.read_id_ranges("id", lower, upper, parts)
        assert got.count() == b.count() and _same(got, b)


def test_raw_file_scan_declares_its_schema(spark):
    path = new_workspace(spark, "raw-file") + "/raw"
    rows = raw_text(spark, [(1, 7, "food", 0, 0, "2024-04-15 10:00:00", 60.0),
                            (2, 8, " pets", 1, 0, "oops", 30.0)])
    from reelsight.sources.raw import read_raw_file, write_raw_file
    write_raw_file(rows.withColumnRenamed("behavior_time", "time"), path)
    got = read_raw_file(spark, path)
    assert dict(got.dtypes)["time"] == "timestamp_ntz"
    assert sorted((r["user_id"], r["video_category"], r["time"]) for r in got.collect()) == [
        (1, "food", T0), (2, " pets", None)]
    assert cleaning.clean_events(got).count() == 2
    inferred = read_raw_file(spark, path, infer=True)
    assert inferred.dtypes == got.dtypes
    assert sorted(inferred.collect()) == sorted(got.collect())
