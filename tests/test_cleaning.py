import datetime as dt

from rows import T0, behavior, raw_text, watch_log
from reelsight.operators import cleaning


def _raw(spark, rows):
    return cleaning.parse_raw_events(raw_text(spark, rows))


def test_first_run_keeps_repeat_views_at_two_times_refresh_keeps_the_later(spark):
    t1, t2 = "2024-04-15 10:00:00", "2024-04-15 11:00:00"
    raw = _raw(spark, [(1, 7, "food", 0, 0, t1, 60.0), (1, 7, "food", 0, 0, t2, 30.0)])
    assert cleaning.clean_events(raw).count() == 2
    pairs = cleaning.clean_pairs(cleaning.clean_events(raw)).collect()
    assert len(pairs) == 1 and pairs[0]["viewing_time"] == 30.0
    assert pairs[0]["behavior_time"] == dt.datetime(2024, 4, 15, 11)


def test_null_zero_and_negative_viewing_times_are_dropped_by_all_three_rules(spark):
    rows = [(1, 7, "food", 0, 0, "2024-04-15 10:00:00", v) for v in (None, 0.0, -1.0)]
    raw = _raw(spark, rows)
    assert cleaning.clean_events(raw).count() == 0
    assert cleaning.clean_pairs(raw.withColumnRenamed("time", "behavior_time")).count() == 0
    ods = watch_log(spark, [r + ("2024-04-15",) for r in rows])
    assert cleaning.normalize_ods(ods).count() == 0


def test_null_video_is_dropped_only_by_the_first_run_rule(spark):
    rows = [(1, None, "food", 0, 0, "2024-04-15 10:00:00", 60.0)]
    raw = _raw(spark, rows)
    assert cleaning.clean_events(raw).count() == 0
    assert cleaning.clean_pairs(raw.withColumnRenamed("time", "behavior_time")).count() == 1
    assert cleaning.normalize_ods(watch_log(spark, [rows[0] + ("d",)])).count() == 1


def test_normalize_merges_null_and_unknown_category_and_keeps_bad_times(spark):
    rows = [(1, 7, None, None, 0, "2024-04-15 10:00:00", 60.0, "d"),
            (1, 7, "unknown", 0, None, "2024-04-15 10:00:00.0", 60.0, "d"),
            # A landed header line and a row whose time is not a time.
            (None, None, "video_category", None, None, "time", None, "d"),
            (2, 8, "pets", 1, 0, "oops", 30.0, "d"),
            (2, 8, "pets", 1, 0, "oops", 30.0, "e")]
    out = cleaning.normalize_ods(watch_log(spark, rows)).orderBy("user_id", "dt").collect()
    assert len(out) == 3
    assert (out[0]["video_category"], out[0]["like_type"], out[0]["relay_type"]) == ("unknown", 0, 0)
    assert out[0]["behavior_time"] == T0
    assert out[1]["behavior_time"] is None and [r["dt"] for r in out[1:]] == ["d", "e"]


def test_time_text_parsing_is_strict(spark):
    texts = ["2024-04-15 10:00:00", "2024-04-15 10:00:00.123", "2024/04/15 10:00", "oops", "",
             None, "2024-02-30 10:00:00", "2024-04-15T10:00:00", " 2024-04-15 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(cleaning.parse_clock_text("t")).collect()]
    assert got == [T0, T0] + [None] * 7


def test_greatest_row_wins_with_nulls_lowest_and_text_by_code_point(spark):
    base = (1, 7)
    rows = [base + ("b", 0, 0, 60.0, T0), base + ("a", 1, 0, 60.0, T0),
            base + (None, 1, 0, 60.0, T0), base + ("Z", 1, None, 60.0, T0)]
    out = cleaning.clean_pairs(behavior(spark, rows)).collect()
    assert len(out) == 1 and out[0]["video_category"] == "a" and out[0]["like_type"] == 1


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, sf001):
    from reelsight import tables
    b = tables.behavior_log(spark, sf001)
    once = cleaning.clean_pairs(b)
    twice = cleaning.clean_pairs(once)
    shuffled = cleaning.clean_pairs(b.repartition(13, "video_id"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and once.count() == shuffled.count()
    first = cleaning.clean_events(cleaning.parse_raw_events(tables.watch_log(spark, sf001)))
    again = cleaning.clean_events(first.withColumnRenamed("behavior_time", "time"))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_video_dimension_keeps_two_categories_of_one_video(spark):
    rows = [(1, 7, "food", 0, 0, 60.0, T0), (2, 7, "pets", 0, 0, 60.0, T0),
            (3, 7, "food", 0, 0, 60.0, T0)]
    dim = cleaning.video_dimension(behavior(spark, rows), count_views=True).orderBy("category").collect()
    assert [(r["id"], r["category"], r["tags"], r["view_count"]) for r in dim] == [
        (7, "food", "food", 2), (7, "pets", "pets", 1)]
    zero = cleaning.video_dimension(behavior(spark, rows))
    assert {r["view_count"] for r in zero.collect()} == {0}


def test_user_dimension_names(spark):
    rows = [(100000000000, 7, "food", 0, 0, 60.0, T0)]
    out = cleaning.user_dimension(behavior(spark, rows)).collect()
    assert out[0]["username"] == "user_100000000000"
    assert out[0]["id"] == 100000000000
