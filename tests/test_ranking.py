import datetime as dt

from rows import T0, behavior, videos
from reelsight.operators import ranking


def test_hot_videos_requires_a_positive_limit(spark):
    import pytest
    with pytest.raises(ValueError):
        ranking.hot_videos(videos(spark, []), 0)


def test_hot_videos_null_counters_last_and_two_categories_take_two_ranks(spark):
    v = videos(spark, [(1, "a", "a", 0, None), (2, "a", "a", 0, 5), (2, "b", "b", 0, 5),
                       (3, None, None, 0, 5)])
    out = [(r["rank"], r["id"], r["category"]) for r in ranking.hot_videos(v, 3).collect()]
    assert out == [(1, 2, "a"), (2, 2, "b"), (3, 3, None)]


def test_user_history_is_newest_first_and_capped(spark):
    rows = [(i, 1, i, "food", 0, 0, 60.0, T0 + dt.timedelta(minutes=i), T0) for i in range(120)]
    rows.append((500, 1, 1, "food", 0, 0, 60.0, None, T0))
    from rows import fact
    out = ranking.user_history(fact(spark, rows), 100).orderBy("rank").collect()
    assert len(out) == 100 and out[0]["id"] == 119 and out[-1]["id"] == 20


def test_live_counts_replace_history_per_user(spark):
    live = spark.createDataFrame([(1, "food", 1)], "user_id bigint, video_category string, cnt bigint")
    hist = spark.createDataFrame([(1, 1, "food", 9), (1, 2, "pets", 4), (2, 1, "news", 3)],
                                 "user_id bigint, rank int, name string, value bigint")
    out = sorted(tuple(r) for r in ranking.user_interests(live, hist).collect())
    assert out == [(1, 1, "food", 1), (2, 1, "news", 3)]


def test_interest_weights(spark):
    rows = [(1, 1, "a", 100), (1, 2, "b", 10), (1, 3, "c", 1), (2, 1, "a", 1), (2, 2, "b", 1)]
    df = spark.createDataFrame(rows, "user_id bigint, rank int, name string, count bigint")
    got = {(r["user_id"], r["name"]): r["weight"] for r in ranking.interest_weights(df).collect()}
    assert got[(1, "a")] == 1.0 and abs(got[(1, "b")] - 0.5) < 1e-12 and got[(1, "c")] == 0.2
    assert got[(2, "a")] == 0.5 and got[(2, "b")] == 0.5


def test_hourly_dense_fills_gaps_and_drops_null_hour(spark):
    rows = [(1, 1, "f", 0, 0, 1.0, dt.datetime(2024, 4, 1, 3))] * 7 + [(1, 1, "f", 0, 0, 1.0, None)] * 2
    out = ranking.hourly_dense(behavior(spark, rows)).orderBy("hour").collect()
    assert len(out) == 24 and sum(r["count"] for r in out) == 7 and out[3]["count"] == 7
    per_user = ranking.user_hourly_dense(behavior(spark, rows[-2:])).collect()
    assert len(per_user) == 24 and sum(r["count"] for r in per_user) == 0


def test_engagement_report_rounds_half_up(spark):
    stats = spark.createDataFrame(
        [("food", 1520.5, 0.35, 0.12), ("tourism", 2100.0, 0.28, 0.08)],
        "category string, avg_view_time double, like_rate double, relay_rate double")
    out = [tuple(r) for r in ranking.engagement_report(stats).collect()]
    assert out == [(1, "food", 25.3, 35.0, 12.0), (2, "tourism", 35.0, 28.0, 8.0)]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from reelsight import tables
    b = tables.behavior_log(spark, sf001)
    a = ranking.user_history(b, 100)
    c = ranking.user_history(b.repartition(17, "video_id"), 100)
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0


def test_densifying_a_trend_equals_the_dense_counts_from_events(spark, odd):
    from reelsight import tables
    from reelsight.operators import metrics
    b = tables.behavior_log(spark, odd)
    pairs = [(ranking.densify_hours(metrics.hourly_trend(b)), ranking.hourly_dense(b)),
             (ranking.densify_hours(metrics.user_hourly_trend(b), ["user_id"]), ranking.user_hourly_dense(b))]
    for got, want in pairs:
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    only_null = behavior(spark, [(1, 1, "f", 0, 0, 1.0, None)])
    dense = ranking.densify_hours(metrics.user_hourly_trend(only_null), ["user_id"]).collect()
    assert len(dense) == 24 and sum(r["count"] for r in dense) == 0
