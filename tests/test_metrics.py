from rows import T0, behavior, videos
from reelsight.operators import metrics


def _events(user, n, like=0):
    return [(user, v, "food", like, 0, 60.0, T0) for v in range(n)]


def test_activity_levels_at_every_threshold(spark):
    counts = [4, 5, 19, 20, 49, 50, 99, 100]
    rows = [r for i, n in enumerate(counts) for r in _events(i + 1, n)]
    prof = metrics.user_profile(behavior(spark, rows)).orderBy("user_id").collect()
    assert [r["active_level"] for r in prof] == [1, 2, 2, 3, 3, 4, 4, 5]
    dist = metrics.activity_distribution(metrics.user_profile(behavior(spark, rows))).collect()
    assert [(r["level"], r["count"]) for r in dist] == [(5, 1), (4, 2), (3, 2), (2, 2), (1, 1)]


def test_profile_and_dashboard_like_rates_use_different_denominators(spark):
    rows = [(1, 1, "food", 1, 0, 60.0, T0), (1, 2, "food", 0, 0, 60.0, T0),
            (1, 3, "food", None, 0, 60.0, T0)]
    b = behavior(spark, rows)
    assert abs(metrics.user_profile(b).first()["like_rate"] - 1 / 3) < 1e-12
    assert abs(metrics.behavior_stats(b).first()["like_rate"] - 1 / 2) < 1e-12


def test_coverage_without_users_then_above_one(spark):
    users = spark.createDataFrame([], "id bigint, username string")
    lists = spark.createDataFrame([(1, "7")], "user_id bigint, video_ids string")
    row = metrics.recommend_coverage(users, lists).first()
    assert (row["total_users"], row["coverage"], row["uncovered"]) == (0, 0.0, 0)
    users = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, username string")
    lists = spark.createDataFrame([(1, "7"), (2, "8"), (3, "9")], "user_id bigint, video_ids string")
    row = metrics.recommend_coverage(users, lists).first()
    assert (row["total_recommends"], row["coverage"], row["uncovered"]) == (3, 1.5, 0)


def test_user_summary_counts_only_flag_one_and_zero_fills_unknown_users(spark):
    rows = [(1, 1, "food", 1, 0, 60.0, T0), (1, 2, "pets", 2, 0, None, T0)]
    users = spark.createDataFrame([(1, "a"), (9, "b")], "id bigint, username string")
    out = {r["user_id"]: r for r in metrics.user_summary(behavior(spark, rows), users).collect()}
    assert out[1]["total_likes"] == 1 and out[1]["total_categories"] == 2
    assert out[1]["total_view_time"] == 60.0 and out[1]["total_view_minutes"] == 1.0
    assert tuple(out[9])[1:] == (0, 0, 0.0, 0.0, 0)


def test_global_summary_on_empty_tables(spark):
    b = behavior(spark, [])
    v = videos(spark, [])
    u = spark.createDataFrame([], "id bigint, username string")
    assert tuple(metrics.global_summary(v, u, b).first()) == (0, 0, 0, 0)


def test_category_case_and_spaces_are_distinct_groups(spark):
    rows = [(1, 1, c, 0, 0, 60.0, T0) for c in ("Music", "music", " music", None)]
    stats = metrics.behavior_stats(behavior(spark, rows)).collect()
    assert [r["category"] for r in stats] == [" music", "Music", "music", None]


def test_user_dashboard_hourly_profile_skips_null_times(spark):
    rows = [(1, 1, "food", 0, 0, 60.0, T0), (1, 2, "food", 0, 0, 60.0, None),
            (1, 3, None, 0, 0, 60.0, T0)]
    row = metrics.user_dashboard(behavior(spark, rows)).first()
    assert row["total_behaviors"] == 3 and sum(row["hourly"]) == 2 and row["hourly"][10] == 2
    assert [(c["name"], c["value"]) for c in row["categories"]] == [("food", 2), (None, 1)]


def test_single_user_views_match_the_all_user_results(spark, sf001):
    from pyspark.sql import functions as F
    from reelsight import tables
    b = tables.behavior_log(spark, sf001)
    u = tables.viewer_accounts(spark, sf001)
    uid = b.groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    for fn in (metrics.user_category_distribution, metrics.user_behavior_stats,
               metrics.user_hourly_trend, metrics.user_dashboard):
        one = fn(b, user_id=uid)
        every = fn(b).filter(F.col("user_id") == uid)
        assert one.exceptAll(every).count() == 0 and every.exceptAll(one).count() == 0
    one = metrics.user_summary(b, u, user_id=uid).collect()
    assert one == metrics.user_summary(b, u).filter(F.col("user_id") == uid).collect()
    missing = metrics.user_summary(b, u, user_id=-5).collect()
    assert [tuple(r) for r in missing] == [(-5, 0, 0, 0.0, 0.0, 0)]
    plan = metrics.user_hourly_trend(b, user_id=uid)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id" in plan


def test_rollups_of_the_shared_preaggregate_equal_the_direct_results(spark, odd):
    from reelsight import tables
    from oracle import normalized, _close
    b = tables.behavior_log(spark, odd)
    u = tables.viewer_accounts(spark, odd)
    v = tables.video_catalog(spark, odd)
    base = metrics.engagement_base(b)
    pairs = [
        (metrics.behavior_stats(b), metrics.behavior_stats_from_base(base)),
        (metrics.user_behavior_stats(b), metrics.user_behavior_stats_from_base(base)),
        (metrics.hourly_trend(b), metrics.hourly_trend_from_base(base)),
        (metrics.user_hourly_trend(b), metrics.user_hourly_trend_from_base(base)),
        (metrics.user_category_distribution(b), metrics.user_category_distribution_from_base(base)),
        (metrics.user_summary(b, u), metrics.user_summary_from_base(base, u)),
        (metrics.global_summary(v, u, b), metrics.global_summary_from_base(v, u, base)),
    ]
    for direct, rolled in pairs:
        assert direct.columns == rolled.columns and direct.dtypes == rolled.dtypes
        a, c = normalized(direct.collect()), normalized(rolled.collect())
        assert len(a) == len(c) and all(_close(x, y) for x, y in zip(a, c))
