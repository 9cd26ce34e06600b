"""Physical plan shape: JVM-only expressions, early limits, pruned scans."""

import pytest

from reelsight import entrypoints as ep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", ["behavior_stats", "user_summary", "user_dashboard", "clean_events",
                                  "clean_pairs", "normalize_ods", "user_history", "user_hourly_dense",
                                  "approx_category_reach", "approx_view_time_quantiles",
                                  "dense_id_index", "interaction_ratings", "user_engagement_report"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(ep, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_per_user_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(ep.user_history(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_narrow_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(ep.hourly_trend(spark, sf0001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<behavior_time:timestamp_ntz>"


def test_global_top_k_is_a_distributed_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(ep.approx_hot_videos(spark, sf0001))


def test_dedup_aggregates_partially_before_the_shuffle(spark, sf0001):
    plan = _plan(ep.clean_pairs(spark, sf0001))
    assert "partial_max" in plan


# Results whose plans may hold a window without a partition key, and why the
# rows it sees are bounded: a top-k limit, the 50-row recent-actions
# snapshot, the five activity levels, one row per dense-id bucket, or one
# row per distinct category of an aggregate.
UNPARTITIONED_OK = {
    "action_feed": "50-row snapshot", "realtime_snapshot": "50-row snapshot",
    "stream_recent_actions": "50-row snapshot", "stream_top_categories": "top 5",
    "approx_hot_videos": "top 20", "hot_videos": "top 20", "hot_videos_by_views": "top 20",
    "model_feed": "top 20 hot videos", "activity_share": "five levels",
    "dense_id_index": "one row per bucket", "behavior_stats": "one row per category",
    "category_distribution": "one row per category", "distribution_share": "one row per category",
    "engagement_report": "one row per category", "audience_report": "one row per calendar day",
    "recommender_evaluation": "top 50", "peak_viewers": "one row per calendar day",
}


def test_every_result_stays_in_the_jvm_and_windows_are_partitioned(spark, sf0001):
    import json

    from reelsight.__main__ import available
    for name, fn in sorted(available().items()):
        df = fn(spark, sf0001)
        assert not any(node in _plan(df) for node in PYTHON_NODES), name
        nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
        unpartitioned = [n for n in nodes
                         if n["class"].endswith("logical.Window") and not n.get("partitionSpec")]
        assert not unpartitioned or name in UNPARTITIONED_OK, name
