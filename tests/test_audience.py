"""Audience, sequences, catalogue and evaluation on random histories against plain loops."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rows import fact, videos
from reelsight.operators import audience, evaluation, recommend, sequences
from reelsight.plans.catalog import refresh_catalog
from reelsight.plans.serving import ServingDatabase
from reelsight.session import new_workspace

START = dt.datetime(2024, 3, 1)


def history(seed, n=1500, users=12, shown=15, hours=24 * 60):
    """Made-up fact rows: one busy viewer, equal times, repeated rows, likes without viewing, missing times."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        user = 0 if draw.random() < 0.3 else draw.randrange(users)
        time = None if draw.random() < 0.05 else START + dt.timedelta(hours=draw.randrange(hours))
        rows.append((i, user, draw.randrange(shown), draw.choice(["a", "A", "", None]), draw.choice([0, 1, None]), draw.choice([0, 1]),
                     draw.choice([0.0, None, 30.0, 9000.0]), time, START))
    return rows + [(n + i, *row[1:]) for i, row in enumerate(rows[::7])]


def test_up_next_equals_a_plain_loop(spark):
    rows = history(1)
    views = defaultdict(set)
    for _, user, video, _, _, _, seconds, time, _ in rows:
        if time and seconds:
            views[user].add((time, video))
    followers = defaultdict(set)
    for user, seen in views.items():
        for (_, one), (_, other) in zip(sorted(seen), sorted(seen)[1:]):
            if one != other:
                followers[one, other].add(user)
    want = set()
    for video in range(15):
        best = sorted((-len(own), other) for (one, other), own in followers.items() if one == video)[:3]
        want |= {(video, rank, other, -n) for rank, (n, other) in enumerate(best, 1)}
    assert set(map(tuple, sequences.up_next(fact(spark, rows), 3).collect())) == want


def test_audience_laws(spark):
    rows = history(2, users=40)
    frame = fact(spark, rows)
    report = audience.audience_report(frame).collect()
    assert all(r.new_viewers <= r.active_viewers <= r.active_7d <= r.active_30d for r in report)
    users = {row[1] for row in rows if row[7]}
    assert sum(r.new_viewers for r in report) == len(users)
    assert sum(r.behaviors for r in report) == sum(row[7] is not None for row in rows)
    retention = audience.viewer_retention(frame).collect()
    firsts = [r for r in retention if r.weeks_later == 0]
    assert all(r.retention == 1 for r in firsts) and sum(r.cohort_size for r in firsts) == len(users)
    assert all(r.cohort_week.weekday() == 0 and 0 < r.retention <= 1 for r in retention)
    assert audience.audience_report(frame.limit(0)).count() == audience.viewer_retention(frame.limit(0)).count() == 0


def test_interest_tags_of_repeated_and_untagged_videos(spark):
    catalogue = videos(spark, [(1, "a", "a,b,,b", 0, 0), (1, "b", "b,c", 0, 0), (2, "a", "a", 0, 0), (3, "x", None, 0, 0)])
    cleaned = spark.createDataFrame([(7, 1), (7, 2), (8, 3), (9, 4), (10, None)], "user_id bigint, video_id bigint")
    found = dict(map(tuple, sequences.viewer_interest_tags(cleaned, catalogue, 2).collect()))
    assert found == {7: "a,b", 8: None, 9: None, 10: None}


def test_catalogue_refresh_twice_changes_nothing(spark):
    db = ServingDatabase.open(spark, new_workspace(spark, "catalogue-test"))
    db.videos.replace(videos(spark, [(1, "a", "a,b", 9, 55), (1, "b", None, 0, None), (99, None, "t", None, 7)]))
    db.users.replace(spark.createDataFrame([(1, "Ann "), (77, None)], "id bigint, username string"))
    rows = fact(spark, history(3))
    first = sorted(map(tuple, refresh_catalog(db, rows).collect()), key=str)
    accounts = sorted(map(tuple, db.users.read().collect()))
    assert sorted(map(tuple, refresh_catalog(db, rows).collect()), key=str) == first
    assert sorted(map(tuple, db.users.read().collect())) == accounts and dict(accounts) == {
        **{user: f"user_{user}" for user in range(12)}, 1: "Ann ", 77: None}
    pairs = Counter(video for _, video in {(row[1], row[2]) for row in history(3) if row[6]})
    assert {row[0]: row[4] for row in first} == {**pairs, 99: 0} and len(first) == 15 + 2


def test_later_rows_never_reach_training(spark):
    cutoff = "2024-04-01 00:00:00"
    rows = history(4)
    other = [row if row[7] is None or row[7] < dt.datetime(2024, 4, 1) else (*row[:2], row[2] + 100, *row[3:]) for row in rows]
    ratings = [recommend.interaction_ratings(evaluation.clean_pairs(evaluation.split_by_time(fact(spark, own), cutoff)[0]))
               for own in (rows, other)]
    assert ratings[0].exceptAll(ratings[1]).count() == ratings[1].exceptAll(ratings[0]).count() == 0 < ratings[0].count()


def test_evaluation_equals_a_plain_count(spark):
    rows = history(5, n=300, users=30, shown=40)
    cut = dt.datetime(2024, 4, 1)
    frame = fact(spark, rows)
    trained = {(r.user_id, r.video_id) for r in recommend.interaction_ratings(
        evaluation.clean_pairs(frame.where(F.col("behavior_time").isNull() | (F.col("behavior_time") < F.lit(cut))))).collect()}
    seen = {(row[1], row[2]) for row in rows if row[6] and (row[7] is None or row[7] < cut)}
    tested = {(row[1], row[2]) for row in rows if row[6] and row[7] and row[7] >= cut} - seen
    tested = {pair for pair in tested if pair[0] in {user for user, _ in trained}}
    watched = Counter(video for _, video in trained)
    popular = set(sorted(watched, key=lambda video: (-watched[video], video))[:5])
    per_user = defaultdict(list)
    for user, video in tested:
        per_user[user].append(video in popular)
    row = evaluation.evaluate_recommender(frame, cut, n=5, max_iter=2, rank=2).first()
    assert (row.test_users, row.test_pairs) == (len(per_user), len(tested))
    assert abs(row.popular_hit_rate - sum(map(any, per_user.values())) / len(per_user)) < 1e-9
    assert abs(row.popular_recall - sum(sum(own) / len(own) for own in per_user.values()) / len(per_user)) < 1e-9
    assert 0 <= row.model_recall <= row.model_hit_rate <= 1
    empty = evaluation.evaluate_recommender(frame, "2030-01-01 00:00:00", n=5, max_iter=1, rank=2).first()
    assert tuple(empty) == (0, 0, None, None, None, None)
