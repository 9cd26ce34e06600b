import math

import pytest
from pyspark.sql import functions as F

from rows import T0, behavior, videos
from reelsight import tables
from reelsight.operators import cleaning, recommend


def test_ratings_weights_and_null_flags(spark):
    rows = [(1, 1, "a", 1, 1, 3000.0, T0), (1, 2, "a", 0, 0, 120.0, T0),
            (1, 3, "a", 0, 0, 12000.0, T0), (1, 4, "a", None, 0, 60.0, T0),
            (1, None, "a", 1, 0, 60.0, T0), (1, 5, "a", 0, 0, -3000.0, T0)]
    got = {r["video_id"]: r["rating"] for r in recommend.interaction_ratings(behavior(spark, rows)).collect()}
    assert got == {1: 3.5, 2: 0.02, 3: 2.0}


def test_dense_index_is_a_bijection_onto_zero_to_n_and_stable(spark, sf001):
    cleaned = cleaning.clean_pairs(tables.behavior_log(spark, sf001))
    for kind, col in (("user", "user_id"), ("video", "video_id")):
        idx = recommend.dense_id_index(cleaned, col, buckets=7)
        n = cleaned.select(col).dropna().distinct().count()
        stats = idx.agg(F.count("*"), F.count_distinct("raw_id"), F.min("idx"), F.max("idx"),
                        F.count_distinct("idx")).first()
        assert tuple(stats) == (n, n, 0, n - 1, n)
        again = recommend.dense_id_index(cleaned.repartition(5), col, buckets=7)
        assert idx.exceptAll(again).count() == 0
        assert dict(idx.dtypes)["idx"] == "int"


def _lists(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, video_ids string")


def test_candidate_lookup_skips_empty_tokens_and_repeats(spark):
    v = videos(spark, [(7, "a", "a", 0, 0), (4, "b", "b", 0, 0)])
    out = recommend.candidate_lookup(_lists(spark, [(1, "7,,7,9,4")]), v, limit=1).collect()
    assert [(r["pos"], r["id"]) for r in out] == [(1, 7)]
    out = recommend.candidate_lookup(_lists(spark, [(1, "7,,7,9,4")]), v, limit=2).orderBy("pos").collect()
    assert [(r["pos"], r["id"]) for r in out] == [(1, 7), (4, 4)]


def _diversify(spark, letters, limit):
    rows = [(1, i + 1, i + 100, c[0] if c[0] != "-" else None, c, 0, 0) for i, c in enumerate(letters)]
    cands = spark.createDataFrame(rows, "user_id bigint, pos int, id bigint, category string, "
                                        "tags string, duration int, view_count int")
    out = recommend.diversify_by_category(cands, limit).orderBy("rank").collect()
    return [r["tags"] for r in out]


def test_diversify_examples(spark):
    assert _diversify(spark, ["a1", "a2", "a3", "a4", "b1", "c1", "c2"], 6) == ["a1", "b1", "c1", "a2", "c2"]
    assert _diversify(spark, ["b1", "a1", "b2", "c1"], 2) == ["b1", "a1"]
    assert _diversify(spark, ["a1", "a2", "a3", "a4", "a5", "a6"], 4) == ["a1", "a2", "a3", "a4"]


def _loop_model(letters, limit):
    groups = {}
    for c in letters:
        key = "other" if c[0] in "-o" else c[0]
        groups.setdefault(key, []).append(c)
    cap = max(2, limit // len(groups))
    capped = [g[:cap] for g in groups.values()]
    out = []
    for r in range(cap):
        for g in capped:
            if r < len(g):
                out.append(g[r])
    return out[:limit]


def test_diversify_equals_a_plain_loop_on_random_lists(spark):
    import random
    rnd = random.Random(7)
    cases = []
    for user in range(60):
        n = rnd.randint(1, 25)
        letters = [rnd.choice("abcdo-") + str(i) for i in range(n)]
        cases.append((user, letters, rnd.randint(1, 12)))
    rows = [(u, i + 1, i + 1000, c[0] if c[0] not in "-o" else (None if c[0] == "-" else "other"),
             c, 0, 0) for u, letters, _ in cases for i, c in enumerate(letters)]
    cands = spark.createDataFrame(rows, "user_id bigint, pos int, id bigint, category string, "
                                        "tags string, duration int, view_count int")
    for user, letters, limit in cases[:20]:
        out = recommend.diversify_by_category(cands.filter(F.col("user_id") == user), limit)
        got = [r["tags"] for r in out.orderBy("rank").collect()]
        assert got == _loop_model(letters, limit), (letters, limit)


def test_feed_falls_back_to_hot_videos_and_unknown_ids_give_nothing(spark):
    v = videos(spark, [(7, "a", "a", 0, 10), (8, "b", "b", 0, 20)])
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id bigint")
    lists = _lists(spark, [(2, ""), (3, ","), (4, "99,98")])
    out = recommend.personalized_feed(users, lists, v, limit=20).collect()
    by_user = {}
    for r in out:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["id"], r["source"]))
    for u in (1, 2, 3):
        assert sorted(by_user[u]) == [(1, 8, "hot"), (2, 7, "hot")]
    assert 4 not in by_user
    import datetime as dt
    snap = spark.createDataFrame([(1, "7", dt.datetime(2024, 5, 2))],
                                 "user_id bigint, video_ids string, expires_at timestamp_ntz")
    fresh = recommend.personalized_feed(users, snap, v, 20, clock=dt.datetime(2024, 5, 1))
    stale = recommend.personalized_feed(users, snap, v, 20, clock=dt.datetime(2024, 5, 3))
    assert {r["source"] for r in fresh.filter("user_id = 1").collect()} == {"model"}
    assert {r["source"] for r in stale.filter("user_id = 1").collect()} == {"hot"}


@pytest.fixture(scope="module")
def trained(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ratings = recommend.interaction_ratings(cleaning.clean_pairs(tables.behavior_log(spark, folder)))
    return recommend.train_als(ratings)


def test_training_works_out_the_ratings_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(600).selectExpr("id % 30 as user_id", "id div 30 as video_id", "1.0 + id % 4 as rating") \
        .select("user_id", "video_id", F.col("rating").cast("double"))
    recommend.train_als(rows.mapInArrow(counted, rows.schema), max_iter=1)
    assert seen.value == 600


def test_als_beats_the_mean_and_factors_have_rank_ten(trained):
    err = recommend.training_error(trained).first()
    assert err["n"] == trained.ratings.count()
    assert err["rmse"] < err["baseline_rmse"]
    factors = recommend.model_factors(trained)
    lengths = factors.select(F.size("factor").alias("n")).distinct().collect()
    assert [r["n"] for r in lengths] == [10]


def test_als_is_repeatable_with_a_seed(trained):
    again = recommend.train_als(trained.ratings.select("user_id", "video_id", "rating"))
    a = recommend.model_factors(trained).orderBy("kind", "id").collect()
    b = recommend.model_factors(again).orderBy("kind", "id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (x["kind"], x["id"]) == (y["kind"], y["id"])
        assert all(math.isclose(p, q, rel_tol=1e-5, abs_tol=1e-6) for p, q in zip(x["factor"], y["factor"]))


def test_top_n_scores_are_dot_products_in_descending_order(trained):
    top = recommend.als_top_n(trained, 50)
    factors = recommend.model_factors(trained)
    users = factors.filter("kind = 'user'").select(F.col("id").alias("user_id"), F.col("factor").alias("u"))
    vids = factors.filter("kind = 'video'").select(F.col("id").alias("video_id"), F.col("factor").alias("v"))
    joined = top.join(users, "user_id").join(vids, "video_id").collect()
    n_videos = vids.count()
    per_user = {}
    for r in joined:
        dot = sum(a * b for a, b in zip(r["u"], r["v"]))
        assert math.isclose(r["score"], dot, rel_tol=1e-4, abs_tol=1e-4)
        per_user.setdefault(r["user_id"], []).append((r["rank"], r["score"], r["video_id"]))
    for items in per_user.values():
        items.sort()
        assert len(items) == min(50, n_videos) and len({v for _, _, v in items}) == len(items)
        assert all(a[1] >= b[1] - 1e-6 for a, b in zip(items, items[1:]))


def test_packing_joins_ids_in_rank_order(spark):
    ranked = spark.createDataFrame([(1, 2, 20), (1, 1, 10), (1, 3, 30), (2, 1, 5)],
                                   "user_id bigint, rank int, video_id bigint")
    got = {r["user_id"]: r["video_ids"] for r in recommend.pack_recommendations(ranked).collect()}
    assert got == {1: "10,20,30", 2: "5"}


def test_no_unlisted_video_outscores_the_last_listed(trained):
    factors = recommend.model_factors(trained).collect()
    users = {r["id"]: r["factor"] for r in factors if r["kind"] == "user"}
    vids = {r["id"]: r["factor"] for r in factors if r["kind"] == "video"}
    top = recommend.als_top_n(trained, 50)
    chosen = sorted(users)[:: max(1, len(users) // 15)]
    rows = top.filter(F.col("user_id").isin(chosen)).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r["user_id"], {})[r["video_id"]] = r["score"]
    for u in chosen:
        listed = lists[u]
        worst = min(listed.values())
        for v, f in vids.items():
            if v not in listed:
                assert sum(a * b for a, b in zip(users[u], f)) <= worst + 1e-4


def test_model_feed_laws(spark, data_root):
    from reelsight import entrypoints
    folder = f"{data_root}/sf0.01"
    feed = entrypoints.model_feed(spark, folder)
    rows = feed.collect()
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r)
    catalog = {r["id"] for r in tables.video_catalog(spark, folder).select("id").collect()}
    users = {r[0] for r in tables.viewer_accounts(spark, folder).select("id").collect()} | {
        r[0] for r in tables.behavior_log(spark, folder).select("user_id").distinct().collect()}
    assert set(per_user) <= users
    for u, items in per_user.items():
        ranks = sorted(r["rank"] for r in items)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
        assert len({r["source"] for r in items}) == 1
        assert all(r["id"] in catalog for r in items)
        if items[0]["source"] == "hot":
            assert len(items) == min(20, len(catalog))
    assert {r["source"] for r in rows} == {"model", "hot"}


def test_indexes_do_not_follow_the_session(spark, sf0001):
    cleaned = cleaning.clean_pairs(tables.behavior_log(spark, sf0001))
    index = lambda: sorted(map(tuple, recommend.id_indexes(cleaned).collect()))
    usual, before = index(), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert index() == usual
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_top_lists_compare_few_users_with_the_whole_catalogue(spark, monkeypatch):
    rows = [(u, v, 1.0 + (u * v) % 5 + 40.0 * (v < 8)) for u in range(40) for v in range(300) if (u + v) % 3 == 0]
    trained = recommend.train_als(spark.createDataFrame(rows, "user_id bigint, video_id bigint, rating double"), rank=3, max_iter=3)
    factors = {kind: {r["id"]: r["factor"] for r in recommend.model_factors(trained).filter(F.col("kind") == kind).collect()}
               for kind in ("user", "video")}
    every = {u: sorted((sum(a * b for a, b in zip(mine, other)) for other in factors["video"].values()), reverse=True)
             for u, mine in factors["user"].items()}

    def check(longest):
        lists = {}
        for r in recommend.als_top_n(trained, 5, longest).orderBy("user_id", "rank").collect():
            score = sum(a * b for a, b in zip(factors["user"][r["user_id"]], factors["video"][r["video_id"]]))
            assert r["score"] == pytest.approx(score, rel=1e-4)
            lists.setdefault(r["user_id"], []).append(r["score"])
        assert lists == {u: pytest.approx(scores[:5], rel=1e-4) for u, scores in every.items()}

    check(longest=6)     # too few for most lists: those users are compared with every video
    asked = []
    monkeypatch.setattr(type(trained.model), "recommendForAllUsers", lambda *_: asked.append("all"))
    monkeypatch.setattr(type(trained.model), "recommendForUserSubset", lambda *_: asked.append("some"))
    check(longest=300)
    assert not asked
