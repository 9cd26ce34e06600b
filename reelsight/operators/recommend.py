"""Collaborative filtering and category-diverse feeds.

The model is Spark MLlib's explicit-feedback ALS.  Everything around it is
plain DataFrame work:

1. ``dense_id_index`` maps 64-bit ids to dense 32-bit indexes without a
   global sort: ids are hashed into buckets, numbered inside each bucket,
   and shifted by the running size of the earlier buckets (a table with one
   row per bucket, so broadcasting it is bounded by the bucket count).
2. ``interaction_ratings`` scores each cleaned (user, video) pair.
3. ``train_als`` fits the model on a checkpointed copy of the ratings, so a
   lost executor recomputes the same input and a seed gives the same model.
4. ``als_top_n`` / ``pack_recommendations`` turn the model into ranked and
   packed lists; ``candidate_lookup`` / ``diversify_by_category`` /
   ``personalized_feed`` turn stored lists into feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.functions import ranked
from reelsight.operators.ranking import VIDEO_COLUMNS, hot_videos

# Rating weights: like counts 2, relay 1, and each 3,000 s of viewing 0.5.
LIKE_WEIGHT = 2.0
RELAY_WEIGHT = 1.0
VIEW_WEIGHT = 0.5
VIEW_SCALE = 3000.0

ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG = 0.1
DEFAULT_SEED = 42
TOP_N = 50
# Videos tried for every user before the whole catalogue is, and how many of them at a time.
LONGEST = 16_384
PORTION = 1_024


# Both shape the results, so neither follows the session or the cluster.
INDEX_BUCKETS = 200
ALS_BLOCKS = 10


def dense_id_index(df: DataFrame, column: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Distinct non-null ``column`` values as (raw_id, idx), idx dense in 0..n-1.

    The assignment depends only on the set of ids and ``buckets``, so it is
    the same on every run over the same input, whatever the cluster.
    """
    ids = (df.select(F.col(column).cast("bigint").alias("raw_id")).filter(F.col("raw_id").isNotNull())
           .distinct().withColumn("_bucket", F.pmod(F.xxhash64("raw_id"), F.lit(buckets))))
    numbered = ids.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy("raw_id")) - 1)
    sizes = ids.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most ``buckets`` rows: the running offset is computed on that small table.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .select("raw_id", (F.col("_off") + F.col("_n")).cast("int").alias("idx")))


def id_indexes(cleaned: DataFrame, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """User and video indexes in one table: (kind, raw_id, idx)."""
    users = dense_id_index(cleaned, "user_id", buckets).select(F.lit("user").alias("kind"), "*")
    videos = dense_id_index(cleaned, "video_id", buckets).select(F.lit("video").alias("kind"), "*")
    return users.unionByName(videos)


def interaction_ratings(cleaned: DataFrame) -> DataFrame:
    """Explicit rating per cleaned pair; null or non-positive ratings are dropped."""
    rating = (LIKE_WEIGHT * F.col("like_type") + RELAY_WEIGHT * F.col("relay_type")
              + VIEW_WEIGHT * (F.col("viewing_time") / VIEW_SCALE))
    return (cleaned.filter(F.col("video_id").isNotNull())
            .select("user_id", "video_id", rating.alias("rating"))
            .filter(F.col("rating") > 0))


@dataclass
class TrainedModel:
    """A fitted ALS model with the id indexes it was trained on."""

    model: ALSModel
    ratings: DataFrame      # (user_id, video_id, rating, user_idx, video_idx), checkpointed
    user_index: DataFrame   # (raw_id, idx)
    video_index: DataFrame  # (raw_id, idx)


def train_als(ratings: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_MAX_ITER,
              reg: float = ALS_REG, seed: int = DEFAULT_SEED,
              buckets: int = INDEX_BUCKETS, blocks: int = ALS_BLOCKS) -> TrainedModel:
    """Fit explicit-feedback ALS on all ratings (no hold-out).

    The indexed ratings are checkpointed to the shared checkpoint folder
    first: ALS iterates over them many times, and a fixed, lineage-free input
    keeps training deterministic if executors are lost.  Factors depend on the
    number of user and item blocks (one task each per iteration): the default is
    fixed, so raise ``blocks`` with the data and keep it from then on.
    """
    from reelsight.session import checkpoint_root

    checkpoint_root(ratings.sparkSession)
    # Both indexes and the join below read the ratings: stored, they are worked out once.
    ratings = ratings.checkpoint()
    users = dense_id_index(ratings, "user_id", buckets)
    videos = dense_id_index(ratings, "video_id", buckets)
    indexed = (ratings
               .join(users.withColumnRenamed("raw_id", "user_id").withColumnRenamed("idx", "user_idx"),
                     "user_id")
               .join(videos.withColumnRenamed("raw_id", "video_id").withColumnRenamed("idx", "video_idx"),
                     "video_id")
               .select("user_id", "video_id", "rating", "user_idx", "video_idx")
               .checkpoint(eager=True))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_idx", itemCol="video_idx",
              ratingCol="rating", implicitPrefs=False, nonnegative=False, seed=seed,
              coldStartStrategy="drop", numUserBlocks=blocks, numItemBlocks=blocks)
    model = als.fit(indexed)
    user_index = indexed.select(F.col("user_id").alias("raw_id"), F.col("user_idx").alias("idx")).distinct()
    video_index = indexed.select(F.col("video_id").alias("raw_id"), F.col("video_idx").alias("idx")).distinct()
    return TrainedModel(model, indexed, user_index, video_index)


def model_factors(trained: TrainedModel) -> DataFrame:
    """(kind, id, factor) for every trained user and video."""
    users = (trained.model.userFactors.join(trained.user_index, F.col("id") == F.col("idx"))
             .select(F.lit("user").alias("kind"), F.col("raw_id").alias("id"),
                     F.col("features").alias("factor")))
    videos = (trained.model.itemFactors.join(trained.video_index, F.col("id") == F.col("idx"))
              .select(F.lit("video").alias("kind"), F.col("raw_id").alias("id"),
                      F.col("features").alias("factor")))
    return users.unionByName(videos)


def _best_of_longest(trained: TrainedModel, n: int, longest: int) -> DataFrame:
    """(user_idx, settled, video_ids, scores): every user's ``n`` best among the videos of longest factors.

    A score never exceeds the product of both factors' lengths.  Videos are tried in portions, longest
    first, until no later one can reach the user's n-th best score; ``settled`` tells whether that was so.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    head = trained.model.itemFactors.withColumn("length", length).orderBy(F.desc("length"), "id").limit(longest + 1)
    # At most ``longest`` + 1 rows, whatever the catalogue: they go to every task.
    rows = sorted(head.join(trained.video_index, F.col("id") == F.col("idx")).select("length", "raw_id", "features").collect(),
                  key=lambda row: (-row["length"], row["raw_id"]))
    tried, rank, portion = min(longest, len(rows)), trained.model.rank, max(n, PORTION)
    keep = min(n, tried)
    ids = np.array([row["raw_id"] for row in rows[:tried]], np.int64)
    factors = np.array([row["features"] for row in rows[:tried]], float).reshape(-1, rank)
    reach = np.array([row["length"] for row in rows] + [-np.inf])

    def compare(batches):
        for batch in (whole.slice(first, 1000) for whole in batches for first in range(0, whole.num_rows, 1000)):
            users = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, rank)
            lengths = np.linalg.norm(users, axis=1)
            scores, places = np.full((len(users), keep), -np.inf), np.zeros((len(users), keep), int)
            unsettled = np.arange(len(users))
            for first in range(0, tried, portion):
                last = min(first + portion, tried)
                found = np.hstack([scores[unsettled], users[unsettled] @ factors[first:last].T])
                at = np.hstack([places[unsettled], np.tile(np.arange(first, last), (len(unsettled), 1))])
                best = np.argpartition(-found, keep - 1, axis=1)[:, :keep]
                scores[unsettled] = np.take_along_axis(found, best, axis=1)
                places[unsettled] = np.take_along_axis(at, best, axis=1)
                if last < len(rows):
                    unsettled = unsettled[lengths[unsettled] * reach[last] > scores[unsettled].min(axis=1)]
                else:
                    unsettled = unsettled[:0]
                if not len(unsettled):
                    break
            # Summed in single precision and in order, as MLlib does for the users compared with every video.
            narrow, chosen = users.astype(np.float32), factors.astype(np.float32)[places]
            scores = np.zeros(places.shape, np.float32)
            for at in range(rank):
                scores += narrow[:, [at]] * chosen[:, :, at]
            order = np.lexsort((places, -scores), axis=1)
            settled = np.ones(len(users), bool)
            settled[unsettled] = False
            ends = np.arange(len(users) + 1, dtype=np.int32) * keep
            lists = [pa.ListArray.from_arrays(ends, np.take_along_axis(values, order, axis=1).ravel())
                     for values in (ids[places], scores)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(settled), *lists],
                                             ["user_idx", "settled", "video_ids", "scores"])

    return trained.model.userFactors.select("id", "features").mapInArrow(
        compare, "user_idx int, settled boolean, video_ids array<bigint>, scores array<float>")


def als_top_n(trained: TrainedModel, n: int = TOP_N, longest: int = LONGEST) -> DataFrame:
    """(user_id, rank, video_id, score): each trained user's ``n`` best videos.

    Watched videos are not excluded.  Indexes that do not map back to an id
    are dropped rather than reported as ids.  Few users need more than the
    ``longest`` videos of longest factors; those are compared with every video.
    """
    users = trained.user_index.withColumnRenamed("raw_id", "user_id").withColumnRenamed("idx", "user_idx")
    videos = trained.video_index.withColumnRenamed("raw_id", "video_id").withColumnRenamed("idx", "video_idx")
    found = _best_of_longest(trained, n, longest)
    unsettled = found.where(~F.col("settled")).select("user_idx").checkpoint()
    all_settled = unsettled.isEmpty()
    listed = found if all_settled else found.join(unsettled, "user_idx", "left_anti")
    top = (listed.join(users, "user_idx").select("user_id", F.posexplode(F.arrays_zip("video_ids", "scores")).alias("_pos", "_rec"))
           .select("user_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_rec.video_ids").alias("video_id"),
                   F.col("_rec.scores").alias("score")))
    if all_settled:
        return top
    rest = trained.model.recommendForUserSubset(unsettled, n).select("user_idx", F.posexplode("recommendations").alias("_pos", "_rec")).select(
        "user_idx", (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.video_idx").alias("video_idx"), F.col("_rec.rating").alias("score"))
    return top.unionByName(rest.join(users, "user_idx").join(videos, "video_idx")
                           .select("user_id", "rank", "video_id", F.col("score").cast("float").alias("score")))


def training_error(trained: TrainedModel) -> DataFrame:
    """One row: ratings, training RMSE, and RMSE of predicting the mean rating."""
    pred = trained.model.transform(trained.ratings)
    err = F.col("rating") - F.col("prediction")
    return pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                    F.stddev_pop("rating").alias("baseline_rmse"))


def pack_recommendations(ranked_rows: DataFrame) -> DataFrame:
    """(user_id, rank, video_id) rows to one comma-joined list per user, by rank."""
    per_user = ranked_rows.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "video_id"))).alias("_items"))
    return per_user.select("user_id", F.array_join(
        F.transform("_items", lambda x: x["video_id"].cast("string")), ",").alias("video_ids"))


def list_tokens(video_ids) -> F.Column:
    """Non-empty tokens of a comma-joined list."""
    return F.filter(F.split(F.col(video_ids) if isinstance(video_ids, str) else video_ids, ","),
                    lambda t: t != "")


def candidate_lookup(lists: DataFrame, videos: DataFrame, limit: int = 20) -> DataFrame:
    """Catalogue rows for the first ``3 * limit`` ids of each list, with positions.

    Empty tokens are skipped before numbering; a repeated id keeps its first
    position; ids missing from the catalogue vanish; an id listed twice in
    the catalogue yields two rows at one position.  Lists are sliced before
    exploding, so no more than ``3 * limit`` rows per user enter the join.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    head = F.transform(F.slice(list_tokens("video_ids"), 1, 3 * limit), lambda t: t.try_cast("bigint"))
    exploded = (lists.select("user_id", head.alias("_ids"))
                .select("user_id", "_ids", F.posexplode("_ids").alias("_p", "id")))
    firsts = exploded.filter(F.col("id").isNotNull()
                             & (F.array_position("_ids", F.col("id")) == F.col("_p") + 1))
    cands = firsts.select("user_id", (F.col("_p") + 1).cast("int").alias("pos"), "id")
    return cands.join(videos, "id").select("user_id", "pos", *VIDEO_COLUMNS)


def diversify_by_category(candidates: DataFrame, limit: int = 20) -> DataFrame:
    """Cap each category at ``max(2, limit div groups)`` and deal them round-robin.

    Per user, candidates run in (pos, category nulls first) order; null and
    'other' form one group 'other' (rows keep their own category).  Group
    order is first appearance.  Capped rows never come back, so a feed may be
    shorter than ``limit``.  All steps are windows partitioned by user over at
    most ``3 * limit`` candidates per catalogue copy.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    group = F.when(F.col("category").isNull() | (F.col("category") == "other"),
                   F.lit("other")).otherwise(F.col("category"))
    c = candidates.withColumn("_g", group)
    order = [F.col("pos").asc(), F.col("category").asc_nulls_first(), F.col("id").asc(),
             F.col("tags").asc_nulls_first(), F.col("duration").asc_nulls_first(),
             F.col("view_count").asc_nulls_first()]
    in_group = Window.partitionBy("user_id", "_g")
    per_user = Window.partitionBy("user_id")
    c = (c.withColumn("_r", F.row_number().over(in_group.orderBy(*order)))
         .withColumn("_first", F.min(F.struct("pos", "category")).over(in_group))
         .withColumn("_groups", F.size(F.collect_set("_g").over(per_user))))
    cap = F.greatest(F.lit(2), F.floor(F.lit(limit) / F.col("_groups")))
    kept = c.filter(F.col("_r") <= cap)
    out = ranked(kept, ["user_id"], [F.col("_r").asc(), F.col("_first").asc()], limit)
    return out.select("user_id", "rank", "pos", *VIDEO_COLUMNS)


def personalized_feed(users: DataFrame, lists: DataFrame, videos: DataFrame,
                      limit: int = 20, clock=None) -> DataFrame:
    """Every user's feed: diversified model list, else the hot videos.

    ``users`` holds ``user_id``.  A user whose list has a usable token gets
    the diversified rows (source 'model'), possibly none if no id is in the
    catalogue.  Everyone else gets the ``limit`` hot videos (source 'hot'):
    a fixed-size table, so it is broadcast to every user.  When ``lists``
    carries ``expires_at`` (a serving snapshot) and a ``clock`` is given,
    lists expired at that clock count as missing.
    """
    ids = users.select("user_id").distinct()
    if clock is not None and "expires_at" in lists.columns:
        from reelsight.functions import ntz_literal
        lists = lists.filter(F.col("expires_at") > ntz_literal(clock))
    usable = lists.filter(F.size(list_tokens("video_ids")) > 0).join(ids, "user_id", "left_semi")
    model = (diversify_by_category(candidate_lookup(usable, videos, limit), limit)
             .select("user_id", "rank", *VIDEO_COLUMNS).withColumn("source", F.lit("model")))
    hot = hot_videos(videos, limit)
    fallback = (ids.join(usable.select("user_id"), "user_id", "left_anti")
                .crossJoin(F.broadcast(hot))
                .select("user_id", "rank", *VIDEO_COLUMNS).withColumn("source", F.lit("hot")))
    return model.unionByName(fallback)


def _clean_pairs_cte() -> str:
    from reelsight.operators.metrics import CLEAN_PAIRS_CTE
    return CLEAN_PAIRS_CTE


# Reference SQL (DuckDB, over views named like the tables).
INTERACTION_RATINGS_SQL = f"""WITH {_clean_pairs_cte()}
SELECT user_id, video_id, 2.0 * like_type + 1.0 * relay_type + 0.5 * (viewing_time / 3000.0) AS rating
FROM clean WHERE video_id IS NOT NULL
  AND 2.0 * like_type + 1.0 * relay_type + 0.5 * (viewing_time / 3000.0) > 0"""
