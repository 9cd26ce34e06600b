"""How well the recommender foresees what viewers watch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.functions import ntz_literal, top_rows
from reelsight.operators import recommend
from reelsight.operators.cleaning import clean_pairs


def split_by_time(behavior: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows to learn from (before ``cutoff`` or without a time) and later ones to test on."""
    later = F.coalesce(F.col("behavior_time") >= ntz_literal(cutoff), F.lit(False))
    return behavior.where(~later), behavior.where(later)


def first_views(earlier: DataFrame, later: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct later views (``user_id, video_id``) that are new to viewers who have a rating."""
    viewed = lambda rows: rows.where("viewing_time > 0").select("user_id", "video_id").distinct()
    return viewed(later).join(viewed(earlier), ["user_id", "video_id"], "left_anti") \
        .join(ratings.select("user_id").distinct(), "user_id", "left_semi")


def evaluate_recommender(behavior: DataFrame, cutoff, n: int = recommend.TOP_N, **training) -> DataFrame:
    """One row comparing the factor model with a list of the most-watched videos.

    The model is trained on rows before ``cutoff`` alone.  ``hit_rate`` is the share of
    test viewers with at least one later first view in their ``n`` recommendations,
    ``recall`` the mean share of their first views found there.  Without test viewers all
    four are null.  ``training`` is passed on to ``recommend.train_als``.
    """
    earlier, later = split_by_time(behavior, cutoff)
    trained = recommend.train_als(recommend.interaction_ratings(clean_pairs(earlier)), **training)
    tested = first_views(earlier, later, trained.ratings)
    watched = trained.ratings.groupBy("video_id").agg(F.count("*").alias("ratings"))
    # The popular list has n rows, so it is sent to every task.
    popular = top_rows(watched, [F.desc("ratings"), F.asc("video_id")], n).select("video_id", F.lit(1).alias("popular"))
    lists = recommend.als_top_n(trained, n).select("user_id", "video_id", F.lit(1).alias("model"))
    found = tested.join(lists, ["user_id", "video_id"], "left").join(F.broadcast(popular), "video_id", "left")
    kinds = ("popular", "model")
    per_user = found.groupBy("user_id").agg(F.count("*").alias("pairs"), *[F.count(kind).alias(kind) for kind in kinds])

    def rates(kind: str) -> list[Column]:
        return [F.avg((F.col(kind) > 0).cast("double")).alias(f"{kind}_hit_rate"),
                F.avg(F.col(kind) / F.col("pairs")).alias(f"{kind}_recall")]

    return per_user.agg(F.count("*").alias("test_users"), F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("test_pairs"),
                        *[rate for kind in kinds for rate in rates(kind)])
