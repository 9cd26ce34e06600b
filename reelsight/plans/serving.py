"""The serving database: relational tables a recommendation service reads."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from reelsight import schemas
from reelsight.sources.relational import RelationalTable, fact_table

PROFILE = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("avg_viewing_time", T.DoubleType()),
    T.StructField("total_watch_count", T.LongType()), T.StructField("like_rate", T.DoubleType()),
    T.StructField("active_level", T.IntegerType()), T.StructField("interest_tags", T.StringType()),
    T.StructField("update_time", T.TimestampNTZType()),
])

LISTS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("video_ids", T.StringType()),
    T.StructField("strategy", T.StringType()), T.StructField("create_time", T.TimestampNTZType()),
])

VIDEO_DIM = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("tags", T.StringType()), T.StructField("view_count", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
])


@dataclass
class ServingDatabase:
    """Fact, dimension, list and profile tables in one catalog namespace."""

    spark: SparkSession
    root: str
    database: str
    behavior: RelationalTable
    users: RelationalTable
    videos: RelationalTable
    lists: RelationalTable
    profiles: RelationalTable

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str | None = None) -> "ServingDatabase":
        database = database or f"serving_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog'")
        return cls(
            spark, root, database,
            behavior=fact_table(spark, database, f"{root}/user_behavior"),
            users=RelationalTable.create(spark, f"{database}.users", schemas.USERS, f"{root}/users"),
            videos=RelationalTable.create(spark, f"{database}.videos", VIDEO_DIM, f"{root}/videos",
                                          defaults={"duration": "0"}),
            lists=RelationalTable.create(spark, f"{database}.recommend_results", LISTS,
                                         f"{root}/recommend_results"),
            profiles=RelationalTable.create(spark, f"{database}.user_profile", PROFILE,
                                            f"{root}/user_profile"),
        )

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/serving_snapshot"
