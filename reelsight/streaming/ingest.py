"""Reading and writing the behaviour topic.

Messages are unkeyed JSON bodies.  The topic can be a Kafka topic (when the
Kafka connector is on the classpath) or a folder of Parquet/JSON files with
the same columns, which is how recorded topics are replayed.  Arrival order
is (broker_time, topic_partition, topic_offset); event timestamps inside the
payload are never used, so late messages count in full and no watermark is
needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight import schemas
from reelsight.functions import decode_payload, format_clock, ntz_literal

ARRIVAL_ORDER = ["broker_time", "topic_partition", "topic_offset"]


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A streaming DataFrame of topic messages recorded as Parquet under ``path``.

    ``path`` may be a folder of files or a single file; new files in the
    folder are picked up as they appear.
    """
    reader = spark.readStream.schema(schemas.EVENT_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def record_topic(messages: DataFrame, path: str, per_file: int = 20_000) -> None:
    """Record messages in files of at most ``per_file``, so that a number of files a trigger bounds a micro-batch."""
    messages.select(schemas.EVENT_MESSAGES.names).write.option("maxRecordsPerFile", per_file).parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic messages from Kafka, in the same columns as the recorded form."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        F.lit(None).cast("bigint").alias("arrival_id"),
        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        F.col("value").cast("string").alias("payload"))


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Messages with a usable user, typed for the counters (batch or stream).

    A message is accepted when its payload is a JSON object whose userId is a
    64-bit whole number (JSON number or digit string).  Missing category
    becomes 'unknown', a flag that is not a whole number 0, a viewing time
    that is not numeric 0.0.  No dedup: a body sent twice counts twice.
    """
    body = messages.select("topic_partition", "topic_offset", "broker_time",
                           decode_payload("payload").alias("b"))
    return body.filter(F.col("b.user_id").isNotNull()).select(
        "topic_partition", "topic_offset", "broker_time",
        F.col("b.user_id").alias("user_id"),
        F.coalesce(F.col("b.video_category"), F.lit("unknown")).alias("video_category"),
        F.coalesce(F.col("b.like_type"), F.lit(0)).alias("like_type"),
        F.coalesce(F.col("b.viewing_time"), F.lit(0.0)).alias("viewing_time"))


def posted_behaviors(messages: DataFrame, now=None) -> DataFrame:
    """Posted bodies accepted for the fact table, stamped with their ingestion time.

    Accepted when userId and videoId are both 64-bit whole numbers.  Fields
    are kept as sent (null when missing or not numeric); the sent timestamp
    is replaced by the ingestion time: ``now`` when given (one clock for the
    whole batch), else each message's ``broker_time``.
    """
    body = messages.select(*ARRIVAL_ORDER, decode_payload("payload").alias("b"))
    return body.filter(F.col("b.user_id").isNotNull() & F.col("b.video_id").isNotNull()).select(
        *ARRIVAL_ORDER,
        F.col("b.user_id").alias("user_id"), F.col("b.video_id").alias("video_id"),
        F.col("b.video_category").alias("video_category"),
        F.col("b.like_type").alias("like_type"), F.col("b.relay_type").alias("relay_type"),
        F.col("b.viewing_time").alias("viewing_time"),
        (F.col("broker_time") if now is None else ntz_literal(now)).alias("behavior_time"))


def event_messages_json(behavior: DataFrame) -> DataFrame:
    """(id, value): each behaviour as an unkeyed seven-field JSON body.

    Null fields are written as JSON null and text is escaped by the JSON
    writer, so parsing ``value`` restores every field exactly.
    """
    body = F.struct(
        F.col("user_id").alias("userId"), F.col("video_id").alias("videoId"),
        F.col("video_category").alias("videoCategory"), F.col("like_type").alias("likeType"),
        F.col("relay_type").alias("relayType"), F.col("viewing_time").alias("viewingTime"),
        format_clock("behavior_time", iso=True).alias("timestamp"))
    return behavior.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish_events(behavior: DataFrame, path: str | None = None, kafka_servers: str | None = None,
                   topic: str | None = None) -> DataFrame:
    """Publish behaviours to the topic: Kafka if configured, else JSON-lines files.

    Returns the published (id, value) messages; for files they are read back.
    """
    messages = event_messages_json(behavior)
    if kafka_servers:
        (messages.select(F.lit(None).cast("string").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
        return messages
    messages.write.mode("overwrite").json(path)
    return behavior.sparkSession.read.schema("id bigint, value string").json(path)


# Reference SQL (DuckDB, over views named like the tables).
_BODY_SQL = """SELECT m.*, json_extract_string(j, '$.userId') AS uid_t,
       json_extract_string(j, '$.videoId') AS vid_t,
       json_extract_string(j, '$.videoCategory') AS cat_t,
       json_extract_string(j, '$.likeType') AS like_t,
       json_extract_string(j, '$.relayType') AS relay_t,
       json_extract_string(j, '$.viewingTime') AS view_t
FROM (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                     THEN payload END AS j FROM event_messages) m"""


def _whole_sql(col: str, type_name: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+') THEN TRY_CAST({col} AS {type_name}) END"


def _decimal_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
            f"THEN TRY_CAST({col} AS DOUBLE) END")


ACCEPTED_MESSAGES_SQL = f"""SELECT topic_partition, topic_offset, broker_time,
       {_whole_sql('uid_t')} AS user_id,
       coalesce(cat_t, 'unknown') AS video_category,
       coalesce({_whole_sql('like_t', 'INTEGER')}, 0) AS like_type,
       coalesce({_decimal_sql('view_t')}, 0.0) AS viewing_time
FROM ({_BODY_SQL}) WHERE {_whole_sql('uid_t')} IS NOT NULL"""

POSTED_BEHAVIORS_SQL = f"""SELECT {_whole_sql('uid_t')} AS user_id, {_whole_sql('vid_t')} AS video_id,
       cat_t AS video_category, {_whole_sql('like_t', 'INTEGER')} AS like_type,
       {_whole_sql('relay_t', 'INTEGER')} AS relay_type, {_decimal_sql('view_t')} AS viewing_time,
       broker_time AS behavior_time
FROM ({_BODY_SQL}) WHERE {_whole_sql('uid_t')} IS NOT NULL AND {_whole_sql('vid_t')} IS NOT NULL"""
