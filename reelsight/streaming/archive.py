"""Archiving the live topic into day partitions as it arrives.

Every usable message becomes a clean-layer row in the partition of its own event day,
however late it comes; unusable ones go to a quarantine table.  Rows equal in all fields
are kept once: the stream's checkpointed state remembers a hash of each.  A micro-batch
writes to partitions of its own (``dt``, ``batch_id``), which a replay replaces, so
stopping, restarting or replaying never loses or doubles a row, and late rows never touch
the files of their day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsight import schemas
from reelsight.functions import decode_payload, format_clock
from reelsight.functions.payload import sent_clock
from reelsight.session import folder_exists

QUARANTINE = "payload string, topic_partition int, topic_offset bigint"


def archive_rows(messages: DataFrame) -> DataFrame:
    """Clean-layer columns with ``dt`` for usable messages, and ``payload`` with its place in the topic for others.

    Usable bodies name a user and a video; those without a positive viewing time are
    dropped.  ``usable`` tells the two kinds apart, ``identity`` rows that are the same.
    """
    body = messages.select("topic_partition", "topic_offset", "broker_time", "payload", decode_payload("payload").alias("b"))
    usable = F.col("b.user_id").isNotNull() & F.col("b.video_id").isNotNull()
    rows = body.where(~usable | (F.col("b.viewing_time") > 0)).select(
        usable.alias("usable"), "payload", "topic_partition", "topic_offset", "b.user_id", "b.video_id",
        F.coalesce("b.video_category", F.lit("unknown")).alias("video_category"),
        F.coalesce("b.like_type", F.lit(0)).alias("like_type"), F.coalesce("b.relay_type", F.lit(0)).alias("relay_type"),
        "b.viewing_time", sent_clock(F.col("b.sent_time")).alias("behavior_time"), "broker_time")
    rows = rows.withColumn("dt", format_clock(F.coalesce("behavior_time", "broker_time"), date_only=True)).drop("broker_time")
    same = F.when(F.col("usable"), F.to_json(F.struct(*schemas.CLEAN_LAYER.names), {"ignoreNullFields": "false"})) \
        .otherwise(F.concat_ws(":", "topic_partition", "topic_offset"))
    return rows.withColumn("identity", F.unhex(F.sha2(same.cast("binary"), 256)))


@dataclass
class TopicArchive:
    """The archive of one topic under ``root``: clean day partitions, quarantine and the stream's checkpoint."""

    spark: SparkSession
    root: str

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Archive a streaming DataFrame of topic messages; ``trigger`` defaults to one micro-batch a minute.

        The source bounds a micro-batch: ``maxFilesPerTrigger`` for recorded topics,
        ``maxOffsetsPerTrigger`` for Kafka.
        """
        return (archive_rows(messages).dropDuplicates(["identity"]).writeStream.foreachBatch(self._write)
                .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger or {"processingTime": "60 seconds"}).start())

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        # Every task that reads the batch reports on all parts of the stream's state, so the second pass takes few.
        unusable = batch.where("not usable").coalesce(self.spark.sparkContext.defaultParallelism)
        for name, columns, rows in (("clean", [*schemas.CLEAN_LAYER.names, "batch_id"], batch.where("usable")),
                                    ("quarantine", ["payload", "topic_partition", "topic_offset", "batch_id"], unusable)):
            days = [column for column in columns if column in ("dt", "batch_id")]
            (rows.select(columns).hint("rebalance", *days).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*days).parquet(f"{self.root}/{name}"))
        batch.unpersist()

    def clean(self) -> DataFrame:
        """All archived rows; filters on ``dt`` read only those days."""
        return self._read("clean", ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schemas.CLEAN_LAYER))

    def quarantine(self) -> DataFrame:
        """Payloads that could not be used, as received."""
        return self._read("quarantine", QUARANTINE)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("batch_id")


# Reference SQL (DuckDB, over views named like the tables).
def _archive_sql() -> str:
    from reelsight.streaming.ingest import POSTED_BEHAVIORS_SQL
    sent = "json_extract_string(j, '$.timestamp')"
    time = (f"CASE WHEN regexp_full_match({sent}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
            f"THEN try_strptime(substr({sent}, 1, 19), '%Y-%m-%dT%H:%M:%S') END")
    posted = POSTED_BEHAVIORS_SQL.replace("broker_time AS behavior_time", f"broker_time, {time} AS behavior_time")
    return f"""SELECT DISTINCT user_id, video_id, coalesce(video_category, 'unknown') AS video_category, coalesce(like_type, 0) AS like_type,
       coalesce(relay_type, 0) AS relay_type, viewing_time, behavior_time,
       strftime(coalesce(behavior_time, broker_time), '%Y-%m-%d') AS dt FROM ({posted}) WHERE viewing_time > 0"""


TOPIC_ARCHIVE_SQL = _archive_sql()
