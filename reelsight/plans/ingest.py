"""Recording posted behaviours: append to the fact table and publish to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.schemas import BEHAVIOR_FIELDS
from reelsight.sources.relational import RelationalTable
from reelsight.streaming.ingest import ARRIVAL_ORDER, posted_behaviors, publish_events

# Rows of one broker hour are numbered in so many slices, so that a busy hour is not one task.
SLICES = 32


def numbered_posts(posted: DataFrame, above: int) -> DataFrame:
    """Posted behaviours with ``id`` above + 1, above + 2, ... without gaps, rising with the broker's hour."""
    # Each day of posts adds at most 24 x SLICES rows to the small table of offsets.
    place = ["_hour", "_slice"]
    placed = (posted.withColumn("_hour", F.coalesce(F.substring(F.col("broker_time").cast("string"), 1, 13), F.lit("")))
              .withColumn("_slice", F.pmod(F.xxhash64("topic_partition", "topic_offset"), F.lit(SLICES))))
    earlier = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*place).agg(F.count("*").alias("_rows")).select(
        *place, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"))
    own = F.row_number().over(Window.partitionBy(*place).orderBy(*ARRIVAL_ORDER))
    return placed.withColumn("_own", own).join(offsets, place).select(
        (F.lit(above) + F.col("_earlier") + F.col("_own")).alias("id"), *BEHAVIOR_FIELDS)


def append_posts(messages: DataFrame, fact: RelationalTable, now=None, above: int = 0) -> DataFrame:
    """Append accepted posted bodies to ``fact``; returns the appended rows read back.

    New rows get the ingestion time as behaviour time.  A database assigns
    their ids itself (its key column); in a catalog table they follow the
    largest id there and ``above``, the largest one given to facts that are
    kept elsewhere.  No dedup: a body posted twice is stored twice.  Existing
    rows are untouched.
    """
    top = max(fact.max_value("id") or 0, above)
    posted = posted_behaviors(messages, now)
    fact.append(posted.select(*BEHAVIOR_FIELDS) if fact.jdbc_url else numbered_posts(posted, top))
    return fact.read().filter(F.col("id") > top)


def ingest_posts(messages: DataFrame, fact: RelationalTable, topic_path: str, now=None, above: int = 0) -> DataFrame:
    """Append accepted bodies and publish each appended row as a topic message.

    Returns the fact table after the run.
    """
    appended = append_posts(messages, fact, now, above)
    publish_events(appended, topic_path)
    return fact.read()
