"""Each day's most-watched videos, kept up to date from the live topic.

The stream remembers every viewer of a day's video and counts them, in checkpointed state.
A day's count can only grow, so its new leaders are found among the old ones and the videos
that have just changed; the ranking table stays at ``limit`` rows a day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsight.functions import decode_payload, ranked
from reelsight.functions.payload import sent_clock
from reelsight.streaming.newest import NewestRows

RANKING = "day date, rank int, video_id bigint, viewers bigint"


def daily_viewers(messages: DataFrame) -> DataFrame:
    """Distinct viewers of each video and event day (batch or stream); messages without a readable time are skipped."""
    body = messages.select(decode_payload("payload").alias("b")).select(
        sent_clock(F.col("b.sent_time")).cast("date").alias("day"), "b.video_id", "b.user_id")
    watched = body.where("day is not null and video_id is not null and user_id is not null")
    return watched.dropDuplicates(["day", "video_id", "user_id"]).groupBy("day", "video_id").agg(F.count("*").alias("viewers"))


@dataclass
class TrendingVideos:
    """The ranking of one topic under ``root``, with the stream's checkpoint."""

    spark: SparkSession
    root: str
    limit: int = 20

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Rank a streaming DataFrame of topic messages; ``trigger`` defaults to 10-second micro-batches."""
        return (daily_viewers(messages).writeStream.outputMode("update").foreachBatch(self._write)
                .option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger or {"processingTime": "10 seconds"}).start())

    def _table(self) -> NewestRows:
        return NewestRows(self.spark, f"{self.root}/ranking", RANKING)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        before = self._table().before(batch_id).select("day", "video_id", "viewers")
        counts = before.unionByName(batch).groupBy("day", "video_id").agg(F.max("viewers").alias("viewers"))
        leaders = ranked(counts, ["day"], [F.desc("viewers"), F.asc("video_id")], self.limit)
        self._table().replace(leaders.select("day", "rank", "video_id", "viewers"), batch_id)

    def ranking(self) -> DataFrame:
        """The ranking after the last finished micro-batch."""
        return self._table().read()


# Reference SQL (DuckDB, over views named like the tables).
TRENDING_VIDEOS_SQL = """
WITH m AS (SELECT CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j FROM event_messages),
f AS (SELECT json_extract_string(j, '$.userId') AS u, json_extract_string(j, '$.videoId') AS v, json_extract_string(j, '$.timestamp') AS t FROM m),
w AS (SELECT CASE WHEN regexp_full_match(u, '-?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
             CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS video_id,
             CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
                  THEN CAST(try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE) END AS day FROM f),
c AS (SELECT day, video_id, count(DISTINCT user_id) AS viewers FROM w
      WHERE day IS NOT NULL AND video_id IS NOT NULL AND user_id IS NOT NULL GROUP BY day, video_id),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY viewers DESC, video_id) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, video_id, viewers FROM r WHERE rank <= 20"""
