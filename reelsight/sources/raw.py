"""The raw event file: comma-separated text with a header line.

The schema is declared, never inferred; the time column is read as text and
parsed permissively, so a malformed time yields a null instead of a failed
job or a silently shifted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsight import schemas
from reelsight.operators.cleaning import parse_raw_events


def read_raw_file(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Raw events as (user_id, video_id, video_category, like_type, relay_type, time, viewing_time).

    The declared schema is the default.  ``infer=True`` samples the file for
    types instead (an extra pass over the data); the result is cast to the
    same declared types either way.
    """
    reader = spark.read if infer else spark.read.schema(schemas.RAW_FILE_TEXT)
    if infer:
        reader = reader.option("inferSchema", "true")
    text = (reader
            .option("header", "true").option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    if infer:
        text = text.withColumn("time", text["time"].cast("string"))
    return parse_raw_events(text, time_col="time")


def write_raw_file(rows: DataFrame, path: str) -> None:
    """Write raw rows (time as text in column ``time``) as a headed CSV file set."""
    (rows.select(*[f.name for f in schemas.RAW_FILE_TEXT.fields]).write.mode("overwrite")
     .option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
