"""Reading the warehouse tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  Each reader declares the
schema so column types never depend on file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsight import schemas

_SCHEMAS = {
    "behavior_log": schemas.FACT_TABLE,
    "watch_log": schemas.WATCH_LOG,
    "video_catalog": schemas.VIDEOS,
    "viewer_accounts": schemas.USERS,
    "event_messages": schemas.EVENT_MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning still applies)."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_log")


def watch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watch_log")


def video_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "video_catalog")


def viewer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "viewer_accounts")


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_messages")
