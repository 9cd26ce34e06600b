"""Small hand-built inputs for edge-case tests."""

import datetime as dt

from reelsight import schemas

T0 = dt.datetime(2024, 4, 15, 10, 0, 0)


def behavior(spark, rows):
    """rows: tuples of the seven behaviour fields (viewing time before time)."""
    return spark.createDataFrame(rows, schemas.BEHAVIOR)


def fact(spark, rows):
    """rows: tuples of the nine fact-table columns."""
    return spark.createDataFrame(rows, schemas.FACT_TABLE)


def raw_text(spark, rows):
    """rows: tuples of the seven raw fields (time as text before viewing time)."""
    return spark.createDataFrame(rows, schemas.RAW_TEXT)


def watch_log(spark, rows):
    return spark.createDataFrame(rows, schemas.WATCH_LOG)


def videos(spark, rows):
    return spark.createDataFrame(rows, schemas.VIDEOS)
