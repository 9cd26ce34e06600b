"""Auditing landed days of raw files before they are trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight import schemas
from reelsight.operators.cleaning import NORMALIZE_ODS_SQL, normalize_ods
from reelsight.sources.warehouse import RAW_COLUMNS, Warehouse

REJECTED = "not coalesce(viewing_time > 0, false)"


def landing_report(landed: DataFrame) -> DataFrame:
    """One row for each landed day: its rows, and how many are rejected, repeated, incomplete, late or landed before.

    ``landed`` holds raw rows with ``dt``.  Rejected rows have no positive viewing time,
    header lines included.  All counts from ``clean`` on are of clean-layer rows.
    """
    # Clean rows are distinct within a day, so a window holds one row a day at most.
    first = F.min("dt").over(Window.partitionBy(*schemas.BEHAVIOR_FIELDS))
    clean = normalize_ods(landed).withColumn("first_dt", first).groupBy("dt").agg(
        F.count("*").alias("clean"),
        F.count_if(F.col("user_id").isNull() | F.col("video_id").isNull()).alias("missing_ids"),
        F.count_if(F.col("behavior_time").isNull()).alias("missing_time"),
        F.count_if(F.col("behavior_time").cast("date") < F.col("dt").try_cast("date")).alias("late"),
        F.count_if(F.col("first_dt") < F.col("dt")).alias("relanded"))
    days = landed.groupBy("dt").agg(F.count("*").alias("landed"), F.count_if(F.expr(REJECTED)).alias("rejected"))
    return days.join(clean, "dt", "left").na.fill(0).select(
        "dt", "landed", "rejected", (F.col("landed") - F.col("rejected") - F.col("clean")).alias("duplicates"),
        "clean", "missing_ids", "missing_time", "late", "relanded")


def audit_landings(wh: Warehouse, landed: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Report on the landed ``days`` (all by default) and keep their rejected rows in the quarantine table.

    Earlier days in ``landed`` tell what has landed before.  Auditing a day again replaces
    its quarantined rows, also when none is rejected any more.
    """
    audited = landed if days is None else landed.where(F.col("dt").isin(days))
    audited.where(REJECTED).select(*RAW_COLUMNS, "dt").hint("rebalance", "dt").write.insertInto(wh.quarantine_table, overwrite=True)
    per_day = audited.groupBy("dt").agg(F.count_if(F.expr(REJECTED)).alias("rejected")).where("rejected = 0").select("dt")
    # At most one name a day reaches this loop.
    for row in wh.quarantine().select("dt").distinct().join(per_day, "dt").collect():
        wh.spark.sql(f"INSERT OVERWRITE TABLE {wh.quarantine_table} PARTITION (dt = '{row.dt}') "
                     f"SELECT {', '.join(RAW_COLUMNS)} FROM {wh.raw_table} WHERE false")
    report = landing_report(landed)
    return report if days is None else report.where(F.col("dt").isin(days))


# Reference SQL (DuckDB, over views named like the tables).
LANDING_AUDIT_SQL = f"""
WITH c AS ({NORMALIZE_ODS_SQL}),
again AS (SELECT dt, count(*) AS relanded FROM c WHERE EXISTS (SELECT 1 FROM c e WHERE e.dt < c.dt
    AND {" AND ".join(f"e.{name} IS NOT DISTINCT FROM c.{name}" for name in schemas.BEHAVIOR_FIELDS)}) GROUP BY dt),
days AS (SELECT dt, count(*) AS landed, count(*) FILTER (WHERE viewing_time IS NULL OR viewing_time <= 0) AS rejected FROM watch_log GROUP BY dt),
k AS (SELECT dt, count(*) AS clean, count(*) FILTER (WHERE user_id IS NULL OR video_id IS NULL) AS missing_ids,
             count(*) FILTER (WHERE behavior_time IS NULL) AS missing_time,
             count(*) FILTER (WHERE CAST(behavior_time AS DATE) < CAST(dt AS DATE)) AS late FROM c GROUP BY dt)
SELECT dt, landed, rejected, landed - rejected - coalesce(clean, 0) AS duplicates, coalesce(clean, 0) AS clean,
       coalesce(missing_ids, 0) AS missing_ids, coalesce(missing_time, 0) AS missing_time, coalesce(late, 0) AS late,
       coalesce(relanded, 0) AS relanded
FROM days LEFT JOIN k USING (dt) LEFT JOIN again USING (dt)"""
