"""Relational tables of the serving side: facts, users, videos, lists, profiles.

A ``RelationalTable`` is either a JDBC table of a serving database or, where
none is configured, a catalog table that behaves the same way.  In both cases a
table is *replaced* by truncating and reloading by column list, never by
dropping and recreating it, so its definition (keys, indexes, defaulted
columns such as ``created_at``) survives; JDBC uses ``truncate = true`` with
``mode = overwrite``, a catalog table ``INSERT OVERWRITE TABLE t (cols)``.

Reading the whole fact table from a database runs in parallel id ranges.  The
first and the last range are open-ended, so ids outside the guessed bounds are
still read, gaps in the ids only make ranges uneven, and each id lies in
exactly one range.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight import schemas

JDBC_BATCH_SIZE = 1000


def _ddl(schema, defaults: dict[str, str] | None = None) -> str:
    defaults = defaults or {}
    parts = []
    for f in schema.fields:
        part = f"{f.name} {f.dataType.simpleString()}"
        if f.name in defaults:
            part += f" DEFAULT {defaults[f.name]}"
        parts.append(part)
    return ", ".join(parts)


@dataclass
class RelationalTable:
    """A table of the serving database, addressed by catalog name or by JDBC."""

    spark: SparkSession
    name: str
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema, location: str,
               defaults: dict[str, str] | None = None) -> "RelationalTable":
        """Define a catalog table once; later writes keep this definition."""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema, defaults)}) "
                  f"USING parquet LOCATION '{location}'")
        return cls(spark, name)

    def read(self) -> DataFrame:
        if self.jdbc_url:
            props = {**self.jdbc_properties, "preferTimestampNTZ": "true"}
            return self.spark.read.jdbc(self.jdbc_url, self.name, properties=props)
        return self.spark.table(self.name)

    def _with_view(self, rows: DataFrame, statement: str) -> None:
        view = f"_rows_{uuid.uuid4().hex[:10]}"
        rows.createOrReplaceTempView(view)
        try:
            self.spark.sql(statement.format(view=view))
        finally:
            self.spark.catalog.dropTempView(view)

    def replace(self, rows: DataFrame) -> None:
        """Truncate the table and load ``rows`` by column list; reruns give the same table."""
        if self.jdbc_url:
            (rows.write.mode("overwrite").option("truncate", "true")
             .option("batchsize", JDBC_BATCH_SIZE)
             .jdbc(self.jdbc_url, self.name, properties=self.jdbc_properties))
            return
        cols = ", ".join(rows.columns)
        self._with_view(rows, f"INSERT OVERWRITE TABLE {self.name} ({cols}) SELECT {cols} FROM {{view}}")

    def append(self, rows: DataFrame) -> None:
        """Insert ``rows`` by column list; existing rows are untouched."""
        if self.jdbc_url:
            (rows.write.mode("append").option("batchsize", JDBC_BATCH_SIZE)
             .jdbc(self.jdbc_url, self.name, properties=self.jdbc_properties))
            return
        cols = ", ".join(rows.columns)
        self._with_view(rows, f"INSERT INTO {self.name} ({cols}) SELECT {cols} FROM {{view}}")

    def max_value(self, column: str) -> int | None:
        """Largest value of ``column``; a database computes it itself."""
        if self.jdbc_url:
            query = f"(SELECT max({column}) AS m FROM {self.name}) AS top_value"
            return self.spark.read.jdbc(self.jdbc_url, query, properties=self.jdbc_properties).first()[0]
        # A catalog table answers from one narrow column scan.
        return self.read().agg(F.max(column)).first()[0]

    def read_id_ranges(self, column: str, lower: int | None = None, upper: int | None = None,
                       partitions: int = 1) -> DataFrame:
        """The whole table, read in parallel.

        A database answers ``partitions`` ranges of ``column`` at once, cut evenly between
        ``lower`` and ``upper`` (default: the column's own bounds, which it is asked for).
        The files behind a catalog table are split as they are, in one scan.
        """
        if not self.jdbc_url:
            return self.read()
        if lower is None or upper is None:
            query = f"(SELECT min({column}) AS least, max({column}) AS most FROM {self.name}) AS bounds"
            lower, upper = self.spark.read.jdbc(self.jdbc_url, query, properties=self.jdbc_properties).first()
        return self.spark.read.jdbc(self.jdbc_url, self.name, column=column, lowerBound=lower or 0,
                                    upperBound=upper or 0, numPartitions=partitions,
                                    properties={**self.jdbc_properties, "preferTimestampNTZ": "true"})


def fact_table(spark: SparkSession, database: str, location: str) -> RelationalTable:
    """The behaviour fact table; ``created_at`` defaults to the insert time."""
    return RelationalTable.create(spark, f"{database}.user_behavior", schemas.FACT_TABLE,
                                  location, defaults={"created_at": "localtimestamp()"})


def restore_table(table: RelationalTable, exported: DataFrame) -> DataFrame:
    """Empty ``table`` and reload the seven behaviour fields from exported rows."""
    table.replace(exported.select(*[f.name for f in schemas.BEHAVIOR.fields]))
    return table.read().select(*[f.name for f in schemas.BEHAVIOR.fields])


def publish(table: RelationalTable, rows: DataFrame) -> DataFrame:
    """Replace ``table``'s rows with ``rows``; return the table read back."""
    table.replace(rows)
    return table.read().select(*rows.columns)


# Reference SQL (DuckDB, over views named like the tables).
FACT_TABLE_SCAN_SQL = """SELECT id, user_id, video_id, video_category, like_type, relay_type,
       viewing_time, behavior_time, created_at FROM behavior_log"""


def _user_dimension_sql() -> str:
    from reelsight.operators.cleaning import USER_DIMENSION_SQL
    return USER_DIMENSION_SQL


TABLE_PUBLISH_SQL = _user_dimension_sql()
