"""A small table that every micro-batch of a stream replaces as a whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsight.session import folder_exists


@dataclass
class NewestRows:
    """The rows after the last finished micro-batch, under ``root``.

    Two folders take turns, so a batch that fails or is replayed still finds
    the rows before it.  A folder is written again two batches later: use what
    ``read`` returns before that.
    """

    spark: SparkSession
    root: str
    schema: str

    def _slot(self, batch_id: int) -> str:
        return f"{self.root}/{batch_id % 2}"

    def _load(self, *slots: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(*slots)

    def before(self, batch_id: int) -> DataFrame:
        """The rows that the batch before this one left; none for the first."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self._load(self._slot(batch_id - 1)).drop("batch_id")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the table's content as of this batch."""
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).coalesce(1)
         .write.mode("overwrite").parquet(self._slot(batch_id)))

    def read(self) -> DataFrame:
        slots = [self._slot(i) for i in range(2) if folder_exists(self.spark, f"{self._slot(i)}/_SUCCESS")]
        if not slots:
            return self.spark.createDataFrame([], self.schema)
        rows = self._load(*slots)
        newest = rows.agg(F.max("batch_id").alias("batch_id"))
        return rows.join(F.broadcast(newest), "batch_id", "left_semi").drop("batch_id")
