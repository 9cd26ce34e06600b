"""Telling documents apart by id without shuffling their texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25


def sieved(docs: DataFrame, ids: DataFrame, how: str = "left_semi", column: str = "doc_id", bits: int = BITS) -> DataFrame:
    """The documents whose ``column`` may be among ``ids``, or with ``left_anti`` those that surely are not.

    Decided by a broadcast bitmap of hashed ids, which never exceeds ``bits``: 4 MB by default.  The
    more ids it holds, the more others slip into the first group, so an exact join has to follow there.
    """
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    word = F.shiftright(place, 6)
    marks = ids.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int")).alias("bits")) \
        .groupBy("word").agg(F.bit_or("bits").alias("bits"))
    # Words without a mark are filled in, so that each one stands at its own place in its part.
    blank = docs.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    parts = marks.unionByName(blank).groupBy("word").agg(F.bit_or("bits").alias("bits")) \
        .groupBy(F.shiftright("word", 12).alias("sieve_part")) \
        .agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("sieve_bits"))
    marked = F.getbit(F.get("sieve_bits", (word % 4096).cast("int")), (place % 64).cast("int")) == 1
    return docs.join(F.broadcast(parts), (F.shiftright(word, 12) == F.col("sieve_part")) & marked, how)
