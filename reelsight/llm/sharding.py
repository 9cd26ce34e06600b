"""Range partitioning of documents into shards of near-equal bytes.

The key is a hash of the text, so copies lie side by side.  Size-weighted key
samples give quantile boundaries for many fine ranges; ranges that still turn
out too full (one text may be a third of all rows) are subdivided by document.
The exact sizes of the ranges then place every document on one line of bytes,
which the shards divide evenly.  Only tables bounded by the number of ranges
ever reach the driver or are broadcast.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.session import checkpoint_root

HEAVY_SHARE = 64


def range_boundaries(keyed: DataFrame, total_bytes: int, ranges: int, sample_per_range: int = 64) -> list[int]:
    """Key quantiles by bytes, from a sample in which a document's chance grows with its size."""
    wanted = ranges * sample_per_range
    # The chance depends on the document alone, so a recomputed task draws the same sample.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 31)) / (1 << 31)
    sample = keyed.where(draw < F.col("size") * (wanted / max(total_bytes, 1)))
    quantiles = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("key", quantiles, 10 * ranges)).first()[0]
    return sorted(set(found or []))


def range_of(key: F.Column, boundaries: list[int]) -> F.Column:
    """How many boundaries lie at or below the key, by binary search."""
    if not boundaries:
        return F.lit(0)
    bounds = F.array(*map(F.lit, boundaries))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(boundaries).bit_length()))])
    reached = lambda at, step: F.get(bounds, at + step - 1) <= key
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(reached(at, step), step).otherwise(0))


def place_heavy(sizes: list[int], shards: int) -> list[int]:
    """The shard of each heavy document: largest first, always into the emptiest shard."""
    filled = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        used, placed[i] = heapq.heappop(filled)
        heapq.heappush(filled, (used + sizes[i], placed[i]))
    return placed


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges: int = 256) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    Reads ``doc_id`` and ``text``.  A document's size is its UTF-8 bytes plus
    one; a null text has no bytes.  A document above a 64th of a shard is a full
    range by itself: there are at most 64 such documents a shard, and they are
    placed first.  The others fill the room left, in key order, so shards differ
    by about one of the lighter documents.  Slots are numbered from 0 without
    gaps.  Repeated rows keep a slot each; an empty table gives no rows.  Each
    range is sorted by one task: raise ``ranges`` (up to a few thousand) with the
    number of documents.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    raw = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    keyed = docs.select(F.col("doc_id").cast("bigint"), (F.octet_length(raw) + 1).cast("bigint").alias("size"),
                        F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("key")).checkpoint()
    total = keyed.agg(F.sum("size")).first()[0] or 0
    heavy_from = total / shards / HEAVY_SHARE
    is_heavy = F.col("size") > heavy_from

    heavy = keyed.where(is_heavy).select("doc_id", "size", "text_crc32").collect()
    heavy.sort(key=lambda row: (-row["size"], row["doc_id"] is None, row["doc_id"] or 0))
    heavy_shards = place_heavy([row["size"] for row in heavy], shards)
    heavy_list = json.dumps([row.asDict() | {"shard": shard, "part": -1, "place": i}
                             for i, (row, shard) in enumerate(zip(heavy, heavy_shards))])
    heavy_rows = spark.range(1, numPartitions=1).select(F.inline(F.from_json(
        F.lit(heavy_list),
        "array<struct<doc_id:bigint,size:bigint,text_crc32:bigint,shard:int,part:int,place:bigint>>")))

    light = keyed.where(~is_heavy)
    boundaries = range_boundaries(light, total, ranges)
    ranged = light.withColumn("range", range_of(F.col("key"), boundaries))
    # Overfull ranges are subdivided by document, as one text may fill them.
    sizes = {row["range"]: row["size"] for row in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    usual = max(sum(sizes.values()) / ranges, 1)
    parts = [max(1, round(sizes.get(i, 0) / usual)) for i in range(len(boundaries) + 1)]
    first_part = [sum(parts[:i]) for i in range(len(parts))]
    within = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.element_at(F.array(*map(F.lit, parts)), F.col("range") + 1))
    parted = ranged.withColumn(
        "part", (F.element_at(F.array(*map(F.lit, first_part)), F.col("range") + 1) + within).cast("int"))

    # Each part starts where the exact bytes of those before it end.
    part_sizes = dict(parted.groupBy("part").agg(F.sum("size")).collect())
    starts, at = [], 0
    for part in range(sum(parts)):
        starts.append(at)
        at += part_sizes.get(part, 0)
    in_order = Window.partitionBy("part").orderBy("key", "doc_id")
    middle = (F.element_at(F.array(*[F.lit(start).cast("bigint") for start in starts]), F.col("part") + 1)
              + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    ends = shard_ends(total, at, [sum(row["size"] for row, shard in zip(heavy, heavy_shards) if shard == i)
                                  for i in range(shards)])
    light_rows = parted.withColumn("middle", middle).select(
        "doc_id", "size", "text_crc32",
        sum((F.when(F.col("middle") >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0)).cast("int").alias("shard"),
        "part", F.row_number().over(in_order).cast("bigint").alias("place"))

    placed = light_rows.unionByName(heavy_rows).checkpoint()
    # A part crosses few shards, so this table is bounded by parts and shards.
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    heavy_slot = F.row_number().over(Window.partitionBy("shard").orderBy("place")) - 1
    light_slots = placed.where("part >= 0").join(F.broadcast(offsets), ["shard", "part"]) \
        .withColumn("slot", F.col("offset") + F.col("place") - F.col("first"))
    heavy_slots = placed.where("part < 0").withColumn("slot", heavy_slot.cast("bigint"))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return light_slots.select(columns).unionByName(heavy_slots.select(columns))


def shard_ends(total: int, light: int, heavy: list[int]) -> list[float]:
    """Where each shard ends on the line of lighter documents, so that all come to equal bytes."""
    room = [max(total / len(heavy) - size, 0) for size in heavy]
    scale = light / sum(room) if sum(room) else 0
    ends, at = [], 0.0
    for size in room:
        at += size * scale
        ends.append(at)
    return ends
