"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Every conversation contributes one digest for each of its prefixes.  A count-min sketch
of all digests is filled first.  Its estimates are never too low, so an estimate of one
proves that a single conversation has this prefix, and with it all longer ones: these
tails are nodes of their own and are given out where they lie.  Only prefixes that may be
shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.session import checkpoint_root

# Counters for each prefix in both rows of the sketch, and the most in a row: 32 MB of bits altogether.
SPREAD, MOST_COUNTERS = 16, 1 << 27
NODE, PARENT = ["p0", "p1"], ["q0", "q1"]


def prefix_chains(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, p0, p1, q0, q1, words, ends``: every prefix, its 128-bit digest and that of its parent.

    A digest joins one hash for each place and turn, so it is a running aggregate and
    texts are never shuffled.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.sha2(F.concat_ws("\n", F.length(role), role, text).cast("binary"), 256))
    marked = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), content.alias("content"),
                          F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content")
    placed = marked.withColumn("depth", F.row_number().over(order)).withColumn("ends", F.lead("content").over(order).isNull())
    for i, (own, parent) in enumerate(zip(NODE, PARENT)):
        step = F.xxhash64(F.lit(i), "depth", "content")
        placed = placed.withColumn(own, F.bit_xor(step).over(order)).withColumn(parent, F.col(own).bitwiseXOR(step))
    return placed.select("conv_id", "depth", *NODE, *PARENT, "words", "ends")


def shared_counters(chains: DataFrame, width: int) -> np.ndarray:
    """A bit for every counter of the sketch's two rows: whether it counts more than one prefix."""
    # Spark's bitmaps count from one.
    cells = F.array(*[F.col(name).bitwiseAND(width - 1) + i * width + 1 for i, name in enumerate(NODE)])
    counters = chains.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    parts = counters.groupBy(F.bitmap_bucket_number("cell").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    bits = np.zeros(2 * width // 8 + 4096, np.uint8)
    for row in parts:
        start = (row.part - 1) * 4096
        bits[start:start + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def with_tails(chains: DataFrame, width: int) -> DataFrame:
    """``chains`` with ``tail``: 0 if the prefix may be shared, else its place among those proven single."""
    counters = chains.sparkSession.sparkContext.broadcast(shared_counters(chains, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, current, before = counters.value, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            single = np.zeros(batch.num_rows, bool)
            for i, name in enumerate(NODE):
                cell = (batch.column(name).to_numpy() & (width - 1)) + i * width
                single |= bits[cell >> 3] >> (cell & 7) & 1 == 0
            # Whatever follows a single prefix in its conversation is single too.
            convs = batch.column("conv_id").to_numpy()
            starts = np.flatnonzero(np.diff(convs, prepend=convs[0] - 1))
            place = np.arange(batch.num_rows)
            first = np.minimum.reduceat(np.where(single, place, batch.num_rows), starts)
            tail = np.maximum(place - np.repeat(first, np.diff(starts, append=batch.num_rows)) + 1, 0)
            if before and convs[0] == current:
                own = convs == current
                tail[own] = before + 1 + place[own]
            current, before = convs[-1], int(tail[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tail, pa.int64())], [*batch.schema.names, "tail"])

    schema = ", ".join(f"{name} {kind}" for name, kind in chains.dtypes)
    return chains.sortWithinPartitions("conv_id", "depth").mapInArrow(screen, f"{schema}, tail bigint")


def member_hashes(ends: DataFrame) -> DataFrame:
    """``p0, p1, ends_sha256`` over the ids that end at each node, ascending and comma-joined.

    Ids stream through sorted tasks, so a node of any size takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            first, second, ids = (batch.column(i).to_numpy() for i in range(3))
            starts = np.flatnonzero((np.diff(first, prepend=0) != 0) | (np.diff(second, prepend=0) != 0) | (np.arange(len(ids)) == 0))
            for start, stop in zip(starts, [*starts[1:], len(ids)]):
                joined = ",".join(map(str, ids[start:stop].tolist()))
                if node == (first[start], second[start]):
                    total.update(f",{joined}".encode())
                    continue
                if node is not None:
                    done.append((*node, total.hexdigest()))
                node, total = (first[start], second[start]), hashlib.sha256(joined.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*NODE, "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*node, total.hexdigest())], [*NODE, "ends_sha256"])

    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id") \
        .mapInArrow(digest, "p0 bigint, p1 bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of conversations, the empty one included.

    Reads ``conv_id, turn, role, text``, ordered by ``turn`` (null first; equal turns in
    an arbitrary but fixed order); a null role or text counts as empty.  ``conversations``
    may add ids of conversations without turns.  Returns ``conv_id``, the smallest member
    of the node, its ``depth``, the same of its parent (``parent_conv_id``, null for the
    root), members (``n_convs``), ``n_children``, childless nodes in its subtree
    (``n_leaves``), words saved there by storing shared turns once (``saved_tokens``) and
    ``ends_sha256`` of the conversations that end here.  Empty tables have no nodes.
    """
    checkpoint_root(turns.sparkSession)
    chains = prefix_chains(turns).checkpoint()
    width = min(1 << (SPREAD * chains.count()).bit_length(), MOST_COUNTERS)
    screened = with_tails(chains, width).checkpoint()
    tails = screened.where("tail > 0")
    branches = tails.where("tail = 1")

    ids = turns.select(F.col("conv_id").cast("bigint"), F.lit(1).alias("turns"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(0).alias("turns")))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    roots = ids.groupBy("conv_id").agg(F.max("turns").alias("turns")).select(
        "conv_id", F.lit(0).alias("depth"), *[zero.alias(name) for name in NODE], *[none.alias(name) for name in PARENT],
        F.lit(0).alias("words"), (F.col("turns") == 0).alias("ends"))
    shared = screened.where("tail = 0").drop("tail").unionByName(roots)

    nodes = shared.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      *[F.min(name).alias(name) for name in ("depth", *PARENT, "words")]).checkpoint()
    children = nodes.select(*PARENT).unionByName(branches.select(*PARENT)).where("q0 is not null") \
        .groupBy(*PARENT).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    grown = nodes.join(children, NODE, "left").fillna(0, ["n_children"])

    # Each node's own part is booked on its smallest member; a subtree's sum is then what its
    # members have booked from this depth on.
    parts = grown.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved")) \
        .unionByName(branches.select("conv_id", "depth", F.lit(1).cast("bigint").alias("leaves"), zero.alias("saved")))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    booked = shared.select("conv_id", "depth", *NODE, F.lit(True).alias("path")).unionByName(parts, allowMissingColumns=True)
    sums = booked.select("path", *NODE, *[F.coalesce(F.sum(name).over(below), zero).alias(name) for name in ("leaves", "saved")]) \
        .where("path").groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(*[F.col(own).alias(parent) for own, parent in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    columns = ["conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    inner = grown.join(sums, NODE).join(member_hashes(shared.where("ends")), NODE, "left").join(parents, PARENT, "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(columns)
    single = branches.join(parents, PARENT, "left") \
        .unionByName(tails.where("tail > 1").withColumn("parent_conv_id", F.col("conv_id"))) \
        .withColumn("n_convs", F.lit(1).cast("bigint")).withColumn("n_children", (~F.col("ends")).cast("bigint")) \
        .withColumn("n_leaves", F.lit(1).cast("bigint")).withColumn("saved_tokens", zero) \
        .withColumn("ends_sha256", F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing))
    return inner.unionByName(single.select(columns))
