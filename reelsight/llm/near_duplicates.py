"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Documents with equal sets are merged first.  For the others, many universal hash
functions each keep their smallest value over the set; groups of such minima form
bands, and documents that share a band are candidates.

A large group of copies shares buckets of any size, so its members are not all
compared with each other.  First each document outside its bucket's largest
component meets a few members of that component, and the likeliest pairs are
confirmed and merged; a few rounds of this unite nearly every group.  Then those
that still stand outside are compared with every member of their buckets, block by
block and without naming pairs that are not linked, so no link is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsight.functions import ranked
from reelsight.llm.components import connected_components, in_few_tasks
from reelsight.llm.sieve import sieved
from reelsight.llm.textbytes import WORD_BYTES, RangeHasher, mixed, portions, runs
from reelsight.session import checkpoint_root

WORDS = 5
# 42 bands of 5 minima miss a pair of similarity 0.75 once in 88,000 times.
BANDS, MINIMA = 42, 5
PLACE_BITS = 6
# Estimates from 210 minima stray from a similarity of 0.75 by 0.03: this leaves five times as much
# and misses fewer than one such pair in a million.
LEAST_ESTIMATE = 0.60
# Members of a component that outsiders meet in one round, the pairs of each outsider confirmed then, and the rounds.
CENTRES, CONFIRMED, ROUNDS = 4, 3, 3
BLOCK = 1 << 19
_seeds = np.random.default_rng(11)
FACTORS = _seeds.integers(1, 1 << 63, BANDS * MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _seeds.integers(0, 1 << 63, BANDS * MINIMA, np.uint64)
PLACES = _seeds.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Each document's distinct hashes of ``WORDS`` words in a row, sorted; fewer words count as one shingle."""
    text = WORD_BYTES[data]
    starts, stops = runs(text > 0)
    words = RangeHasher(text)(starts, stops)
    rolling = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i, place in enumerate(PLACES):
        rolling += words[i:len(rolling) + i] * place
    rolling = mixed(rolling)
    bounds = np.searchsorted(starts, np.concatenate([[0], ends]))
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= WORDS:
            sets.append(np.unique(rolling[first:last - WORDS + 1]))
        else:
            few = words[first:last]
            sets.append(mixed((few * PLACES[:len(few)]).sum(keepdims=True) + np.uint64(len(few)))[:len(few)])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    parts = [((shingles[i:i + 2048, None] * FACTORS + TERMS) >> np.uint64(32)).min(axis=0)
             for i in range(0, len(shingles), 2048)]
    return np.minimum.reduce(parts).astype(np.uint32)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, low``; all but the first two are null for documents without words.

    ``bands`` holds a hash of each band's minima, with the band's number in its lowest
    ``PLACE_BITS`` bits, and ``low`` the lowest byte of every minimum: enough to estimate
    similarity, as different minima rarely share it.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, limit=500_000):
            sets = shingle_sets(data, ends)
            smallest = [minima(own) if len(own) else None for own in sets]
            bands = [None if own is None else
                     (mixed(own.reshape(BANDS, MINIMA).astype(np.uint64) @ PLACES + TERMS[:BANDS]).view(np.int64) >> PLACE_BITS << PLACE_BITS)
                     + np.arange(BANDS) for own in smallest]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array([None if own is None else own.astype(np.uint8).tobytes() for own in smallest], pa.binary()),
            ], ["doc_id", "n_shingles", "set_id", "bands", "low"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, low binary")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the wanted documents: their whole sets as sorted 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, limit=500_000):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [own.tobytes() for own in shingle_sets(data, ends)], pa.binary())], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return sieved(texts, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]) \
        .mapInArrow(sets, "doc_id bigint, shingles binary")


def confirmed_links(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets share at least ``similar`` percent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first, second in zip(batch.column("a_set"), batch.column("b_set")):
                a, b = (np.frombuffer(own.as_buffer(), np.uint64) for own in (first, second))
                shared = len(a) + len(b) - len(np.union1d(a, b))
                kept.append(100 * shared >= similar * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    return both.select("a", "b", "a_set", "b_set").mapInArrow(compare, "a bigint, b bigint")


def central_pairs(named: DataFrame, signs: DataFrame, similar: int, turn: int) -> DataFrame:
    """Pairs ``a, b`` that bring outsiders to the largest component of one of their buckets.

    ``named`` has ``band, doc_id, component``.  Every document outside a bucket's
    largest component is paired with a few random members of it; only its likeliest
    pairs that may be similar enough are returned.  In the first turn a bucket
    counts as one component.
    """
    side = F.col("component") if turn else F.lit(0)
    chosen = [F.min_by("doc_id", F.xxhash64(F.lit(turn * CENTRES + i), "doc_id")) for i in range(CENTRES)]
    sides = named.groupBy("band", side.alias("side")).agg(F.count("*").alias("n"), F.array(*chosen).alias("centres"))
    largest = sides.groupBy("band").agg(F.max_by("centres", F.struct("n", "side")).alias("centres"),
                                        F.max_by("side", F.struct("n", "side")).alias("side"), F.count("*").alias("sides"))
    met = named.join(largest.where("sides > 1" if turn else "true"), "band").where(side != F.col("side") if turn else F.lit(True)) \
        .select("doc_id", F.explode(F.array_distinct("centres")).alias("centre")).where("doc_id <> centre")
    # Pairs that meet in many buckets are the likeliest; only they take signatures along.
    often = ranked(met.groupBy("doc_id", "centre").agg(F.count("*").alias("n")), ["doc_id"], [F.desc("n"), F.asc("centre")], CONFIRMED)
    return often.join(signs.select("doc_id", "n_shingles", "low"), "doc_id").join(signs.select("doc_id", "n_shingles", "low").toDF("centre", "n_centre", "low_centre"), "centre") \
        .where(F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * similar) \
        .where(equal_minima(F.col("low"), F.col("low_centre")) >= LEAST_ESTIMATE * BANDS * MINIMA) \
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def equal_minima(a: Column, b: Column) -> Column:
    """How many minima agree."""
    places = F.sequence(F.lit(1), F.lit(BANDS * MINIMA))
    return F.size(F.filter(places, lambda at: F.substr(a, at, F.lit(1)) == F.substr(b, at, F.lit(1))))


def in_blocks(members: DataFrame, *columns: str) -> DataFrame:
    """The members of every bucket, dealt to groups in which each outsider meets all others once.

    ``members`` has ``band, doc_id, component, n_shingles, outside, outer, inner``: whether
    the document stands outside the bucket's largest component, and how many shingles all
    members have that do and that do not.  Both sides are cut into blocks of about
    ``BLOCK`` shingles; each block of outsiders meets every block in a group of its own
    (``band, low, high``), so no task holds a whole bucket, and members of the largest
    component never meet.
    """
    outer, inner = (F.ceil(F.col(name) / BLOCK).cast("int") for name in ("outer", "inner"))
    hashed = F.xxhash64("doc_id")
    own = F.when(F.col("outside"), F.pmod(hashed, outer)).otherwise(outer + F.pmod(hashed, inner)).cast("int")
    last = F.when(F.col("outside"), outer + inner - 1).otherwise(outer - 1)
    return members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last))) \
        .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "doc_id", "component", "n_shingles", *columns)


def with_likely_partner(members: DataFrame, signs: DataFrame, similar: int) -> DataFrame:
    """The rows of ``members`` that may be similar enough to one of another component in their bucket.

    ``signs`` has ``doc_id, low``.  Only these rows need their full sets, and a
    pair only in the first band that it shares.
    """

    def compare(group: pa.Table) -> pa.Table:
        ids, components, own, sizes = (group[name].to_numpy() for name in ("doc_id", "component", "own", "n_shingles"))
        rows = np.stack([np.frombuffer(one.as_buffer(), np.uint8) for one in group["low_bytes"]])
        place, likely = group["band"][0].as_py() % (1 << PLACE_BITS), np.zeros(len(ids), bool)
        for i in np.flatnonzero(own == group["low"][0].as_py()):
            others = np.flatnonzero((components != components[i]) & (100 * np.minimum(sizes, sizes[i]) >= similar * np.maximum(sizes, sizes[i])))
            equal = rows[others] == rows[i]
            close = equal.sum(axis=1) >= LEAST_ESTIMATE * BANDS * MINIMA
            near = others[close][equal[close].reshape(-1, BANDS, MINIMA).all(axis=2).argmax(axis=1) == place]
            likely[near] = True
            likely[i] |= len(near) > 0
        return pa.table({"band": group["band"].filter(pa.array(likely)), "doc_id": ids[likely]})

    found = in_blocks(members.join(signs.toDF("doc_id", "low_bytes"), "doc_id"), "low_bytes").groupBy("band", "low", "high") \
        .applyInArrow(compare, "band bigint, doc_id bigint").distinct()
    return members.join(found, ["band", "doc_id"], "left_semi")


def links_across(members: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Links ``a, b`` between different components in one bucket, decided on full sets where they meet.

    One link is given for each document and component, never all pairs.
    """

    def compare(group: pa.Table) -> pa.Table:
        ids, components, own, sizes = (group[name].to_numpy() for name in ("doc_id", "component", "own", "n_shingles"))
        hashes = np.concatenate([np.frombuffer(one.as_buffer(), np.uint64) for one in group["shingles"]])
        distinct, codes = np.unique(hashes, return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked, found = np.zeros(len(distinct), bool), [(ids[:0], ids[:0])]
        # Outsiders of the lower block look for partners; the higher block may hold the largest component.
        for i in np.flatnonzero(own == group["low"][0].as_py()):
            mine = codes[starts[i]:starts[i] + sizes[i]]
            marked[mine] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[mine] = False
            linked = np.flatnonzero((100 * shared >= similar * (sizes + sizes[i] - shared)) & (components != components[i]))
            partners = ids[linked[np.unique(components[linked], return_index=True)[1]]]
            found.append((np.full(len(partners), ids[i]), partners))
        return pa.table(dict(zip("ab", map(np.concatenate, zip(*found)))))

    return in_blocks(members.join(sets, "doc_id"), "shingles").groupBy("band", "low", "high") \
        .applyInArrow(compare, "a bigint, b bigint").distinct()


def with_components(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """``band, doc_id, component``; a document without links is its own component."""
    if found is None:
        return members.withColumn("component", F.col("doc_id"))
    return members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))


def near_duplicates(docs: DataFrame, similar: int = 75) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id`` and whether it is the one to keep.

    Reads ``doc_id`` and ``text``.  Documents are linked when their sets of five
    words in a row share at least ``similar`` percent of their union; a component
    is named by its smallest ``doc_id``, which is kept.  Texts that are null,
    empty or blank have no shingles and stay alone.  Repeated rows of one id
    belong to one component if their texts are equal, and are judged by any one
    of their texts if not.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs).checkpoint()
    # Equal sets need no comparison: their smallest document stands for all of them.
    groups = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(name).alias(name) for name in ("n_shingles", "bands", "low")])
    single = groups.checkpoint()
    bands = single.select("doc_id", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    shared = bands.join(crowded, "band").checkpoint()
    # What the rounds below join again and again is stored by id, so that only the pairs move.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = shared.select("doc_id").distinct()
    sets = full_sets(docs, wanted).repartition(parts, "doc_id").checkpoint()
    signs = single.drop("set_id", "bands").join(wanted, "doc_id", "left_semi").repartition(parts, "doc_id").checkpoint()

    links = found = None
    for turn in range(ROUNDS):
        new = confirmed_links(central_pairs(with_components(shared, found), signs, similar, turn), sets, similar).checkpoint()
        count = new.count()
        if not count:
            break
        new = in_few_tasks(new, count)
        links = new if links is None else links.unionByName(new)
        found = connected_components(links)

    named = with_components(shared, found)
    sized = named.join(signs.select("doc_id", "n_shingles"), "doc_id")
    open_buckets = sized.groupBy("band", "component").agg(F.sum("n_shingles").alias("n")) \
        .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("inner"),
                             (F.sum("n") - F.max("n")).alias("outer")).where("outer > 0")
    rest = sized.join(open_buckets, "band").withColumn("outside", F.col("component") != F.col("largest")).drop("n").checkpoint()
    rest = with_likely_partner(rest, signs.select("doc_id", "low"), similar).checkpoint()
    further = links_across(rest, sets, similar).checkpoint()
    count = further.count()
    if count:
        further = in_few_tasks(further, count)
        found = connected_components(further if links is None else links.unionByName(further))

    components = groups.select("set_id", "doc_id") if found is None else \
        groups.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_id", F.coalesce("component", "doc_id").alias("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_id").join(components.toDF("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
