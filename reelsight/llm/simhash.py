"""Near-duplicate documents by SimHash, linked through balls of half the radius.

Two fingerprints that differ in at most ``2 * HALF`` bits have a value between them
that lies within ``HALF`` bits of both.  So every distinct fingerprint names all values
in that ball around it, and fingerprints that name one value are linked: all who do lie
within ``HALF`` bits of it, hence within ``2 * HALF`` of each other.

The values are grouped by some of their bits, spread over the word.  A fingerprint
travels once to each group that holds part of its ball and names its values there, so
the shuffle grows with the groups around a fingerprint, not with the 2,081 values.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.components import connected_components
from reelsight.llm.textbytes import WORD_BYTES, portions, runs
from reelsight.session import checkpoint_root

WORDS, SEED = 4, 42
HALF = 2
# Fingerprints whose balls a task works on at a time, and those a group is meant to receive.
AT_ONCE, GROUP = 1 << 15, 1 << 17


def majority(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One fingerprint for each stretch of hashes: the bits set in over half of them; zero for none."""
    sizes = np.diff(ends, prepend=0)
    counts = np.zeros((len(ends), 64), np.int64)
    row = np.repeat(np.arange(len(ends)), sizes)
    for start in range(0, len(hashes), 1 << 16):
        own = row[start:start + (1 << 16)]
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        present, first = np.unique(own, return_index=True)
        counts[present] += np.add.reduceat(bits, first, axis=0, dtype=np.int64)
    return np.packbits(2 * counts > sizes[:, None], axis=1).view(">u8").astype(np.uint64).ravel()


def text_fingerprints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of texts given as bytes in a row, by ``WORDS`` lower-cased words at a time, repeats included."""
    text = WORD_BYTES[data]
    inside = text > 0
    starts, stops = runs(inside)
    # One space is kept behind every word, so that each shingle is a plain slice.
    inside[stops[stops < len(text)]] = True
    joined = np.where(text, text, 32)[inside].astype(np.uint8).tobytes()
    begin = np.concatenate([[0], np.cumsum(stops - starts + 1)])
    bounds = np.searchsorted(starts, np.concatenate([[0], ends]))
    words = np.diff(bounds)
    shingles = np.where(words >= WORDS, words - WORDS + 1, np.minimum(words, 1))
    first = np.repeat(bounds[:-1] - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = np.minimum(first + WORDS, np.repeat(bounds[1:], shingles))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(begin[first].tolist(), (begin[last] - 1).tolist())),
                         np.uint64, len(first))
    return majority(hashes, np.cumsum(shingles))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: the 64 bits of every document as a signed number."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, limit=2_000_000):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text_fingerprints(data, ends).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(sign, "doc_id bigint, fingerprint bigint")


def flips(places: list[int], most: int) -> list[np.ndarray]:
    """Masks that flip exactly 0, 1, ... ``most`` of the given bits."""
    return [np.array([sum(1 << place for place in chosen) for chosen in itertools.combinations(places, size)], np.uint64)
            for size in range(most + 1)]


def ball_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Pairs of fingerprints that hold together all that lie within ``2 * HALF`` bits of each other.

    Values are grouped by ``bits`` of their 64 bits.
    """
    key_places = [64 * i // bits for i in range(bits)]
    key_mask = np.uint64(sum(1 << place for place in key_places))
    key_flips = np.concatenate(flips(key_places, HALF))
    other_flips = flips([place for place in range(64) if place not in key_places], HALF)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for flip in key_flips:
                yield pa.RecordBatch.from_arrays([pa.array(((values ^ flip) & key_mask).view(np.int64)), batch.column(0)],
                                                 ["part", "fingerprint"])

    def meet(group: pa.Table) -> pa.Table:
        own = np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
        part = np.uint64(group["part"][0].as_py() % (1 << 64))
        spent = np.bitwise_count((own ^ part) & key_mask)
        names = np.arange(len(own))
        # Values are named a slice at a time, so memory stays bounded in crowded groups.
        slices = max(1, len(own) // AT_ONCE)
        for i in range(slices):
            named, by = [], []
            for used in range(HALF + 1):
                at = np.flatnonzero(spent == used)
                for flip in np.concatenate(other_flips[:HALF - used + 1]):
                    value = (own[at] & ~key_mask | part) ^ flip
                    if slices > 1:
                        chosen = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == i
                        named.append(value[chosen])
                        by.append(at[chosen])
                    else:
                        named.append(value)
                        by.append(at)
            values, owners = np.concatenate(named), np.concatenate(by)
            order = np.sort(values)
            twice = np.unique(order[1:][order[1:] == order[:-1]])
            if not len(twice):
                continue
            place = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
            hit = twice[place] == values
            place, owners = place[hit], owners[hit]
            names = united(names, place, owners, len(twice))
        moved = np.flatnonzero(names != np.arange(len(own)))
        return pa.table({"a": own[moved].view(np.int64), "b": own[names[moved]].view(np.int64)})

    return distinct.mapInArrow(send, "part bigint, fingerprint bigint") \
        .groupBy("part").applyInArrow(meet, "a bigint, b bigint")


def united(names: np.ndarray, place: np.ndarray, owners: np.ndarray, places: int) -> np.ndarray:
    """Give all owners of a place, and whoever already bears one of their names, the smallest of the names."""
    while True:
        least = np.full(places, len(names))
        np.minimum.at(least, place, names[owners])
        new = names.copy()
        np.minimum.at(new, names[owners], least[place])
        np.minimum.at(new, owners, least[place])
        while (new[new] != new).any():
            new = new[new]
        if (new == names).all():
            return names
        names = new


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``.

    Reads ``doc_id`` and ``text``.  Documents whose fingerprints differ in at most
    four bits are linked; a component is named by its smallest ``doc_id``.  Texts that
    are null, empty or blank have the fingerprint zero, which is linked like any other.
    A repeated ``doc_id`` keeps all its rows.
    """
    checkpoint_root(docs.sparkSession)
    signed = fingerprints(docs).checkpoint()
    distinct = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    # Groups follow the number of fingerprints: about GROUP of them are sent to each.
    bits = min(max(4, math.ceil(math.log2(distinct.count() + 1) - math.log2(GROUP) + 6)), 32)
    links = ball_links(distinct.select("fingerprint"), bits).distinct()
    found = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    components = named.join(least, "component").select("fingerprint", "component_id")
    return signed.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
