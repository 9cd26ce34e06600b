"""Language identification by mixture inference.

Each language is a distribution over letter trigrams, counted in labelled
documents.  A document is a mixture of languages: expectation-maximisation
estimates which share of its words each language wrote, and the set of languages
is the one with the best likelihood after a penalty for every further language.
One more component, random letters, takes words that no language explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.textbytes import portions

BUCKETS = 1 << 16
MAX_LANGUAGES = 1000
NOISE = 27.0 ** -3
# Lower-case letters keep their byte, all other ASCII becomes 0; bytes above ASCII belong to letters.
LETTERS = np.array([byte | 32 if chr(byte).isalpha() else 0 for byte in range(128)] + list(range(128, 256)), np.uint8)


def word_trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter, where words start among them, and the words' byte positions."""
    letters = LETTERS[data]
    at = np.flatnonzero(letters)
    wide = letters.astype(np.uint32)
    grams = wide << 8
    grams[1:] |= wide[:-1] << 16
    grams[:-1] |= wide[1:]
    buckets = (grams[at] * np.uint32(2654435761)) >> np.uint32(16)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    return buckets, starts, at[starts]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """``lang, bucket, n`` over the whole texts of all rows with ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch, data, ends in portions(batches, limit=2_000_000):
            buckets, starts, places = word_trigrams(data)
            if not len(starts):
                continue
            names = batch.column(0).dictionary_encode()
            rows = np.searchsorted(ends, places, "right")
            codes = np.repeat(names.indices.to_numpy()[rows].astype(np.int64), np.diff(starts, append=len(buckets)))
            found = np.bincount(codes * BUCKETS + buckets, minlength=len(names.dictionary) * BUCKETS)
            for name, own in zip(names.dictionary.to_pylist(), found.reshape(-1, BUCKETS)):
                counts[name] = counts.get(name, 0) + own
        for name, own in counts.items():
            buckets = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(buckets)), pa.array(buckets, pa.int32()), pa.array(own[buckets], pa.int64())],
                ["lang", "bucket", "n"])

    return labelled.select("lang", "text").where("lang is not null and text is not null") \
        .mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities of each trigram bucket, the last row being random letters.

    The table has at most 65,536 counts for each language, so it fits the driver.
    """
    counts = trigram_counts(labelled).toPandas()
    names = sorted(counts["lang"].unique())
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"{len(names)} languages: clean the labels first")
    table = np.zeros((len(names) + 1, BUCKETS))
    table[np.searchsorted(names, counts["lang"]) if names else [], counts["bucket"]] = counts["n"]
    shares = table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    shares[:-1] = 0.99 * shares[:-1] + 0.01 * NOISE
    shares[-1] = NOISE
    return names, np.log(shares).astype(np.float32)


def mixture(words: np.ndarray, bounds: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each component in each document, and the languages that its best set keeps.

    ``words`` holds a row of log-likelihoods for each word, ``bounds`` the first
    word of each document; every document has at least one word.
    """
    likely = np.exp(words - words.max(axis=1, keepdims=True))
    sizes = np.diff(bounds, append=len(words))
    document = np.repeat(np.arange(len(bounds)), sizes)
    shares = np.full((len(bounds), words.shape[1]), 1 / words.shape[1], np.float32)
    for _ in range(rounds):
        weighted = likely * shares[document]
        weighted /= weighted.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(weighted, bounds, axis=0) / sizes[:, None]
    # Sets grow by share; a further component must gain more likelihood than its penalty.
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best = np.full(len(bounds), -np.inf)
    kept = np.zeros(shares.shape, bool)
    for size in range(1, min(words.shape[1], 5) + 1):
        chosen = rank < size
        own = np.where(chosen, shares, 0)
        own /= own.sum(axis=1, keepdims=True)
        fit = np.add.reduceat(np.log((likely * own[document]).sum(axis=1) + 1e-30), bounds)
        fit = fit - 0.5 * size * np.log(sizes + 1.0) * 2
        better = fit > best
        best, kept = np.where(better, fit, best), np.where(better[:, None], chosen, kept)
    shares = np.where(kept, shares, 0)
    return shares / shares.sum(axis=1, keepdims=True), kept


def identify_languages(docs: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Per document: ``lang_pred``, ``score``, ``languages`` with their shares, and ``noise``.

    Reads ``doc_id`` and ``text``.  ``score`` is the share of words in the
    leading language, ``noise`` the share that looks like random letters.  Texts
    without any letter, null and empty ones are ``und`` with score 0, as is
    everything if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table.T.copy())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        # Every letter takes a number for each language.
        for batch, data, ends in portions(batches, limit=8_000_000 // (len(names) + 1)):
            buckets, starts, places = word_trigrams(data)
            total = np.zeros((batch.num_rows, len(names) + 1), np.float32)
            rows = np.searchsorted(ends, places, "right")
            filled, bounds = np.unique(rows, return_index=True)
            if len(filled):
                total[filled] = mixture(np.add.reduceat(logs[buckets], starts, axis=0), bounds)[0]
            written = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False).to_numpy(False)
            known = written & bool(names)
            lead = total[:, :-1].argmax(axis=1) if names else np.zeros(batch.num_rows, int)
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([names[i] if ok else "und" for i, ok in zip(lead, known)], pa.string()),
                pa.array(np.where(known, total[np.arange(len(lead)), lead], 0).astype(np.float64)),
                pa.array([{names[i]: float(row[i]) for i in np.flatnonzero(row[:-1])} if ok else {}
                          for row, ok in zip(total, known)], pa.map_(pa.string(), pa.float64())),
                pa.array(total[:, -1].astype(np.float64)),
            ], ["doc_id", "lang_pred", "score", "languages", "noise"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id bigint, lang_pred string, score double, languages map<string,double>, noise double")
