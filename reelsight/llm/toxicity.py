"""Toxicity scores by weak supervision.

Many weak voters look at a document: each term of a lexicon (a word or the first
letters of inflected words, mined from labelled documents) and a few patterns of
writing.  A generative label model estimates, by expectation-maximisation, how
often each voter fires on toxic and on clean documents and how far voters repeat
each other, and gives every document a probable label.  A linear classifier
learns from those labels and scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsight.llm.language import LETTERS
from reelsight.llm.textbytes import RangeHasher, mixed, portions, runs
from reelsight.session import checkpoint_root

STEMS = (4, 5, 6)
PATTERNS = 4
PORTION = 2_000_000


def document_terms(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document row, term hash) pairs; terms are lower-case words and their first letters."""
    letters = LETTERS[data]
    starts, stops = runs(letters > 0)
    hashed, rows = RangeHasher(letters), np.searchsorted(ends, starts, "right")
    terms, owners = [hashed(starts, stops)], [rows]
    for size in STEMS:
        long = stops - starts > size
        terms.append(mixed(hashed(starts[long], starts[long] + size) + np.uint64(size)))
        owners.append(rows[long])
    return np.concatenate(owners), np.concatenate(terms)


def document_patterns(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Patterns of writing by document: shouting, mostly capitals, very short."""
    starts = np.concatenate([[0], ends[:-1]])
    shout = np.add.reduceat((data == ord("!")).astype(np.int32), starts) > 2
    capitals = np.add.reduceat(((data >= 65) & (data <= 90)).astype(np.int32), starts)
    small = np.add.reduceat(((data >= 97) & (data <= 122)).astype(np.int32), starts)
    return np.stack([shout, capitals > small, ends - starts < 200], axis=1)


def _term_counts(labelled: DataFrame) -> DataFrame:
    """``term, n, n_clean``: in how many toxic and in how many clean documents each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, 0, PORTION):
            toxic = batch.column("toxic").to_numpy()
            rows, terms = document_terms(data, ends)
            # Sorting by term, then row, leaves repeats within a document side by side.
            order = np.lexsort((rows, terms))
            rows, terms = rows[order], terms[order]
            fresh = np.ones(len(terms), bool)
            fresh[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            found, places = np.unique(terms[fresh], return_inverse=True)
            counts = [np.bincount(places, toxic[rows[fresh]] == label, len(found)).astype(np.int64) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, counts)], ["term", "n", "n_clean"])

    return labelled.select(F.col("text").cast("string"), "toxic").mapInArrow(count, "term bigint, n bigint, n_clean bigint") \
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_clean").alias("n_clean"))


def mine_lexicon(labelled: DataFrame, size: int = 512, support: int = 5) -> np.ndarray:
    """Terms that mark toxic documents best, sorted: frequent in them and rare in clean ones.

    Counts cover all labelled rows, in one pass over their texts.  Terms are ranked by
    how unlikely their count in toxic documents is, given their rate in clean ones;
    those that chance may well bring up among so many candidates are left out.
    """
    checkpoint_root(labelled.sparkSession)
    sizes = dict(labelled.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return np.empty(0, np.uint64)
    candidates = _term_counts(labelled).where(F.col("n") >= support).checkpoint()
    least = np.log(max(candidates.count(), 1)) + 2
    n, expected = F.col("n"), F.col("expected")
    # Only the best terms reach the driver; all candidates are compared where they are counted.
    best = candidates.withColumn("expected", (F.col("n_clean") + 0.5) * (n_toxic / n_clean)) \
        .withColumn("surprise", n * F.log(n / expected) - (n - expected)) \
        .where((n > 4 * expected) & (F.col("surprise") > float(least))) \
        .orderBy(F.desc("surprise"), "term").limit(size).select("term").toPandas()["term"]
    return np.sort(best.to_numpy(np.int64).view(np.uint64))


def votes(data: np.ndarray, ends: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fired voters as sorted distinct (document row, voter) pairs.

    The patterns of writing follow the lexicon; the last voter fires when no term of the lexicon does.
    """
    rows, voters = np.nonzero(document_patterns(data, ends))
    voters = voters + len(lexicon)
    if len(lexicon):
        owners, terms = document_terms(data, ends)
        at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        known = lexicon[at] == terms
        rows, voters = np.concatenate([rows, owners[known]]), np.concatenate([voters, at[known]])
    silent = np.setdiff1d(np.arange(len(ends)), rows[voters < len(lexicon)])
    rows = np.concatenate([rows, silent])
    voters = np.concatenate([voters, np.full(len(silent), len(lexicon) + PATTERNS - 1)])
    return np.divmod(np.unique(rows * (len(lexicon) + PATTERNS) + voters), len(lexicon) + PATTERNS)


def probable_labels(fired: np.ndarray, labels: np.ndarray, trust: float = 0.98, rounds: int = 15) -> np.ndarray:
    """The label model: the chance that each document is toxic, from its votes and its label, if it has one.

    ``labels`` holds 1, 0 or NaN; a given label counts as one more voter that is
    right with probability ``trust``.  A voter that does not fire abstains; voters
    that fire together on toxic documents share their weight.
    """
    given = np.nan_to_num(labels * 2 - 1) * np.log(trust / (1 - trust))
    start = np.nanmean(labels) if np.isfinite(labels).any() else 0.1
    chance = np.where(np.isfinite(labels), labels, start)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        toxic = (chance @ fired + 0.05) / (chance.sum() + 1)
        clean = ((1 - chance) @ fired + 0.05) / ((1 - chance).sum() + 1)
        apart = (fired - toxic) * np.sqrt(chance)[:, None]
        both = apart.T @ apart
        scale = np.sqrt(np.diag(both)) + 1e-9
        share = 1 / np.maximum(((both / scale / scale[:, None]) ** 2).sum(axis=0), 1)
        odds = np.log(prior / (1 - prior)) + fired @ (np.log(toxic / clean) * share) + given
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_classifier(fired: np.ndarray, chance: np.ndarray, penalty: float = 0.1, rounds: int = 15) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last one being the constant."""
    inputs = np.hstack([fired, np.ones((len(fired), 1))])
    weights, ridge = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - chance) + ridge * weights
        curve = (inputs * (guess * (1 - guess) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        weights -= np.linalg.solve(curve, slope)
    return weights


@dataclass
class ToxicityModel:
    lexicon: np.ndarray
    weights: np.ndarray


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicityModel:
    """Mine the lexicon, fit the label model and train the classifier.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (1, 0 or null).  The lexicon's counts cover all labelled documents; label
    model and classifier are fitted on about ``sample_rows`` documents, labelled
    or not, drawn by a hash of their id.  Without toxic or clean examples the
    model scores by the patterns' priors alone.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)") \
        .dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lexicon = mine_lexicon(texts.join(known, "doc_id"))
    rate = sample_rows / max(texts.count(), 1)
    drawn = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < rate * 1_000_000)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, 0, PORTION):
            rows, voters = votes(data, ends, lexicon)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(voters, pa.int32()))],
                ["toxic", "voters"])

    sample = drawn.join(known, "doc_id", "left").select("text", "toxic") \
        .mapInArrow(vote, "toxic int, voters array<int>").toPandas()
    if sample.empty:
        return ToxicityModel(lexicon, np.append(np.zeros(len(lexicon) + PATTERNS), -3.0))
    fired = np.zeros((len(sample), len(lexicon) + PATTERNS), np.float32)
    for row, voters in zip(fired, sample["voters"]):
        row[voters] = 1
    chance = probable_labels(fired, sample["toxic"].to_numpy(float))
    return ToxicityModel(lexicon, fit_classifier(fired, chance))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic.  Null texts score like empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends in portions(batches, 1, PORTION):
            rows, voters = votes(data, ends, model.lexicon)
            odds = np.bincount(rows, model.weights[voters], batch.num_rows) + model.weights[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(score, "doc_id bigint, score double")
