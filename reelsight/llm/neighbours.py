"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample and then hold every vector: a row of the
index is a vector in one leaf of one tree.  A query walks all trees at once
through one priority queue that always opens the branch lying closest to it, and
takes the first leaves it reaches.  Queries meet vectors leaf by leaf, where exact
inner products rank the candidates.

The largest inner product is sought.  Each vector gets one more component that
brings all of them to equal length; the nearest direction then has the largest
inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsight.session import checkpoint_root

BLOCK = 4096


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


@dataclass
class Forest:
    """Complete trees of equal depth; node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    directions: np.ndarray  # tree, node, component
    cuts: np.ndarray  # tree, node
    longest: float

    @property
    def inner(self) -> int:
        return self.cuts.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree (vector, tree), counted from 0."""
        points = lengthened(vectors, self.longest)
        found = np.zeros((len(points), len(self.cuts)), np.int64)
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            side = points @ directions.T > cuts
            node = np.zeros(len(points), np.int64)
            while len(points) and node[0] < self.inner:
                node = 2 * node + 1 + side[np.arange(len(points)), node]
            found[:, tree] = node - self.inner
        return found

    def search(self, query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """The ``wanted`` leaves (tree, leaf) whose borders the query lies within or closest to."""
        margins = (self.directions @ np.append(query, 0.0) - self.cuts).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        found: list[tuple[int, int]] = []
        while queue and len(found) < wanted:
            away, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(away, abs(margin)), tree, far))
                node = near
            found.append((tree, node - self.inner))
        return found


def grow_forest(sample: np.ndarray, longest: float, trees: int, leaf_size: int, seed: int = 5) -> Forest:
    """Split the sample at the median along random directions until leaves hold about ``leaf_size``."""
    random = np.random.default_rng(seed)
    points = lengthened(sample, longest)
    depth = max(int(np.log2(max(len(points) / leaf_size, 1))), 0)
    inner = 2 ** depth - 1
    directions = random.normal(size=(trees, inner, points.shape[1]))
    cuts = np.zeros((trees, inner))
    for tree in range(trees):
        inside = {0: np.arange(len(points))}
        for node in range(inner):
            members = inside.pop(node)
            own = points[members]
            rows = own if len(own) > 1 else points
            # The line through two random points of the node follows the spread of its vectors.
            a, b = rows[random.integers(len(rows), size=2)] if len(rows) else np.zeros((2, points.shape[1]))
            line = a - b if np.any(a != b) else directions[tree, node]
            directions[tree, node] = line / np.linalg.norm(line)
            along = own @ directions[tree, node]
            cuts[tree, node] = np.median(along) if len(own) else 0.0
            above = along > cuts[tree, node]
            inside[2 * node + 2], inside[2 * node + 1] = members[above], members[~above]
    return Forest(directions, cuts, longest)


def search_breadth(forest: Forest, sample: np.ndarray, count: int, recall: float, queries: int = 100) -> int:
    """How many leaves a query must open to find ``recall`` of its nearest vectors, measured on the sample."""
    asked = sample[np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)]
    nearest = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, :count + 1]
    leaves, every = forest.leaves(sample), forest.cuts.shape[0] * (forest.inner + 1)
    # For each neighbour, the number of leaves opened before one that holds it.
    needed = []
    for query, near in zip(asked, nearest):
        opened = {leaf: i + 1 for i, leaf in enumerate(forest.search(query, every))}
        needed += [min(opened[tree, leaf] for tree, leaf in enumerate(row)) for row in leaves[near].tolist()]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, same``: vectors that take part, ``same`` being equal for equal vectors.

    Left out are null and zero vectors, those with a null or non-finite component,
    and those whose length differs from the most frequent one.
    """
    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    fine = given.where(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0))
    usual = fine.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size("embedding") == (usual["n"] if usual else 0)) \
        .withColumn("same", F.struct(F.xxhash64("embedding"), F.hash("embedding")))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20, trees: int = 6, leaf_size: int = 160,
                       sample_rows: int = 20_000, recall: float = 0.96) -> DataFrame:
    """``query_id, rank, vec_id, score``: the vectors with the largest inner products found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` holds the ``vec_id``
    of the rows to search for.  Equal scores rank by the smaller id and a query
    never finds its own row.  The forest is grown on about ``sample_rows`` distinct
    vectors and indexes all; queries open as many leaves as the sample needs for
    ``recall``.  Equal vectors are indexed once, with the ``count + 1`` smallest ids
    among them, as no query can return more.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    every = usable(vectors)
    by_id = Window.partitionBy("same").orderBy("vec_id")
    distinct = every.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= count + 1) \
        .groupBy("same").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"),
                             F.min_by("embedding", "vec_id").alias("embedding")).checkpoint()
    facts = distinct.agg(F.count("*").alias("n"), F.max(F.aggregate(
        "embedding", F.lit(0.0), lambda total, x: total + x * x)).alias("longest")).first()
    share = F.pmod(F.xxhash64("embedding", F.lit("sample")), F.lit(1_000_000)) < 1e6 * sample_rows / max(facts["n"], 1)
    rows = distinct.where(share).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(rows):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = _matrix(rows)
    forest = grow_forest(sample, facts["longest"] ** 0.5, trees, leaf_size)
    breadth = search_breadth(forest, sample, count, recall)
    shared = spark.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _with_leaves(batch, [list(enumerate(row)) for row in
                                           shared.value.leaves(_matrix(batch.column("embedding"))).tolist()])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _with_leaves(batch, [shared.value.search(query, breadth)
                                           for query in _matrix(batch.column("embedding"))])

    asked = every.join(queries.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id", "left_semi") \
        .select(F.col("vec_id").alias("query_id"), "same")
    # Equal queries are searched once, under the first id of their vector.
    searched = distinct.join(asked.select("same").distinct(), "same", "left_semi")
    kind = "first bigint, ids array<bigint>, embedding array<double>, tree int, leaf int"
    named = [F.get("ids", F.lit(0)).alias("first"), "ids", "embedding"]
    indexed = distinct.select(*named).mapInArrow(index, kind).checkpoint()
    routed = searched.select(*named).mapInArrow(route, kind)
    # A crowded leaf is divided into blocks, and its queries are sent to each of them.
    crowds = indexed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    indexed = indexed.join(F.broadcast(crowds), ["tree", "leaf"]) \
        .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")).drop("blocks")
    routed = routed.join(F.broadcast(crowds), ["tree", "leaf"]) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and held.num_rows:
            firsts, points = held["first"].to_numpy(), _matrix(held["embedding"].combine_chunks())
            order = np.argsort(firsts)
            firsts, points = firsts[order], points[order]
            names = asking["first"].to_numpy()
            for start in range(0, len(names), 1024):
                scores = _matrix(asking["embedding"].combine_chunks().slice(start, 1024)) @ points.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :count + 1]
                found.append((np.repeat(names[start:start + 1024], best.shape[1]), firsts[best].ravel(),
                              np.take_along_axis(scores, best, 1).ravel()))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query", "first", "score"), columns)))

    keys = ["tree", "leaf", "block"]
    candidates = routed.groupBy(*keys).cogroup(indexed.groupBy(*keys)) \
        .applyInArrow(rank, "query bigint, first bigint, score double")
    # The same vector may turn up in several trees with the same score up to rounding.
    merged = candidates.groupBy("query", "first").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    top = merged.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= count + 1)
    ids = distinct.select("same", "ids", F.get("ids", F.lit(0)).alias("first"))
    answers = top.join(ids.select("first", "ids"), "first").select("query", F.explode("ids").alias("vec_id"), "score")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    few = answers.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= count + 1) \
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    asked_as = asked.join(ids.select("same", F.col("first").alias("query")), "same")
    listed = F.slice(F.filter("found", lambda one: one["vec_id"] != F.col("query_id")), 1, count)
    return asked_as.join(few, "query").select("query_id", F.posexplode(listed).alias("place", "one")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", "one.score")


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _with_leaves(batch: pa.RecordBatch, leaves: list[list[tuple[int, int]]]) -> pa.RecordBatch:
    """Each row repeated for its (tree, leaf) pairs."""
    rows = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), [len(own) for own in leaves])))
    pairs = np.array([pair for own in leaves for pair in own], np.int32).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                      [*rows.schema.names, "tree", "leaf"])
