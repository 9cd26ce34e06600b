"""Code lengths of texts under a context-tree-weighted byte model.

Each byte is coded as eight binary decisions.  A decision has one Krichevsky-
Trofimov estimate for each depth of context, from none to the last six bytes, and
context-tree weighting mixes them: a node's weight says how far its own counts
explain the training data better than those of its longer contexts.

Every context that occurs in the training texts has its node, so the tree grows
with them.  It is cut at ``TOP`` bytes of context: longer contexts are weighed in
groups that share their last bytes, spread over the cluster, and only the nodes
above the cut, whose number the alphabet bounds, are gathered.  Texts are scored in
blocks.  A block sends each group its distinct grams, packed, and gets back one number
for each in the same order, so that no gram travels as a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reelsight.llm.near_duplicates import WORD_BYTES
from reelsight.llm.textbytes import RangeHasher, mixed, portions, runs
from reelsight.session import checkpoint_root

DEPTH = 6
# Nodes with at most so many bytes of context are weighed together.
TOP = 2
LONG = range(TOP + 1, DEPTH + 1)
GROUP_GRAMS = 500_000
# The grams of so many bytes of text are weighed together, on average.
GROUP_BYTES = 8_000_000
BLOCK_BYTES = 16_000_000
FREQUENT_SHARE = 2.0 ** -20
END = 0xFF
PORTION = 1_000_000
LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], np.uint8)


def byte_grams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every byte, itself in the lowest place and the ``DEPTH`` bytes before it above.

    Capitals count as lower-case letters.  A text ends with ``END``, which no UTF-8
    text holds, and is preceded by it.
    """
    text = LOWER[data]
    text[ends - 1] = END
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    places = np.arange(len(text)) + DEPTH * (row + 1)
    padded = np.full(len(text) + DEPTH * len(ends), END, np.uint64)
    padded[places] = text
    grams = np.zeros(len(text), np.uint64)
    for back in range(DEPTH + 1):
        grams |= padded[places - back] << np.uint64(8 * back)
    return grams


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block, texts``: the rows of a task in compressed blocks of up to ``BLOCK_BYTES`` of text."""
    first = TaskContext.get().partitionId() << 32
    for number, (rows, _, _) in enumerate(portions(batches, 1, BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(rows)
        yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([sink.getvalue().to_pybytes()])], ["block", "texts"])


def unpack_texts(block: pa.RecordBatch | pa.Table) -> pa.Table:
    """The rows of one block, with its number."""
    texts = pa.ipc.open_stream(block["texts"][0].as_buffer()).read_all()
    return texts.append_column("block", pa.repeat(block["block"][0], texts.num_rows))


def block_grams(texts: pa.Table) -> pa.Table:
    """``block, gram, n``: the distinct grams of a block's texts and how often its training texts hold each."""
    found, sizes = [np.empty(0, np.uint64)], [np.empty(0)]
    for batch, data, ends in _text_portions(texts, 4 * PORTION):
        learned = np.repeat(batch.column("training").to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
        grams = byte_grams(data, ends)
        for part, weight in ((grams[learned], 1), (grams[~learned], 0)):
            distinct, counts = np.unique(part, return_counts=True)
            found.append(distinct)
            sizes.append(counts * weight)
    distinct, at = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(at, np.concatenate(sizes), len(distinct)).astype(np.int64)
    block = pa.array(np.full(len(distinct), texts["block"][0].as_py(), np.int64))
    return pa.table({"block": block, "gram": distinct.view(np.int64), "n": counts})


def _text_portions(texts: pa.Table, limit: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    return portions(iter(texts.to_batches()), texts.schema.get_field_index("text"), limit)


def group_of(grams: np.ndarray, groups: int) -> np.ndarray:
    """The group that weighs each gram; grams that share their last bytes of context share it."""
    shared = (grams >> np.uint64(8)) & np.uint64((1 << (8 * (TOP + 1))) - 1)
    return (mixed(shared) % np.uint64(groups)).astype(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Like bytes of all numbers stand side by side, which compresses well."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(pa.py_buffer(planes), "zstd", asbytes=True)


def _unpacked(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_grams(found: pa.Table, groups: int) -> pa.Table:
    """``block, group, size, grams, counts``: a block's distinct grams in rising order, one row for each group."""
    grams, counts = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    group = group_of(grams, groups)
    order = np.lexsort((grams, group))
    names, first = np.unique(group[order], return_index=True)
    parts = np.split(order, first[1:]) if len(names) else []
    return pa.table({
        "block": pa.array([found["block"][0].as_py()] * len(parts), pa.int64()), "group": pa.array(names, pa.int64()),
        "size": pa.array([len(part) for part in parts], pa.int32()),
        "grams": pa.array([_packed(np.diff(grams[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
        "counts": pa.array([_packed(counts[part]) for part in parts], pa.binary())})


PACKED = "block bigint, group bigint, size int, grams binary, counts binary"


def _group_levels(group: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The grams of each row, and those of the training texts with their counts."""
    sizes = group["size"].to_pylist()
    grams = [np.cumsum(_unpacked(packed, size), dtype=np.uint64) for packed, size in zip(group["grams"].to_pylist(), sizes)]
    counts = np.concatenate([_unpacked(packed, size) for packed, size in zip(group["counts"].to_pylist(), sizes)])
    seen = counts > 0
    learned, at = np.unique(np.concatenate(grams)[seen], return_inverse=True)
    return grams, learned, np.bincount(at, counts[seen], len(learned))


def _counted(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())], ["gram", "n"])


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the KT estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, shifted by six to be exact to ten digits for any positive x."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _levels(grams: np.ndarray, counts: np.ndarray, depths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted grams and their counts for each depth of context."""
    levels = []
    for depth in reversed(depths):
        grams, at = np.unique(grams & np.uint64((1 << (8 * depth + 8)) - 1), return_inverse=True)
        counts = np.bincount(at, counts, len(grams))
        levels.append((grams, counts))
    return levels[::-1]


class BitTree:
    """The weighted nodes that decide one bit of a byte, for a range of context depths.

    ``worth`` gives the log-probability that the children of the deepest nodes
    assign to the training data, from the nodes' keys; without it they are leaves.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], depths: range, bit: int,
                 worth: Callable[[np.ndarray], np.ndarray] | None = None):
        self.depths, self.bit = depths, bit
        nodes = []
        for grams, counts in levels:
            prefixes = grams >> np.uint64(8 - bit)
            first = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]])[:len(prefixes)])
            one = (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1
            sums = [np.add.reduceat(counts * own, first) if len(first) else np.empty(0) for own in (~one, one)]
            nodes.append((prefixes[first], *sums))
        self.keys = [keys for keys, _, _ in nodes]
        # From the longest contexts up: what a node's own counts and those of its children are worth.
        weights, parents = [None] * len(nodes), [None] * len(nodes)
        split = None if worth is None else worth(self.keys[-1])
        for i in reversed(range(len(nodes))):
            keys, zeros, ones = nodes[i]
            own = _log_kt(zeros, ones)
            self.total = own if split is None else np.logaddexp(own, split) - np.log(2)
            weights[i] = np.ones(len(keys)) if split is None else np.exp(own - np.log(2) - self.total)
            if i:
                parents[i] = np.searchsorted(self.keys[i - 1], self.parents(keys, depths[i]))
                split = np.bincount(parents[i], self.total, len(self.keys[i - 1]))
        # From the root down: the chance of a one where a node is the last that a context reaches.
        # A context that never occurred predicts like the longest part of it that did.
        self.chances = []
        self.done, self.left = np.zeros(len(self.keys[0])), np.ones(len(self.keys[0]))
        for i, (_, zeros, ones) in enumerate(nodes):
            if i:
                self.done, self.left = self.done[parents[i]], self.left[parents[i]]
            own = (ones + 0.5) / (zeros + ones + 1)
            self.chances.append(self.done + self.left * own)
            self.done, self.left = self.done + self.left * weights[i] * own, self.left * (1 - weights[i])

    def parents(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Without its oldest byte, a context is that of its parent."""
        return keys & np.uint64((1 << (8 * (depth - 1) + self.bit)) - 1)

    def find(self, grams: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each gram's node of the ``i``-th depth stands, and whether there is one."""
        keys = self.keys[i]
        if not len(keys):
            return np.zeros(len(grams), int), np.zeros(len(grams), bool)
        wanted = (grams >> np.uint64(8 - self.bit)) & np.uint64((1 << (8 * self.depths[i] + self.bit)) - 1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return at, keys[at] == wanted

    def chance(self, grams: np.ndarray, unknown: float) -> np.ndarray:
        """The chance of each gram's own bit, by its longest known context; ``unknown`` without any."""
        chance, rows = np.full(len(grams), unknown), np.arange(len(grams))
        for i in reversed(range(len(self.keys))):
            at, hit = self.find(grams[rows], i)
            ones = self.chances[i][at[hit]]
            chance[rows[hit]] = np.where(self.is_one(grams[rows[hit]]), ones, 1 - ones)
            rows = rows[~hit]
        return chance

    def is_one(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(7 - self.bit)) & np.uint64(1) == 1

    def chance_above(self, grams: np.ndarray, below: np.ndarray) -> np.ndarray:
        """Like ``chance``, mixed with that of the longer contexts, which is not a number where none is known."""
        chance = self.chance(grams, 0.5)
        known = np.flatnonzero(~np.isnan(below))
        at, _ = self.find(grams[known], len(self.keys) - 1)
        done, left = self.done[at], self.left[at]
        chance[known] = np.where(self.is_one(grams[known]), done, 1 - left - done) + left * below[known]
        return chance


def weigh_long_contexts(group: pa.Table) -> pa.Table:
    """What the nodes above the cut need to know of a group's grams: ``counted, node, value``.

    Where ``counted`` holds, the value is how often the training texts have a gram of
    ``TOP`` bytes of context; elsewhere, what a node just above the cut gets from its children here.
    """
    _, learned, counts = _group_levels(group)
    levels = _levels(learned, counts, LONG)
    (short, sums), = _levels(learned, counts, range(TOP, TOP + 1))
    nodes, worths = [short], [sums]
    for bit in range(8):
        tree = BitTree(levels, LONG, bit)
        found, at = np.unique(tree.parents(tree.keys[0], TOP + 1), return_inverse=True)
        nodes.append(found | np.uint64(1 << (8 * TOP + bit)))
        worths.append(np.bincount(at, tree.total, len(found)))
    node = np.concatenate(nodes).view(np.int64)
    return pa.table({"counted": np.arange(len(node)) < len(short), "node": node,
                     "value": np.concatenate(worths).astype(float)})


def block_codes(packed: DataFrame, groups: int) -> DataFrame:
    """``block, group, codes``: the log10 probability of each gram's last byte after the bytes before it.

    ``packed`` has the rows of ``pack_grams``; the codes follow the order of their grams.
    Grams that no training text holds are scored but not learned from.
    """
    spark = packed.sparkSession
    checkpoint_root(spark)
    # Both passes over the groups read them where they were sent.
    packed = packed.repartition(groups, "group").persist(StorageLevel.DISK_ONLY)
    known = packed.groupBy("group").applyInArrow(weigh_long_contexts, "counted boolean, node bigint, value double") \
        .groupBy("counted", "node").agg(F.sum("value").alias("value")).orderBy("node").toArrow()
    counted, node, value = (known[name].to_numpy() for name in ("counted", "node", "value"))
    counted, node = counted.astype(bool), node.view(np.uint64)
    nodes, worth = node[~counted], value[~counted]
    levels = _levels(node[counted], value[counted], range(TOP + 1))
    top = spark.sparkContext.broadcast([
        BitTree(levels, range(TOP + 1), bit,
                lambda keys, bit=bit: worth[np.searchsorted(nodes, keys | np.uint64(1 << (8 * TOP + bit)))])
        for bit in range(8)])

    def score(group: pa.Table) -> pa.Table:
        grams, learned, counts = _group_levels(group)
        levels, asked = _levels(learned, counts, LONG), np.unique(np.concatenate(grams))
        code = sum(np.log10(tree.chance_above(asked, BitTree(levels, LONG, tree.bit).chance(asked, np.nan)))
                   for tree in top.value).astype(np.float32)
        codes = [code[np.searchsorted(asked, own)].tobytes() for own in grams]
        return pa.table({"block": group["block"], "group": group["group"], "codes": pa.array(codes, pa.binary())})

    codes = packed.groupBy("group").applyInArrow(score, "block bigint, group bigint, codes binary").checkpoint()
    packed.unpersist()
    return codes


def codes_of(grams: np.ndarray, codes: pa.Table, groups: int) -> np.ndarray:
    """The codes of a block's distinct grams, given in rising order."""
    found = np.empty(len(grams))
    found[np.argsort(group_of(grams, groups), kind="stable")] = np.frombuffer(
        b"".join(codes.sort_by("group")["codes"].to_pylist()), np.float32)
    return found


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram, code``: the code of every single gram.

    ``counts`` has distinct grams and ``n``, how often each stands in the training texts.
    """
    groups = counts.count() // GROUP_GRAMS + 1
    blocks = counts.select(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("block"), "gram", "n")

    def score(block: pa.Table, codes: pa.Table) -> pa.Table:
        grams = np.sort(block["gram"].to_numpy().view(np.uint64))
        return pa.table({"gram": grams.view(np.int64), "code": codes_of(grams, codes, groups)})

    codes = block_codes(blocks.groupBy("block").applyInArrow(lambda block: pack_grams(block, groups), PACKED), groups)
    return blocks.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(score, "gram bigint, code double")


class GramCodes:
    """Looks up the scores of grams, most of them in one step by their hash."""

    def __init__(self, grams: np.ndarray, codes: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.codes = grams[order], codes[order]
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[self._slot(self.grams)] = np.arange(len(grams))

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(grams)]
        other = np.flatnonzero(self.grams[at] != grams)
        at[other] = np.searchsorted(self.grams, grams[other])
        return self.codes[at]


def word_counts(texts: DataFrame) -> DataFrame:
    """``gram, n`` for every distinct word of the texts, as a 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in portions(batches, 0, 2 * PORTION):
            _, hashes = text_words(data, ends)
            yield _counted(*np.unique(hashes, return_counts=True))

    return texts.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def text_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text row and hash of every word between ASCII white space, in lower case."""
    text = WORD_BYTES[data]
    starts, stops = runs(text > 0)
    return np.searchsorted(ends, starts, "right"), RangeHasher(text)(starts, stops)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` of every text.

    Reads ``doc_id`` and ``text``; rows where ``training`` holds are learned from.
    ``score`` is the log10 probability of the whole text and its end under the
    context tree, ``base_score`` under smoothed word frequencies.  A null text is
    empty: it has one token, its end.  ``doc_id`` should be unique: repeated rows
    of an id get the word scores of all of them together.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = n_bytes // GROUP_BYTES + 1
    checkpoint_root(spark)
    # Stored, a block holds the same texts when its grams are listed and when they are scored.
    blocks = texts.mapInArrow(pack_texts, "block bigint, texts binary").checkpoint()

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from pack_grams(block_grams(unpack_texts(batch.slice(row, 1))), groups).to_batches()

    codes = block_codes(blocks.mapInArrow(list_grams, PACKED), groups)

    words = word_counts(learned).checkpoint()
    size = words.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    n_texts = learned.count()
    total, distinct = size["words"] + n_texts, size["distinct"] + (n_texts > 0)
    # At most 1 / FREQUENT_SHARE words are frequent; they are looked up where they stand, the rest are joined.
    is_frequent = F.col("n") >= F.lit(max(total * FREQUENT_SHARE, 1.0))
    table = words.where(is_frequent).toArrow()
    order = np.argsort(table["gram"].to_numpy().view(np.uint64))
    frequent = spark.sparkContext.broadcast((table["gram"].to_numpy().view(np.uint64)[order],
                                             table["n"].to_numpy()[order]))

    def score(block: pa.Table, codes: pa.Table) -> pa.Table:
        keys, counts = frequent.value
        texts = unpack_texts(block)
        grams = block_grams(texts)["gram"].to_numpy().view(np.uint64)
        code_of = GramCodes(grams, codes_of(grams, codes, groups))
        parts = []
        for batch, data, ends in _text_portions(texts, PORTION):
            starts = np.concatenate([[0], ends[:-1]])
            code = np.add.reduceat(code_of(byte_grams(data, ends)), starts)
            rows, hashes = text_words(data, ends)
            at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            logs = np.bincount(rows[known], np.log10(counts[at[known]] + 0.1), batch.num_rows) + np.log10(n_texts + 0.1)
            rest = np.searchsorted(rows[~known], np.arange(batch.num_rows + 1))
            parts.append(pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(ends - starts - 1), pa.array(np.bincount(rows, minlength=batch.num_rows) + 1),
                pa.array(np.bincount(rows[known], minlength=batch.num_rows) + int(n_texts > 0)),
                pa.array(logs), pa.array(code),
                pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~known].view(np.int64))),
            ], ["doc_id", "n_bytes", "n_tokens", "common", "logs", "score", "rare"]))
        return pa.Table.from_batches(parts)

    scored = blocks.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_bytes bigint, n_tokens bigint, common bigint, logs double, score double, rare array<bigint>"
    ).checkpoint()
    rare = scored.select("doc_id", F.explode("rare").alias("gram")).join(words.where(~is_frequent), "gram", "left") \
        .groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_logs"), F.count("n").alias("rare_known"))
    spread = float(np.log10(total + 0.1 * (distinct + 1)))
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
