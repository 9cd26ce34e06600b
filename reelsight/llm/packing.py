"""Packing tokenized documents into training sequences of one length.

Every task walks through its partition once.  Documents are cut where they
fill a sequence on their own; what remains is gathered into blocks of a fixed
number of windows, and each block is shared out by Karmarkar-Karp multiway
differencing: the two partial partitions with the largest imbalance are merged
with opposing order until one near-equal partition is left.  Nothing is
shuffled and a task holds one block at a time, whatever the size of the input.
"""

from __future__ import annotations

import heapq
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


LATIN = "".join(filter(str.isalpha, map(chr, range(0x250))))


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space and never join characters across it:
    the ids of a text are then those of its words in order.  Other tokenizers
    are refused.  At most ``capacity`` words are remembered.
    """

    def __init__(self, path: str, capacity: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.capacity = capacity
        self.known: dict[str, bytes] = {}
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if encode("one\n two") != encode("one") + encode("two"):
            raise ValueError(f"{path}: tokens depend on the white space between words")
        self.caseless = encode("Ab") == encode("ab")
        self.splits_punctuation = encode("one,") == encode("one") + encode(",")
        # Lower-case Latin words need neither normalising nor splitting by pattern, and their last
        # tokens end in the suffix that marks word ends: many can be encoded as one text.
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[at for token, at in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters = "".join(filter(str.islower, LATIN))
        self.has_plain = bool(suffix) and all(
            encode(word) == self.plain.encode(word, add_special_tokens=False).ids for word in (letters, *letters))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if self.caseless:
            # Special tokens are case-sensitive, so texts that may name one keep their case.
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct, codes = _strings(words.dictionary), words.indices.to_numpy()
        if len(self.known) > self.capacity:
            self.known.clear()
        composed = self.learn([word for word in distinct if word not in self.known])
        found = [composed[word] if word in composed else self.known[word] for word in distinct]
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ID_BYTES
        starts, lengths = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return flat, ends[bounds[1:]]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Remember the ids of new words.

        Words of letters with punctuation behind them are remembered in two parts;
        their joined ids are returned.  Letters whose lower case adds a mark, as that of
        "İ" does, keep their punctuation, since the tokenizer joins it to the mark.
        """
        if not words:
            return {}
        stems = _strings(pc.ascii_rtrim(pa.array(words), string.punctuation)) if self.splits_punctuation else words
        pairs = [(word, stem, word[len(stem):]) for word, stem in zip(words, stems)
                 if len(stem) < len(word) and stem.isalpha() and stem.lower().isalpha()]
        wanted = set(words).difference([pair[0] for pair in pairs])
        wanted.update(part for pair in pairs for part in pair[1:] if part not in self.known)
        plain = [word for word in wanted if word.isalpha() and word.islower() and max(word) <= LATIN[-1]] \
            if self.has_plain else []
        for i in range(0, len(plain), 4096):
            self.known.update(zip(plain[i:i + 4096], self.encode_plain(plain[i:i + 4096])))
        rest = list(wanted.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update(zip(rest, [array("I", found.ids).tobytes() for found in encoded]))
        return {word: self.known[stem] + self.known[tail] for word, stem, tail in pairs}

    def encode_plain(self, words: list[str]) -> Iterator[bytes]:
        texts = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
        ids = np.array([i for found in self.plain.encode_batch_fast(texts, add_special_tokens=False)
                        for i in found.ids], "<u4")
        raw, ends = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
        return (raw[start:end] for start, end in zip([0, *ends], ends))


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker, so words stay known between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal ``sizes`` into ``windows`` groups of near-equal sums; returns the members' indexes.

    Karmarkar-Karp differencing for many ways: each size starts as a partition
    with one filled window, and the two partitions of widest spread are merged,
    the fullest window of one with the emptiest of the other.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    # Only filled windows are kept; all others of a partition are empty.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(sizes)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, _, second = heapq.heappop(heap)
        both = len(first) + len(second) - windows
        if both <= 0:
            merged = first + second
        else:
            # Both lists run from full to empty: the emptiest of one meet the fullest of the other's tail.
            a, b = first[len(first) - both:], second[len(second) - both:]
            merged = first[:len(first) - both] + second[:len(second) - both]
            merged += [(x + y, m + n) for (x, m), (y, n) in zip(a, reversed(b))]
        merged.sort(key=lambda window: -window[0])
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], tie, merged))
        tie += 1
    groups = [members for _, members in heap[0][2]]
    return groups + [[] for _ in range(windows - len(groups))]


def fitting_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows found in which no sum exceeds ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = balanced_windows(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return groups
        windows += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   block_windows: int = 128) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; every document is its ids and ``end_id``, so a
    null or empty text is one token.  A block closes once it holds the tokens of
    ``block_windows`` windows, where the document that crosses the line is cut.
    ``ids`` holds little-endian unsigned 32-bit integers.  Repeated rows are
    packed as often as they occur; an empty table gives no pieces.
    """
    room = block_windows * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        block: list[tuple] = []
        held = 0
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            for group in fitting_windows([piece[2] for piece in pieces], capacity):
                offset = 0
                for i in group:
                    rows.append((*pieces[i], sequence, offset))
                    offset += pieces[i][2]
                sequence += bool(group)

        # take() copies the rows: Arrow fails to split the text of widened slices.
        for part in (batch.take(pa.array(range(i, min(i + 2048, batch.num_rows))))
                     for batch in batches for i in range(0, batch.num_rows, 2048)):
            flat, ends = encode(part.column(1))
            for doc_id, text_start, text_end in zip(part.column(0).to_pylist(), [0, *ends], ends):
                ids = flat[text_start:text_end].tobytes() + end
                total, start = len(ids) // ID_BYTES, 0
                while start < total:
                    length = min(total - start, capacity)
                    if length < capacity:
                        length = min(length, room - held)
                    piece = (doc_id, start, length, ids[start * ID_BYTES:(start + length) * ID_BYTES], total)
                    start += length
                    if length == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                        continue
                    block.append(piece)
                    held += length
                    if held == room:
                        place(block)
                        block, held = [], 0
                if len(rows) >= 2000:
                    yield _batch(rows)
                    rows = []
        place(block)
        if rows:
            yield _batch(rows)
        # The worker and its encoder outlive the task; Arrow's free memory need not.
        pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)
