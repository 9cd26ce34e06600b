"""Exact token counts of whole texts, huge ones included.

Ordinary texts are encoded in one call.  A huge text is encoded in overlapping
chunks with byte offsets.  Two neighbouring encodings are spliced inside
their overlap, at a boundary that both have and that is proven stable: no piece
of the vocabulary holds the two characters beside it in a row, so no merge can
ever reach across it.  An overlap without such a boundary is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"


class PieceCounter:
    """Counts the tokens that a sentence-piece model gives, without control tokens."""

    def __init__(self, path: str, chunk: int = 32_768, overlap: int = 256):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def stable(self, raw: bytes, at: int) -> bool:
        """Whether no token can ever span the characters before and after ``at``.

        Beyond ASCII, text normalisation may rewrite characters together, so
        only boundaries between ASCII characters are trusted.
        """
        pair = raw[at - 1:at + 1]
        return pair.isascii() and pair.decode().replace(" ", SPACE) not in self.joined

    def count_batch(self, texts: list[str]) -> list[int]:
        short = [text for text in texts if len(text) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(text) <= self.chunk else self.count_long(text.encode()) for text in texts]

    def spans(self, raw: bytes, start: int, end: int) -> list[tuple[int, int]]:
        """First and last byte offsets of the tokens of one chunk."""
        found = self.model.encode(raw[start:end].decode(), return_type="proto").pieces
        return [(start + piece.begin, start + piece.end) for piece in found]

    def count_long(self, raw: bytes) -> int:
        # ``spans`` holds the tokens from ``splice`` on, of a chunk encoded from ``origin``.
        total, origin, splice = 0, 0, 0
        end = _character(raw, self.chunk)
        spans = self.spans(raw, 0, end)
        while end < len(raw):
            overlap = self.overlap
            while True:
                start = _character(raw, end - overlap)
                next_end = _character(raw, max(end, start + self.chunk) + overlap)
                if start <= origin:
                    # The overlap has grown over everything still open: encode that once more, and further.
                    spans = [span for span in self.spans(raw, origin, next_end) if span[0] >= splice]
                    break
                following = self.spans(raw, start, next_end)
                common = {a for a, _ in spans} & {a for a, _ in following[1:]}
                at = max((a for a in common if start < a < end and self.stable(raw, a)), default=None)
                if at is not None:
                    total += sum(a < at for a, _ in spans)
                    spans, origin, splice = [span for span in following if span[0] >= at], start, at
                    break
                overlap *= 2
            end = next_end
        return total + len(spans)


def _character(raw: bytes, at: int) -> int:
    """The first character boundary at or after byte ``at``."""
    at = min(max(at, 0), len(raw))
    while at < len(raw) and raw[at] & 0xC0 == 0x80:
        at += 1
    return at


_counters: dict[str, PieceCounter] = {}


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether they exceed ``max_tokens``.

    Reads ``doc_id`` and ``text``.  A null text counts as empty, with no bytes
    and no tokens; repeated rows are counted as often as they occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _counters:
            _counters[model_path] = PieceCounter(model_path)
        counter = _counters[model_path]
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [text or "" for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                     pa.array(counter.count_batch(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
