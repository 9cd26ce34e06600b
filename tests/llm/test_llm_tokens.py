"""Token counts and packing against the tokenizer libraries on whole texts."""

import os
import random

import numpy as np
import pytest

from reelsight.llm.packing import balanced_windows, fitting_windows, pack_documents
from reelsight.llm.token_counts import PieceCounter, count_tokens

TEXTS = [None, "", " ", "One word.", "It's <|endoftext|> A\x1cb <|ENDOFTEXT|> x\xa0y", "é́ Straße ÉTÉ 日本 12,5", "BELEDİYESİ, DİYETİSYENİ. İ! ǅ.",
         "a" * 3000, "word " * 9000, "line\n" * 500, "word " * 9000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_library_on_whole_texts(documents):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = {row.doc_id: row for row in count_tokens(documents(TEXTS), path).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 4096)


@pytest.mark.parametrize("chunk, overlap", [(64, 2), (300, 8)])
def test_spliced_chunks_count_like_one_text(chunk, overlap):
    path = tokenizer_file("piece_bpe_32k.model")
    small, whole = PieceCounter(path, chunk, overlap), PieceCounter(path, 10 ** 9)
    letters = random.Random(3)
    texts = ["".join(letters.choice("aeé nt\n  日,.") for _ in range(2000)), *filter(None, TEXTS[:7]), "x" * 900 + " y"]
    assert small.count_batch(texts) == whole.count_batch(texts)


def test_packing_keeps_every_token_once(documents):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = pack_documents(documents(TEXTS), path, end_id=2, capacity=256, block_windows=8).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.start, row.length, bytes(row.ids), row.doc_tokens))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(piece[2] for piece in sorted(pieces[i])) == np.array(ids, "<u4").tobytes()
        assert all(piece[3] == len(ids) for piece in pieces[i])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(documents(TEXTS).limit(0), path, 2).count() == 0


def test_windows_are_near_equal_and_grow_when_overfull():
    draw = random.Random(1)
    sizes = [draw.randrange(1, 900) for _ in range(400)]
    sums = [sum(sizes[i] for i in group) for group in balanced_windows(sizes, 40)]
    assert max(sums) - min(sums) < 60
    assert len(fitting_windows([6, 6, 6], 10)) == 3
    assert balanced_windows([], 2) == [[], []]
