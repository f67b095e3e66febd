"""Token files and packed windows hold exactly what the tokenizer library gives."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bracketlab.llm import encoding, packing, token_files, words

TEXTS = [None, "", " ", "\n\n", "One two  three\n\nfour, don't!\t  x ", "Ünï cödé 漢字 😀 12 345", "<|endoftext|> a",
         "word " * 3000, "word " * 3000, "x" * 5000, "tail\n\n", "\nhead"]


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def by_library(text, texts):
    tokenizer = Tokenizer.from_str(text)
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    # Random strings made up of characters at which tokenizers cut or join.
    rng = random.Random(3)
    marks = [*" \n\t\r  \u0085　\x1caBcé1٣'’.,!-<|>ßΣσ́漢😀İK", "'s", "'re", "  ", " '"]
    texts = TEXTS + ["".join(rng.choices(marks, k=rng.randrange(30))) for _ in range(4000)]
    encode, got = encoding.library_encoder(definition(name)), []
    for _, data, offsets in words.blocks(pa.array(texts), 5000):
        ids, bounds = encode(data, offsets)
        got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert got == by_library(definition(name), texts)


def test_token_files_round_trip(spark, documents, scratch):
    rows = [(7 * i % 11 if i else None, t) for i, t in enumerate(TEXTS)]
    text = definition("word_bpe_49k.json")
    token_files.write_token_files(documents(rows), f"file://{scratch}/tokens", text, end_id=1)
    got = token_files.read_token_files(spark, f"file://{scratch}/tokens").orderBy("start").collect()
    want = dict(zip(range(len(rows)), by_library(text, TEXTS), strict=True))
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        ((rows[i][0] or -1), [*ids, 1]) for i, ids in want.items())


def test_token_files_of_an_empty_table(spark, documents, scratch):
    token_files.write_token_files(documents([]), f"file://{scratch}/none", definition("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, f"file://{scratch}/none").collect() == []


def test_windows_hold_every_id_once(documents):
    rows = [(i or None, t) for i, t in enumerate(TEXTS * 20)]
    text = definition("byte_bpe_50k.json")
    got = packing.pack_documents(documents(rows), text, end_id=0).collect()
    pieces, windows = {}, {}
    for r in got:
        assert 1 <= r.length == len(r.ids) // 4
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for (i, _), ids in zip(rows, by_library(text, TEXTS * 20), strict=True):
        assert [x for _, piece in sorted(pieces[i]) for x in piece] == [*ids, 0]
    for window in windows.values():
        end = 0
        for offset, length in sorted(window):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert packing.pack_documents(documents([]), text, end_id=0).collect() == []


def test_differencing_balances_windows():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 257) for _ in range(390)]
    parts = packing.pack(sizes)
    sums = [sum(sizes[i] for i in p) for p in parts]
    assert sorted(i for p in parts for i in p) == list(range(390))
    assert max(sums) <= 1024 and max(sums) - min(sums) < 32
