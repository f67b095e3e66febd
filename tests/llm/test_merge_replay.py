"""The merge replay gives the ids of the usual word-by-word encoder, and decodes them."""

from __future__ import annotations

import os
import random

import tiktoken
from pyspark.sql import functions as F

from bracketlab.llm import merge_replay
from bracketlab.llm.runs import SPLIT_PATTERN


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="utf-8") as file:
        return file.read()


def test_ids_and_round_trip(documents):
    rng = random.Random(4)
    marks = [*" \n\t  　aaaBcé1٣'’.,!-<|>ßΣ́漢😀", "'s", "'re", "  ", " the", "haha"]
    texts = [None, "", "x" * 3000, "ab" * 999, "It's  fine\n\n"] + [
        "".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(3000)]
    table = merge_replay.parse_ranks(ranks())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    encoded = merge_replay.encode_documents(documents(list(enumerate(texts))), ranks(), SPLIT_PATTERN)
    got = encoded.select("doc_id", "ids", merge_replay.decode_column(F.col("ids"), ranks(), SPLIT_PATTERN)).collect()
    assert len(got) == len(texts)
    for i, ids, data in got:
        assert ids == library.encode_ordinary(texts[i] or "")
        assert bytes(data) == (texts[i] or "").encode()


def test_word_whose_merge_brings_up_a_lower_rank():
    # A made-up table in which joining "b" and "c" (rank 258) makes "abc" (rank 256) possible.
    table = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"bc": 258, b"dd": 257}
    replay = merge_replay.MergeReplay(table, ".+")
    ids, counts = replay.encode_words([b"abcdd", b"bcabc", b"dddd", b"q"])
    assert ids.tolist() == [256, 257, 258, 256, 257, 257, ord("q")]
    assert counts.tolist() == [2, 2, 2, 1]
