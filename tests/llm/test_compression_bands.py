"""Counts against plain Python; verdicts on prose, repetition and random data."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from bracketlab.llm.compression_bands import judge_documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_plain_python(documents):
    rng = random.Random(2)
    texts = [None, "", "\n", " \n\n ", "a\na\n", "\na\na", "a b c a b c", "x x x x", "é ü|<\r\nü"] + [
        "".join(rng.choices(["a", "b", "é", " ", "\n", " a b ", "#", "漢", "\r", "\t"], k=rng.randrange(30)))
        for _ in range(3000)]
    got = judge_documents(documents(list(enumerate(texts)))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert r.base_failed and not r.kept


def test_verdicts(documents, prose):
    rng = random.Random(1)
    noise = base64.b64encode(rng.randbytes(9000)).decode()
    texts = [prose(200), prose(5000), " ".join(noise[i:i + 60] for i in range(0, 12000, 60)),
             " ".join(f"{w} {w} {w}" for w in ["again", "more"] for _ in range(400)), None]
    # Few runs of three words repeat here, but the text as a whole says one thing over and over.
    phrase = prose(40).split()
    texts.append(" ".join(f"{w}{'.' * (i // 40 % 9)}" for i, w in enumerate(phrase * 9)))
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_documents(documents(list(enumerate(texts)))).collect()}
    assert got == {0: (False, True), 1: (False, True), 2: (False, False), 3: (True, False), 4: (True, False),
                   5: (False, False)}


def test_the_last_part_of_a_text_is_measured(documents, prose):
    # Made-up text: prose, and behind it encoded random bytes that do not fill a whole chunk.
    noise = base64.b64encode(random.Random(3).randbytes(4000)).decode()
    start = prose(2000)[:4096]
    tail = " ".join(noise[i:i + 60] for i in range(0, 5000, 60))[:4095]
    texts = [start + tail, start + prose(2000)[:4095], start + tail[:300], start[:2000] + prose(30)]
    got = {r.doc_id: r for r in judge_documents(documents(list(enumerate(texts)))).collect()}
    assert [got[i].kept for i in range(4)] == [False, True, True, True]
    assert got[0].ratio > 1.4 and got[0].bad_chunks == 4095 / 8191
