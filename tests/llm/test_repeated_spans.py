"""Removed words against a plain search for earlier spans."""

from __future__ import annotations

import random
import re

from bracketlab.llm.repeated_spans import remove_repeated_spans

WORD = r"[^\x20\x09-\x0D]+"


def expected(rows):
    """Kept words of every document; ids are distinct."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        words = re.findall(WORD, text or "")
        gone = set()
        for a in range(len(words) - 19):
            span = tuple(words[a:a + 20])
            if span in seen:
                gone.update(range(a, a + 20))
            seen.add(span)
        out[i] = (len(words), len(gone), [w for a, w in enumerate(words) if a not in gone])
    return out


def result(docs):
    return {r.doc_id: (r.cut.n_words, r.cut.n_removed, re.findall(WORD, r.cut.text))
            for r in remove_repeated_spans(docs).collect()}


def test_removed_words_equal_plain_search(documents, prose):
    rng = random.Random(0)
    passages = [prose(rng.randrange(18, 90)).split() for _ in range(12)]
    rows = [(None, " ".join(passages[0])), (-5, None), (-4, ""), (-3, " \n"), (-2, prose(19))]
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += prose(rng.randrange(40)).split()
            part = rng.choice(passages)
            a = rng.randrange(len(part))
            words += part[a // 3:] if rng.random() < 0.5 else part
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = f"edit{i}"
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    # One word over and over, a period of two, and exact copies.
    rows += [(200, "na " * 100), (201, "na " * 70), (202, "a b " * 60), (203, rows[9][1]), (204, rows[9][1])]
    assert result(documents(rows)) == expected(rows)


def test_untouched_text_keeps_its_white_space(documents, prose):
    passage, own = prose(30), prose(25).replace(" ", "\n ", 5)
    docs = documents([(1, passage), (2, f"{own}\t {passage}  end ")])
    got = {r.doc_id: (r.cut.text, r.id) for r in remove_repeated_spans(docs).collect()}
    assert got == {1: (passage, "extra"), 2: (f"{own}\t end ", "extra")}


def test_repeated_rows_and_empty_tables(documents, prose):
    text, other = prose(40), prose(40)
    got = [(r.doc_id, r.cut.n_removed) for r in remove_repeated_spans(
        documents([(1, text), (1, text), (2, text), (3, other), (3, other + " more")])).collect()]
    assert sorted(got) == [(1, 0), (1, 0), (2, 40), (3, 0), (3, 40)]
    assert remove_repeated_spans(documents([])).collect() == []
