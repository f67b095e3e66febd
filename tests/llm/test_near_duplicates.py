"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from bracketlab.llm import near_duplicates
from bracketlab.llm.near_duplicates import link_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def expected(rows):
    """Components by brute force; rows with one id count as one document."""
    sets = [shingles(t) for _, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for x, (i, _) in enumerate(rows):
        for y, (j, _) in enumerate(rows[:x]):
            both = len(sets[x] & sets[y])
            if both and 100 * both >= 75 * (len(sets[x]) + len(sets[y]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return sorted((i, len(s), find(i), find(i) == i) for (i, _), s in zip(rows, sets, strict=True))


def edited(text, places):
    words = text.split()
    for p in places:
        words[p % len(words)] = f"edit{p}"
    return " ".join(words)


def test_components_equal_brute_force(documents, prose):
    rows, n = [], 0
    for group in range(12):
        base = prose(60 + 40 * group)
        for copy in range(9):
            # Chains and stars of copies: every one has a few more words replaced.
            rows.append((1000 - n, edited(base, range(group, group + 11 * copy, 11)) if copy != 4 else base.upper()))
            n += 1
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "one two three"),
             (7, "É"), (8, "é"), (9, "same words again " * 50), (10, "same words again " * 70)]
    rows += [rows[0], rows[5], (rows[3][0], prose(80))]
    got = sorted(tuple(r) for r in link_near_duplicates(documents(rows)).collect())
    assert got == expected(rows)


def test_large_group_of_near_copies_is_one_component(documents, prose):
    base = prose(150)
    rows = [(i, edited(base, [i])) for i in range(400)]
    got = link_near_duplicates(documents(rows))
    assert got.where("component_id = 0").count() == 400
    assert got.where("kept").count() == 1


def test_missing_ids_and_empty_tables(documents, prose):
    text = prose(30)
    got = {tuple(r) for r in link_near_duplicates(documents([(None, text), (3, text), (4, text)])).collect()}
    assert got == {(None, 26, None, True), (3, 26, 3, True), (4, 26, 3, False)}
    assert link_near_duplicates(documents([])).collect() == []


def test_screen_passes_pairs_at_the_threshold():
    """4.6 standard deviations leave out about two pairs in a million, the bands about five."""
    union = np.random.default_rng(3).integers(0, 2**64, (4000, 32), dtype=np.uint64)
    x, y = (near_duplicates.odd_sketches(np.stack([(part * f).min(axis=1) for f in near_duplicates._FACTORS], axis=1))
            for part in (union[:, :28], union[:, 4:]))  # 24 of 32 in common
    bits = np.bitwise_count((x ^ y).view(np.uint64)).sum(axis=1)
    limit = near_duplicates.differing_bits(near_duplicates.PERCENT / 100 - near_duplicates.MARGIN)
    assert limit >= bits.mean() + 4.6 * bits.std()
