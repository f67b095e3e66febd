"""Label estimation on simulated votes; the classifier on made-up good, junk and abusive texts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from bracketlab.llm.weak_labels import classify_documents, estimate


def test_estimated_labels_beat_the_single_labellers():
    rng = np.random.default_rng(0)
    bad = rng.random(20000) < 0.2
    votes = []
    for accuracy, silent in ((0.95, 0.3), (0.85, 0.1), (0.9, 0.5), (0.8, 0.0)):
        right = rng.random(len(bad)) < accuracy
        votes.append(np.where(rng.random(len(bad)) < silent, 0, np.where(right == bad, 1, -1)))
    counts = Counter(map(tuple, np.stack(votes, axis=1).tolist()))
    chance, accuracies = estimate(np.array(list(counts)), np.array(list(counts.values()), float))
    known = dict(zip(counts, chance, strict=True))
    found = np.array([known[tuple(v)] > 0.5 for v in np.stack(votes, axis=1).tolist()])
    assert (found == bad).mean() > 0.93
    assert np.abs(accuracies - [0.95, 0.85, 0.9, 0.8]).max() < 0.08


def texts(prose, seed):
    """Made-up documents of known kinds; every tenth is junk, repetition or abuse."""
    for i in range(600):
        words = prose(60 + i % 90).split()
        if i % 10 == 1:
            yield "junk", " ".join(f"{w}{'%$#'[k % 3] * 3}" for k, w in enumerate(words))
        elif i % 10 == 2:
            yield "repetitive", " ".join([words[0]] * 70 + words[:5])
        elif i % 10 == 3:
            words[10::20] = ["idiot", "moron", "scum", "idiot", "loser", "moron", "scum"][:len(words[10::20])]
            yield "abusive", " ".join(words)
        else:
            yield "good", " ".join(words) + "."


def test_classifier_finds_each_kind(documents, prose):
    rows = list(texts(prose, 1))
    # Words with digits are rare in prose, so the made-up vocabulary is spelt in letters.
    spell = str.maketrans("0123456789", "aeioubcdfg")
    docs = documents([(i, t.translate(spell)) for i, (_, t) in enumerate(rows)] + [(None, None), (None, "")])
    got = classify_documents(docs).collect()
    assert len(got) == 602
    kept = {kind: np.mean([r.kept for r in got if r.doc_id is not None and rows[r.doc_id][0] == kind])
            for kind in ("good", "junk", "repetitive", "abusive")}
    assert kept["good"] > 0.98 and max(kept["junk"], kept["repetitive"], kept["abusive"]) < 0.1


def test_empty_and_uniform_tables(documents, prose):
    assert classify_documents(documents([])).collect() == []
    same = documents([(1, "plain words here")] * 5)
    assert [r.kept for r in classify_documents(same).collect()] == [True] * 5


def test_abuse_in_unlisted_words_is_learnt_from_judged_documents(spark, documents, prose):
    # Made-up insults: inflected forms of one invented stem, which no list holds.
    spell = str.maketrans("0123456789", "aeioubcdfg")
    rows = []
    for i in range(900):
        words = prose(60 + i % 90).translate(spell).split()
        if i % 9 == 0:
            words[5::20] = [f"grolmu{ending}" for ending in ("st", "ch", "", "ter", "ne", "sk", "lo", "p")][:len(words[5::20])]
        elif i % 9 == 1:
            words[5] = "grolmuck"  # once in a long text is no abuse
            words *= 4
        rows.append((i, " ".join(words)))
    judged = [(i, i % 9 == 0) for i in range(450)]
    judged += [(0, False), (None, True), (7, None), (10**9, True)]
    got = classify_documents(documents(rows), judged=spark.createDataFrame(judged, "doc_id bigint, abusive boolean"))
    rejected = {r.doc_id for r in got.collect() if not r.kept}
    new = range(450, 900)
    assert len([i for i in new if i % 9 == 0 and i in rejected]) > 45
    assert len([i for i in new if i % 9 and i in rejected]) < 5
