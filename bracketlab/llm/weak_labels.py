"""Quality classifier without hand labels: heuristics, expectation-maximisation, a linear scorer.

Simple heuristic labellers look at a text from different sides and say "bad", "good" or
nothing. Expectation-maximisation over how often they agree, counted over all documents,
estimates how reliable each one is and gives every combination of votes a probability.
These probabilities are the labels on which a linear scorer over hashed byte triples,
words and coarse text statistics is trained. The scorer then judges every document, also
where the heuristics were silent.

There are three questions with labellers of their own: is the text junk, does it repeat
itself, and is it abusive? Abuse depends on single words, which no list holds for every
language. So word stems that mark it are learnt from documents that people have judged, or
else from those with listed insults, and both the stems and the judgements vote as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words

#: Documents on which the scorer is trained, about; everything else covers all documents.
TRAINING_DOCUMENTS = 2500
#: Documents with a probability above this are rejected.
REJECT_ABOVE = 0.5
#: Judged documents from which the stems of abusive words are learnt, about.
JUDGED_DOCUMENTS = 6000
WEIGHT_BITS = 18
#: Places of the text statistics, behind those of the hashed words and byte triples, and of the word stems.
LEVELS = 1 << WEIGHT_BITS
STEMS = LEVELS + 1000
WEIGHTS = STEMS + (1 << WEIGHT_BITS)
STEPS = 100
#: Features of fewer training documents than this say nothing about others.
LEAST_DOCUMENTS = 5
#: Means are taken as if so many features without weight were there too, so that short texts stay near neutral.
NEUTRAL = 20
#: Words are told apart by their first bytes where inflected forms shall count as one.
STEM_BYTES = 6
#: A stem tells abuse if so many abusive documents hold it, and it is so many times as frequent there.
LEAST_ABUSIVE, TIMES_AS_FREQUENT = 8, 10.0

#: Common insults in several languages.
INSULTS = """arschloch asshole bastard clown creep cretin degenerate disgusting dumb dummkopf estúpido filth freak
garbage idiot idiota idiote imbecile imbécil imbécile jerk loser lunatic moron moronic pathetic pig repulsive
scum stupid stupide trash trottel vermin vile worthless wretch""".split()

#: Questions, and the places of the features that may answer them. Which word is repeated says nothing.
QUESTIONS = {"junk": (0, STEMS), "repetitive": (LEVELS, STEMS), "abusive": (STEMS, WEIGHTS)}
_SIGNALS = ("n_words", "n_bytes", "n_symbols", "n_upper", "n_letters", "n_plain", "n_repeats", "n_distinct",
            "n_insults", "n_kinds_of_insult")
_LETTER, _UPPER, _SYMBOL, _MARK = (np.zeros(256, bool) for _ in range(4))
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("a"):ord("z") + 1] = _LETTER[0x80:] = True
_LETTER |= _UPPER
_SYMBOL[list(b"#*$%&|<>=_~^\\{}[]@+")] = True
_MARK[list(b".,;:!?")] = True
_LEXICON = None


def _lexicon() -> np.ndarray:
    global _LEXICON
    if _LEXICON is None:
        data, offsets = words.flat(pa.array(INSULTS))
        _LEXICON = np.sort(words.hash_words(data, offsets[:-1], offsets[1:]))
    return _LEXICON


@dataclass
class _Block:
    """A run of texts with their words and statistics."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    stems: np.ndarray
    signals: np.ndarray


def _look(data: np.ndarray, offsets: np.ndarray) -> _Block:
    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    starts, ends, first = words.find_words(data, offsets)
    lowered = words.LOWER[data]
    bare = np.maximum(ends - _MARK[data[ends - 1]], starts + 1)
    hashes = words.hash_words(lowered, starts, bare)
    other = np.concatenate([[0], np.cumsum(~_LETTER[data], dtype=np.int64)])
    insult = np.isin(hashes, _lexicon())
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # A word repeats if it equals one of the two before it.
    repeat = np.zeros(len(hashes), bool)
    for back in (1, 2):
        repeat[back:] |= (hashes[back:] == hashes[:-back]) & (text_of[back:] == text_of[:-back])

    def distinct(chosen: np.ndarray) -> np.ndarray:
        keys = words.mix(hashes[chosen] + words.mix(text_of[chosen].astype(np.uint64)))
        order = np.argsort(keys)
        new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(keys)]
        return np.bincount(text_of[chosen][order][new], minlength=len(offsets) - 1)

    signals = [np.diff(first), np.diff(offsets), total(_SYMBOL[data], offsets), total(_UPPER[data], offsets),
               total(_LETTER[data], offsets), total(other[bare] == other[starts], first), total(repeat, first),
               distinct(np.ones(len(hashes), bool)), total(insult, first), distinct(insult)]
    stems = words.mix(words.hash_words(lowered, starts, np.minimum(bare, starts + STEM_BYTES)))
    stems = (stems & np.uint64((1 << WEIGHT_BITS) - 1)) + np.uint64(STEMS)
    return _Block(lowered, offsets, first, hashes, stems, np.stack(signals, axis=1))


def signals(text: Column, telling: np.ndarray) -> Column:
    """Struct of the counts that the labellers look at; a null text counts as empty.

    ``telling`` holds the places of word stems that mark abuse.
    """
    names = [*_SIGNALS, "n_telling"]

    def count(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, len(names)), np.int64)]
        for _, data, offsets in words.blocks(texts):
            block = _look(data, offsets)
            marked = np.concatenate([[0], np.cumsum(np.isin(block.stems, telling))])
            found.append(np.column_stack([block.signals, np.diff(marked[block.first])]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()], names=names)
    return F.arrow_udf(count, ", ".join(f"{name} bigint" for name in names))(text)


def labellers(s: Column, judged: Column) -> dict[str, list[Column]]:
    """Votes for each question: 1 says bad, -1 good, 0 nothing.

    ``judged`` is what people said about abuse in the document: true, false or null.
    """
    def vote(part: Column, bad: float, good: float) -> Column:
        return F.when(part >= bad, 1).when(part <= good, -1).otherwise(0)

    each_word, each_letter = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_letters"], F.lit(1))
    size = F.greatest(s["n_bytes"], F.lit(1))
    return {
        "junk": [vote(s["n_symbols"] / size, 0.03, 0.004), vote(s["n_upper"] / each_letter, 0.5, 0.12),
                 vote(1 - s["n_plain"] / each_word, 0.35, 0.12), vote(size / each_word, 25, 12)],
        "repetitive": [vote(s["n_repeats"] / each_word, 0.2, 0.05),
                       vote(1 - s["n_distinct"] / each_word, 0.8, 0.6)],
        "abusive": [vote(s["n_insults"] / each_word, 0.002, 0.0), vote(s["n_telling"] / each_word, 0.006, 0.003),
                    F.when(judged, 1).when(~judged, -1).otherwise(0)],
    }


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "bad" for each combination of votes, and each labeller's accuracy.

    ``votes`` holds one combination a row and ``counts`` how many documents have it. The
    labellers are taken to err independently. The first guess is that any "bad" vote is right.
    """
    bad = np.where((votes == 1).any(axis=1), 0.9, 0.05)
    seen = np.stack([votes == v for v in (1, 0, -1)], axis=2)
    for _ in range(rounds):
        log_odds = 0.0
        chances = []
        for weight in (bad * counts, (1 - bad) * counts):
            # A little prior mass keeps every vote possible; labellers are taken to be right rather than wrong.
            prior = np.array([2.0, 1.0, 0.5] if len(chances) == 0 else [0.5, 1.0, 2.0])
            table = np.einsum("p,plv->lv", weight, seen) + prior
            chances.append(table / table.sum(axis=1, keepdims=True))
            share = np.log(weight.sum() + 1)
            sign = 1 if len(chances) == 1 else -1
            log_odds = log_odds + sign * (share + np.einsum("plv,lv->p", seen, np.log(chances[-1])))
        bad = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    spoken = (chances[0][:, 0] + chances[1][:, 2]) / (2 - chances[0][:, 1] - chances[1][:, 1])
    return bad, spoken


def _features(block: _Block) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Kinds of features: hashed places, where each text's begin, and the weight of their mean."""
    mask = np.uint64((1 << WEIGHT_BITS) - 1)
    d = np.concatenate([block.data, np.zeros(2, np.uint8)]).astype(np.uint64)
    triples = words.mix(d[:-2] | d[1:-1] << np.uint64(8) | d[2:] << np.uint64(16)) & mask
    s = block.signals / np.maximum(block.signals[:, :2].min(axis=1), 1)[:, None]
    levels = np.minimum(20, np.floor(2 * np.log2(1 + 1000 * s[:, 2:]))).astype(np.uint64) + np.arange(
        LEVELS, LEVELS + 100 * (s.shape[1] - 2), 100, dtype=np.uint64)
    return [(triples, block.offsets, 30.0), (words.mix(block.hashes + np.uint64(1)) & mask, block.first, 60.0),
            (levels.ravel(), np.arange(len(s) + 1) * levels.shape[1], float(levels.shape[1] + NEUTRAL)),
            (block.stems, block.first, 200.0)]


def _scores(features: list[tuple[np.ndarray, np.ndarray, float]], weights: np.ndarray, question: str) -> np.ndarray:
    first, last = QUESTIONS[question]
    score = np.full(len(features[0][1]) - 1, weights[-1])
    for places, bounds, scale in features:
        if len(places) and first <= places[0] < last:
            sums = np.concatenate([[0.0], np.cumsum(weights[places])])
            score += scale * np.diff(sums[bounds]) / (np.diff(bounds) + NEUTRAL)
    return score


def _telling(rows: list[tuple[np.ndarray, np.ndarray]], bad: np.ndarray) -> np.ndarray:
    """Places of the stems that many bad documents hold and that are far more frequent there.

    ``rows`` holds each document's places and values, ``bad`` its probability.
    """
    if not len(rows):
        return np.zeros(0, np.int64)
    places, values = (np.concatenate([row[k] for row in rows]) for k in (0, 1))
    each = np.repeat(bad, [len(p) for p, _ in rows])
    holders = np.bincount(places, each, WEIGHTS)
    frequent = np.bincount(places, values * each, WEIGHTS) / max(bad.sum(), 1)
    elsewhere = np.bincount(places, values * (1 - each), WEIGHTS) / max((1 - bad).sum(), 1)
    found = np.flatnonzero((holders >= LEAST_ABUSIVE) & (frequent >= TIMES_AS_FREQUENT * elsewhere))
    return found[found >= STEMS]


def _train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, question: str) -> np.ndarray:
    """Logistic regression on sparse rows (places, values), by gradient steps of adaptive size.

    Only features that may answer the question get a weight; the last weight is the constant.
    """
    weights, squares = np.zeros(WEIGHTS + 1), np.full(WEIGHTS + 1, 1e-6)
    if not len(rows) or labels.max() < 0.5 or labels.min() > 0.5:
        weights[-1] = -10.0  # nothing to tell apart: reject nothing
        return weights
    places = np.concatenate([p for p, _ in rows])
    if question == "abusive":
        known = _telling(rows, labels)
    else:
        first, last = QUESTIONS[question]
        known = np.flatnonzero(np.bincount(places) >= LEAST_DOCUMENTS)
        known = known[(known >= first) & (known < last)]
    chosen = np.isin(places, known)
    places = np.concatenate([places[chosen], np.full(len(rows), len(weights) - 1)])
    values = np.concatenate([np.concatenate([v for _, v in rows])[chosen], np.ones(len(rows))])
    row = np.repeat(np.arange(len(rows)), [len(p) for p, _ in rows])[chosen]
    row = np.concatenate([row, np.arange(len(rows))])
    used = np.append(known, len(weights) - 1)
    places = np.searchsorted(used, places)
    w, g2 = weights[used], squares[used]
    balance = np.where(labels > 0.5, min(10.0, (1 - labels).sum() / labels.sum()), 1.0)
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, values * w[places], len(rows)), -30, 30)))
        gradient = np.bincount(places, values * ((p - labels) * balance)[row], len(used)) / len(rows) + 1e-5 * w
        g2 += gradient**2
        w -= 0.2 * gradient / np.sqrt(g2)
    weights[used] = w
    return weights


def _sparse(batches, first: int = 0):
    """Features from place ``first`` on of the texts in the first column, beside the other columns."""
    for batch in batches:
        for at, data, offsets in words.blocks(batch.column(0)):
            rows = [[(np.zeros(0, np.int32), np.zeros(0, np.float32))] for _ in range(len(offsets) - 1)]
            for places, bounds, scale in _features(_look(data, offsets)):
                if not len(places) or places[0] < first:
                    continue
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    found, counts = np.unique(places[a:b], return_counts=True)
                    rows[i].append((found.astype(np.int32), (scale * counts / (b - a + NEUTRAL)).astype(np.float32)))
            columns = [column[at:at + len(rows)] for column in batch.columns[1:]]
            for k, kind in ((0, pa.int32()), (1, pa.float32())):
                columns.append(pa.array([np.concatenate([part[k] for part in row]) for row in rows], pa.list_(kind)))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[1:], "places", "values"])


def _gather(texts: DataFrame, first: int = 0) -> tuple[pa.Table, list[tuple[np.ndarray, np.ndarray]]]:
    """Bring a bounded sample's features to the driver, and its columns behind the first."""
    schema = "".join(f"{name} {kind}, " for name, kind in texts.dtypes[1:]) + "places array<int>, values array<float>"
    table = texts.mapInArrow(lambda batches: _sparse(batches, first), schema).toArrow()
    return table, list(zip(*(_split(table[c]) for c in ("places", "values")), strict=True))


def _part(key: Column, wanted: int, total: int) -> Column:
    """Is a row among about ``wanted`` of ``total``, chosen by a hash of its key?"""
    return F.pmod(F.xxhash64(key), F.lit(1 << 50)) <= int(min(1.0, wanted / max(1, total)) * (1 << 50))


def _abusive_stems(docs: DataFrame, total: int, judged: DataFrame | None) -> np.ndarray:
    """Places of word stems that mark abuse, learnt from about ``JUDGED_DOCUMENTS`` documents."""
    if judged is None:
        sample = docs.where(_part(F.col("text"), JUDGED_DOCUMENTS, total)).select("text").distinct()
        counts = signals(F.col("text"), np.zeros(0))
        sample = sample.select("text", (counts["n_kinds_of_insult"] >= 2).alias("abusive"))
    else:
        few = judged.where(_part(F.col("id"), JUDGED_DOCUMENTS, judged.count()))
        sample = docs.join(F.broadcast(few), "id").select("text", "abusive")  # bounded by the sample's size
    table, rows = _gather(sample, STEMS)
    return _telling(rows, table["abusive"].to_numpy().astype(float))


def fit(docs: DataFrame, text_col: str = "text", judged: DataFrame | None = None,
        id_col: str = "doc_id") -> dict[str, np.ndarray]:
    """Weights of a scorer for each question.

    The votes are counted over all documents. The scorer is trained on about
    ``TRAINING_DOCUMENTS`` of them, chosen by a hash of the text. ``judged`` may tell of any
    documents, by their ids in ``id_col``, whether people found them ``abusive`` (a boolean);
    an id that was judged several times counts as abusive if it ever was.
    """
    docs = docs.select(F.col(id_col).alias("id") if judged is not None else F.lit(None).alias("id"),
                       F.col(text_col).alias("text"))
    if judged is not None:
        judged = (judged.where(F.col(id_col).isNotNull() & F.col("abusive").isNotNull())
                  .groupBy(F.col(id_col).alias("id")).agg(F.max("abusive").alias("abusive")))
    total = docs.count()
    telling = _abusive_stems(docs, total, judged)

    def votes(rows: DataFrame, *kept: str) -> DataFrame:
        return rows.select(*kept, *[F.array(*v).alias(q) for q, v in labellers(F.col("s"), F.col("abusive")).items()])

    seen = docs.select("id", signals(F.col("text"), telling).alias("s"))
    silent = F.lit(None).cast("boolean").alias("abusive")
    seen = seen.join(judged, "id", "left") if judged is not None else seen.select("*", silent)
    # At most three to the number of labellers combinations reach the driver.
    patterns = votes(seen).groupBy(*QUESTIONS).count().collect()
    chosen = docs.where(_part(F.col("text"), TRAINING_DOCUMENTS, total)).select("text").distinct()
    table, sparse = _gather(votes(chosen.select("text", signals(F.col("text"), telling).alias("s"), silent), "text"))
    models = {}
    for question in QUESTIONS:
        shown = [tuple(v) for v in table[question].to_pylist()]
        counts = dict.fromkeys(shown, 0)
        for p in patterns:
            counts[tuple(p[question])] = counts.get(tuple(p[question]), 0) + p["count"]
        if not counts:
            models[question] = _train([], np.zeros(0), question)
            continue
        bad, _ = estimate(np.array(list(counts)), np.array(list(counts.values()), float))
        known = dict(zip(counts, bad.tolist(), strict=True))
        models[question] = _train(sparse, np.array([known[v] for v in shown]), question)
    return models


def _split(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [part for chunk in column.chunks if len(chunk)
            for part in np.split(chunk.flatten().to_numpy(), np.cumsum(pa.compute.list_value_length(chunk))[:-1])]


def bad_chance(text: Column, models: dict[str, np.ndarray]) -> Column:
    """Struct with the probability of each question's "bad" for a text."""
    names = list(models)
    packed = [models[name].astype(np.float32) for name in names]

    def score(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0)] for _ in names]
        for _, data, offsets in words.blocks(texts):
            features = _features(_look(data, offsets))
            for name, column, weights in zip(names, columns, packed, strict=True):
                column.append(1 / (1 + np.exp(-np.clip(_scores(features, weights, name), -30, 30))))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.float64()) for c in columns], names=names)
    return F.arrow_udf(score, ", ".join(f"{name} double" for name in names))(text)


def accepted(chance: Column) -> Column:
    """Is no question's probability too high?"""
    return F.greatest(*[chance[q] for q in QUESTIONS]) <= REJECT_ABOVE


def classify_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       judged: DataFrame | None = None) -> DataFrame:
    """One row per document: its id, a probability for each of ``QUESTIONS``, and ``kept``.

    The model is learnt from ``docs`` itself, and from people's answers in ``judged`` (see ``fit``)
    where there are any. Null and empty texts are scored as texts
    without features; equal texts get equal scores; null ids are carried along and other
    columns ignored. An empty table gives an empty result.
    """
    chance = F.col("chance")
    return (docs.select(F.col(id_col), bad_chance(F.col(text_col), fit(docs, text_col, judged, id_col)).alias("chance"))
            .select(id_col, "chance.*", accepted(chance).alias("kept")))
