"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Runs of one to three letters, hashed, are weighted by how rare they are among documents. A
sparse linear model is trained on them with follow-the-regularised-leader, whose elastic-net
penalty keeps most weights at exactly zero, and a temperature fitted on documents that the
training left out turns its scores into calibrated probabilities.

Document frequencies cover all labelled documents; the model is trained on a sample with about
``DOCUMENTS_PER_LANGUAGE`` of each language. Scoring adds up one table row for each n-gram, so a
long text is scored slice by slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words

#: Documents of each language that the model is trained on, about; rarer languages are taken whole.
DOCUMENTS_PER_LANGUAGE = 600
#: Every so many-th document of the sample is left out of the training, for the temperature.
CALIBRATION_SHARE = 5
LONGEST_GRAM = 3
HASH_BITS = 18
SLICE = 1 << 20
UNDETERMINED = "und"

# Follow-the-regularised-leader: step size, its offset, and the elastic-net penalties.
STEP, OFFSET, L1, L2 = 0.5, 1.0, 0.02, 0.01
PASSES, BATCH = 4, 16
#: Brings mean weights of n-grams to the order of one.
SCALE = 30.0


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashed places of all n-grams of a text in lower case, slice by slice. Whatever ASCII
    character is no letter counts as a space, and n-grams of spaces alone are left out."""
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at:at + SLICE].encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        letter = (codes >= 0x80) | ((codes >= ord("a")) & (codes <= ord("z")))
        codes = np.where(letter, codes, np.uint64(0x20))
        key, some = codes, letter
        found = [codes[letter]]
        for n in range(2, LONGEST_GRAM + 1):
            key = key[:-1] << np.uint64(21) | codes[n - 1:]
            some = some[:-1] | letter[n - 1:]
            found.append(key[some])
        yield (words.mix(np.concatenate(found)) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def distinct_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different places of a text's n-grams and how often each occurs."""
    total = np.zeros(1 << HASH_BITS, np.int64) if len(text) > SLICE else None
    places, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for found in grams(text):
        places, counts = np.unique(found, return_counts=True)
        if total is not None:
            total[places] += counts
    if total is not None:
        places = np.flatnonzero(total)
        counts = total[places]
    return places, counts


@dataclass
class LanguageModel:
    """Scores of each language for the n-grams that have any weight."""

    languages: list[str]
    row: np.ndarray      # of each hashed place; 0 is a row without weight
    weights: np.ndarray  # already divided by the temperature
    bias: np.ndarray

    def chances(self, text: str) -> np.ndarray:
        """The probability of each language."""
        score, n = np.zeros(len(self.languages)), 0
        for found in grams(text):
            score += np.bincount(self.row[found], minlength=len(self.weights)) @ self.weights
            n += len(found)
        return _softmax((score / max(n, 1) + self.bias)[None])[0]


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
          places: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights (places by classes) and biases from sparse rows (places, values), in their order.

    A coordinate keeps its sum of gradients ``z`` and of their squares ``n``; its weight follows
    from both and is zero while ``z`` stays within the L1 penalty. Biases are not penalised.
    """
    z, n = np.zeros((places + 1, classes)), np.zeros((places + 1, classes))

    def solve(at: np.ndarray) -> np.ndarray:
        l1, l2 = (np.where(at < places, penalty, 0.0)[:, None] for penalty in (L1, L2))
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((OFFSET + np.sqrt(n[at])) / STEP + l2)

    for _ in range(PASSES):
        for first in range(0, len(rows), BATCH):
            part = rows[first:first + BATCH]
            at, column = np.unique(np.concatenate([p for p, _ in part] + [[places]]), return_inverse=True)
            x = np.zeros((len(part), len(at)))
            x[np.repeat(np.arange(len(part)), [len(p) for p, _ in part]), column[:-1]] = np.concatenate(
                [v for _, v in part])
            x[:, -1] = 1.0
            weights = solve(at)
            error = _softmax(x @ weights)
            error[np.arange(len(part)), labels[first:first + BATCH]] -= 1
            gradient = x.T @ error / len(part)
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / STEP * weights
            n[at] = grown
    weights = solve(np.arange(places + 1))
    return weights[:-1], weights[-1]


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of all scores that makes the labels most probable, between 1/20 and 20."""
    def loss(log_t: float) -> float:
        return -np.log(_softmax(scores / np.exp(log_t))[np.arange(len(labels)), labels] + 1e-12).sum()

    low, high = -np.log(20), np.log(20)
    if not len(labels):
        return 1.0
    for _ in range(40):  # the loss has one minimum: keep the third that holds it
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def _document_frequencies(batches):
    total = np.zeros(1 << HASH_BITS, np.int64)
    last = np.zeros(1 << HASH_BITS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py()
            if len(text) > SLICE:
                total[distinct_grams(text)[0]] += 1
                continue
            for found in grams(text):  # one slice: count the last of each kind
                turn = np.arange(len(found))
                last[found] = turn
                total[found[last[found] == turn]] += 1
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "n"])


def _sparse_rows(batches):
    for batch in batches:
        found = [distinct_grams(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([p.astype(np.int32) for p, _ in found], pa.list_(pa.int32())),
             pa.array([(c / max(1, c.sum())).astype(np.float32) for _, c in found], pa.list_(pa.float32()))],
            names=["lang", "places", "shares"])


def fit(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from rows of ``text`` (lower case, with letters) and ``lang``; None without any row."""
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    languages, documents = sorted(sizes), sum(sizes.values())
    if not languages:
        return None
    rarity = np.full(1 << HASH_BITS, np.log(1 + documents))
    for batch in labelled.select("text").mapInArrow(_document_frequencies, "place bigint, n bigint").groupBy(
            "place").agg(F.sum("n").alias("n")).toArrow().to_batches():  # at most 2^HASH_BITS rows
        rarity[batch.column(0).to_numpy()] = np.log((1 + documents) / (1 + batch.column(1).to_numpy()))
    share = F.lit(1.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, per_language / sizes[lang]).otherwise(share)
    place = F.xxhash64("text").cast("double") / 2.0**64 + 0.5
    sample = labelled.where(place < share).select("lang", "text").mapInArrow(
        _sparse_rows, "lang string, places array<int>, shares array<float>").toArrow()
    rows, labels = [], np.zeros(0, np.int64)
    if sample.num_rows:
        places, shares = (_arrays(sample[c]) for c in ("places", "shares"))
        order = np.argsort([hash_of(p) for p in places], kind="stable")
        rows = [(places[i].astype(np.int64), SCALE * shares[i] * rarity[places[i]]) for i in order]
        labels = np.searchsorted(languages, np.array(sample["lang"].to_pylist()))[order]
    held = np.arange(len(rows)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
    chosen = np.flatnonzero(~held)
    weights, bias = train([rows[i] for i in chosen], labels[chosen], len(languages), 1 << HASH_BITS)
    scores = np.array([v @ weights[p] + bias for p, v in (rows[i] for i in np.flatnonzero(held))]).reshape(-1, len(languages))
    t = temperature(scores, labels[held])
    used = np.flatnonzero(weights.any(axis=1))
    row = np.zeros(1 << HASH_BITS, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    table = np.concatenate([np.zeros((1, len(languages))), SCALE * rarity[used, None] * weights[used] / t])
    return LanguageModel(languages, row, table, bias / t)


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [row for chunk in column.chunks if len(chunk)
            for row in np.split(chunk.flatten().to_numpy(), np.cumsum(pc.list_value_length(chunk))[:-1])]


def hash_of(places: np.ndarray) -> int:
    """A number that orders rows in the same way whatever order they arrive in."""
    return int(words.mix(np.asarray(places).astype(np.uint64) + np.uint64(1)).sum())


def predicted(text: Column, model: LanguageModel | None) -> Column:
    """Struct of the most probable language of a text in lower case and its probability."""
    def predict(texts: pa.Array) -> pa.Array:
        chances = [model.chances(text) if text else np.zeros(1) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[c.argmax()] if c.any() else UNDETERMINED for c in chances], pa.string()),
             pa.array([float(c.max()) for c in chances], pa.float64())], names=["lang", "chance"])
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("chance"))
    return F.arrow_udf(predict, "lang string, chance double")(text)


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """One row per document: its id, ``held_out``, ``lang_pred`` and ``score``, the probability
    of that language.

    The model learns from the texts and languages of the rows that are not ``held_out`` (null:
    not held out) and judges every row by its text alone. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if no row has a language. Texts of any length
    count whole, equal texts get equal answers, null ids are carried along, other columns are
    ignored, and no rows give no rows.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(lang_col).alias("lang"),
        F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(text_col)).alias("text"))
    model = fit(source.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL").select("text", "lang"))
    answer = F.when(F.col("text").isNull(), F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("chance"))
                    ).otherwise(predicted(F.col("text"), model))
    return source.select(F.col("id").alias(id_col), "held_out", answer.alias("answer")).select(
        id_col, "held_out", F.col("answer.lang").alias("lang_pred"), F.col("answer.chance").alias("score"))
