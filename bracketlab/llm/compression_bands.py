"""Quality rules from compression: text that repeats itself or cannot be compressed.

Zstandard ratios (raw bytes by compressed bytes) of a whole text and of its chunks of
``CHUNK_BYTES`` (the last one may be shorter) must lie within limits that depend on the length, since short texts never
compress well. Prose in any language stays well inside them; lists of one repeated word
lie above, random or encoded data below. Plain counts of words, symbols and repeats are
measured in the same pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketlab.llm import words

CHUNK_BYTES = 4096
#: (least bytes, lowest ratio, highest ratio): a text is held against the last row that it reaches.
LIMITS = ((0, 0.0, 3.5), (256, 1.1, 3.5), (1024, 1.35, 3.75), (4096, 1.4, 4.0), (16384, 1.45, 4.5), (65536, 1.5, 5.0))
#: A text fails if more than this part of its bytes is in chunks outside the limits of their length.
BAD_CHUNKS = 0.25
LEAST_WORDS, REPEAT_PERCENT = 50, 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
             "n_bytes bigint, ratio double, bad_chunks double")


def _limits(size: int) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(LIMITS) if size >= least)


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is there an equal one at all, and is there an equal one before it?"""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_other[order[1:][same]] = any_other[order[:-1][same]] = True
    return any_other, later


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    starts, ends, first = words.find_words(data, offsets)
    text_of = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
    solid = ~words.SPACE[data] & ((data & 0xC0) != 0x80)

    line_starts = words.distinct(np.concatenate([offsets[:-1], np.flatnonzero(data == 0x0A) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = words.mix(words.hash_words(data, line_starts, line_ends) + words.mix(line_text.astype(np.uint64)))
    _, dup = _repeated(lines)

    runs = words.hash_runs(words.hash_words(data, starts, ends), 3)
    inside = text_of[:len(runs)] == text_of[2:]
    at = np.flatnonzero(inside)
    twice, _ = _repeated(words.mix(runs[at] + words.mix(text_of[at])))
    covered = np.zeros(len(starts), bool)
    for step in range(3):
        covered[at[twice] + step] = True
    return [np.diff(first), _sums(solid, offsets), _sums(_SYMBOL[data], offsets),
            np.bincount(line_text[dup], minlength=n), _sums(covered, first)]


def _measure(texts: pa.Array) -> pa.Array:
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    columns = [[np.zeros(0, np.int64)] for _ in range(8)]
    for _, data, offsets in words.blocks(texts):
        sizes, ratios, bad = np.diff(offsets), [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            ratios.append((b - a) / len(compress(data[a:b].data)) if b > a else 1.0)
            outside = 0
            for c in range(a, b, CHUNK_BYTES):
                size = min(CHUNK_BYTES, b - c)
                low, high = _limits(size)
                ratio = ratios[-1] if size == b - a else size / len(compress(data[c:c + size].data))
                outside += 0 if low <= ratio <= high else size
            bad.append(outside / max(1, b - a))
        for column, values in zip(columns, [*_counts(data, offsets), sizes, ratios, bad], strict=True):
            column.append(np.asarray(values))
    kinds = [pa.int64()] * 6 + [pa.float64()] * 2
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c), kind) for c, kind in zip(columns, kinds, strict=True)],
        names=[f.split()[0] for f in _MEASURES.split(", ")])


def measures(text: Column) -> Column:
    """Struct of a text's counts and compression ratios.

    ``n_words``, ``word_chars`` (their characters), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in a run of three words that occurs twice or more), ``n_bytes``, ``ratio``, and
    ``bad_chunks`` (part of the bytes in chunks outside the limits). A null text counts as empty.
    """
    return F.arrow_udf(_measure, _MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated."""
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * REPEAT_PERCENT)


def within_bands(m: Column) -> Column:
    """Do the ratios of the text and of its chunks lie within the limits of their length?"""
    fits = F.lit(True)
    for least, low, high in LIMITS:
        fits = F.when(m["n_bytes"] >= least, m["ratio"].between(low, high)).otherwise(fits)
    return fits & (m["bad_chunks"] <= BAD_CHUNKS)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, all measures, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and lies within the bands. Null and
    empty texts fail; repeated rows and null ids are judged like any other row; other
    columns are ignored.
    """
    m = F.col("m")
    return (docs.select(F.col(id_col), measures(F.col(text_col)).alias("m"))
            .select(id_col, "m.*", base_failed(m).alias("base_failed"),
                    (~base_failed(m) & within_bands(m)).alias("kept")))
